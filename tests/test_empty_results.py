"""Jobs over lines that leave one side of a result empty."""

from __future__ import annotations

import os

import pytest

from tillcast.operators.metrics import exact_auc
from tillcast.plans import line_jobs
from tillcast.plans import snapshot_table as st


def test_auc_without_rows(spark):
    row = exact_auc(spark.createDataFrame([], "score double, label int"), "score").first()
    assert (row["rows"], row["positives"], row["auc"]) == (0, 0, None)


@pytest.mark.parametrize(("condition", "purchases", "cancellations"), [("false", 0, 0), ("invoice like 'C%'", 0, 2)])
def test_history_split_with_an_empty_side(spark, hand_lines, scratch, condition, purchases, cancellations):
    out = os.path.join(scratch, "history")
    line_jobs.write_history_split(hand_lines.where(condition), "2011-03", out)
    assert line_jobs.read_split_side(spark, out, "P").count() == purchases
    assert line_jobs.read_split_side(spark, out, "C").count() == cancellations


def test_a_month_changes_its_role_with_the_request(spark, hand_lines, scratch):
    table = os.path.join(scratch, "snapshots")
    st.build_snapshot_table(spark, hand_lines, table, ["2011-02", "2011-03"], None)
    st.build_snapshot_table(spark, hand_lines, table, ["2011-02"], "2011-03")
    assert st.written_months(spark, table) == {"2011-02": "train", "2011-03": "holdout"}
