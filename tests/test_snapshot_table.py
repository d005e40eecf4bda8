"""The partitioned snapshot table: resumable builds and late-line refreshes."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.operators import features
from tillcast.plans import snapshot_table as st


def _file_times(table: str, month: str) -> dict[str, float]:
    folder = os.path.join(table, f"target_month={month}")
    return {n: os.path.getmtime(os.path.join(folder, n)) for n in os.listdir(folder) if n.endswith(".parquet")}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_only_missing_months(spark, hand_lines, scratch):
    table = os.path.join(scratch, "snapshots")
    first = st.build_snapshot_table(spark, hand_lines, table, ["2011-02"], None)
    assert {r["role"] for r in first.collect()} == {"train"}
    before = _file_times(table, "2011-02")
    both = st.build_snapshot_table(spark, hand_lines, table, ["2011-02"], "2011-03")
    assert _file_times(table, "2011-02") == before  # the finished month is not rewritten
    roles = {(r["target_month"], r["role"]) for r in both.collect()}
    assert roles == {("2011-02", "train"), ("2011-03", "holdout")}
    expected = features.snapshots(hand_lines, ["2011-02", "2011-03"])
    assert _same(both.drop("role"), expected)
    again = st.build_snapshot_table(spark, hand_lines, table, ["2011-02"], "2011-03")
    assert _same(again, both)


def test_month_list_is_checked(spark, hand_lines, scratch):
    with pytest.raises(ValueError):
        st.build_snapshot_table(spark, hand_lines, os.path.join(scratch, "t"), [], None)
    with pytest.raises(ValueError):
        st.build_snapshot_table(spark, hand_lines, os.path.join(scratch, "t"), ["2011/02"], None)


def test_late_lines_rewrite_only_affected_months(spark, hand_lines, scratch):
    cutoff = "2011-06-01 00:00:00"
    # Made-up lines loaded after the cutoff: a February purchase of customer 3
    # (changes 2011-02's label and 2011-03's features) and an April line of a
    # new customer (changes no snapshot of 2011-02..2011-03).
    late = spark.createDataFrame(
        [
            ("8001", "B", "x", 2, dt.datetime(2011, 2, 15, 9), Decimal("2.50"), "3", "Germany", dt.datetime(2011, 6, 3)),
            ("8002", "A", "x", 1, dt.datetime(2011, 4, 1, 9), Decimal("5.00"), "9", "Spain", dt.datetime(2011, 6, 3)),
        ],
        schemas.INVOICE_LINES,
    )
    all_lines = hand_lines.unionByName(late)
    months = ["2011-02", "2011-03"]
    table = os.path.join(scratch, "snapshots")
    on_time = all_lines.where(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    st.build_snapshot_table(spark, on_time, table, months, None)
    delta = st.refresh_after_late_lines(spark, all_lines, table, cutoff, months, os.path.join(scratch, "work"))
    assert {(r["target_month"], r["customer_id"], r["change"]) for r in delta.collect()} == {
        ("2011-02", "3", "changed"),
        ("2011-03", "3", "changed"),
    }
    refreshed = st.read_table(spark, table).drop("role")
    assert _same(refreshed, features.snapshots(all_lines, months))
