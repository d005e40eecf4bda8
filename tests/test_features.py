"""Point-in-time snapshots: golden rows, laws and plan shape."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.operators import cohorts, features
from tillcast.operators import lines as line_ops

# Expected snapshot rows of the hand-made lines, features in vector order.
GOLDEN = [
    ("2011-02", "1", 28.0, 8, 3, 1, 2, 5.0, 5.0 / 30, -2.5, -1, 1, 1, 1, 1),
    ("2011-02", "3", 5.0, 2, 1, 1, 1, 0.0, 0.0, 0.0, 0, 0, 0, 0, 0),
    ("2011-02", "6", 0.0, 2, 0, 1, 1, 0.0, 0.0, 0.0, 0, 0, 0, 0, 0),
    ("2011-03", "1", 33.0, 9, 3, 2, 3, 40 / 3, 40 / 90, -2.5, -1, 1, 1, 1, 1),
    ("2011-03", "2", 30.0, 6, 1, 1, 1, 0.0, 0.0, 0.0, 0, 0, 0, 0, 0),
    ("2011-03", "3", 5.0, 2, 1, 1, 1, 0.0, 0.0, 0.0, 0, 0, 0, 0, 1),
    ("2011-03", "6", 0.0, 2, 0, 1, 1, 0.0, 0.0, 0.0, 0, 0, 0, 0, 0),
]


def _rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def test_golden_training_set(hand_lines):
    got = features.snapshots(hand_lines, ["2011-02", "2011-03"]).collect()
    assert _rounded(got) == _rounded(GOLDEN)


def test_snapshot_schema(hand_lines):
    df = features.snapshots(hand_lines, ["2011-03"])
    assert tuple(df.columns) == features.SNAPSHOT_COLUMNS
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in schemas.SNAPSHOTS.fields]


def test_month_list_validation(hand_lines):
    with pytest.raises(ValueError):
        features.snapshots(hand_lines, [])
    with pytest.raises(ValueError):
        features.snapshots(hand_lines, ["2011-3"])
    with pytest.raises(ValueError):
        features.snapshots(hand_lines, ["2011-03-01"])
    repeated = features.snapshots(hand_lines, ["2011-03", "2011-02", "2011-03"]).count()
    assert repeated == len(GOLDEN)


def test_stacked_months_equal_single_months(spark, medium_dir):
    from tillcast.sources.tables import read_invoice_lines

    lines = read_invoice_lines(spark, medium_dir)
    months = ["2011-05", "2011-07", "2011-11"]
    stacked = features.snapshots(lines, months)
    one_by_one = None
    for m in months:
        part = features.month_snapshot(lines, m)
        one_by_one = part if one_by_one is None else one_by_one.unionByName(part)
    assert stacked.exceptAll(one_by_one).count() == 0
    assert one_by_one.exceptAll(stacked).count() == 0


def test_lines_after_month_do_not_change_features(hand_lines, spark):
    month = "2011-03"
    base = features.month_snapshot(hand_lines, month).drop("label")
    # Lines dated in or after the month (made up for the test) must not move any feature.
    extra = spark.createDataFrame(
        [
            ("9001", "Z", "note", 50, dt.datetime(2011, 3, 2), Decimal("9.99"), "1", "UK", dt.datetime(2011, 3, 3)),
            ("C9002", "Z", "note", -5, dt.datetime(2011, 4, 2), Decimal("9.99"), "2", "UK", dt.datetime(2011, 4, 3)),
        ],
        schemas.INVOICE_LINES,
    )
    changed = features.month_snapshot(hand_lines.unionByName(extra), month).drop("label")
    assert _rounded(base.collect()) == _rounded(changed.collect())


def test_lines_after_month_do_not_change_labels(hand_lines, spark):
    month = "2011-02"
    base = features.month_snapshot(hand_lines, month)
    extra = spark.createDataFrame(
        [("9003", "Z", "note", 1, dt.datetime(2011, 3, 20), Decimal("1.00"), "3", None, dt.datetime(2011, 3, 21))],
        schemas.INVOICE_LINES,
    )
    assert _rounded(base.collect()) == _rounded(features.month_snapshot(hand_lines.unionByName(extra), month).collect())


def test_row_order_and_partitioning_change_nothing(hand_lines):
    base = _rounded(features.snapshots(hand_lines, ["2011-02", "2011-03"]).collect())
    shuffled = hand_lines.repartition(7).orderBy(F.rand(3))
    assert _rounded(features.snapshots(shuffled, ["2011-02", "2011-03"]).collect()) == base


def test_buyer_and_non_buyer_histories_partition_the_history(spark, medium_dir):
    from tillcast.sources.tables import read_invoice_lines

    lines = read_invoice_lines(spark, medium_dir)
    month = "2011-09"
    history = line_ops.history_before(lines, month)
    both = cohorts.buyer_history(lines, month).unionByName(cohorts.non_buyer_history(lines, month))
    assert history.exceptAll(both).count() == 0 and both.exceptAll(history).count() == 0


def test_buyer_who_only_cancels_is_positive(hand_lines):
    snap = {r["customer_id"]: r["label"] for r in features.month_snapshot(hand_lines, "2011-03").collect()}
    assert snap["3"] == 1
    assert "4" not in snap  # cancellation-only history gives no row
    assert "5" not in snap  # first seen in the month


def test_cadence_of_67_days(spark):
    # 67 distinct made-up buying days from 2009-12-01 to 2011-12-09: (738 days) / 67.
    start, end = dt.date(2009, 12, 1), dt.date(2011, 12, 9)
    days = [start + dt.timedelta(days=i * 11) for i in range(66)] + [end]
    rows = [("I%d" % i, "A", "item", 1, dt.datetime.combine(d, dt.time(10)), Decimal("1.00"), "7", "UK", dt.datetime(2012, 1, 1))
            for i, d in enumerate(days)]
    lines = spark.createDataFrame(rows, schemas.INVOICE_LINES)
    row = features.purchase_cadence(lines, "2012-01").collect()[0]
    assert row["total_buying_days"] == 67
    assert row["delay_between_2_buying_act"] == pytest.approx(738 / 67)
    assert row["delay_in_month_between_2_buying_act"] == pytest.approx(738 / 67 / 30)


def test_snapshot_plan_has_one_scan_and_no_python(spark, medium_dir):
    from tillcast.sources.tables import read_invoice_lines

    df = features.snapshots(read_invoice_lines(spark, medium_dir), ["2011-05", "2011-06", "2011-07"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Expand" not in plan
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(invoice_date), LessThan(invoice_date" in plan


def test_profiles_agree_with_snapshot(hand_lines):
    prof = {r["customer_id"]: r for r in features.purchase_profile(hand_lines, "2011-03").collect()}
    snap = {r["customer_id"]: r for r in features.month_snapshot(hand_lines, "2011-03").collect()}
    assert set(prof) == set(snap)
    for cid, r in prof.items():
        assert r["total_spend"] == snap[cid]["total_spend"]
        assert r["total_buying_days"] == snap[cid]["total_buying_days"]
    assert prof["1"]["total_invoice"] == 4
    cancel = {r["customer_id"]: r for r in features.cancellation_profile(hand_lines, "2011-03").collect()}
    assert set(cancel) == {"1", "4"}
    assert cancel["4"]["total_spend_c"] == -5.0
