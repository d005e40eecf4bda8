"""Line operators on the hand-made lines."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillcast.operators import cohorts
from tillcast.operators import lines as ops


def test_prepare_lines_counts(hand_lines):
    prepared = ops.prepare_lines(hand_lines)
    rows = prepared.collect()
    assert len(rows) == 16
    assert sum(r["cancel_flag"] == "C" for r in rows) == 3
    assert sum(r["postage"] == "Postage" for r in rows) == 1
    assert sum(r["uk"] for r in rows) == 9
    assert sum(r["spend"] for r in rows) == Decimal("69.000")
    assert prepared.schema["spend"].dataType.simpleString() == "decimal(33,3)"
    assert prepared.select("customer_id", "month").distinct().count() == 11


def test_flags_are_exact(hand_lines):
    row = {r["invoice"]: r for r in ops.prepare_lines(hand_lines).collect()}
    assert row["c7001"]["cancel_flag"] == "P"  # lower-case c is a purchase
    assert row[None]["cancel_flag"] == "P"  # null invoice is a purchase
    assert row[None]["postage"] == "No_postage"  # 'post' is not 'POST'
    assert row[None]["uk"] == 0  # 'united kingdom' is not the home market
    assert row["c7001"]["uk"] == 0  # null country


def test_calendar_columns(hand_lines):
    r = ops.with_calendar(hand_lines).where(F.col("invoice") == "2001").first()
    assert (r["month"], r["day"]) == ("2011-02", "2011-02-28")


def test_rename_column_ignores_case_and_moves_last(hand_lines):
    renamed = ops.rename_column(hand_lines, "CUSTOMER_ID", "CustomerId")
    assert renamed.columns[-1] == "CustomerId"
    assert "customer_id" not in renamed.columns
    assert renamed.count() == hand_lines.count()


def test_rename_column_fails_when_absent(hand_lines):
    with pytest.raises(ValueError):
        ops.rename_column(hand_lines, "Customer Id", "CustomerId")


def test_billing_period_rejects_day_bounds(hand_lines):
    with pytest.raises(ValueError):
        ops.billing_period(hand_lines, "2011-01-01", "2011-02-01")
    months = {r["month"] for r in ops.billing_period(hand_lines, "2011-01", "2011-02").collect()}
    assert months == {"2011-01", "2011-02"}


def test_cohorts_of_hand_lines(hand_lines):
    def ids(df):
        return sorted(r[0] for r in df.collect())

    assert ids(cohorts.buyers(hand_lines, "2011-02")) == ["1", "2"]
    assert ids(cohorts.non_buyers(hand_lines, "2011-02")) == ["3", "4", "5", "6"]
    assert ids(cohorts.buyers(hand_lines, "2011-03")) == ["1", "3", "4", "5"]
    assert ids(cohorts.non_buyers(hand_lines, "2011-03")) == ["2", "6"]


def test_purchase_cancel_split_routes_every_line_once(hand_lines):
    purchases, cancels = ops.purchase_cancel_split(hand_lines, "2011-04")
    history = ops.history_before(hand_lines, "2011-04")
    assert purchases.count() + cancels.count() == history.count()
    assert {r["invoice"] for r in cancels.collect()} == {"C1004", "C3002", "C4001"}


def test_duplicate_lines(hand_lines):
    dups = ops.duplicate_lines(hand_lines).collect()
    assert [(r["invoice"], r["copies"], r["loads"]) for r in dups] == [("2001", 2, 1)]


def test_trading_days_are_numbered(hand_lines):
    days = ops.trading_days(hand_lines).orderBy("day_index").collect()
    assert [r["day_index"] for r in days] == list(range(1, len(days) + 1))
    assert [r["day"] for r in days] == sorted(r["day"] for r in days)


def test_command_line_lists_every_job():
    from tillcast import cli

    names = set(cli.jobs())
    assert {"training_set", "cohort_counts", "invoice_upsert", "propensity_report"} <= names
    assert "write_ingest" not in names


def test_command_line_runs_a_job(small_dir, scratch, spark):
    import os

    from tillcast import cli

    out = os.path.join(scratch, "activity")
    assert cli.main(["monthly_activity", small_dir, out]) == 0
    assert spark.read.parquet(out).columns == ["customer_id", "month", "first_purchase_date", "last_purchase_date"]
