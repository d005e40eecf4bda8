"""Sketch-based counts stay within their stated error of the exact counts."""

from __future__ import annotations

from tillcast.operators import cohorts, features
from tillcast.sources.tables import read_invoice_lines


def _within(approx, exact, rel, small_limit, small_abs):
    if exact < small_limit:
        return abs(approx - exact) <= small_abs
    return abs(approx - exact) <= rel * exact


def test_approx_cohort_counts(spark, medium_dir):
    lines = read_invoice_lines(spark, medium_dir)
    exact = {r["target_month"]: r for r in cohorts.cohort_counts_all_months(lines).collect()}
    approx = {r["target_month"]: r for r in cohorts.approx_cohort_counts(lines).collect()}
    assert set(exact) == set(approx)
    for m, e in exact.items():
        a = approx[m]
        assert a["history_lines"] == e["history_lines"]
        for c in ("buyers", "buyers_with_history", "non_buyers_with_history", "snapshot_rows", "positives"):
            assert _within(a[c], e[c], 0.05, 40, 2), (m, c, a[c], e[c])


def test_approx_purchase_profile(spark, medium_dir):
    lines = read_invoice_lines(spark, medium_dir)
    exact = {r["customer_id"]: r for r in features.purchase_profile(lines, "2011-11").collect()}
    approx = {r["customer_id"]: r for r in features.approx_purchase_profile(lines, "2011-11").collect()}
    assert set(exact) == set(approx)
    for cid, e in exact.items():
        a = approx[cid]
        assert a["total_spend"] == e["total_spend"] and a["total_quantity"] == e["total_quantity"]
        for c in ("total_distinct_items", "total_invoice", "total_distinct_month", "total_buying_days"):
            assert _within(a[c], e[c], 0.05, 20, 1), (cid, c, a[c], e[c])
