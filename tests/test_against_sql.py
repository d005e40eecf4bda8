"""Each relational job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math

import duckdb
import pytest

from tillcast.plans import (
    cohort_jobs,
    export_jobs,
    line_jobs,
    model_jobs,
    refresh_jobs,
    sales_jobs,
    snapshot_jobs,
    snapshot_table,
    version_jobs,
)

CASES = [
    (line_jobs.rename_column, line_jobs.RENAME_COLUMN_SQL),
    (line_jobs.identified_lines, line_jobs.IDENTIFIED_LINES_SQL),
    (line_jobs.cancel_flag, line_jobs.CANCEL_FLAG_SQL),
    (line_jobs.calendar_columns, line_jobs.CALENDAR_COLUMNS_SQL),
    (line_jobs.postage_flag, line_jobs.POSTAGE_FLAG_SQL),
    (line_jobs.line_spend, line_jobs.LINE_SPEND_SQL),
    (line_jobs.home_market_flag, line_jobs.HOME_MARKET_FLAG_SQL),
    (line_jobs.billing_period, line_jobs.BILLING_PERIOD_SQL),
    (line_jobs.history_before, line_jobs.HISTORY_BEFORE_SQL),
    (line_jobs.purchase_cancel_split, line_jobs.PURCHASE_CANCEL_SPLIT_SQL),
    (line_jobs.prepare_lines, line_jobs.PREPARE_LINES_SQL),
    (line_jobs.trading_days, line_jobs.TRADING_DAYS_SQL),
    (line_jobs.duplicate_lines, line_jobs.DUPLICATE_LINES_SQL),
    (cohort_jobs.monthly_activity, cohort_jobs.MONTHLY_ACTIVITY_SQL),
    (cohort_jobs.customers, cohort_jobs.CUSTOMERS_SQL),
    (cohort_jobs.buyers, cohort_jobs.BUYERS_SQL),
    (cohort_jobs.non_buyers, cohort_jobs.NON_BUYERS_SQL),
    (cohort_jobs.buyer_history, cohort_jobs.BUYER_HISTORY_SQL),
    (cohort_jobs.non_buyer_history, cohort_jobs.NON_BUYER_HISTORY_SQL),
    (cohort_jobs.cohort_counts, cohort_jobs.COHORT_COUNTS_SQL),
    (cohort_jobs.cohort_counts_all_months, cohort_jobs.COHORT_COUNTS_ALL_MONTHS_SQL),
    (cohort_jobs.monthly_retention, cohort_jobs.MONTHLY_RETENTION_SQL),
    (cohort_jobs.buyer_transitions, cohort_jobs.BUYER_TRANSITIONS_SQL),
    (cohort_jobs.customer_lifetime_summary, cohort_jobs.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (snapshot_jobs.purchase_profile, snapshot_jobs.PURCHASE_PROFILE_SQL),
    (snapshot_jobs.cancellation_profile, snapshot_jobs.CANCELLATION_PROFILE_SQL),
    (snapshot_jobs.purchase_cadence, snapshot_jobs.PURCHASE_CADENCE_SQL),
    (snapshot_jobs.customer_profile, snapshot_jobs.CUSTOMER_PROFILE_SQL),
    (snapshot_jobs.labelled_features, snapshot_jobs.LABELLED_FEATURES_SQL),
    (snapshot_jobs.non_buyer_features, snapshot_jobs.NON_BUYER_FEATURES_SQL),
    (snapshot_jobs.customers_by_spend, snapshot_jobs.CUSTOMERS_BY_SPEND_SQL),
    (snapshot_jobs.rfm_segments, snapshot_jobs.RFM_SEGMENTS_SQL),
    (snapshot_jobs.month_snapshot, snapshot_jobs.MONTH_SNAPSHOT_SQL),
    (snapshot_jobs.training_set, snapshot_jobs.TRAINING_SET_SQL),
    (snapshot_jobs.snapshot_all_months, snapshot_jobs.SNAPSHOT_ALL_MONTHS_SQL),
    (snapshot_table.propensity_snapshots, snapshot_jobs.PROPENSITY_SNAPSHOTS_SQL),
    (snapshot_table.snapshot_late_delta, snapshot_jobs.SNAPSHOT_LATE_DELTA_SQL),
    (export_jobs.export_ingest, export_jobs.EXPORT_INGEST_SQL),
    (export_jobs.export_quarantine, export_jobs.EXPORT_QUARANTINE_SQL),
    (export_jobs.manifest_reconciliation, export_jobs.MANIFEST_RECONCILIATION_SQL),
    (export_jobs.invoice_upsert, export_jobs.INVOICE_UPSERT_SQL),
    (snapshot_jobs.recent_activity_features, snapshot_jobs.RECENT_ACTIVITY_FEATURES_SQL),
    (snapshot_jobs.feature_drift, snapshot_jobs.FEATURE_DRIFT_SQL),
    (sales_jobs.monthly_sales_report, sales_jobs.MONTHLY_SALES_REPORT_SQL),
    (sales_jobs.cancellation_match, sales_jobs.CANCELLATION_MATCH_SQL),
    (sales_jobs.repurchase_curve, sales_jobs.REPURCHASE_CURVE_SQL),
    (version_jobs.invoice_versions, version_jobs.INVOICE_VERSIONS_SQL),
    (refresh_jobs.snapshot_refresh_job, refresh_jobs.SNAPSHOT_REFRESH_SQL),
]
MODEL_SQL = model_jobs.reference_sql()
CASES += [(getattr(model_jobs, name), sql) for name, sql in MODEL_SQL.items()]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "toArray"):
        return tuple(round(float(x), 6) for x in v.toArray())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in ("invoice_lines", "invoice_exports", "export_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(small_dir):
    return _duck(small_dir)


def _check(spark, folder, con, job, sql):
    df = job(spark, folder)
    rel = con.execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)
    assert got == want


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, duck, job, sql):
    _check(spark, small_dir, duck, job, sql)


# Jobs most exposed to null, repeated and odd rows, on a copy of the tables
# with such rows, when the table folder has one.
ODD_CASES = [
    (snapshot_jobs.training_set, snapshot_jobs.TRAINING_SET_SQL),
    (cohort_jobs.cohort_counts_all_months, cohort_jobs.COHORT_COUNTS_ALL_MONTHS_SQL),
    (cohort_jobs.monthly_retention, cohort_jobs.MONTHLY_RETENTION_SQL),
    (line_jobs.duplicate_lines, line_jobs.DUPLICATE_LINES_SQL),
    (export_jobs.export_quarantine, export_jobs.EXPORT_QUARANTINE_SQL),
    (export_jobs.invoice_upsert, export_jobs.INVOICE_UPSERT_SQL),
    (export_jobs.manifest_reconciliation, export_jobs.MANIFEST_RECONCILIATION_SQL),
    (snapshot_jobs.recent_activity_features, snapshot_jobs.RECENT_ACTIVITY_FEATURES_SQL),
    (snapshot_jobs.feature_drift, snapshot_jobs.FEATURE_DRIFT_SQL),
    (sales_jobs.monthly_sales_report, sales_jobs.MONTHLY_SALES_REPORT_SQL),
    (sales_jobs.cancellation_match, sales_jobs.CANCELLATION_MATCH_SQL),
    (sales_jobs.repurchase_curve, sales_jobs.REPURCHASE_CURVE_SQL),
    (version_jobs.invoice_versions, version_jobs.INVOICE_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    import os

    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no table copy with odd rows")
    _check(spark, folder, _duck(folder), job, sql)
