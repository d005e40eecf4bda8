"""Jobs that build point-in-time customer features and labelled snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.months import month_range
from tillcast.operators import features as ops
from tillcast.operators import recent
from tillcast.operators.ranking import global_position
from tillcast.settings import DEFAULT_PLAN
from tillcast.sources.tables import checkpointed, read_invoice_lines

HOLDOUT = DEFAULT_PLAN.holdout_month
TRAINING = DEFAULT_PLAN.training_months


def month_snapshot(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Labelled snapshot of one month (the out-of-time holdout month by default)."""
    return ops.month_snapshot(read_invoice_lines(spark, data_dir), month)


def training_set(spark: SparkSession, data_dir: str, months=TRAINING) -> DataFrame:
    """Labelled snapshots stacked over the training months."""
    return ops.snapshots(read_invoice_lines(spark, data_dir), months)


def snapshot_all_months(spark: SparkSession, data_dir: str, first: str = "2010-01", last: str = "2011-12") -> DataFrame:
    """Labelled snapshots of every month of the data after the first."""
    return ops.snapshots(read_invoice_lines(spark, data_dir), month_range(first, last))


def customer_profile(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """The twelve point-in-time features of customers with purchase history."""
    return ops.customer_profile(read_invoice_lines(spark, data_dir), month)


def labelled_features(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Features with label 1 of the buyers of the month that have purchase history."""
    return ops.labelled_features(read_invoice_lines(spark, data_dir), month, buyer=True)


def non_buyer_features(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Features with label 0 of the customers with purchase history who do not buy."""
    return ops.labelled_features(read_invoice_lines(spark, data_dir), month, buyer=False)


def purchase_profile(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Purchase totals and distinct counts before the month."""
    return ops.purchase_profile(read_invoice_lines(spark, data_dir), month)


def cancellation_profile(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Cancellation totals and distinct counts before the month."""
    return ops.cancellation_profile(read_invoice_lines(spark, data_dir), month)


def purchase_cadence(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Average spacing of buying days before the month."""
    return ops.purchase_cadence(read_invoice_lines(spark, data_dir), month)


def approx_purchase_profile(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Purchase profile with sketch-based distinct counts."""
    return ops.approx_purchase_profile(read_invoice_lines(spark, data_dir), month)


def customers_by_spend(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Customers ranked by purchase spend before the month, ties by customer id."""
    profile = checkpointed(ops.purchase_spend(read_invoice_lines(spark, data_dir), month))
    ranked = global_position(profile, "total_spend", "spend_rank", descending=True, tiebreak=("customer_id",))
    return ranked.select("customer_id", "total_spend", "spend_rank")


def rfm_segments(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) of customers with purchase history."""
    from tillcast.operators.segments import rfm_segments as segments

    return segments(read_invoice_lines(spark, data_dir), month)


RECENT_MONTHS = month_range("2011-05", "2011-11")


def recent_activity_features(spark: SparkSession, data_dir: str, months=RECENT_MONTHS) -> DataFrame:
    """Purchases of each customer in the 1, 3 and 12 months before every target month."""
    return recent.recent_activity(read_invoice_lines(spark, data_dir), months)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference of each model feature between the training months and the holdout month."""
    snaps = ops.snapshots(read_invoice_lines(spark, data_dir), [*TRAINING, HOLDOUT])
    return recent.feature_drift(snaps, F.col("target_month") == HOLDOUT)


# Reference SQL, written the long way: per target month, the history join,
# one aggregate per cohort side and a left join, sharing no shortcut with the
# one-pass engine.
def _snapshot_sql(targets: str, source: str = "invoice_lines") -> str:
    return f"""
WITH t AS ({targets}),
il AS (SELECT *, starts_with(invoice, 'C') AS is_c FROM {source}
       WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
h AS (SELECT t.target_month, il.* FROM t JOIN il
      ON il.invoice_date < CAST(t.target_month || '-01' AS TIMESTAMP)),
p AS (SELECT target_month, customer_id,
        sum(CAST(quantity AS DECIMAL(20,0)) * price) AS sp, sum(quantity) AS q,
        count(DISTINCT stock_code) AS it, count(DISTINCT strftime(invoice_date, '%Y-%m')) AS mo,
        count(DISTINCT CAST(invoice_date AS DATE)) AS dy,
        date_diff('day', min(CAST(invoice_date AS DATE)), max(CAST(invoice_date AS DATE))) AS span
      FROM h WHERE NOT is_c GROUP BY ALL),
c AS (SELECT target_month, customer_id,
        sum(CAST(quantity AS DECIMAL(20,0)) * price) AS sp, sum(quantity) AS q,
        count(DISTINCT stock_code) AS it, count(DISTINCT strftime(invoice_date, '%Y-%m')) AS mo,
        count(DISTINCT invoice) AS inv
      FROM h WHERE is_c GROUP BY ALL),
b AS (SELECT DISTINCT t.target_month, il.customer_id FROM t JOIN il
      ON strftime(il.invoice_date, '%Y-%m') = t.target_month)
SELECT p.target_month, p.customer_id,
  CAST(p.sp AS DOUBLE) AS total_spend, CAST(p.q AS BIGINT) AS total_quantity,
  CAST(p.it AS BIGINT) AS total_distinct_items, CAST(p.mo AS BIGINT) AS total_distinct_month,
  CAST(p.dy AS BIGINT) AS total_buying_days,
  p.span / p.dy AS delay_between_2_buying_act,
  p.span / p.dy / 30.0 AS delay_in_month_between_2_buying_act,
  coalesce(CAST(c.sp AS DOUBLE), 0) AS total_spend_c, coalesce(CAST(c.q AS BIGINT), 0) AS total_quantity_c,
  CAST(coalesce(c.it, 0) AS BIGINT) AS total_distinct_items_c,
  CAST(coalesce(c.mo, 0) AS BIGINT) AS total_distinct_month_c,
  CAST(coalesce(c.inv, 0) AS BIGINT) AS total_invoice_c,
  CAST(CASE WHEN b.customer_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
FROM p LEFT JOIN c USING (target_month, customer_id) LEFT JOIN b USING (target_month, customer_id)
"""


def _months_sql(months) -> str:
    listed = ", ".join(f"'{m}'" for m in months)
    return f"SELECT unnest([{listed}]) AS target_month"


MONTH_SNAPSHOT_SQL = _snapshot_sql(_months_sql([HOLDOUT]))
TRAINING_SET_SQL = _snapshot_sql(_months_sql(TRAINING))
SNAPSHOT_ALL_MONTHS_SQL = _snapshot_sql(_months_sql(month_range("2010-01", "2011-12")))

_FEATURES = (
    "customer_id, total_spend, total_quantity, total_distinct_items, total_distinct_month, total_buying_days, "
    "delay_between_2_buying_act, delay_in_month_between_2_buying_act, total_spend_c, total_quantity_c, "
    "total_distinct_items_c, total_distinct_month_c, total_invoice_c"
)

CUSTOMER_PROFILE_SQL = f"SELECT {_FEATURES} FROM ({MONTH_SNAPSHOT_SQL})"
LABELLED_FEATURES_SQL = f"SELECT {_FEATURES}, label FROM ({MONTH_SNAPSHOT_SQL}) WHERE label = 1"
NON_BUYER_FEATURES_SQL = f"SELECT {_FEATURES}, label FROM ({MONTH_SNAPSHOT_SQL}) WHERE label = 0"
PURCHASE_CADENCE_SQL = (
    "SELECT customer_id, total_buying_days, delay_between_2_buying_act, delay_in_month_between_2_buying_act "
    f"FROM ({MONTH_SNAPSHOT_SQL})"
)

_HISTORY_2011_11 = """
SELECT *, starts_with(invoice, 'C') AS is_c FROM invoice_lines
WHERE customer_id IS NOT NULL AND invoice_date < TIMESTAMP '2011-11-01 00:00:00'
"""

PURCHASE_PROFILE_SQL = f"""
SELECT customer_id,
  CAST(sum(CAST(quantity AS DECIMAL(20,0)) * price) AS DOUBLE) AS total_spend,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(count(DISTINCT stock_code) AS BIGINT) AS total_distinct_items,
  CAST(count(DISTINCT invoice) AS BIGINT) AS total_invoice,
  CAST(count(DISTINCT strftime(invoice_date, '%Y-%m')) AS BIGINT) AS total_distinct_month,
  CAST(count(DISTINCT CAST(invoice_date AS DATE)) AS BIGINT) AS total_buying_days
FROM ({_HISTORY_2011_11}) WHERE NOT is_c GROUP BY customer_id
"""

CANCELLATION_PROFILE_SQL = f"""
SELECT customer_id,
  CAST(sum(CAST(quantity AS DECIMAL(20,0)) * price) AS DOUBLE) AS total_spend_c,
  CAST(sum(quantity) AS BIGINT) AS total_quantity_c,
  CAST(count(DISTINCT stock_code) AS BIGINT) AS total_distinct_items_c,
  CAST(count(DISTINCT invoice) AS BIGINT) AS total_invoice_c,
  CAST(count(DISTINCT strftime(invoice_date, '%Y-%m')) AS BIGINT) AS total_distinct_month_c
FROM ({_HISTORY_2011_11}) WHERE is_c GROUP BY customer_id
"""

CUSTOMERS_BY_SPEND_SQL = f"""
SELECT customer_id, total_spend,
  CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id ASC) AS BIGINT) AS spend_rank
FROM ({PURCHASE_PROFILE_SQL})
"""

PROPENSITY_SNAPSHOTS_SQL = f"""
SELECT *, CASE WHEN target_month = '{HOLDOUT}' THEN 'holdout' ELSE 'train' END AS role
FROM ({_snapshot_sql(_months_sql([*TRAINING, HOLDOUT]))})
"""

_LATE_MONTHS = _months_sql(month_range("2011-05", "2011-11"))
_DIFFERS = " OR ".join(
    f"a.{c} IS DISTINCT FROM b.{c}"
    for c in ("total_spend", "total_quantity", "total_distinct_items", "total_distinct_month", "total_buying_days",
              "delay_between_2_buying_act", "delay_in_month_between_2_buying_act", "total_spend_c",
              "total_quantity_c", "total_distinct_items_c", "total_distinct_month_c", "total_invoice_c", "label")
)
SNAPSHOT_LATE_DELTA_SQL = f"""
WITH b AS ({_snapshot_sql(_LATE_MONTHS,
                          "(SELECT * FROM invoice_lines WHERE loaded_at <= TIMESTAMP '2011-12-01 00:00:00')")}),
a AS ({_snapshot_sql(_LATE_MONTHS)})
SELECT coalesce(a.target_month, b.target_month) AS target_month,
       coalesce(a.customer_id, b.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NULL THEN 'added' WHEN a.customer_id IS NULL THEN 'removed' ELSE 'changed' END
         AS change
FROM a FULL OUTER JOIN b ON a.target_month = b.target_month AND a.customer_id = b.customer_id
WHERE a.customer_id IS NULL OR b.customer_id IS NULL OR {_DIFFERS}
"""

RFM_SEGMENTS_SQL = f"""
WITH p AS (
  SELECT customer_id,
    date_diff('day', max(CAST(invoice_date AS DATE)), DATE '2011-11-01') AS recency_days,
    CAST(count(DISTINCT CAST(invoice_date AS DATE)) AS BIGINT) AS frequency,
    CAST(sum(CAST(quantity AS DECIMAL(20,0)) * price) AS DOUBLE) AS monetary
  FROM ({_HISTORY_2011_11}) WHERE NOT is_c GROUP BY customer_id),
r AS (
  SELECT *, count(*) OVER () AS n,
    row_number() OVER (ORDER BY recency_days ASC, customer_id) AS pr,
    row_number() OVER (ORDER BY frequency DESC, customer_id) AS pf,
    row_number() OVER (ORDER BY monetary DESC, customer_id) AS pm
  FROM p),
s AS (
  SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days, frequency, monetary,
    CAST(5 - floor(5 * (pr - 1) / n) AS INTEGER) AS r_score,
    CAST(5 - floor(5 * (pf - 1) / n) AS INTEGER) AS f_score,
    CAST(5 - floor(5 * (pm - 1) / n) AS INTEGER) AS m_score
  FROM r)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_segment
FROM s
"""

_RECENT = ", ".join(
    f"{{value}} FILTER (WHERE invoice_date >= start - INTERVAL {n} MONTH) AS {{name}}_{n}m" for n in recent.SPANS
)
RECENT_ACTIVITY_FEATURES_SQL = f"""
WITH t AS (SELECT target_month, CAST(target_month || '-01' AS TIMESTAMP) AS start FROM ({_months_sql(RECENT_MONTHS)})),
l AS (SELECT *, CAST(quantity AS DECIMAL(20,0)) * price AS spend FROM invoice_lines WHERE customer_id IS NOT NULL),
p AS (
  SELECT target_month, customer_id, date_diff('day', max(CAST(invoice_date AS DATE)), CAST(start AS DATE)) AS days_since_last_purchase,
    {_RECENT.format(value="sum(spend)", name="spend")},
    {_RECENT.format(value="count(DISTINCT CAST(invoice_date AS DATE))", name="buying_days")}
  FROM t JOIN l ON invoice_date < start WHERE NOT coalesce(starts_with(invoice, 'C'), false) GROUP BY target_month, customer_id, start),
b AS (SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS target_month, customer_id, 1 AS label FROM l)
SELECT target_month, customer_id, days_since_last_purchase,
  {", ".join(f"CAST(coalesce(spend_{n}m, 0) AS DOUBLE) AS spend_{n}m" for n in recent.SPANS)},
  {", ".join(f"buying_days_{n}m" for n in recent.SPANS)}, coalesce(label, 0) AS label
FROM p LEFT JOIN b USING (target_month, customer_id)
"""

_EACH_FEATURE = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v, role = 'holdout' AS held FROM s" for c in ops.FEATURE_COLUMNS
)
FEATURE_DRIFT_SQL = f"""
WITH s AS ({PROPENSITY_SNAPSHOTS_SQL}),
f AS ({_EACH_FEATURE}),
n AS (SELECT feature, count(*) FILTER (WHERE NOT held) AS a, count(*) FILTER (WHERE held) AS b,
        avg(v) FILTER (WHERE NOT held) AS ma, avg(v) FILTER (WHERE held) AS mb FROM f GROUP BY feature),
c AS (SELECT feature, count(*) FILTER (WHERE NOT held) OVER w AS ca, count(*) FILTER (WHERE held) OVER w AS cb
      FROM f WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT feature, any_value(a) AS train_rows, any_value(b) AS holdout_rows, any_value(ma) AS train_mean, any_value(mb) AS holdout_mean,
  max(abs(ca / nullif(a, 0) - cb / nullif(b, 0))) AS distance
FROM c JOIN n USING (feature) GROUP BY feature
"""
