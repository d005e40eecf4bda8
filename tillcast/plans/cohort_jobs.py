"""Jobs that size and list the monthly buyer and non-buyer cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import cohorts as ops
from tillcast.settings import DEFAULT_PLAN
from tillcast.sources.tables import read_invoice_lines

HOLDOUT = DEFAULT_PLAN.holdout_month
COUNTED_MONTHS = (*DEFAULT_PLAN.training_months, DEFAULT_PLAN.holdout_month)

_ALL = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, loaded_at"


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last active day of each customer in each month."""
    return ops.monthly_activity(read_invoice_lines(spark, data_dir))


MONTHLY_ACTIVITY_SQL = """
SELECT customer_id, strftime(invoice_date, '%Y-%m') AS month,
       strftime(min(invoice_date), '%Y-%m-%d') AS first_purchase_date,
       strftime(max(invoice_date), '%Y-%m-%d') AS last_purchase_date
FROM invoice_lines
WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY 1, 2
"""


MONTH_BUYERS_SQL = """
SELECT strftime(invoice_date, '%Y-%m') AS month, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers
FROM invoice_lines
WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY 1
"""


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct identified customers."""
    return ops.customers(read_invoice_lines(spark, data_dir))


CUSTOMERS_SQL = "SELECT DISTINCT customer_id FROM invoice_lines WHERE customer_id IS NOT NULL"


def buyers(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Customers with any identified line dated in the month."""
    return ops.buyers(read_invoice_lines(spark, data_dir), month)


BUYERS_SQL = """
SELECT DISTINCT customer_id FROM invoice_lines
WHERE customer_id IS NOT NULL AND strftime(invoice_date, '%Y-%m') = '2011-11'
"""


def non_buyers(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Known customers with no line in the month, with no time cut."""
    return ops.non_buyers(read_invoice_lines(spark, data_dir), month)


NON_BUYERS_SQL = f"""
SELECT DISTINCT customer_id FROM invoice_lines WHERE customer_id IS NOT NULL
EXCEPT
{BUYERS_SQL}
"""


def buyer_history(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Lines before the month of the customers who buy in it."""
    return ops.buyer_history(read_invoice_lines(spark, data_dir), month)


BUYER_HISTORY_SQL = f"""
SELECT {_ALL} FROM invoice_lines
WHERE customer_id IS NOT NULL AND invoice_date < TIMESTAMP '2011-11-01 00:00:00'
  AND customer_id IN ({BUYERS_SQL})
"""


def non_buyer_history(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Lines before the month of the customers who do not buy in it."""
    return ops.non_buyer_history(read_invoice_lines(spark, data_dir), month)


NON_BUYER_HISTORY_SQL = f"""
SELECT {_ALL} FROM invoice_lines
WHERE customer_id IS NOT NULL AND invoice_date < TIMESTAMP '2011-11-01 00:00:00'
  AND customer_id NOT IN ({BUYERS_SQL})
"""


def cohort_counts(spark: SparkSession, data_dir: str, months=COUNTED_MONTHS) -> DataFrame:
    """Cohort and snapshot sizes for the training and holdout months."""
    return ops.cohort_counts(read_invoice_lines(spark, data_dir), months)


def _cohort_counts_sql(targets: str) -> str:
    return f"""
WITH t AS ({targets}),
il AS (SELECT customer_id, invoice, invoice_date FROM invoice_lines
       WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
h AS (SELECT t.target_month, il.* FROM t JOIN il
      ON il.invoice_date < CAST(t.target_month || '-01' AS TIMESTAMP)),
b AS (SELECT DISTINCT t.target_month, il.customer_id FROM t JOIN il
      ON strftime(il.invoice_date, '%Y-%m') = t.target_month),
hc AS (SELECT DISTINCT target_month, customer_id FROM h),
sc AS (SELECT DISTINCT target_month, customer_id FROM h WHERE NOT starts_with(invoice, 'C'))
SELECT t.target_month,
  CAST((SELECT count(*) FROM h WHERE h.target_month = t.target_month) AS BIGINT) AS history_lines,
  CAST((SELECT count(*) FROM b WHERE b.target_month = t.target_month) AS BIGINT) AS buyers,
  CAST((SELECT count(*) FROM b JOIN hc USING (target_month, customer_id)
        WHERE b.target_month = t.target_month) AS BIGINT) AS buyers_with_history,
  CAST((SELECT count(*) FROM hc ANTI JOIN b USING (target_month, customer_id)
        WHERE hc.target_month = t.target_month) AS BIGINT) AS non_buyers_with_history,
  CAST((SELECT count(*) FROM sc WHERE sc.target_month = t.target_month) AS BIGINT) AS snapshot_rows,
  CAST((SELECT count(*) FROM sc JOIN b USING (target_month, customer_id)
        WHERE sc.target_month = t.target_month) AS BIGINT) AS positives
FROM t
"""


COHORT_COUNTS_SQL = _cohort_counts_sql(
    "SELECT unnest(['2011-05', '2011-06', '2011-07', '2011-08', '2011-09', '2011-11']) AS target_month"
)


def cohort_counts_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort and snapshot sizes for every month of the data."""
    return ops.cohort_counts_all_months(read_invoice_lines(spark, data_dir))


COHORT_COUNTS_ALL_MONTHS_SQL = _cohort_counts_sql(
    "SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS target_month FROM invoice_lines "
    "WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL"
)


def approx_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cohort sizes for every month, from mergeable customer sketches."""
    return ops.approx_cohort_counts(read_invoice_lines(spark, data_dir))


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention matrix by first-purchase month cohort."""
    return ops.monthly_retention(read_invoice_lines(spark, data_dir))


_ACTIVE_SQL = """
SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS m,
  NOT starts_with(invoice, 'C') AS is_p
FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
"""

MONTHLY_RETENTION_SQL = f"""
WITH a AS ({_ACTIVE_SQL}),
c AS (SELECT customer_id, min(m) AS cohort FROM a WHERE is_p GROUP BY customer_id),
act AS (SELECT DISTINCT customer_id, m FROM a),
cells AS (SELECT c.cohort, CAST(date_diff('month', c.cohort, act.m) AS INTEGER) AS months_since,
                 count(*) AS active_customers
          FROM act JOIN c USING (customer_id) WHERE act.m >= c.cohort GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM c GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since,
  CAST(cohort_customers AS BIGINT) AS cohort_customers, CAST(active_customers AS BIGINT) AS active_customers,
  active_customers / cohort_customers AS retention_rate
FROM cells JOIN sizes USING (cohort)
"""


def buyer_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month movement between buyers and non-buyers."""
    return ops.buyer_transitions(read_invoice_lines(spark, data_dir))


BUYER_TRANSITIONS_SQL = f"""
WITH act AS (SELECT DISTINCT customer_id, m FROM ({_ACTIVE_SQL})),
firsts AS (SELECT customer_id, min(m) AS f FROM act GROUP BY customer_id),
months AS (SELECT DISTINCT m FROM act)
SELECT strftime(months.m, '%Y-%m') AS month,
  CAST((SELECT count(*) FROM act WHERE act.m = months.m) AS BIGINT) AS buyers,
  CAST((SELECT count(*) FROM firsts WHERE firsts.f = months.m) AS BIGINT) AS new_buyers,
  CAST((SELECT count(*) FROM act x JOIN act y ON x.customer_id = y.customer_id
        WHERE x.m = months.m AND y.m = months.m - INTERVAL 1 MONTH) AS BIGINT) AS retained,
  CAST((SELECT count(*) FROM act x JOIN firsts USING (customer_id)
        WHERE x.m = months.m AND firsts.f < months.m
          AND NOT EXISTS (SELECT 1 FROM act y WHERE y.customer_id = x.customer_id
                          AND y.m = months.m - INTERVAL 1 MONTH)) AS BIGINT) AS returning,
  CAST((SELECT count(*) FROM act y WHERE y.m = months.m - INTERVAL 1 MONTH
          AND NOT EXISTS (SELECT 1 FROM act x WHERE x.customer_id = y.customer_id AND x.m = months.m))
       AS BIGINT) AS lapsed
FROM months
"""


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per identified customer: active span, lines, spend and invoices over the whole history."""
    return ops.customer_lifetime_summary(read_invoice_lines(spark, data_dir))


CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH il AS (SELECT *, starts_with(invoice, 'C') AS is_c, CAST(quantity AS DECIMAL(20,0)) * price AS spend
            FROM invoice_lines WHERE customer_id IS NOT NULL)
SELECT customer_id,
  strftime(min(invoice_date), '%Y-%m') AS first_month,
  strftime(max(invoice_date), '%Y-%m') AS last_month,
  CAST(count(DISTINCT strftime(invoice_date, '%Y-%m')) AS BIGINT) AS active_months,
  CAST(count(*) AS BIGINT) AS lines,
  CAST(coalesce(sum(spend) FILTER (WHERE NOT is_c), 0) AS DOUBLE) AS purchase_spend,
  CAST(coalesce(sum(spend) FILTER (WHERE is_c), 0) AS DOUBLE) AS cancellation_spend,
  CAST(count(DISTINCT invoice) FILTER (WHERE NOT is_c) AS BIGINT) AS purchase_invoices,
  CAST(count(DISTINCT invoice) FILTER (WHERE is_c) AS BIGINT) AS cancellation_invoices
FROM il GROUP BY customer_id
"""
