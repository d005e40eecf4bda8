"""Jobs that report on sales, returns and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import recent, sales
from tillcast.sources.tables import read_invoice_lines


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, cancellations, postage, invoices and customers by month and market, with subtotals."""
    return sales.monthly_sales(read_invoice_lines(spark, data_dir))


def cancellation_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancelled item with the customer's latest earlier purchase of it, if there is one."""
    return sales.cancellation_matches(read_invoice_lines(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of items bought together on at least one in a hundred invoices."""
    return sales.frequent_baskets(read_invoice_lines(spark, data_dir))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon customers buy again, counting those who are still waiting."""
    return recent.repurchase_curve(read_invoice_lines(spark, data_dir))


MONTHLY_SALES_REPORT_SQL = """
WITH l AS (
  SELECT strftime(invoice_date, '%Y-%m') AS month, CASE WHEN country = 'United Kingdom' THEN 'home' ELSE 'abroad' END AS market,
    invoice, customer_id, stock_code, starts_with(invoice, 'C') AS is_c, CAST(quantity AS DECIMAL(20,0)) * price AS spend
  FROM invoice_lines WHERE invoice_date IS NOT NULL)
SELECT coalesce(month, 'all') AS month, coalesce(market, 'all') AS market,
  CAST(coalesce(sum(spend) FILTER (WHERE is_c IS NOT TRUE), 0) AS DOUBLE) AS purchase_spend,
  CAST(coalesce(sum(spend) FILTER (WHERE is_c), 0) AS DOUBLE) AS cancelled_spend,
  CAST(coalesce(sum(spend) FILTER (WHERE stock_code = 'POST'), 0) AS DOUBLE) AS postage_spend,
  count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers
FROM l GROUP BY CUBE (month, market)
"""

CANCELLATION_MATCH_SQL = """
WITH l AS (SELECT *, starts_with(invoice, 'C') AS is_c FROM invoice_lines
           WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
c AS (
  SELECT customer_id, invoice, stock_code, min(invoice_date) AS cancelled_at, CAST(sum(quantity) AS BIGINT) AS cancelled_quantity,
    CAST(sum(CAST(quantity AS DECIMAL(20,0)) * price) AS DOUBLE) AS cancelled_spend
  FROM l WHERE is_c GROUP BY ALL),
m AS (
  SELECT c.customer_id, c.invoice, c.stock_code, max((p.invoice_date, p.invoice)) AS match
  FROM c JOIN l p ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code AND p.invoice_date <= c.cancelled_at AND NOT p.is_c
  GROUP BY ALL)
SELECT c.*, match[1] AS purchased_at, match[2] AS purchase_invoice,
  date_diff('day', CAST(match[1] AS DATE), CAST(cancelled_at AS DATE)) AS days_to_cancel
FROM c LEFT JOIN m USING (customer_id, invoice, stock_code)
"""

REPURCHASE_CURVE_SQL = """
WITH l AS (SELECT customer_id, CAST(invoice_date AS DATE) AS day, starts_with(invoice, 'C') AS is_c
           FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
d AS (SELECT DISTINCT customer_id, day FROM l WHERE is_c IS NOT TRUE),
w AS (SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS again FROM d),
n AS (SELECT date_diff('day', day, coalesce(again, (SELECT max(day) FROM l))) AS days, again IS NOT NULL AS bought FROM w),
c AS (SELECT days, count(*) AS repurchases, (SELECT count(*) FROM n m WHERE m.days >= n.days) AS waiting
      FROM n WHERE bought GROUP BY days)
SELECT days, repurchases, waiting, 1 - product(1 - repurchases / waiting) OVER (ORDER BY days) AS repurchased_share FROM c
"""
