"""Jobs over the invoice line table: filters, enrichment and line reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators import lines as ops
from tillcast.settings import DEFAULT_PLAN
from tillcast.sources.tables import read_invoice_lines, run_folder

HOLDOUT = DEFAULT_PLAN.holdout_month

_ALL = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, loaded_at"


def identified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines that carry a customer id."""
    return ops.identified_lines(read_invoice_lines(spark, data_dir))


IDENTIFIED_LINES_SQL = f"SELECT {_ALL} FROM invoice_lines WHERE customer_id IS NOT NULL"


def cancel_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with cancel_flag 'C' (invoice starts with upper-case C) or 'P'."""
    return ops.with_cancel_flag(read_invoice_lines(spark, data_dir))


CANCEL_FLAG_SQL = f"""
SELECT {_ALL}, CASE WHEN starts_with(invoice, 'C') THEN 'C' ELSE 'P' END AS cancel_flag
FROM invoice_lines
"""


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its month (yyyy-MM) and day (yyyy-MM-dd) as text."""
    return ops.with_calendar(read_invoice_lines(spark, data_dir))


CALENDAR_COLUMNS_SQL = f"""
SELECT {_ALL}, strftime(invoice_date, '%Y-%m') AS month, strftime(invoice_date, '%Y-%m-%d') AS day
FROM invoice_lines
"""


def postage_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with postage 'Postage' (stock code exactly POST) or 'No_postage'."""
    return ops.with_postage_flag(read_invoice_lines(spark, data_dir))


POSTAGE_FLAG_SQL = f"""
SELECT {_ALL}, CASE WHEN stock_code = 'POST' THEN 'Postage' ELSE 'No_postage' END AS postage
FROM invoice_lines
"""


def line_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its exact signed spend."""
    return ops.with_spend(read_invoice_lines(spark, data_dir))


LINE_SPEND_SQL = f"""
SELECT {_ALL}, CAST(CAST(quantity AS DECIMAL(20,0)) * price AS DECIMAL(33,3)) AS spend
FROM invoice_lines
"""


def home_market_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with uk = 1 when the country is exactly the home market."""
    return ops.with_home_market(read_invoice_lines(spark, data_dir))


HOME_MARKET_FLAG_SQL = f"""
SELECT {_ALL}, CASE WHEN country = 'United Kingdom' THEN 1 ELSE 0 END AS uk
FROM invoice_lines
"""


def billing_period(spark: SparkSession, data_dir: str, begin: str = "2009-12", end: str = "2011-11") -> DataFrame:
    """Identified lines dated in an inclusive month range, with their month."""
    return ops.billing_period(read_invoice_lines(spark, data_dir), begin, end)


BILLING_PERIOD_SQL = f"""
SELECT {_ALL}, strftime(invoice_date, '%Y-%m') AS month
FROM invoice_lines
WHERE customer_id IS NOT NULL
  AND invoice_date >= TIMESTAMP '2009-12-01 00:00:00' AND invoice_date < TIMESTAMP '2011-12-01 00:00:00'
"""


def history_before(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Identified lines dated before the month: the point-in-time view."""
    return ops.history_before(read_invoice_lines(spark, data_dir), month)


HISTORY_BEFORE_SQL = f"""
SELECT {_ALL} FROM invoice_lines
WHERE customer_id IS NOT NULL AND invoice_date < TIMESTAMP '2011-11-01 00:00:00'
"""


def purchase_cancel_split(spark: SparkSession, data_dir: str, month: str = HOLDOUT) -> DataFrame:
    """Route the history before the month into purchase and cancellation lines.

    Both outputs are written in one pass as one table partitioned by
    ``cancel_flag`` below the shared folder; the purchase partition is returned
    and the cancellation partition is the second output.
    """
    out = os.path.join(run_folder(spark, "purchase_cancel_split"), "history")
    write_history_split(read_invoice_lines(spark, data_dir), month, out)
    return read_split_side(spark, out, "P")


def write_history_split(lines: DataFrame, month: str, out: str) -> None:
    history = ops.history_before(lines, month)
    flagged = ops.with_cancel_flag(history)
    flagged.write.mode("overwrite").partitionBy("cancel_flag").parquet(out)


def read_split_side(spark: SparkSession, out: str, flag: str) -> DataFrame:
    from tillcast import schemas

    # Reading the whole table and filtering gives an empty side where nothing was written.
    schema = T.StructType([*schemas.INVOICE_LINES.fields, T.StructField("cancel_flag", T.StringType())])
    return spark.read.schema(schema).parquet(out).where(F.col("cancel_flag") == flag).select(*schemas.LINE_COLUMNS)


PURCHASE_CANCEL_SPLIT_SQL = f"""
SELECT {_ALL} FROM invoice_lines
WHERE customer_id IS NOT NULL AND invoice_date < TIMESTAMP '2011-11-01 00:00:00'
  AND NOT starts_with(invoice, 'C')
"""


def prepare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified lines enriched with cancel_flag, month, day, postage, spend and uk."""
    return ops.prepare_lines(read_invoice_lines(spark, data_dir))


PREPARE_LINES_SQL = f"""
SELECT {_ALL},
  CASE WHEN starts_with(invoice, 'C') THEN 'C' ELSE 'P' END AS cancel_flag,
  strftime(invoice_date, '%Y-%m') AS month,
  strftime(invoice_date, '%Y-%m-%d') AS day,
  CASE WHEN stock_code = 'POST' THEN 'Postage' ELSE 'No_postage' END AS postage,
  CAST(CAST(quantity AS DECIMAL(20,0)) * price AS DECIMAL(33,3)) AS spend,
  CASE WHEN country = 'United Kingdom' THEN 1 ELSE 0 END AS uk
FROM invoice_lines
WHERE customer_id IS NOT NULL
"""


def rename_column(
    spark: SparkSession, data_dir: str, old_name: str = "CUSTOMER_ID", new_name: str = "CustomerId"
) -> DataFrame:
    """Rename a column matched without regard to case and move it last."""
    return ops.rename_column(read_invoice_lines(spark, data_dir), old_name, new_name)


RENAME_COLUMN_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, country, loaded_at,
       customer_id AS CustomerId
FROM invoice_lines
"""


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days with any line, numbered in ascending order."""
    return ops.trading_days(read_invoice_lines(spark, data_dir))


TRADING_DAYS_SQL = """
SELECT strftime(d, '%Y-%m-%d') AS day, CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS day_index
FROM (SELECT DISTINCT CAST(invoice_date AS DATE) AS d FROM invoice_lines WHERE invoice_date IS NOT NULL)
"""


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines present more than once, with copies and distinct load times."""
    return ops.duplicate_lines(read_invoice_lines(spark, data_dir))


DUPLICATE_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT loaded_at) AS BIGINT) AS loads
FROM invoice_lines
GROUP BY ALL
HAVING count(*) > 1
"""

