"""Line-level operators: filters, enrichment and line reports.

Each enrichment is one projection; ``prepare_lines`` applies them all in a
single ``select`` after one filter, so Catalyst sees one Project over the scan
and prunes whatever a caller does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import lines as L
from tillcast.functions.months import before_month, check_month, month_start, next_month_start
from tillcast.settings import DEFAULT_RULES, LineRules
from tillcast.sources.tables import checkpointed

def rename_column(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename the column whose name equals ``old_name`` ignoring case and move it last.

    Raises ``ValueError`` when no column matches (``withColumnRenamed`` would
    silently return the input) or when several do.
    """
    matches = [c for c in df.columns if c.lower() == old_name.lower()]
    if not matches:
        raise ValueError(f"no column named {old_name!r} (ignoring case) in {df.columns}")
    if len(matches) > 1:
        raise ValueError(f"several columns match {old_name!r}: {matches}")
    keep = [F.col(f"`{c}`") for c in df.columns if c != matches[0]]
    return df.select(*keep, F.col(f"`{matches[0]}`").alias(new_name))


def identified_lines(df: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Lines that carry a customer id; repeats are kept."""
    return df.where(F.col(customer).isNotNull())


def with_cancel_flag(df: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    return df.select("*", L.cancel_flag("invoice", rules).alias("cancel_flag"))


def with_calendar(df: DataFrame) -> DataFrame:
    return df.select("*", L.month_text().alias("month"), L.day_text().alias("day"))


def with_postage_flag(df: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    return df.select("*", L.postage_flag("stock_code", rules).alias("postage"))


def with_spend(df: DataFrame) -> DataFrame:
    return df.select("*", L.line_spend().alias("spend"))


def with_home_market(df: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    return df.select("*", L.home_market_flag("country", rules).alias("uk"))


def prepare_lines(df: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Identified lines plus cancel_flag, month, day, postage, spend and uk."""
    return identified_lines(df).select(
        "*",
        L.cancel_flag("invoice", rules).alias("cancel_flag"),
        L.month_text().alias("month"),
        L.day_text().alias("day"),
        L.postage_flag("stock_code", rules).alias("postage"),
        L.line_spend().alias("spend"),
        L.home_market_flag("country", rules).alias("uk"),
    )


def history_before(df: DataFrame, month: str) -> DataFrame:
    """Identified lines dated strictly before ``month``; null dates never qualify."""
    return identified_lines(df).where(before_month(F.col("invoice_date"), month))


def billing_period(df: DataFrame, begin: str, end: str) -> DataFrame:
    """Identified lines dated in months ``begin`` to ``end`` inclusive, plus ``month``.

    Bounds must be written ``yyyy-MM``; the filter compares the stored
    timestamp with the range bounds so it reaches the scan.
    """
    check_month(begin)
    check_month(end)
    ts = F.col("invoice_date")
    return (
        identified_lines(df)
        .where((ts >= month_start(begin)) & (ts < next_month_start(end)))
        .select("*", L.month_text().alias("month"))
    )


def purchase_cancel_split(
    df: DataFrame, month: str, rules: LineRules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split the history before ``month`` into (purchase lines, cancellation lines)."""
    history = history_before(df, month)
    cancel = L.is_cancellation("invoice", rules)
    return history.where(~cancel), history.where(cancel)


def trading_days(df: DataFrame) -> DataFrame:
    """Distinct calendar days with any line, numbered 1.. in ascending order.

    The distinct days are bounded by the calendar (a few hundred per year), so
    the numbering window runs on that small set after a partial aggregation.
    """
    days = df.where(F.col("invoice_date").isNotNull()).select(L.day_of().alias("d")).distinct()
    return days.select(
        F.date_format("d", "yyyy-MM-dd").alias("day"),
        F.row_number().over(Window.orderBy("d")).cast("bigint").alias("day_index"),
    )


LINE_VALUE_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)


def duplicate_lines(df: DataFrame, max_candidates: int = 2_000_000) -> DataFrame:
    """Groups of lines equal in every value column (nulls equal), seen more than once.

    ``copies`` counts the rows, ``loads`` the distinct ``loaded_at`` values, so
    exact repeats (one load) and reloads (several loads) can be told apart.

    Most lines are unique, so the wide rows are not shuffled whole: a first
    pass counts a 64-bit hash of the value columns (a narrow, partially
    aggregated shuffle). Only lines whose hash occurs more than once go on to
    the exact grouping, by a broadcast semi join when the candidate hashes
    number at most ``max_candidates``; otherwise every line is grouped. Hash
    collisions only add candidates, so the result is exact either way.
    """
    digest = F.xxhash64(*LINE_VALUE_COLUMNS)
    candidates = checkpointed(
        df.groupBy(digest.alias("_h")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    )
    rows = df
    if candidates.count() <= max_candidates:
        rows = df.withColumn("_h", digest).join(F.broadcast(candidates), "_h", "left_semi").drop("_h")
    per_load = rows.groupBy(*LINE_VALUE_COLUMNS, "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_load.groupBy(*LINE_VALUE_COLUMNS)
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("loads"))
        .where(F.col("copies") > 1)
    )
