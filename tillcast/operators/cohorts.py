"""Monthly cohorts: who buys in a month, who does not, and their histories.

A buyer of month M is a customer with any identified line dated in M,
cancellations included. Histories are the identified lines dated before M.
Membership joins are semi and anti joins on ``customer_id`` against the buyer
set, which grows with the customer base: it is materialised and counted, then
broadcast under a row bound (the line side is never shuffled) or joined by a
shuffle join with adaptive skew splitting above it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions import lines as L
from tillcast.functions.months import in_month, month_start_date, normalise_months
from tillcast.operators.features import dated_identified_lines
from tillcast.operators.joins import size_checked_join
from tillcast.operators.lines import history_before, identified_lines
from tillcast.settings import DEFAULT_RULES, LineRules

COHORT_COUNT_COLUMNS = (
    "target_month",
    "history_lines",
    "buyers",
    "buyers_with_history",
    "non_buyers_with_history",
    "snapshot_rows",
    "positives",
)


def monthly_activity(lines: DataFrame) -> DataFrame:
    """First and last active day of each customer in each month, cancellations included."""
    dated = dated_identified_lines(lines)
    return (
        dated.groupBy("customer_id", L.month_of("invoice_date").alias("m"))
        .agg(F.min(L.day_of("invoice_date")).alias("first_day"), F.max(L.day_of("invoice_date")).alias("last_day"))
        .select(
            "customer_id",
            F.date_format("m", "yyyy-MM").alias("month"),
            F.date_format("first_day", "yyyy-MM-dd").alias("first_purchase_date"),
            F.date_format("last_day", "yyyy-MM-dd").alias("last_purchase_date"),
        )
    )


def customers(lines: DataFrame) -> DataFrame:
    """Distinct identified customers, whether or not their lines are dated."""
    return identified_lines(lines).select("customer_id").distinct()


def buyers(lines: DataFrame, month: str) -> DataFrame:
    """Distinct customers with an identified line dated in ``month``."""
    return identified_lines(lines).where(in_month(F.col("invoice_date"), month)).select("customer_id").distinct()


def non_buyers(lines: DataFrame, month: str) -> DataFrame:
    """Identified customers with no line in ``month``, with no time cut.

    Customers first seen after ``month`` and those with only undated lines
    are included.
    """
    active = F.coalesce(in_month(F.col("invoice_date"), month), F.lit(False))
    return (
        identified_lines(lines)
        .groupBy("customer_id")
        .agg(F.bool_or(active).alias("active"))
        .where(~F.col("active"))
        .select("customer_id")
    )


def buyer_history(lines: DataFrame, month: str) -> DataFrame:
    """Identified lines dated before ``month`` of the buyers of ``month``; repeats kept."""
    kept = size_checked_join(history_before(lines, month), buyers(lines, month), "customer_id", "left_semi")
    return kept.select(*lines.columns)


def non_buyer_history(lines: DataFrame, month: str) -> DataFrame:
    """Identified lines dated before ``month`` of customers who do not buy in it.

    Together with :func:`buyer_history` this is exactly the history before ``month``.
    """
    kept = size_checked_join(history_before(lines, month), buyers(lines, month), "customer_id", "left_anti")
    return kept.select(*lines.columns)


def _customer_month_counts(lines: DataFrame, rules: LineRules) -> DataFrame:
    """(customer, month) rows with line count and whether a purchase line occurs,
    plus the customer's first dated month and first purchase month."""
    dated = dated_identified_lines(lines)
    cm = dated.groupBy("customer_id", L.month_of("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.when(~L.is_cancellation("invoice", rules), 1).otherwise(0)).alias("has_p"),
    )
    per_customer = Window.partitionBy("customer_id")
    return cm.select(
        "*",
        F.min("month").over(per_customer).alias("first_month"),
        F.min(F.when(F.col("has_p") == 1, F.col("month"))).over(per_customer).alias("first_p_month"),
    )


def _month_level(lines: DataFrame, rules: LineRules) -> DataFrame:
    """Per calendar month: lines, buyers and the customers first seen that month.

    At most one row per calendar month, so later steps over it are tiny.
    """
    cm = _customer_month_counts(lines, rules)
    month = F.col("month")
    return cm.groupBy("month").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("first_month") < month).alias("buyers_with_history"),
        F.count_if(F.col("first_p_month") < month).alias("positives"),
        F.count_if(F.col("first_month") == month).alias("new_customers"),
        F.count_if(F.col("first_p_month") == month).alias("new_p_customers"),
    )


def cohort_counts(lines: DataFrame, targets: Iterable[str], rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Cohort and snapshot sizes for each target month (targets without data give zeros)."""
    target_list = normalise_months(targets)
    ml = _month_level(lines, rules)
    starts = F.array(*[month_start_date(t) for t in target_list])
    month = F.col("month")
    e = ml.select("*", F.explode(F.filter(starts, lambda t: t >= month)).alias("t"))
    before, at = F.col("t") > month, F.col("t") == month
    contrib = e.select(
        "t",
        F.when(before, F.col("n_lines")).otherwise(0).alias("history_lines"),
        F.when(at, F.col("buyers")).otherwise(0).alias("buyers"),
        F.when(at, F.col("buyers_with_history")).otherwise(0).alias("buyers_with_history"),
        F.when(before, F.col("new_customers")).otherwise(0).alias("seen"),
        F.when(before, F.col("new_p_customers")).otherwise(0).alias("snapshot_rows"),
        F.when(at, F.col("positives")).otherwise(0).alias("positives"),
    )
    spark = lines.sparkSession
    zero_schema = T.StructType([T.StructField("target_month", T.StringType())])
    zeros = spark.createDataFrame([(t,) for t in target_list], zero_schema).select(
        F.to_date(F.concat("target_month", F.lit("-01"))).alias("t"),
        *[F.lit(0).cast("bigint").alias(c) for c in
          ("history_lines", "buyers", "buyers_with_history", "seen", "snapshot_rows", "positives")],
    )
    totals = contrib.unionByName(zeros).groupBy("t").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("history_lines", "buyers", "buyers_with_history", "seen", "snapshot_rows", "positives")]
    )
    return _finish_counts(totals)


def _finish_counts(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.date_format("t", "yyyy-MM").alias("target_month"),
        "history_lines",
        "buyers",
        "buyers_with_history",
        (F.col("seen") - F.col("buyers_with_history")).alias("non_buyers_with_history"),
        "snapshot_rows",
        "positives",
    )


def cohort_counts_all_months(lines: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Cohort and snapshot sizes for every month in which an identified line is dated.

    Running totals over the month-level table (one row per calendar month).
    """
    ml = _month_level(lines, rules)
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    totals = ml.select(
        F.col("month").alias("t"),
        F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)).cast("bigint").alias("history_lines"),
        F.col("buyers").cast("bigint").alias("buyers"),
        F.col("buyers_with_history").cast("bigint").alias("buyers_with_history"),
        F.coalesce(F.sum("new_customers").over(earlier), F.lit(0)).cast("bigint").alias("seen"),
        F.coalesce(F.sum("new_p_customers").over(earlier), F.lit(0)).cast("bigint").alias("snapshot_rows"),
        F.col("positives").cast("bigint").alias("positives"),
    )
    return _finish_counts(totals)


def approx_cohort_counts(lines: DataFrame, lg_config_k: int = 20, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Cohort sizes for every month, with distinct customers counted by sketches.

    Each month keeps two HLL sketches of its customers (all lines, purchase
    lines). The history of M is the union of the sketches of earlier months.
    Customers in both a month and its history are few beside the history, so a
    difference of estimates would drown them; these overlaps are counted from
    customer-month rows. ``history_lines`` is exact.
    """
    dated = dated_identified_lines(lines)
    is_p = ~L.is_cancellation("invoice", rules)
    ml = dated.groupBy(L.month_of("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.hll_sketch_agg("customer_id", lg_config_k).alias("s_all"),
        F.hll_sketch_agg(F.when(is_p, F.col("customer_id")), lg_config_k).alias("s_p"),
    )
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    # An empty frame yields an empty sketch of default size, not null, so
    # months without earlier months get null history explicitly.
    has_earlier = F.count(F.lit(1)).over(earlier) > 0
    hist = ml.select(
        "month",
        "n_lines",
        "s_all",
        F.when(has_earlier, F.hll_union_agg("s_all").over(earlier)).alias("h_all"),
        F.when(has_earlier & (F.count("s_p").over(earlier) > 0), F.hll_union_agg("s_p").over(earlier)).alias("h_p"),
        F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)).cast("bigint").alias("history_lines"),
    )

    def est(c):
        return F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("bigint")

    buyers_n = est(F.col("s_all"))
    h_all, h_p = est(F.col("h_all")), est(F.col("h_p"))
    overlaps = _month_level(lines, rules).select(
        "month", F.col("buyers_with_history").cast("bigint").alias("bwh"), F.col("positives").cast("bigint").alias("pos")
    )
    bwh, pos = F.col("bwh"), F.col("pos")
    return hist.join(overlaps, "month").select(
        F.date_format("month", "yyyy-MM").alias("target_month"),
        "history_lines",
        buyers_n.alias("buyers"),
        F.least(bwh, buyers_n).alias("buyers_with_history"),
        F.greatest(F.lit(0).cast("bigint"), h_all - F.least(bwh, buyers_n)).alias("non_buyers_with_history"),
        h_p.alias("snapshot_rows"),
        F.least(pos, buyers_n, h_p).alias("positives"),
    )


def _active_months(lines: DataFrame, rules: LineRules) -> DataFrame:
    """(customer, month) rows of active months with the customer's first active month,
    first purchase month, and previous and next active months."""
    cm = _customer_month_counts(lines, rules)
    order = Window.partitionBy("customer_id").orderBy("month")
    return cm.select(
        "customer_id",
        "month",
        "has_p",
        "first_month",
        "first_p_month",
        F.lag("month").over(order).alias("prev_month"),
        F.lead("month").over(order).alias("next_month"),
    )


def monthly_retention(lines: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Retention matrix by first-purchase cohort.

    A customer's cohort is the month of their first purchase line. One row per
    (cohort_month, months_since) with at least one active customer:
    cohort_customers, active_customers (any line in that month) and their ratio.
    Customers with only cancellations belong to no cohort.
    """
    am = _active_months(lines, rules).where(
        F.col("first_p_month").isNotNull() & (F.col("month") >= F.col("first_p_month"))
    )
    since = F.months_between("month", "first_p_month").cast("int")
    cells = am.groupBy(F.col("first_p_month").alias("cohort"), since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Everyone is active in their cohort month, so its count is the cohort size;
    # the cell table has at most one row per pair of calendar months.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_customers", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.col("months_since"),
        F.col("cohort_customers").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"),
    )


def buyer_transitions(lines: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Month-over-month movement of buyers, for every month with an identified dated line.

    buyers: active customers; new_buyers: first active month; retained: also
    active the month before; returning: inactive the month before but active
    earlier; lapsed: active the month before but not this month.
    """
    am = _active_months(lines, rules)
    month, prev, nxt = F.col("month"), F.col("prev_month"), F.col("next_month")
    gap_before = F.add_months(month, -1)
    here = am.select(
        month.alias("m"),
        F.lit(1).alias("buyers"),
        F.when(month == F.col("first_month"), 1).otherwise(0).alias("new_buyers"),
        F.when(prev == gap_before, 1).otherwise(0).alias("retained"),
        F.when(prev < gap_before, 1).otherwise(0).alias("returning"),
        F.lit(0).alias("lapsed"),
    )
    following = F.add_months(month, 1)
    lapses = am.where(nxt.isNull() | (nxt > following)).select(
        following.alias("m"),
        *[F.lit(0).alias(c) for c in ("buyers", "new_buyers", "retained", "returning")],
        F.lit(1).alias("lapsed"),
    )
    cols = ("buyers", "new_buyers", "retained", "returning", "lapsed")
    totals = here.unionByName(lapses).groupBy("m").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
    return totals.where(F.col("buyers") > 0).select(F.date_format("m", "yyyy-MM").alias("month"), *cols)


def customer_lifetime_summary(lines: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """One row per identified customer over the whole history.

    first_month, last_month and active_months come from dated lines (null and
    0 when none is dated); lines, purchase and cancellation spend, and distinct
    purchase and cancellation invoices count every identified line. Lines are
    first summed up by invoice and month; distinct values are counted over these
    few rows.
    """
    is_c = L.is_cancellation("invoice", rules)
    by_invoice = identified_lines(lines).groupBy(
        "customer_id", is_c.alias("is_c"), "invoice", L.month_of("invoice_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(L.line_spend()).alias("spend"))
    totals = by_invoice.groupBy("customer_id").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(~F.col("is_c"), F.col("spend"))).alias("purchase_spend"),
        F.sum(F.when(F.col("is_c"), F.col("spend"))).alias("cancellation_spend"),
        F.count_distinct(F.when(~F.col("is_c"), F.col("invoice"))).alias("purchase_invoices"),
        F.count_distinct(F.when(F.col("is_c"), F.col("invoice"))).alias("cancellation_invoices"),
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        F.count_distinct("month").alias("active_months"),
    )
    return totals.select(
        "customer_id",
        F.date_format("first", "yyyy-MM").alias("first_month"),
        F.date_format("last", "yyyy-MM").alias("last_month"),
        F.col("active_months").cast("bigint"),
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce(F.col("purchase_spend"), F.lit(0)).cast("double").alias("purchase_spend"),
        F.coalesce(F.col("cancellation_spend"), F.lit(0)).cast("double").alias("cancellation_spend"),
        F.col("purchase_invoices").cast("bigint").alias("purchase_invoices"),
        F.col("cancellation_invoices").cast("bigint").alias("cancellation_invoices"),
    )
