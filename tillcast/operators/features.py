"""Point-in-time customer features and labelled snapshots.

A snapshot of target month M has one row per customer with a purchase line
dated before M. Its twelve features are computed over that history only, and
its label says whether the customer has any line (purchase or cancellation)
dated in M.

All target months are built in one pass, in three aggregation steps:

1. **Facts.** Each dated, identified line is expanded into three facts:
   its item, its invoice and its day, each tagged with the cancel flag. One
   aggregation keyed by ``(customer, flag, kind, value)`` keeps each distinct
   fact once with the first month it was seen (and, for days, the day's spend
   and quantity). Partial aggregation runs before the shuffle, and because the
   key includes the item, invoice or day, a customer holding a large share of
   all lines is spread over many tasks instead of landing in one.
2. **Customer months.** Facts roll up to ``(customer, month)``: spend,
   quantity, new items and invoices first seen that month, buying days and
   the first and last buying day. This table is small: at most one row per
   customer and calendar month.
3. **As of each target.** A window per customer ordered by month carries
   running totals. The row of month m holds the history "before T" for every
   target T in ``(m, next active month]``, so each row emits exactly those
   targets: no second aggregation and no all-pairs expansion. The label of T
   is true when T is the customer's next active month.

Distinct counts as of T are sums of "first seen" counts before T, so they need
no sets per customer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import lines as L
from tillcast.functions.months import add_months, month_start, month_start_date, normalise_months
from tillcast.operators.lines import history_before
from tillcast.settings import DEFAULT_RULES, FEATURE_COLUMNS, LineRules

_ITEM, _INVOICE, _DAY = 1, 2, 3

SNAPSHOT_COLUMNS = ("target_month", "customer_id", *FEATURE_COLUMNS, "label")

PURCHASE_PROFILE_COLUMNS = (
    "customer_id",
    "total_spend",
    "total_quantity",
    "total_distinct_items",
    "total_invoice",
    "total_distinct_month",
    "total_buying_days",
)

CANCELLATION_PROFILE_COLUMNS = (
    "customer_id",
    "total_spend_c",
    "total_quantity_c",
    "total_distinct_items_c",
    "total_invoice_c",
    "total_distinct_month_c",
)

CADENCE_COLUMNS = (
    "customer_id",
    "total_buying_days",
    "delay_between_2_buying_act",
    "delay_in_month_between_2_buying_act",
)


def dated_identified_lines(lines: DataFrame, until_month: str | None = None) -> DataFrame:
    """Identified lines with a date, optionally only those before ``until_month``."""
    cond = F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()
    if until_month is not None:
        cond = cond & (F.col("invoice_date") < month_start(until_month))
    return lines.where(cond)


def line_facts(
    lines: DataFrame,
    until_month: str | None = None,
    rules: LineRules = DEFAULT_RULES,
    purchase_invoices: bool = False,
) -> DataFrame:
    """Distinct (customer, flag, kind, value) facts with the month each was first seen.

    ``kind`` is 1 for an item (non-null stock code), 2 for an invoice and 3 for
    a day; day facts also carry that day's summed spend and quantity. Invoice
    facts of purchase lines are kept only when ``purchase_invoices`` is set:
    the snapshot features count cancellation invoices only, and purchase
    invoices are the bulk of all invoice facts.
    """
    base = dated_identified_lines(lines, until_month).select(
        "customer_id",
        L.is_cancellation("invoice", rules).alias("is_c"),
        L.month_of("invoice_date").alias("month"),
        L.day_of("invoice_date").alias("day_value"),
        L.line_spend().alias("spend"),
        F.col("quantity"),
        F.col("stock_code"),
        F.col("invoice"),
    )
    invoice_value = F.col("invoice") if purchase_invoices else F.when(F.col("is_c"), F.col("invoice"))
    no_date = F.lit(None).cast("date")
    no_spend = F.lit(None).cast("decimal(33,3)")
    no_qty = F.lit(None).cast("bigint")
    no_text = F.lit(None).cast("string")
    fact = F.explode(
        F.array(
            F.struct(F.lit(_ITEM).alias("kind"), F.col("stock_code").alias("value"), no_date.alias("day"),
                     no_spend.alias("spend"), no_qty.alias("qty")),
            F.struct(F.lit(_INVOICE).alias("kind"), invoice_value.alias("value"), no_date.alias("day"),
                     no_spend.alias("spend"), no_qty.alias("qty")),
            F.struct(F.lit(_DAY).alias("kind"), no_text.alias("value"), F.col("day_value").alias("day"),
                     F.col("spend").alias("spend"), F.col("quantity").alias("qty")),
        )
    ).alias("f")
    exploded = base.select("customer_id", "is_c", "month", fact).select(
        "customer_id", "is_c", "month", "f.kind", "f.value", "f.day", "f.spend", "f.qty"
    )
    exploded = exploded.where(F.col("value").isNotNull() | (F.col("kind") == _DAY))
    return exploded.groupBy("customer_id", "is_c", "kind", "value", "day").agg(
        F.min("month").alias("first_month"),
        F.sum("spend").alias("spend"),
        F.sum("qty").alias("qty"),
    )


def customer_months(
    lines: DataFrame,
    until_month: str | None = None,
    rules: LineRules = DEFAULT_RULES,
    purchase_invoices: bool = False,
) -> DataFrame:
    """One row per (customer, active month) with that month's purchase and cancellation activity.

    Columns: customer_id, month (date), p_spend, p_qty, p_items, p_invoices,
    p_days, p_first_day, p_last_day, c_spend, c_qty, c_items, c_invoices, c_days.
    Item and invoice counts are of those first seen in the month; ``p_invoices``
    is 0 unless ``purchase_invoices`` is set.
    """
    return facts_to_months(line_facts(lines, until_month, rules, purchase_invoices))


def facts_to_months(facts: DataFrame) -> DataFrame:
    """Roll distinct facts up to (customer, month) rows; see :func:`customer_months`."""
    kind, is_c = F.col("kind"), F.col("is_c")
    p_day = (kind == _DAY) & ~is_c
    c_day = (kind == _DAY) & is_c
    return facts.groupBy("customer_id", F.col("first_month").alias("month")).agg(
        F.sum(F.when(p_day, F.col("spend"))).alias("p_spend"),
        F.sum(F.when(p_day, F.col("qty"))).alias("p_qty"),
        F.count_if((kind == _ITEM) & ~is_c).alias("p_items"),
        F.count_if((kind == _INVOICE) & ~is_c).alias("p_invoices"),
        F.count_if(p_day).alias("p_days"),
        F.min(F.when(p_day, F.col("day"))).alias("p_first_day"),
        F.max(F.when(p_day, F.col("day"))).alias("p_last_day"),
        F.sum(F.when(c_day, F.col("spend"))).alias("c_spend"),
        F.sum(F.when(c_day, F.col("qty"))).alias("c_qty"),
        F.count_if((kind == _ITEM) & is_c).alias("c_items"),
        F.count_if((kind == _INVOICE) & is_c).alias("c_invoices"),
        F.count_if(c_day).alias("c_days"),
    )


def _zero(c: Column, typ: str) -> Column:
    return F.coalesce(c, F.lit(0).cast(typ))


def history_as_of(
    months: DataFrame, targets: Iterable[str], require: str = "purchase"
) -> DataFrame:
    """Running history of each customer as of every target month.

    ``months`` is the output of :func:`customer_months`. One row per
    (target, customer) whose history before the target has a purchase line
    (``require='purchase'``), a cancellation line (``'cancellation'``) or any
    line (``'any'``). Columns: target (date), customer_id, the cumulative
    measures and ``bought`` (any line dated in the target month).
    """
    target_list = normalise_months(targets)
    order = Window.partitionBy("customer_id").orderBy("month")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = months.select(
        "customer_id",
        "month",
        F.lead("month").over(order).alias("next_month"),
        F.sum("p_spend").over(upto).alias("p_spend"),
        F.sum("p_qty").over(upto).alias("p_qty"),
        F.sum("p_items").over(upto).alias("p_items"),
        F.sum("p_invoices").over(upto).alias("p_invoices"),
        F.sum(F.when(F.col("p_days") > 0, 1).otherwise(0)).over(upto).alias("p_months"),
        F.sum("p_days").over(upto).alias("p_days"),
        F.min("p_first_day").over(upto).alias("p_first_day"),
        F.max("p_last_day").over(upto).alias("p_last_day"),
        F.sum("c_spend").over(upto).alias("c_spend"),
        F.sum("c_qty").over(upto).alias("c_qty"),
        F.sum("c_items").over(upto).alias("c_items"),
        F.sum("c_invoices").over(upto).alias("c_invoices"),
        F.sum(F.when(F.col("c_days") > 0, 1).otherwise(0)).over(upto).alias("c_months"),
        F.sum("c_days").over(upto).alias("c_days"),
    )
    if require == "purchase":
        running = running.where(F.col("p_days") > 0)
    elif require == "cancellation":
        running = running.where(F.col("c_days") > 0)
    elif require != "any":
        raise ValueError(f"require must be 'purchase', 'cancellation' or 'any', got {require!r}")
    starts = F.array(*[month_start_date(t) for t in target_list])
    month, nxt = F.col("month"), F.col("next_month")
    covered = F.filter(starts, lambda t: (t > month) & (nxt.isNull() | (t <= nxt)))
    return running.select("*", F.explode(covered).alias("target")).select(
        "*", F.coalesce(F.col("target") == nxt, F.lit(False)).alias("bought")
    )


def feature_columns(h: DataFrame) -> list[Column]:
    days = F.col("p_days")
    delay = F.when(days > 0, F.datediff("p_last_day", "p_first_day") / days)
    return [
        _zero(F.col("p_spend"), "decimal(38,3)").cast("double").alias("total_spend"),
        _zero(F.col("p_qty"), "bigint").alias("total_quantity"),
        F.col("p_items").alias("total_distinct_items"),
        F.col("p_months").cast("bigint").alias("total_distinct_month"),
        days.alias("total_buying_days"),
        _zero(delay, "double").alias("delay_between_2_buying_act"),
        (_zero(delay, "double") / F.lit(30.0)).alias("delay_in_month_between_2_buying_act"),
        _zero(F.col("c_spend"), "decimal(38,3)").cast("double").alias("total_spend_c"),
        _zero(F.col("c_qty"), "bigint").alias("total_quantity_c"),
        F.col("c_items").alias("total_distinct_items_c"),
        F.col("c_months").cast("bigint").alias("total_distinct_month_c"),
        F.col("c_invoices").alias("total_invoice_c"),
    ]


def snapshots(lines: DataFrame, targets: Iterable[str], rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Labelled snapshots of every target month, stacked, with ``target_month``."""
    target_list = normalise_months(targets)
    months = customer_months(lines, until_month=add_months(target_list[-1], 1), rules=rules)
    return snapshots_from_months(months, target_list)


def snapshots_from_months(months: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Labelled snapshots from :func:`customer_months` rows."""
    h = history_as_of(months, targets, "purchase")
    return h.select(
        F.date_format("target", "yyyy-MM").alias("target_month"),
        "customer_id",
        *feature_columns(h),
        F.col("bought").cast("int").alias("label"),
    )


def month_snapshot(lines: DataFrame, month: str, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    return snapshots(lines, [month], rules)


def customer_profile(lines: DataFrame, month: str, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """The twelve features as of ``month`` for customers with purchase history."""
    months = customer_months(lines, until_month=month, rules=rules)
    h = history_as_of(months, [month], "purchase")
    return h.select("customer_id", *feature_columns(h))


def labelled_features(lines: DataFrame, month: str, buyer: bool = True, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Features of the buyers of ``month`` (label 1) or of its non-buyers (label 0)."""
    snap = month_snapshot(lines, month, rules)
    return snap.where(F.col("label") == (1 if buyer else 0)).drop("target_month")


def purchase_spend(lines: DataFrame, month: str, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Purchase spend over the history before ``month``, without the other totals of the profile."""
    purchases = history_before(lines, month).where(~L.is_cancellation("invoice", rules))
    return purchases.groupBy("customer_id").agg(
        _zero(F.sum(L.line_spend()), "decimal(38,3)").cast("double").alias("total_spend")
    )


def purchase_profile(lines: DataFrame, month: str, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Purchase totals and distinct counts over the history before ``month``."""
    months = customer_months(lines, until_month=month, rules=rules, purchase_invoices=True)
    h = history_as_of(months, [month], "purchase")
    return h.select(
        "customer_id",
        _zero(F.col("p_spend"), "decimal(38,3)").cast("double").alias("total_spend"),
        _zero(F.col("p_qty"), "bigint").alias("total_quantity"),
        F.col("p_items").alias("total_distinct_items"),
        F.col("p_invoices").alias("total_invoice"),
        F.col("p_months").cast("bigint").alias("total_distinct_month"),
        F.col("p_days").alias("total_buying_days"),
    )


def cancellation_profile(lines: DataFrame, month: str, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Cancellation totals and distinct counts over the history before ``month``."""
    cancellations = lines.where(L.is_cancellation("invoice", rules))
    months = customer_months(cancellations, until_month=month, rules=rules)
    h = history_as_of(months, [month], "cancellation")
    return h.select(
        "customer_id",
        _zero(F.col("c_spend"), "decimal(38,3)").cast("double").alias("total_spend_c"),
        _zero(F.col("c_qty"), "bigint").alias("total_quantity_c"),
        F.col("c_items").alias("total_distinct_items_c"),
        F.col("c_invoices").alias("total_invoice_c"),
        F.col("c_months").cast("bigint").alias("total_distinct_month_c"),
    )


def purchase_cadence(lines: DataFrame, month: str, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Average spacing of buying days: (last day - first day) / number of days.

    The sum of consecutive gaps telescopes to last minus first, so no sorted
    list of days is needed. A single buying day gives 0.
    """
    purchases = history_before(lines, month).where(~L.is_cancellation("invoice", rules))
    days = purchases.select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    spacing = F.datediff(F.max("day"), F.min("day")) / F.count("day")
    return (
        days.groupBy("customer_id")
        .agg(F.count("day").alias("total_buying_days"), spacing.alias("delay_between_2_buying_act"))
        .withColumn("delay_in_month_between_2_buying_act", F.col("delay_between_2_buying_act") / F.lit(30.0))
        .select(*CADENCE_COLUMNS)
    )


def approx_purchase_profile(
    lines: DataFrame, month: str, lg_config_k: int = 14, rules: LineRules = DEFAULT_RULES
) -> DataFrame:
    """Purchase profile with distinct counts from HLL sketches, in one aggregation.

    Totals are exact. Sketches stay in their exact list/set mode for small
    counts and cost at most ``2**lg_config_k`` half-bytes for large ones.
    """
    purchases = dated_identified_lines(lines, month).where(~L.is_cancellation("invoice", rules))
    day = L.day_of("invoice_date")

    def approx(c: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))

    return purchases.groupBy("customer_id").agg(
        F.sum(L.line_spend()).cast("double").alias("total_spend"),
        F.sum("quantity").alias("total_quantity"),
        approx(F.col("stock_code")).alias("total_distinct_items"),
        approx(F.col("invoice")).alias("total_invoice"),
        approx(F.year(day) * 100 + F.month(day)).alias("total_distinct_month"),
        approx(F.unix_date(day)).alias("total_buying_days"),
    )
