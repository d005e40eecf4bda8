"""Sales, returns and baskets over the whole line history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import lines as L
from tillcast.operators.baskets import frequent_sets
from tillcast.operators.features import dated_identified_lines
from tillcast.settings import DEFAULT_RULES, LineRules
from tillcast.sources.tables import checkpointed


def monthly_sales(lines: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Spend, invoices and customers by month and market, with subtotals under ``all``.

    Lines without a date are left out; those without a customer count. An invoice
    or customer found in several months or markets counts once in each subtotal.
    Lines are first summed up by invoice, so only these few rows are expanded to
    the subtotals and their distinct counts.
    """
    spend, is_c = L.line_spend(), L.is_cancellation("invoice", rules)
    amounts = {
        "purchase_spend": F.when(~is_c, spend),
        "cancelled_spend": F.when(is_c, spend),
        "postage_spend": F.when(F.col("stock_code") == rules.postage_code, spend),
    }
    home = L.home_market_flag("country", rules) == 1
    by_invoice = (
        lines.where("invoice_date IS NOT NULL")
        .groupBy(
            L.month_text().alias("month"), F.when(home, F.lit("home")).otherwise(F.lit("abroad")).alias("market"),
            "invoice", "customer_id",
        )
        .agg(*[F.sum(c).alias(name) for name, c in amounts.items()])
    )
    report = by_invoice.cube("month", "market").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("double").alias(name) for name in amounts],
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return report.withColumns({part: F.coalesce(part, F.lit("all")) for part in ("month", "market")})


def cancellation_matches(lines: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """For each item of a cancellation invoice, the customer's latest purchase of it up to then.

    The search runs month by month: within the cancellation's month over the
    purchases of that month, and otherwise in the latest earlier month with a
    purchase, of which one row is kept. So neither a customer with very many
    lines nor an item that they buy all the time lands in one task.
    """
    dated = dated_identified_lines(lines)
    is_c = L.is_cancellation("invoice", rules)
    cancelled = dated.where(is_c).groupBy("customer_id", "invoice", "stock_code").agg(
        F.min("invoice_date").alias("cancelled_at"),
        F.sum("quantity").alias("cancelled_quantity"),
        F.sum(L.line_spend()).cast("double").alias("cancelled_spend"),
    )
    bought = dated.where(~is_c).groupBy("customer_id", "stock_code", "invoice_date").agg(F.max("invoice").alias("by"))
    item = ["customer_id", "stock_code", "month"]
    purchases = bought.select(
        "customer_id", "stock_code", L.month_of("invoice_date").alias("month"), F.col("invoice_date").alias("at"),
        F.struct(F.col("invoice_date").alias("at"), F.col("by").alias("invoice")).alias("purchase"),
    )
    both = cancelled.withColumns({"month": L.month_of("cancelled_at"), "at": F.col("cancelled_at")}).unionByName(
        purchases, allowMissingColumns=True
    )
    # Purchases at the very time of the cancellation count.
    up_to_then = Window.partitionBy(*item).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_month = both.withColumn("same_month", F.max("purchase").over(up_to_then)).where("cancelled_at IS NOT NULL")
    before = Window.partitionBy("customer_id", "stock_code").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    earlier = both.groupBy(*item).agg(F.max("purchase").alias("latest")).select(*item, F.max("latest").over(before).alias("earlier"))
    a, b = same_month.drop("purchase").alias("a"), earlier.alias("b")
    match = F.coalesce("a.same_month", "b.earlier")
    found = a.join(b, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in item], "left")
    return found.select("a.*", match.alias("match")).select(
        "customer_id", "invoice", "stock_code", "cancelled_at", "cancelled_quantity", "cancelled_spend",
        F.col("match.at").alias("purchased_at"),
        F.col("match.invoice").alias("purchase_invoice"),
        F.datediff("cancelled_at", "match.at").cast("bigint").alias("days_to_cancel"),
    )


def frequent_baskets(lines: DataFrame, percent: int = 1, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """All sets of items that occur together on at least ``percent`` percent of the purchase invoices.

    The sets are found exactly, by counting candidates of growing size.
    """
    purchases = lines.where(F.col("invoice").isNotNull() & ~L.is_cancellation("invoice", rules))
    baskets = checkpointed(purchases.groupBy("invoice").agg(F.collect_set("stock_code").alias("items")).select("items"))
    total = baskets.count()
    least = max(1, -(-total * percent // 100))
    return frequent_sets(baskets, least).select(
        "items",
        F.size("items").cast("bigint").alias("item_count"),
        "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
    )
