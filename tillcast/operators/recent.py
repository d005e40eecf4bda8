"""Features of recent purchases, how soon customers buy again, and how feature values shift between months."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import lines as L
from tillcast.functions.months import add_months, month_start_date, normalise_months
from tillcast.operators.features import customer_months, dated_identified_lines
from tillcast.operators.ranking import running_sums
from tillcast.settings import DEFAULT_RULES, FEATURE_COLUMNS, LineRules

SPANS = (1, 3, 12)
RECENT_COLUMNS = (
    "days_since_last_purchase",
    *(f"spend_{n}m" for n in SPANS),
    *(f"buying_days_{n}m" for n in SPANS),
)


def recent_activity(lines: DataFrame, targets: Iterable[str], rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Each customer's purchases in the 1, 3 and 12 months before every target month.

    One row per target month and customer with a purchase before it, like the
    snapshots, and with the same label. Lines are summed up by customer and month
    once; each of these rows then counts towards the target months from its own on.
    """
    target_list = normalise_months(targets)
    months = customer_months(lines, until_month=add_months(target_list[-1], 1), rules=rules)
    starts = F.array(*[month_start_date(t) for t in target_list])
    counted = months.select("*", F.explode(F.filter(starts, lambda t: t >= F.col("month"))).alias("target"))
    age = F.months_between("target", "month").cast("int")

    def within(name: str, span: int) -> Column:
        return F.coalesce(F.sum(F.when(age.between(1, span), F.col(name))), F.lit(0))

    last = F.max(F.when(age > 0, F.col("p_last_day")))
    rows = counted.groupBy("target", "customer_id").agg(
        F.datediff("target", last).cast("bigint").alias("days_since_last_purchase"),
        *[within("p_spend", n).cast("double").alias(f"spend_{n}m") for n in SPANS],
        *[within("p_days", n).cast("bigint").alias(f"buying_days_{n}m") for n in SPANS],
        F.max((age == 0).cast("int")).alias("label"),
    )
    return rows.where("days_since_last_purchase IS NOT NULL").select(
        F.date_format("target", "yyyy-MM").alias("target_month"), "customer_id", *RECENT_COLUMNS, "label"
    )


def feature_drift(snapshots: DataFrame, holdout: Column) -> DataFrame:
    """How far each feature's distribution differs between rows with ``holdout`` true and the others.

    ``distance`` is the greatest difference between the two sides' shares of rows
    at or below a value (the Kolmogorov-Smirnov statistic). All features are
    compared together: rows are counted by feature and value, and the counts are
    summed up in order of the values without sorting them in one task.
    """
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS])
    each = snapshots.select(holdout.alias("held"), F.explode(values).alias("f")).select("held", "f.feature", "f.value")
    counts = each.groupBy("feature", "value").agg(F.count_if(~F.col("held")).alias("train"), F.count_if("held").alias("holdout"))
    totals = counts.withColumns({"train_sum": F.col("train") * F.col("value"), "holdout_sum": F.col("holdout") * F.col("value")})
    below = running_sums(totals, "feature", "value", ("train", "holdout"))
    sizes = totals.groupBy("feature").agg(*[F.sum(c).alias(f"all_{c}") for c in ("train", "holdout", "train_sum", "holdout_sum")])
    # One row for each feature.
    shares = below.join(F.broadcast(sizes), "feature")
    gap = F.abs(F.col("train_below") / F.nullif("all_train", F.lit(0)) - F.col("holdout_below") / F.nullif("all_holdout", F.lit(0)))
    return shares.groupBy("feature").agg(
        F.max("all_train").alias("train_rows"),
        F.max("all_holdout").alias("holdout_rows"),
        F.max(F.col("all_train_sum") / F.nullif("all_train", F.lit(0))).alias("train_mean"),
        F.max(F.col("all_holdout_sum") / F.nullif("all_holdout", F.lit(0))).alias("holdout_mean"),
        F.max(gap).alias("distance"),
    )


def repurchase_curve(lines: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Share of customers who have bought again within a number of days after a purchase.

    Every buying day starts a wait for the customer's next one. The last wait is
    still open on the last day with any line; it counts as waiting up to then and
    then drops out of the estimate (Kaplan-Meier).
    """
    dated = dated_identified_lines(lines)
    day = L.day_of("invoice_date")
    days = dated.where(~L.is_cancellation("invoice", rules)).select("customer_id", day.alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    last_day = dated.agg(F.max(day).alias("last_day"))
    waits = days.select("day", following.alias("again")).join(F.broadcast(last_day))
    # One row for each length in days from here on.
    lengths = waits.groupBy(F.datediff(F.coalesce("again", "last_day"), "day").cast("bigint").alias("days")).agg(
        F.count("again").alias("repurchases"), F.count("*").alias("ended")
    )
    waiting = F.sum("ended").over(Window.orderBy(F.desc("days")))
    curve = lengths.withColumn("waiting", waiting).where("repurchases > 0")
    still = F.product(1 - F.col("repurchases") / F.col("waiting")).over(Window.orderBy("days"))
    return curve.select("days", "repurchases", "waiting", (1 - still).alias("repurchased_share"))
