"""Streaming jobs over invoice lines as they are loaded.

* ``start_prepare_lines``: enrich each arriving line exactly as the batch
  enrichment and append it to a prepared table (file sink, exactly once).
* ``start_monthly_activity``: keep first and last active day per customer and
  month; late lines update their own month. State holds one row per
  (customer, month), the size of the result itself.
* ``start_month_buyers``: distinct buyers per month, by de-duplicating
  (month, customer) pairs in state and counting them; late and reloaded lines
  update only their month.
* ``start_month_snapshot``: keep one month's labelled snapshot current with one
  incremental stateful query, so all values of a customer rest on the same
  lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillcast import schemas
from tillcast.functions import lines as L
from tillcast.functions.months import add_months, month_start
from tillcast.operators.features import dated_identified_lines, feature_columns
from tillcast.operators.lines import prepare_lines
from tillcast.streaming.common import latest_per_key, read_log, run_until_caught_up, write_batch

PREPARED = T.StructType(
    [
        *schemas.INVOICE_LINES.fields,
        T.StructField("cancel_flag", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("postage", T.StringType()),
        T.StructField("spend", T.DecimalType(33, 3)),
        T.StructField("uk", T.IntegerType()),
    ]
)


def start_prepare_lines(lines: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append the enriched identified lines of every arriving file to ``table``."""
    writer = prepare_lines(lines).writeStream.format("parquet").outputMode("append")
    return run_until_caught_up(writer, checkpoint, table)


def read_prepared(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(PREPARED).parquet(table)


ACTIVITY = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("m", T.DateType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
    ]
)


def start_monthly_activity(lines: DataFrame, log: str, checkpoint: str) -> StreamingQuery:
    """Maintain (customer, month) first and last active days; updated rows go to the batch log."""
    dated = lines.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    agg = dated.groupBy("customer_id", L.month_of("invoice_date").alias("m")).agg(
        F.min(L.day_of("invoice_date")).alias("first_day"), F.max(L.day_of("invoice_date")).alias("last_day")
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, bid, log))
    return run_until_caught_up(writer, checkpoint)


def read_monthly_activity(spark: SparkSession, log: str) -> DataFrame:
    rows = latest_per_key(read_log(spark, log, ACTIVITY), ["customer_id", "m"], ["first_day", "last_day"])
    return rows.select(
        "customer_id",
        F.date_format("m", "yyyy-MM").alias("month"),
        F.date_format("first_day", "yyyy-MM-dd").alias("first_purchase_date"),
        F.date_format("last_day", "yyyy-MM-dd").alias("last_purchase_date"),
    )


BUYER_COUNTS = T.StructType([T.StructField("m", T.DateType()), T.StructField("buyers", T.LongType())])


def start_month_buyers(lines: DataFrame, log: str, checkpoint: str) -> StreamingQuery:
    """Maintain distinct buyers per month; updated month counts go to the batch log."""
    pairs = lines.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()).select(
        L.month_of("invoice_date").alias("m"), "customer_id"
    )
    counts = pairs.dropDuplicates(["m", "customer_id"]).groupBy("m").agg(F.count(F.lit(1)).alias("buyers"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, bid, log))
    return run_until_caught_up(writer, checkpoint)


def read_month_buyers(spark: SparkSession, log: str) -> DataFrame:
    rows = latest_per_key(read_log(spark, log, BUYER_COUNTS), ["m"], ["buyers"])
    return rows.select(F.date_format("m", "yyyy-MM").alias("month"), F.col("buyers").cast("bigint"))


HISTORY = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("p_spend", T.DecimalType(38, 3)),
        *[T.StructField(name, T.LongType()) for name in ("p_qty", "p_items", "p_months", "p_days")],
        *[T.StructField(name, T.DateType()) for name in ("p_first_day", "p_last_day")],
        T.StructField("c_spend", T.DecimalType(38, 3)),
        *[T.StructField(name, T.LongType()) for name in ("c_qty", "c_items", "c_months", "c_invoices")],
        T.StructField("bought", T.BooleanType()),
    ]
)


def distinct_nearby(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of every batch without repeats.

    Lines of one invoice arrive together and share most of their facts. Each row
    that a stream de-duplicates costs a look at its state, so repeats go before.
    """
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        yield from rows.group_by(rows.column_names, use_threads=False).aggregate([]).to_batches()


def customer_history(lines: DataFrame, month: str) -> DataFrame:
    """Totals and distinct counts of every customer before ``month``, and whether they have a line in it.

    For a stream in update mode: one query keeps everything. Distinct facts of a
    customer (items, months, days, cancellation invoices) are de-duplicated under
    their own keys, so a customer with very many lines is spread over many tasks.
    What is new among them is added to the customer's totals together with the
    sums of the same lines, so a customer's values always rest on the same
    arrived lines.
    """
    dated = dated_identified_lines(lines, add_months(month, 1))
    in_month = F.col("invoice_date") >= month_start(month)
    history = dated.where(~in_month).select(
        "customer_id", "stock_code", "invoice", "quantity", L.is_cancellation("invoice").alias("is_c"),
        L.line_spend().alias("spend"), L.day_of("invoice_date").alias("day"),
    )
    buyers = dated.where(in_month).select("customer_id", F.lit(True).alias("bought"))
    day = F.date_format("day", "yyyy-MM-dd")
    values = {"item": F.col("stock_code"), "month": F.date_format("day", "yyyy-MM"), "day": day, "invoice": F.col("invoice")}
    # Only the last two kinds differ: days are counted for purchases, invoices for cancellations.
    fact = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in values.items()))).alias("fact")
    facts = history.select("customer_id", "is_c", fact).select("customer_id", "is_c", "fact.kind", "fact.value")
    unused = F.when(F.col("is_c"), F.lit("day")).otherwise(F.lit("invoice"))
    known = facts.where(F.col("value").isNotNull() & (F.col("kind") != unused))
    fresh = known.mapInArrow(distinct_nearby, known.schema).dropDuplicates(facts.columns)
    both = fresh.drop("value")
    for more in (history.drop("stock_code", "invoice"), buyers):
        both = both.unionByName(more, allowMissingColumns=True)

    def count(kind: str, cancelled: bool) -> Column:
        return F.count_if((F.col("kind") == kind) & (F.col("is_c") == cancelled))

    def sums(name: str, cancelled: bool) -> Column:
        return F.sum(F.when(F.col("is_c") == cancelled, F.col(name)))

    buying_day = F.when(~F.col("is_c"), F.col("day"))
    return both.groupBy("customer_id").agg(
        sums("spend", False).alias("p_spend"),
        sums("quantity", False).alias("p_qty"),
        count("item", False).alias("p_items"),
        count("month", False).alias("p_months"),
        count("day", False).alias("p_days"),
        F.min(buying_day).alias("p_first_day"),
        F.max(buying_day).alias("p_last_day"),
        sums("spend", True).alias("c_spend"),
        sums("quantity", True).alias("c_qty"),
        count("item", True).alias("c_items"),
        count("month", True).alias("c_months"),
        count("invoice", True).alias("c_invoices"),
        F.coalesce(F.bool_or("bought"), F.lit(False)).alias("bought"),
    )


def start_month_snapshot(lines: DataFrame, month: str, log: str, checkpoint: str) -> StreamingQuery:
    """Keep the labelled snapshot of ``month`` current as lines arrive; updated customers go to the batch log.

    Each micro-batch costs work in proportion to the batch, not the history.
    """
    writer = customer_history(lines, month).writeStream.outputMode("update")
    return run_until_caught_up(writer.foreachBatch(lambda df, bid: write_batch(df, bid, log)), checkpoint)


def read_month_snapshot(spark: SparkSession, log: str, month: str) -> DataFrame:
    """The maintained snapshot: the latest values of every customer with purchase history."""
    latest = latest_per_key(read_log(spark, log, HISTORY), ["customer_id"], HISTORY.names[1:]).where("p_days > 0")
    return latest.select(
        F.lit(month).alias("target_month"), "customer_id", *feature_columns(latest), F.col("bought").cast("int").alias("label")
    )
