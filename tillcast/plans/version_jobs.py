"""Every version of each invoice, as export files corrected it.

The store keeps one row for every delivery of an invoice (its loaded lines, then
each export file that carries it) and the version table made of them. A run adds
the deliveries of files it has not seen, and makes the versions of the invoices
in the same buckets anew, so a file that is listed late finds its place in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.lines import line_spend
from tillcast.operators.upsert import delivered_rows
from tillcast.plans.export_jobs import EXPORT_INGEST_SQL
from tillcast.plans.refresh_jobs import APPLIED, unapplied_files
from tillcast.sources import exports
from tillcast.sources.lasting import TableStore
from tillcast.sources.tables import checkpointed, read_export_files, read_invoice_exports, read_invoice_lines, run_folder

BUCKETS = 32
TOTALS = "line_count bigint, quantity bigint, spend double"
DELIVERIES = f"invoice string, file_name string, delivered_at timestamp_ntz, content decimal(38,0), {TOTALS}"
VERSIONS = f"invoice string, version bigint, file_name string, valid_from timestamp_ntz, valid_to timestamp_ntz, {TOTALS}"
# What makes two deliveries of an invoice equal.
COMPARED = ("stock_code", "quantity", "invoice_date", "price", "customer_id")


def bucket() -> Column:
    return F.pmod(F.xxhash64("invoice"), F.lit(BUCKETS)).cast("string")


def deliveries(rows: DataFrame, file_name: Column, delivered_at: Column) -> DataFrame:
    """One row for each invoice and file, with its totals.

    ``content`` adds up 120 bits of each line's digest, so it doesn't depend on
    the order of lines and a very large invoice needs no sorting.
    """
    # A null differs from every text, and fields can't run into each other.
    fields = F.to_json(F.struct(*COMPARED), {"ignoreNullFields": "false"})
    digits = F.md5(fields)
    # Two halves of 60 bits: their sums stay exact.
    high, low = (F.conv(F.substring(digits, start, 15), 16, 10).cast("decimal(20,0)") for start in (1, 16))
    summed = rows.groupBy("invoice", file_name.alias("file_name")).agg(
        delivered_at.alias("delivered_at"),
        F.sum(high).alias("high"),
        F.sum(low).alias("low"),
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum(line_spend()).cast("double").alias("spend"),
    )
    size = F.lit(1 << 60).cast("decimal(20,0)")
    content = ((F.col("high") % size) * size + F.col("low") % size).cast("decimal(38,0)")
    return summed.select("invoice", "file_name", "delivered_at", content.alias("content"), "line_count", "quantity", "spend")


def versions(every: DataFrame) -> DataFrame:
    """The versions that :func:`deliveries` rows make: one starts where the content differs from the delivery before."""
    by_time = Window.partitionBy("invoice").orderBy(F.col("file_name").isNotNull(), "delivered_at", "file_name")
    before = F.struct("content", "line_count")
    started = every.withColumn("before", F.lag(before).over(by_time)).where(~before.eqNullSafe(F.col("before")))
    return started.select(
        "invoice",
        F.row_number().over(by_time).cast("bigint").alias("version"),
        "file_name",
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(by_time).alias("valid_to"),
        "line_count", "quantity", "spend",
    )


def add_deliveries(store: TableStore, new: DataFrame, changes: dict) -> None:
    """Add ``new`` deliveries and make the versions in their buckets anew, in one step with ``changes``."""
    run = f"run-{store.version + 1}"
    added = store.write(new, run)
    known = store.read_parts({**store.parts("deliveries"), **added}, DELIVERIES)
    touched = [row[0] for row in store.read_parts(added, DELIVERIES).select(bucket()).distinct().collect()]
    renewed = store.write(versions(known.where(bucket().isin(touched))), bucket()) if touched else {}
    store.switch({"deliveries": added, "versions": renewed, **changes})


def invoice_versions(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every version of each invoice with the time it was valid and its totals.

    With ``store_dir``, a lasting folder, only new export files are added to its
    version table, and a run without new files changes nothing.
    """
    store = TableStore(spark, store_dir or run_folder(spark, "invoice_versions"))
    if not store.parts("deliveries"):
        loaded = read_invoice_lines(spark, data_dir).where("invoice IS NOT NULL")
        add_deliveries(store, deliveries(loaded, F.lit(None).cast("string"), F.min("loaded_at")), {})
    rows, manifest = read_invoice_exports(spark, data_dir), read_export_files(spark, data_dir)
    files = checkpointed(unapplied_files(store, rows, manifest, None))
    if not files.isEmpty():
        accepted = delivered_rows(exports.accepted_rows(rows), files)
        new = deliveries(accepted, F.col("file_name"), F.min("delivered_at"))
        add_deliveries(store, new, {"applied_files": store.write(files.select(*APPLIED.names), f"run-{store.version + 1}")})
    return store.read("versions", VERSIONS)


INVOICE_VERSIONS_SQL = f"""
WITH r AS (
  SELECT invoice, NULL AS file_name, loaded_at AS ts, stock_code, quantity, invoice_date, price, customer_id FROM invoice_lines
  UNION ALL
  SELECT invoice, file_name, delivered_at AS ts, stock_code, quantity, invoice_date, price, customer_id
  FROM ({EXPORT_INGEST_SQL}) JOIN export_files USING (file_name)),
d AS (
  SELECT invoice, file_name, min(ts) AS ts, list_sort(list((stock_code, quantity, invoice_date, price, customer_id))) AS content,
    count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS quantity,
    CAST(sum(CAST(quantity AS DECIMAL(20,0)) * price) AS DOUBLE) AS spend
  FROM r GROUP BY invoice, file_name),
b AS (SELECT *, lag(content) OVER (PARTITION BY invoice ORDER BY file_name IS NOT NULL, ts, file_name) AS before FROM d)
SELECT invoice, row_number() OVER w AS version, file_name, ts AS valid_from, lead(ts) OVER w AS valid_to, line_count, quantity, spend
FROM b WHERE content IS DISTINCT FROM before
WINDOW w AS (PARTITION BY invoice ORDER BY file_name IS NOT NULL, ts, file_name)
"""
