"""Jobs that ingest delivered export files and merge them into the line history."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas
from tillcast.operators import upsert
from tillcast.sources import exports
from tillcast.sources.tables import read_export_files, read_invoice_exports, read_invoice_lines, run_folder


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate export rows; write accepted rows to a typed table, rejected rows to
    quarantine and the per-file reconciliation, then return the accepted rows."""
    out = run_folder(spark, "export_ingest")
    write_ingest(spark, data_dir, out)
    return spark.read.schema(schemas.EXPORT_LINES).parquet(os.path.join(out, "accepted"))


def write_ingest(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write ``accepted``, ``quarantine`` and ``reconciliation`` below ``out``.

    Validation runs once and is kept (memory, spilling to disk) while both
    outputs are written; filtering the unmaterialised rows would make the
    optimizer inline the whole validation into the filter.
    """
    rows = read_invoice_exports(spark, data_dir)
    checked = exports.validated(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where("reason IS NULL").select(*exports.ACCEPTED_COLUMNS).write.mode("overwrite").parquet(
            os.path.join(out, "accepted")
        )
        checked.where("reason IS NOT NULL").select("file_name", "row_no", "reason").write.mode("overwrite").parquet(
            os.path.join(out, "quarantine")
        )
        # Every export row is in the validated rows once, so they also give the per-file counts.
        exports.manifest_reconciliation(read_export_files(spark, data_dir), checked).write.mode("overwrite").parquet(
            os.path.join(out, "reconciliation")
        )
    finally:
        checked.unpersist()


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected export rows with the first check each fails."""
    return exports.rejected_rows(read_invoice_exports(spark, data_dir))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against delivered row counts per file."""
    return exports.manifest_reconciliation(read_export_files(spark, data_dir), read_invoice_exports(spark, data_dir))


def invoice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export files, replace every exported invoice by its latest delivery,
    write the merged line table and the list of applied files, return the merged table.

    The export files are ingested first (accepted rows, quarantine and
    reconciliation, from one validation pass); the merge and the record of
    applied files are built from the written accepted rows.
    """
    out = run_folder(spark, "invoice_upsert")
    write_ingest(spark, data_dir, out)
    accepted = spark.read.schema(schemas.EXPORT_LINES).parquet(os.path.join(out, "accepted"))
    delivered = upsert.delivered_rows(accepted, read_export_files(spark, data_dir))
    merged_path = os.path.join(out, "invoice_lines")
    upsert.apply_deliveries(read_invoice_lines(spark, data_dir), delivered).write.mode("overwrite").parquet(merged_path)
    upsert.files_applied(delivered).write.mode("overwrite").parquet(os.path.join(out, "applied_files"))
    return spark.read.schema(schemas.INVOICE_LINES).parquet(merged_path)


_CLEAN = {
    name: f"CASE WHEN length(regexp_replace({name}, '^\\s+|\\s+$', '', 'g')) > 0 "
    f"THEN regexp_replace({name}, '^\\s+|\\s+$', '', 'g') END"
    for name in exports.TEXT_FIELDS
}

# Reference SQL. Impossible dates (such as 30 February) fail try_strptime and
# count as invalid.
_VALIDATED_SQL = f"""
WITH c AS (
  SELECT file_name, row_no,
    {_CLEAN['invoice']} AS invoice, {_CLEAN['stock_code']} AS stock_code,
    {_CLEAN['description']} AS description, {_CLEAN['quantity']} AS quantity,
    {_CLEAN['invoice_date']} AS invoice_date, {_CLEAN['price']} AS price,
    {_CLEAN['customer_id']} AS customer_id, {_CLEAN['country']} AS country
  FROM invoice_exports),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(invoice_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(invoice_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
         THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS ts
  FROM c),
v AS (
  SELECT *,
    CASE WHEN invoice = 'Invoice' THEN 'header'
         WHEN invoice IS NULL THEN 'invoice'
         WHEN stock_code IS NULL THEN 'stock_code'
         WHEN quantity IS NULL OR NOT regexp_full_match(quantity, '-?[0-9]+(\\.0)?') THEN 'quantity'
         WHEN ts IS NULL THEN 'invoice_date'
         WHEN price IS NULL OR NOT regexp_full_match(price, '-?[0-9]+(\\.[0-9]{{1,3}})?') THEN 'price'
         WHEN customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, '[0-9]+(\\.0)?') THEN 'customer_id'
    END AS reason
  FROM p)
"""

EXPORT_INGEST_SQL = f"""{_VALIDATED_SQL}
SELECT file_name, row_no, invoice, stock_code, description,
  CAST(regexp_replace(quantity, '\\.0$', '') AS BIGINT) AS quantity,
  CAST(ts AS TIMESTAMP) AS invoice_date,
  CAST(price AS DECIMAL(12,3)) AS price,
  regexp_replace(customer_id, '\\.0$', '') AS customer_id,
  country
FROM v WHERE reason IS NULL
"""

EXPORT_QUARANTINE_SQL = f"""{_VALIDATED_SQL}
SELECT file_name, row_no, reason FROM v WHERE reason IS NOT NULL
"""

MANIFEST_RECONCILIATION_SQL = """
WITH a AS (SELECT file_name, count(*) AS n FROM invoice_exports GROUP BY file_name)
SELECT coalesce(m.file_name, a.file_name) AS file_name, m.delivered_at, m.declared_rows,
  CAST(coalesce(a.n, 0) AS BIGINT) AS actual_rows,
  CASE WHEN m.file_name IS NULL THEN 'unlisted'
       WHEN coalesce(a.n, 0) = 0 THEN 'missing'
       WHEN m.declared_rows IS NULL THEN 'undeclared'
       WHEN m.declared_rows <> coalesce(a.n, 0) THEN 'mismatch'
       ELSE 'ok' END AS status
FROM export_files m FULL OUTER JOIN a ON m.file_name = a.file_name
"""

INVOICE_UPSERT_SQL = f"""
WITH acc AS ({EXPORT_INGEST_SQL}),
d AS (SELECT acc.*, m.delivered_at FROM acc JOIN export_files m USING (file_name)),
w AS (SELECT invoice, arg_max(file_name, (delivered_at, file_name)) AS file_name FROM d GROUP BY invoice)
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, loaded_at
FROM invoice_lines WHERE invoice NOT IN (SELECT invoice FROM w) OR invoice IS NULL
UNION ALL
SELECT d.invoice, d.stock_code, d.description, d.quantity, d.invoice_date, d.price, d.customer_id, d.country,
       d.delivered_at AS loaded_at
FROM d JOIN w ON d.invoice = w.invoice AND d.file_name = w.file_name
"""
