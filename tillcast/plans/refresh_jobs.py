"""Keep the line table and the snapshot table up to date as export files are delivered.

Both tables last between runs, together with the files applied so far, the latest
delivery of every exported invoice and the rejected rows. A run reads only files
it has not applied, rewrites only the months of the line table that lose or gain
lines, rebuilds the snapshot rows of the customers on these lines, and rewrites
only the snapshot months in which such a row changed. Everything switches to the
new version in one step, so a run that stops half-way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast import schemas
from tillcast.functions.lines import month_text
from tillcast.operators import features, upsert
from tillcast.operators.joins import size_checked_join
from tillcast.plans.export_jobs import INVOICE_UPSERT_SQL
from tillcast.plans.snapshot_jobs import PROPENSITY_SNAPSHOTS_SQL
from tillcast.plans.snapshot_table import TABLE_COLUMNS, TABLE_SCHEMA, snapshot_changes
from tillcast.settings import DEFAULT_PLAN, PropensityPlan
from tillcast.sources import exports
from tillcast.sources.lasting import TableStore
from tillcast.sources.tables import checkpointed, read_export_files, read_invoice_exports, read_invoice_lines, run_folder

DELIVERIES = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
    ]
)
APPLIED = T.StructType(DELIVERIES.fields[1:])
QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def line_part():
    """The line table's parts: the month of the invoice date, ``none`` without a date."""
    return F.coalesce(month_text(), F.lit("none"))


def _snapshot_rows(lines: DataFrame, plan: PropensityPlan) -> DataFrame:
    role = F.when(F.col("target_month") == plan.holdout_month, "holdout").otherwise("train")
    snaps = features.snapshots(lines, [*plan.training_months, plan.holdout_month])
    return snaps.withColumn("role", role).select(*TABLE_COLUMNS)


def start_tables(store: TableStore, lines: DataFrame, plan: PropensityPlan = DEFAULT_PLAN) -> None:
    """Fill an empty store with ``lines`` and their snapshots; a filled one stays as it is."""
    if store.parts("lines"):
        return
    parts = store.write(lines.select(*schemas.LINE_COLUMNS), line_part())
    snaps = _snapshot_rows(store.read_parts(parts, schemas.INVOICE_LINES), plan)
    store.switch({"lines": parts, "snapshots": store.write(snaps, F.col("target_month"))})


def unapplied_files(store: TableStore, rows: DataFrame, manifest: DataFrame, until: str | None) -> DataFrame:
    """Listed files with rows that no run has applied, delivered before ``until`` if that is given."""
    listed = manifest.select(*APPLIED.names)
    if until is not None:
        listed = listed.where(F.col("delivered_at") < F.lit(until).cast("timestamp_ntz"))
    # One row for each delivered file; a listed file may still be without rows.
    arrived = rows.select("file_name").distinct()
    done = store.read("applied_files", APPLIED).select("file_name")
    return listed.join(arrived, "file_name", "left_semi").join(done, "file_name", "left_anti")


def latest_deliveries(store: TableStore, accepted: DataFrame) -> DataFrame:
    """The new files' winning delivery of each invoice, without those that an applied file outdoes."""
    order = ("delivered_at", "file_name")
    before = store.read("deliveries", DELIVERIES).groupBy("invoice").agg(F.max(F.struct(*order)).alias("before"))
    new = upsert.winning_files(accepted).join(before, "invoice", "left")
    return new.where(F.col("before").isNull() | (F.struct(*order) > F.col("before"))).select(*DELIVERIES.names)


def apply_new_files(
    store: TableStore, rows: DataFrame, manifest: DataFrame, until: str | None = None, plan: PropensityPlan = DEFAULT_PLAN
) -> bool:
    """Bring the store's tables up to date with the export ``rows`` of new files; False when there are none.

    It makes no difference how files are spread over runs: the latest delivery
    of an invoice stays, whichever run applies it.
    """
    files = checkpointed(unapplied_files(store, rows, manifest, until))
    if files.isEmpty():
        return False
    run = f"run-{store.version + 1}"
    own = size_checked_join(rows, files, "file_name", "left_semi", written=True)
    checked = checkpointed(exports.validated(own))
    accepted = size_checked_join(checked.where("reason IS NULL"), files, "file_name", "inner", written=True)
    winners = checkpointed(latest_deliveries(store, accepted))
    invoices = winners.select("invoice")

    # Old and new lines of the replaced invoices tell which months and customers change.
    replacement = checkpointed(upsert.replacement_lines(accepted, winners).select(*schemas.LINE_COLUMNS))
    lines = store.read("lines", schemas.INVOICE_LINES)
    replaced = size_checked_join(lines, invoices, "invoice", "left_semi", written=True).select(*schemas.LINE_COLUMNS)
    changed = checkpointed(
        replaced.unionByName(replacement).select(line_part().alias("part"), "customer_id").distinct()
    )
    months = [row["part"] for row in changed.select("part").distinct().collect()]
    kept = size_checked_join(store.read("lines", schemas.INVOICE_LINES, months), invoices, "invoice", "left_anti", written=True)
    new_lines = {
        **dict.fromkeys(months),
        **store.write(kept.select(*schemas.LINE_COLUMNS).unionByName(replacement), line_part()),
    }
    current = {part: folder for part, folder in {**store.parts("lines"), **new_lines}.items() if folder}

    customers = checkpointed(changed.where("customer_id IS NOT NULL").select("customer_id").distinct())
    store.switch(
        {
            "lines": new_lines,
            "snapshots": _changed_snapshots(store, store.read_parts(current, schemas.INVOICE_LINES), customers, plan),
            "deliveries": store.write(winners, run),
            "applied_files": store.write(files, run),
            "quarantine": store.write(checked.where("reason IS NOT NULL").select(*QUARANTINE.names), run),
        }
    )
    return True


def _changed_snapshots(store: TableStore, lines: DataFrame, customers: DataFrame, plan: PropensityPlan) -> dict:
    """New parts for the target months in which a row of ``customers`` changes."""
    stored = store.read("snapshots", TABLE_SCHEMA)
    before = size_checked_join(stored, customers, "customer_id", "left_semi", written=True)
    after = checkpointed(_snapshot_rows(size_checked_join(lines, customers, "customer_id", "left_semi", written=True), plan))
    months = [row[0] for row in snapshot_changes(before, after).select("target_month").distinct().collect()]
    if not months:
        return {}
    others = size_checked_join(store.read("snapshots", TABLE_SCHEMA, months), customers, "customer_id", "left_anti", written=True)
    rows = others.select(*TABLE_COLUMNS).unionByName(after.where(F.col("target_month").isin(months)))
    return {**dict.fromkeys(months), **store.write(rows, F.col("target_month"))}


def read_snapshots(store: TableStore) -> DataFrame:
    return store.read("snapshots", TABLE_SCHEMA)


def read_lines(store: TableStore) -> DataFrame:
    return store.read("lines", schemas.INVOICE_LINES)


# The first run takes the files delivered until then, the second the others.
FIRST_RUN_UNTIL = "2011-11-01 00:00:00"


def snapshot_refresh_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The snapshot table after two refreshes with the delivered export files.

    With ``store_dir``, a lasting folder, the tables it holds are continued;
    without it, every call builds new ones.
    """
    store = TableStore(spark, store_dir or run_folder(spark, "snapshot_refresh"))
    start_tables(store, read_invoice_lines(spark, data_dir))
    rows, manifest = read_invoice_exports(spark, data_dir), read_export_files(spark, data_dir)
    for until in (FIRST_RUN_UNTIL, None):
        apply_new_files(store, rows, manifest, until)
    return read_snapshots(store)


SNAPSHOT_REFRESH_SQL = PROPENSITY_SNAPSHOTS_SQL.replace("FROM invoice_lines", f"FROM ({INVOICE_UPSERT_SQL})")
