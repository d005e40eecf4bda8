"""The snapshot table: labelled snapshots stored partitioned by target month.

``build_snapshot_table`` validates the month list, builds only the months not
yet in the table (all of them in one pass over the lines) and writes them with
dynamic partition overwrite, so a re-run or a restart after a stop touches
only missing months and a finished month is never rewritten.

``refresh_after_late_lines`` brings the table up to date when lines loaded
after a cutoff arrive: only customers with late lines can change, so their
rows alone are rebuilt, compared with the stored rows, and only the target
months that changed are rewritten.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast import schemas
from tillcast.functions.months import month_range, normalise_months
from tillcast.operators import features
from tillcast.settings import DEFAULT_PLAN
from tillcast.operators.joins import size_checked_join
from tillcast.sources.tables import checkpointed, read_invoice_lines, run_folder

TABLE_SCHEMA = T.StructType([*schemas.SNAPSHOTS.fields, T.StructField("role", T.StringType())])
TABLE_COLUMNS = tuple(f.name for f in TABLE_SCHEMA.fields)
VALUE_COLUMNS = (*features.FEATURE_COLUMNS, "label")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(table).select(*TABLE_COLUMNS)


def written_months(spark: SparkSession, table: str) -> dict[str, str]:
    """Target months already present in the table with their role (empty when it does not exist yet)."""
    try:
        rows = read_table(spark, table).select("target_month", "role").distinct().collect()
    except AnalysisException:
        return {}
    return {r["target_month"]: r["role"] for r in rows}


def _write_months(df: DataFrame, table: str) -> None:
    (
        df.select(*TABLE_COLUMNS)
        .hint("rebalance", "target_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("target_month")
        .parquet(table)
    )


def build_snapshot_table(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    training_months=DEFAULT_PLAN.training_months,
    holdout_month: str | None = DEFAULT_PLAN.holdout_month,
) -> DataFrame:
    """Write the snapshots of the training months (role 'train') and the holdout
    month (role 'holdout') that the table lacks or holds in another role; return
    the table's rows of these months."""
    train = normalise_months(training_months)
    roles = {m: "train" for m in train}
    if holdout_month is not None:
        roles[normalise_months([holdout_month])[0]] = "holdout"
    months = sorted(roles)
    written = written_months(spark, table)
    todo = [m for m in months if written.get(m) != roles[m]]
    if todo:
        role = F.create_map(*[x for m in todo for x in (F.lit(m), F.lit(roles[m]))])
        snaps = features.snapshots(lines, todo)
        _write_months(snaps.withColumn("role", role[F.col("target_month")]), table)
    return read_table(spark, table).where(F.col("target_month").isin(months))


def propensity_snapshots(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Training and holdout snapshots written as a table partitioned by target month.

    With ``table``, a lasting folder, months it already holds are not built
    again, so a run that was stopped goes on where it was. Without it, every
    run writes a table of its own.
    """
    table = table or os.path.join(run_folder(spark, "propensity_snapshots"), "snapshots")
    return build_snapshot_table(spark, read_invoice_lines(spark, data_dir), table)


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(target_month, customer_id, change) for rows added, removed or changed."""
    b = before.select("target_month", "customer_id", F.struct(*VALUE_COLUMNS).alias("b"))
    a = after.select("target_month", "customer_id", F.struct(*VALUE_COLUMNS).alias("a"))
    j = b.join(a, ["target_month", "customer_id"], "full_outer")
    change = (
        F.when(F.col("b").isNull(), F.lit("added"))
        .when(F.col("a").isNull(), F.lit("removed"))
        .when(~F.col("a").eqNullSafe(F.col("b")), F.lit("changed"))
    )
    return j.select("target_month", "customer_id", change.alias("change")).where(F.col("change").isNotNull())


def refresh_after_late_lines(
    spark: SparkSession, lines: DataFrame, table: str, cutoff: str, months, work: str, holdout_month: str | None = None
) -> DataFrame:
    """Apply lines loaded after ``cutoff`` to a table built from lines loaded up to it.

    Returns the changed rows; rewrites only the target months with changes. A
    month that had no rows before becomes a training month unless it is
    ``holdout_month``.
    """
    month_list = normalise_months(months)
    late = F.col("loaded_at") > F.lit(cutoff).cast("timestamp_ntz")
    late_customers = checkpointed(
        lines.where(late & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    )
    current = read_table(spark, table).where(F.col("target_month").isin(month_list))
    before = size_checked_join(current, late_customers, "customer_id", "left_semi")
    after = checkpointed(
        features.snapshots(size_checked_join(lines, late_customers, "customer_id", "left_semi"), month_list)
    )
    delta_path = os.path.join(work, "delta")
    snapshot_changes(before, after).write.mode("overwrite").parquet(delta_path)
    delta = spark.read.parquet(delta_path)
    changed_months = sorted(r[0] for r in delta.select("target_month").distinct().collect())
    if changed_months:
        roles = current.select("target_month", "role").distinct()
        keep = size_checked_join(
            current.where(F.col("target_month").isin(changed_months)), late_customers, "customer_id", "left_anti"
        )
        new_role = F.when(F.col("target_month") == holdout_month, "holdout").otherwise("train")
        fresh = (
            after.where(F.col("target_month").isin(changed_months))
            .join(roles, "target_month", "left")
            .withColumn("role", F.coalesce("role", new_role))
        )
        staged = os.path.join(work, "staged")
        keep.select(*TABLE_COLUMNS).unionByName(fresh.select(*TABLE_COLUMNS)).write.mode("overwrite").parquet(staged)
        _write_months(spark.read.schema(TABLE_SCHEMA).parquet(staged), table)
    return delta


LATE_CUTOFF = "2011-12-01 00:00:00"
LATE_MONTHS = tuple(month_range("2011-05", "2011-11"))


def snapshot_late_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows of 2011-05..2011-11 that change once lines loaded after the cutoff arrive.

    Builds the table from lines loaded up to the cutoff, then applies the late
    lines, rewriting only the affected months; returns the changed rows.
    """
    work = run_folder(spark, "snapshot_late_delta")
    table = os.path.join(work, "snapshots")
    lines = read_invoice_lines(spark, data_dir)
    on_time = lines.where(F.col("loaded_at") <= F.lit(LATE_CUTOFF).cast("timestamp_ntz"))
    build_snapshot_table(spark, on_time, table, LATE_MONTHS, None)
    return refresh_after_late_lines(spark, lines, table, LATE_CUTOFF, LATE_MONTHS, work)
