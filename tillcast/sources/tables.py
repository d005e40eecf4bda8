"""Read the library's tables from a folder of Parquet tables.

Every job takes the folder as an argument and reads ``<folder>/<table>.parquet``
with the declared schema, so a changed upstream type fails loudly instead of
flowing silently into features.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.INVOICE_LINES).parquet(table_path(data_dir, "invoice_lines"))


def read_invoice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.INVOICE_EXPORTS).parquet(table_path(data_dir, "invoice_exports"))


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.EXPORT_FILES).parquet(table_path(data_dir, "export_files"))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write tables, models or streaming checkpoints put them below this
    folder. On a cluster it must name shared storage; a local session without
    it gets a scratch folder under the system temp directory.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    import tempfile

    folder = tempfile.mkdtemp(prefix="tillcast-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its lineage.

    Used where a result feeds several passes (a quantile pass, then the pass
    that uses the quantiles), so the input is computed once and survives
    executor loss.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_folder(df.sparkSession), "rdd"))
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return os.path.join(shared_folder(spark), "tillcast", job, uuid.uuid4().hex)
