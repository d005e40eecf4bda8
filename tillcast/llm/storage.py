"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.tables import run_folder, table_path


_recorded: ContextVar[list[str] | None] = ContextVar("recorded tables", default=None)

# Largest files of a table that is sent to every executor.
BROADCAST_BYTES = 32 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def recorded_tables() -> Iterator[list[str]]:
    """The folders of all tables that :func:`stored` writes inside, for :func:`remove_tables`."""
    tables: list[str] = []
    token = _recorded.set(tables)
    try:
        yield tables
    finally:
        _recorded.reset(token)


def remove_tables(spark: SparkSession, tables: list[str]) -> None:
    """Remove ``tables``, recorded in this run, from the shared storage once nothing reads them any more."""
    while tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(tables.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of every query inside as soon as it has ended.

    Otherwise they stay until Spark's driver collects garbage, and a job of many
    steps fills the disks with shuffles that nothing reads any more.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_bytes(spark: SparkSession, folder: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def stored_join(large: DataFrame, small: DataFrame, on: str, how: str, name: str) -> DataFrame:
    """``large.join(small, on, how)`` with ``small`` written first, and broadcast only if its files are small."""
    with recorded_tables() as tables:
        table = stored(small, name)
    if (outer := _recorded.get()) is not None:
        outer.extend(tables)
    few = table_bytes(small.sparkSession, tables[0]) <= BROADCAST_BYTES
    return large.join(F.broadcast(table) if few else table, on, how)


def stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written to a fresh folder of the shared storage and read back.

    Used where a result feeds several passes: it is computed once, its lineage
    ends, and it outlives the executors that made it.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    if (tables := _recorded.get()) is not None:
        tables.append(folder)
    with shuffles_removed(spark):
        df.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
