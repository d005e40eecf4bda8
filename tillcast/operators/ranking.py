"""Exact global orderings without sending every row through one task.

A window with no partition key sorts the whole input in a single task.
``global_position`` uses Spark's range-partitioned sort instead and adds
per-partition offsets. ``range_buckets`` cuts a numeric column into ranges at
approximate quantiles (one pass with partial aggregation; only the range
bounds reach the driver), for callers that aggregate within ranges.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.sources.tables import checkpointed


def range_buckets(df: DataFrame, value_col: str, buckets: int = 256, out: str = "_bucket") -> DataFrame:
    """Add ``out``: the index of the quantile range holding ``value_col`` (ascending)."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(value_col).cast("double"), probs, 10000)).first()[0] or []
    cuts = sorted({b for b in bounds if b is not None})
    if not cuts:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf"), *cuts, float("inf")]
    tmp = "_value_for_bucket"
    with_value = df.withColumn(tmp, F.coalesce(F.col(value_col).cast("double"), F.lit(float("-inf"))))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(with_value)
    return bucketed.drop(tmp).withColumn(out, F.col(out).cast("int"))


def running_sums(df: DataFrame, group: str, value: str, sums: tuple[str, ...]) -> DataFrame:
    """Add ``<column>_below`` for each of ``sums``: its sum over the rows of ``group`` up to ``value``.

    (group, value) pairs must be distinct. Rows are range-partitioned and sorted
    as in :func:`global_position`; sums of earlier partitions come from a table
    with one row per partition and group in it.
    """
    ordered = checkpointed(checkpointed(df).orderBy(group, value).withColumn("_part", F.spark_partition_id()))
    up_to = Window.partitionBy("_part", group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy(group, "_part").agg(*[F.sum(c).alias(c) for c in sums]).select(
        group, "_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in sums]
    )
    inside = ordered.select("*", *[F.sum(c).over(up_to).alias(f"{c}_below") for c in sums])
    return (
        inside.join(F.broadcast(offsets), [group, "_part"])
        .withColumns({f"{c}_below": F.col(f"{c}_below") + F.col(f"_{c}") for c in sums})
        .drop("_part", *[f"_{c}" for c in sums])
    )


ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def global_position(
    df: DataFrame,
    value_col: str,
    name: str,
    descending: bool = False,
    tiebreak: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``name``: the 1-based position of each row ordered by ``value_col``
    (descending on request), ties broken by ``tiebreak`` ascending.

    The rows are range-partitioned and sorted on the full key, which Spark
    balances by sampling even when many rows share one value. The sorted,
    numbered rows are checkpointed so their layout is fixed; positions are the
    row number inside each partition plus the count of rows in earlier
    partitions, from a table with one row per partition.
    """
    value = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_first()
    ordered = df.orderBy(value, *[F.col(c).asc() for c in tiebreak])
    numbered = checkpointed(ordered.withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright("_row_id", ROW_BITS)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    row_in_part = F.col("_row_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + row_in_part + 1).cast("bigint"))
        .drop("_part", "_offset", "_row_id")
    )
