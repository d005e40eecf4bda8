"""Shuffle a corpus into training shards in two passes.

The first pass scatters documents by seeded hashes: the document id decides the
shard, and a second hash the bucket inside it. Buckets are sized to fit in
memory. The second pass gathers each bucket, puts it in a fixed order, applies
a seeded Fisher-Yates shuffle and writes it. Buckets follow each other, so the
slots of a shard run from 0 without gaps.

The shard is the one whose hash with the document id is highest. A further
shard therefore takes over some documents, and no document moves between the
shards that were there before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.quality_rules import named
from tillcast.llm.storage import stored

SHARDS = 16
BUCKET_BYTES = 8 << 20
# Counted for each row besides its text, so that short texts do not fill a bucket with too many rows.
ROW_BYTES = 2048


def shard_of(key: Column, shards: int) -> Column:
    """The shard from 0 to ``shards`` - 1 that ``key`` belongs to."""
    return F.greatest(*(F.struct(F.xxhash64(key, F.lit(i)).alias("score"), F.lit(i).alias("shard")) for i in range(shards)))[
        "shard"
    ]


def shuffled(rows: Column, *seeds: Column) -> Column:
    """The array ``rows`` in an order drawn by a Fisher-Yates shuffle; ``seeds`` decide the draws."""

    def step(order: Column, i: Column) -> Column:
        # The new place takes over what stood at a drawn one, or keeps its own.
        drawn = F.pmod(F.xxhash64(*seeds, i), i + 1).cast("int")
        moved = F.concat(F.slice(order, 1, drawn), F.array(i), F.slice(order, drawn + 2, i), F.slice(order, drawn + 1, 1))
        return F.when(drawn == i, F.concat(order, F.array(i))).otherwise(moved)

    def reordered(own: Column) -> Column:
        steps = F.slice(F.sequence(F.lit(0), F.size(own)), 2, F.size(own) - 1)
        return F.transform(F.aggregate(steps, F.array(F.lit(0)), step), lambda place: F.get(own, place))

    return named(rows, reordered)


def write_shards(
    docs: DataFrame, shards: int = SHARDS, seed: int = 17, bucket_bytes: int = BUCKET_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Write ``docs`` shuffled into ``shards`` shards and return what was written.

    The result has the columns of ``docs`` and ``shard`` and ``slot``, the place
    of the row in its shard; columns of these names in ``docs`` are replaced.
    Null texts count as empty. Repeated rows each get a slot of their own. The
    same rows, seed and sizes give the same order wherever the job runs. An
    empty table gives an empty result.
    """
    rows = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    total = rows.agg(F.sum(size)).first()[0] or 0
    buckets = total // (shards * bucket_bytes) + 1
    # Rows with the same key are told apart by their text, so that they spread too.
    bucket = F.pmod(F.xxhash64(F.lit(seed), key, F.crc32(F.coalesce("text", F.lit("")).cast("binary"))), F.lit(buckets))
    placed = rows.select(
        shard_of(F.col(key), shards).alias("_shard"), bucket.alias("_bucket"), F.struct(*rows.columns).alias("_row")
    )
    gathered = placed.groupBy("_shard", "_bucket").agg(F.collect_list("_row").alias("_rows"))
    starts = (
        placed.groupBy("_shard", "_bucket")
        .count()
        .withColumn(
            "_start",
            F.sum("count").over(Window.partitionBy("_shard").orderBy("_bucket")) - F.col("count"),
        )
        .drop("count")
    )
    placed_rows = gathered.join(starts, ["_shard", "_bucket"]).select(
        "_shard", "_start", F.posexplode(shuffled(F.sort_array("_rows"), F.lit(seed), F.col("_shard"), F.col("_start"))).alias("_place", "_row")
    )
    return stored(
        placed_rows.select("_row.*", F.col("_shard").alias("shard"), (F.col("_start") + F.col("_place")).alias("slot")),
        "shards",
    )
