"""Group documents that share most of their word shingles.

Every document is a set of hashed word shingles. Its sketch holds the smallest
hashes (bottom-k, one hash function), and inverted lists of the retained hashes
show which documents overlap:

1. Documents with equal sets are taken as one from here on.
2. A document goes on only if enough of its retained hashes are retained
   elsewhere too. Two documents at the threshold share about four fifths of
   them; asking for three eighths misses such a pair less than once in ten
   million.
3. Each list links its members to its hub, the member with the smallest share
   of shingles found nowhere else, so a group of near copies gives one candidate
   per member instead of all pairs. Union sketches estimate the similarity of a
   candidate, and the full sets decide.
4. Lists that still join documents of different groups give those pairs too,
   unless sizes, unique shingles or parity bitmaps of the sets rule them out.

Links are exact: a pair is linked only if its full sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.components import components
from tillcast.llm.hashing import PrefixHashes, lower_case, mixed, text_blocks, words
from tillcast.llm.storage import stored

SKETCH = 32
# Retained hashes that a document must share to have a partner.
SHARED = 0.375
# 64-bit words of a bitmap that holds, for each bit, the parity of the hashes that fall on it.
PARITY_WORDS = 16


def document_shingles(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text of ``batch`` (its second column), sorted."""
    steps = mixed(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    for _, offsets, block in text_blocks(batch, 1):
        block = lower_case(block)
        starts, ends = words(block, offsets)
        hashes = mixed(PrefixHashes(block).ranges(starts, ends) + (ends - starts).astype(np.uint64))
        count = max(0, len(hashes) - length + 1)
        sums = np.zeros(count, dtype=np.uint64)
        for i, step in enumerate(steps):
            sums += hashes[i : i + count] * step
        sums = mixed(sums)
        bounds = np.searchsorted(starts, offsets)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            if last - first >= length:
                yield np.unique(sums[first : last - length + 1])
            elif last > first:
                yield mixed(np.sum(hashes[first:last] * steps[: last - first], keepdims=True) + np.uint64(last - first))
            else:
                yield sums[:0]


def parity_bits(values: np.ndarray) -> np.ndarray:
    """Parity bitmap of a set; two bitmaps differ in no more bits than the sets in elements."""
    size = PARITY_WORDS * 64
    odd = np.bincount((values % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def with_sets(docs: DataFrame, length: int, whole: bool) -> DataFrame:
    """Shingle sets of ``docs`` (doc_id, text): size, two checksums of the set, and its smallest hashes or all (with its parity bitmap)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, others, kept, bits = [], [], [], [], []
            for values in document_shingles(batch, length):
                sizes.append(len(values))
                sums.append(int(values.sum(dtype=np.uint64)))
                others.append(int(np.bitwise_xor.reduce(mixed(values), initial=np.uint64(0))))
                kept.append(values if whole else values[:SKETCH])
                bits.append(parity_bits(values).tolist() if whole else None)
            offsets = np.cumsum([0, *map(len, kept)], dtype=np.int32)
            hashes = np.concatenate([*kept, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(sums, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(others, dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes)),
                    pa.array(bits, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "sum", "xor", "hashes", "parity"],
            )

    schema = "doc_id long, n_shingles long, sum long, xor long, hashes array<long>, parity array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, schema)


def similar(overlap: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether ``overlap`` common elements make two sets at least ``percent`` % similar."""
    return overlap * 100 >= (size_a + size_b - overlap) * percent


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose full sets are similar enough."""
    a = sets.select(*(F.col(c).alias(f"{c}_a") for c in ("doc_id", "n_shingles", "hashes")))
    b = sets.select(*(F.col(c).alias(f"{c}_b") for c in ("doc_id", "n_shingles", "hashes")))
    both = pairs.join(a, F.col("a") == F.col("doc_id_a")).join(b, F.col("b") == F.col("doc_id_b"))
    # The smallest hashes of both sets together are a sample of their union.
    heads = [F.slice(f"hashes_{x}", 1, SKETCH) for x in "ab"]
    union = F.slice(F.array_sort(F.array_union(*heads)), 1, SKETCH)
    estimate = F.size(F.array_intersect(union, F.array_intersect(*heads))) / F.size(union)
    overlap = F.size(F.array_intersect("hashes_a", "hashes_b"))
    return (
        both.where(estimate * 100 >= percent * SHARED)
        .where(similar(overlap, F.col("n_shingles_a"), F.col("n_shingles_b"), percent))
        .select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate groups: (doc_id, n_shingles, component_id).

    Texts are compared as sets of shingles of ``words`` words, A-Z in lower case;
    a shorter text is one shingle. ``component_id`` is the smallest doc_id
    reachable over links of at least ``percent`` % Jaccard similarity. Null and
    empty texts have no shingles and stay alone. One row comes back per row of
    ``docs``; other columns are not looked at.
    """
    measured = stored(with_sets(docs.select("doc_id", "text"), words, whole=False), "shingle-sketches")
    same = ["n_shingles", "sum", "xor"]
    distinct = measured.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.first("hashes").alias("hashes")
    )

    # Documents whose retained hashes are largely retained elsewhere too.
    retained = distinct.select("id", F.size("hashes").alias("kept"), F.explode("hashes").alias("hash"))
    lists = retained.groupBy("hash").agg(F.count("*").alias("members")).where("members > 1")
    listed = stored(retained.join(lists, "hash"), "shingle-lists")
    likely = listed.groupBy("id", "kept").count().where(F.col("count") >= F.col("kept") * SHARED).select("id")
    likely = stored(likely, "likely-duplicates")
    own = docs.select("doc_id", "text").join(likely, F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id"])
    sets = stored(with_sets(own, words, whole=True), "shingle-sets")

    # Shingles found in no other set: with many of them a document has no partner.
    alone = (
        sets.select("doc_id", F.explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("id"))
        .where("n = 1")
        .groupBy("id")
        .agg(F.count("*").alias("alone"))
    )
    sized = (
        sets.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "parity")
        .join(alone, "id", "left")
        .withColumn("shared", F.col("size") - F.coalesce("alone", F.lit(0)))
        .where(F.col("shared") * 100 >= F.col("size") * percent)
        .select("id", "size", "shared", "parity")
    )
    sized = stored(sized, "likely-duplicates")
    members = stored(listed.join(sized.drop("parity"), "id"), "shingle-lists")

    hubs = members.groupBy("hash").agg(F.min_by("id", F.struct(1 - F.col("shared") / F.col("size"), "id")).alias("hub"))
    stars = members.join(hubs, "hash").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    links = stored(verified(stars.distinct(), sets, percent), "near-duplicate-links")
    groups = stored(components(links), "near-duplicate-groups")

    # A pair that is similar enough also meets in one of the rarest retained
    # hashes, so very common ones need not be searched again.
    grouped = (
        members.join(groups, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("members", "hash")))
        .where(F.col("rank") <= F.floor(F.col("kept") * (1 - SHARED)) + 1)
    )
    mixed_lists = grouped.groupBy("hash").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    open_members = stored(
        grouped.join(mixed_lists.select("hash"), "hash").join(sized.select("id", "parity"), "id"), "shingle-lists"
    )
    columns = ("id", "size", "shared", "component", "parity")
    left, right = (open_members.select("hash", *(F.col(c).alias(f"{c}_{x}") for c in columns)) for x in "ab")
    most = F.least("shared_a", "shared_b")
    apart = sum(
        (F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_WORDS)), F.lit(0)
    )
    sizes = F.col("size_a") + F.col("size_b")
    across = (
        left.join(
            right,
            (left["hash"] == right["hash"])
            & (F.col("id_a") < F.col("id_b"))
            & (F.col("component_a") != F.col("component_b"))
            & similar(most, F.col("size_a"), F.col("size_b"), percent)
            & (apart * (100 + percent) <= sizes * (100 - percent)),
        )
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .distinct()
    )
    links = links.union(verified(across, sets, percent))
    found = components(links)
    return (
        measured.join(distinct.select(*same, "id"), same, "left")
        .join(found, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
    )

