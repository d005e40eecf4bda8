"""Mix sources to target weights.

A mix has a target size in words, shared among the sources by weight. No source
is used more than a set number of times over; what such a source cannot give is
shared among the others by their weights. Equal blocks of words are then
apportioned by Sainte-Lague: each block goes to the source with the highest
quotient of its target and an odd number (1, 3, 5, ...), dealt out to the output
shards in turn, so every shard has a whole number of blocks of each source.

Inside a source, documents are put in a seeded random order and cut into blocks.
The mix goes through them from a seeded block on, round and round, until the
source's quota is reached, and gives each shard its own quota of them in turn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_GAPS = r"[\x20\x09-\x0D]+"
SHARDS = 16
# So many that a quota of whole blocks stays near its target; a block of a small corpus is less than a word.
BLOCKS_PER_SHARD = 4096
# Parts of a source's random order whose sums are added up separately.
CHUNK_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space) in ``text``; 0 for null."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.regexp_replace(bare, WORD_GAPS, "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, repeats: int) -> DataFrame:
    """Target words of each source; ``sizes`` has a row (_source, source, source_size) for each.

    Sources take ``weights`` in turn, by code point with null last, and share
    ``share`` times the size of all. A target stops at ``repeats`` times its
    source's size; the rest is shared again by weight until no target is above.
    """
    every = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    rated = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "limit", F.col("source_size") * repeats
    )
    # Sources fill up in order of limit per unit of weight. The level at which
    # the whole is used up is found where the next source would not fill.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "_source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(share) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = F.col("left") / F.col("open_weight")
    found = F.max(F.when(level * F.col("weight") <= F.col("limit"), level)).over(every)
    return (
        rated.withColumn("left", left)
        .withColumn("open_weight", open_weight)
        .withColumn("level", found)
        .select(
            "_source",
            "source_size",
            F.coalesce(F.least(F.col("limit"), F.col("level") * F.col("weight")), F.col("limit"))
            .cast("double")
            .alias("target"),
        )
    )


def block_quotas(targets: DataFrame, shards: int = SHARDS, blocks_per_shard: int = BLOCKS_PER_SHARD) -> DataFrame:
    """Blocks of each source in each output shard: (_source, shard, blocks).

    ``shards`` * ``blocks_per_shard`` blocks are apportioned, however large the corpus is.
    """
    blocks = shards * blocks_per_shard
    total = F.sum("target").over(Window.partitionBy())
    # Twice the exact share is more than a source can win.
    most = F.ceil(F.col("target") / F.col("total") * blocks * 2) + 1
    quotients = (
        targets.where("target > 0")
        .withColumn("total", total)
        .select("_source", "target", F.explode(F.sequence(F.lit(0), most.cast("int"))).alias("i"))
        .select("_source", "i", (F.col("target") / (F.col("i") * 2 + 1)).alias("quotient"))
    )
    rank = F.row_number().over(Window.orderBy(F.desc("quotient"), "_source", "i")) - 1
    return (
        quotients.withColumn("rank", rank)
        .where(F.col("rank") < blocks)
        .groupBy("_source", F.pmod("rank", F.lit(shards)).alias("shard"))
        .agg(F.count("*").alias("blocks"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 29,
) -> DataFrame:
    """``docs`` with what a mix takes of each: ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` is the document's number of words, ``taken`` the words that the mix
    uses of it, repeats counted; it is never above ``repeats`` times the size.
    ``first_word`` tells where the part starts that is used once more than the
    rest (``taken`` - ``passes`` * ``size`` words, running on from the last word
    to the first). ``shards`` has the output shard of each use, that of the part
    last. The words taken of a source add up to its quota of blocks, which is
    within about a block of its target.
    Columns of these names in ``docs`` are replaced. Null texts have no words;
    a null source is a source. Repeated rows are mixed like other rows.
    """
    made = ("size", "source_size", "target", "taken", "passes", "first_word", "shards")
    rows = (
        docs.drop(*made)
        .withColumn("size", word_count(F.col("text")))
        .withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")))
        .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("_chunk", F.shiftright("_order", 64 - CHUNK_BITS))
    )
    # Sums per chunk of each source's random order keep a source that holds
    # most documents from landing in one task.
    chunks = rows.groupBy("_source", "_chunk").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    by_source = chunks.groupBy("_source").agg(
        F.first("source").alias("source"), F.sum("words").alias("source_size")
    )
    targets = source_targets(by_source, weights, share, repeats)
    # A source's blocks go to the shards in order; these are the block numbers where each shard's share ends.
    ends = [F.sum(F.when(F.col("shard") <= shard, F.col("blocks")).otherwise(0)) for shard in range(SHARDS)]
    quotas = block_quotas(targets).groupBy("_source").agg(F.sum("blocks").alias("blocks"), F.array(*ends).alias("_ends"))
    block = F.col("_block")
    plan = (
        targets.withColumn("_block", F.sum("target").over(Window.partitionBy()) / (SHARDS * BLOCKS_PER_SHARD))
        .join(quotas, "_source", "left")
        .withColumn("_words", F.least(F.round(F.coalesce("blocks", F.lit(0)) * block).cast("long"), F.col("source_size") * repeats))
        .withColumn("passes", F.coalesce(F.expr("try_divide(_words - _words % source_size, source_size)"), F.lit(0)))
        .withColumn("passes", F.col("passes").cast("long"))
        .withColumn("_more", F.col("_words") - F.col("passes") * F.col("source_size"))
        .withColumn("_blocks", F.greatest(F.lit(1), F.ceil(F.expr("try_divide(source_size, _block)"))))
        .withColumn("_from", F.floor(F.pmod(F.xxhash64(F.lit(seed), "_source"), "_blocks") * block))
        .withColumn("_from", F.least("_from", F.greatest(F.lit(0), F.col("source_size") - 1)))
        .select("_source", "source_size", "target", "passes", "_more", "_from", "_block", "_ends")
    )
    starts = chunks.select(
        "_source",
        "_chunk",
        (F.sum("words").over(Window.partitionBy("_source").orderBy("_chunk")) - F.col("words")).alias("_start"),
    ).join(plan, "_source")

    in_chunk = Window.partitionBy("_source", "_chunk").orderBy("_order", "doc_id", "size")
    start = F.col("_start") + F.sum("size").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    end, stop = F.col("_at") + F.col("size"), F.col("_from") + F.col("_more")
    # The run of extra words may pass the end of the source and go on at its start.
    straight = F.greatest(F.lit(0), F.least(end, stop) - F.greatest("_at", "_from"))
    around = F.greatest(F.lit(0), F.least(end, stop - F.col("source_size")) - F.col("_at"))
    first = F.when(straight > 0, F.greatest(F.lit(0), F.col("_from") - F.col("_at"))).otherwise(F.lit(0))
    part = F.col("taken") > F.col("passes") * F.col("size")
    # A use starts this many words after the block that the mix begins with.
    word = F.col("_at") + F.when(part, F.col("first_word")).otherwise(0) - F.col("_from")
    since = F.pmod(word, F.greatest(F.lit(1), F.col("source_size")))

    def shard_of_use(use: Column) -> Column:
        number = F.floor((use * F.col("source_size") + since) / F.col("_block"))
        return F.size(F.filter("_ends", lambda end: end <= number))

    uses = F.when(F.col("taken") > 0, F.col("passes") + F.when(part, 1).otherwise(0)).otherwise(0)
    numbers = F.filter(F.sequence(F.lit(0), F.lit(repeats)).cast("array<long>"), lambda use: use < uses)
    return (
        rows.join(starts, ["_source", "_chunk"])
        .withColumn("_at", start)
        .withColumn("taken", F.col("passes") * F.col("size") + straight + around)
        .withColumn("first_word", first)
        .withColumn("shards", F.transform(numbers, shard_of_use))
        .select(*rows.columns[:-4], *made)
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``, a row for each time one is used.

    Documents are used whole: one that the mix takes in part is used once more
    if the part is at least half of it. Documents without words are left out.
    """
    mixed = mix_sources(docs, **settings)
    part = F.col("taken") - F.col("passes") * F.col("size")
    uses = (F.col("passes") + F.when(part * 2 >= F.col("size"), 1).otherwise(0)).cast("int")
    used = mixed.where("size > 0").withColumn("_use", F.explode(F.array_repeat(F.lit(1), uses)))
    return used.select(*docs.columns)
