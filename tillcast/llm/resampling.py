"""Draw documents that resemble a target collection, by importance resampling.

Every run of one to three words is a feature, and the CRC-32 of its text puts it
in one of a fixed number of buckets. A bucket that is more common in the target
texts than in the corpus has a positive gain; a document weighs the sum of the
gains of its features. Random noise of the Gumbel distribution on the weights
makes the highest scores a weighted sample without replacement.

Most words of a text are few different ones. The checksums of the most frequent
words, and of all pairs of the very most frequent, are computed once and sent to
the tasks; other words and runs get their checksum where they occur. Both ways
give the same value, so the choice of words decides nothing but the speed. The
checksum of a run follows from those of its words, since appending bytes to a
text changes its CRC by a linear step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.hashing import text_blocks, words
from tillcast.llm.storage import stored
from tillcast.operators.ranking import global_position

BUCKETS = 10_000
FREQUENT_WORDS = 8192
# A word that makes up one in this many of all words does so in one block of texts at least.
RAREST = 20_000
# Pairs of this many most frequent words have their checksums in a table of four bytes each.
PAIRED_WORDS = 512

# Bytes as they count in words: A-Z in lower case, and every other ASCII character but 0-9 and a-z a space.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[65:91] += 32
WORD_BYTES[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def _shifted(crc: np.ndarray, table: np.ndarray, size: np.ndarray | int = 0) -> np.ndarray:
    """A linear step on ``crc``, read byte by byte from ``table[size]``."""
    return (
        table[size, 0, crc & 255] ^ table[size, 1, crc >> 8 & 255] ^ table[size, 2, crc >> 16 & 255] ^ table[size, 3, crc >> 24]
    )


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """Steps for 0 to 63 appended bytes, and for 64, 128, 256 ... bytes."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)
    few = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(64):
        few.append(few[-1] >> 8 ^ one[few[-1] & 255])
    many = [few.pop()]
    for _ in range(25):
        many.append(_shifted(many[-1], many[-1][None]))
    return np.stack(few), np.stack(many)


FEW, MANY = _steps()


def joined(crc: np.ndarray, following: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRCs of texts continued by texts with the CRCs ``following`` and ``size`` bytes."""
    crc = _shifted(crc, FEW, size & 63)
    longest = int(size.max(initial=0)) >> 6
    for k in range(longest.bit_length()):
        long = np.flatnonzero(size >> (6 + k) & 1)
        crc[long] = _shifted(crc[long], MANY, k)
    return crc ^ following


def checksums(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """CRCs of words, and of the words after a space."""
    return tuple(np.array([zlib.crc32(w, start) for w in texts], dtype=np.uint32) for start in (0, zlib.crc32(b" ")))


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words with their checksums, and the checksums of pairs of the first ones."""

    words: pa.Array
    alone: np.ndarray
    after: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, frequent: list[bytes]) -> Vocabulary:
        alone, after = checksums(frequent)
        top = min(PAIRED_WORDS, len(frequent))
        sizes = np.array([len(w) + 1 for w in frequent[:top]], dtype=np.int64)
        pairs = joined(np.repeat(alone[:top], top), np.tile(after[:top], top), np.tile(sizes, top))
        return cls(pa.array(frequent, pa.large_binary()), alone, after, pairs.reshape(top, top))

    def of_words(self, found: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in the vocabulary (-1: none) and both checksums of every word."""
        place = pc.fill_null(pc.index_in(found, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        rare = np.flatnonzero(place < 0)
        tail = found.take(pa.array(rare)).dictionary_encode()
        alone, after = (np.zeros(len(found), dtype=np.uint32) for _ in range(2))
        head = np.flatnonzero(place >= 0)
        alone[head], after[head] = self.alone[place[head]], self.after[place[head]]
        which = tail.indices.to_numpy()
        alone[rare], after[rare] = (known[which] for known in checksums(tail.dictionary.to_pylist()))
        return place, alone, after

    def of_pairs(self, place: np.ndarray, alone: np.ndarray, after: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Checksum of every word with the next one."""
        first, second = place[:-1], place[1:]
        known = (first >= 0) & (second >= 0) & (first < len(self.pairs)) & (second < len(self.pairs))
        out = np.empty(len(first), dtype=np.uint32)
        out[known] = self.pairs[first[known], second[known]]
        rest = np.flatnonzero(~known)
        out[rest] = joined(alone[rest], after[rest + 1], sizes[rest + 1])
        return out


def block_words(block: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of a block of texts, and the number of the first word of each text and of the end."""
    block = WORD_BYTES[block]
    starts, ends = words(block, offsets)
    sizes = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=sizes[1:])
    letters = block[block != 0x20]
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(sizes), pa.py_buffer(letters)])
    return found, np.searchsorted(starts, offsets)


def features(found: pa.Array, firsts: np.ndarray, vocabulary: Vocabulary) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two and three words: the numbers of their first words, and their buckets."""
    place, alone, after = vocabulary.of_words(found)
    # Bytes that a word adds to a run: a space and its own.
    sizes = np.diff(np.frombuffer(found.buffers()[1], dtype=np.int64)[: len(found) + 1]) + 1
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    out = [(np.arange(len(found)), alone % BUCKETS)]
    if len(found) > 1:
        pairs = vocabulary.of_pairs(place, alone, after, sizes)
        whole = np.flatnonzero(text[:-1] == text[1:])
        out.append((whole, pairs[whole] % BUCKETS))
        whole = np.flatnonzero(text[:-2] == text[2:])
        out.append((whole, joined(pairs[whole], after[whole + 2], sizes[whole + 2]) % BUCKETS))
    return out


def frequent_words(docs: DataFrame) -> list[bytes]:
    """The most frequent words of all texts, at most ``FREQUENT_WORDS``.

    Blocks of texts report only words that are frequent in them, so what is
    gathered hardly grows with the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, block in text_blocks(batch, 0):
                found = block_words(block, offsets)[0]
                counted = found.value_counts()
                counted = counted.filter(pc.greater_equal(pc.multiply(counted.field("counts"), RAREST), len(found)))
                yield pa.record_batch([counted.field("values").cast(pa.binary()), counted.field("counts")], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    # Very long words would make the table large.
    top = counts.where(F.octet_length("word") < 64).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    return [bytes(row["word"]) for row in top.collect()]


def bucket_counts(docs: DataFrame, vocabulary, name: str) -> DataFrame:
    """(bucket, ``name``): features of all texts in every bucket that has any."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, offsets, block in text_blocks(batch, 0):
                for _, buckets in features(*block_words(block, offsets), vocabulary.value):
                    total += np.bincount(buckets, minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.record_batch([pa.array(filled), pa.array(total[filled])], ["bucket", name])

    counts = docs.select("text").mapInArrow(count, f"bucket bigint, {name} bigint")
    return counts.groupBy("bucket").agg(F.sum(name).alias(name))


def bucket_gains(docs: DataFrame, target: DataFrame, vocabulary) -> np.ndarray:
    """Gain of each bucket: a thousand times the log of its share in ``target`` over that in ``docs``, floored."""
    every = docs.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket")
    found = every.join(bucket_counts(docs, vocabulary, "s"), "bucket", "left").join(bucket_counts(target, vocabulary, "t"), "bucket", "left")
    # A fixed number of rows.
    rows = found.select("bucket", *(F.coalesce(c, F.lit(0)).alias(c) for c in "st")).collect()
    s, t = np.zeros((2, BUCKETS), dtype=np.int64)
    for row in rows:
        s[row["bucket"]], t[row["bucket"]] = row["s"], row["t"]
    share = (t + 1.0) * (s.sum() + float(BUCKETS)) / ((s + 1.0) * (t.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weighed(docs: DataFrame, vocabulary, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, block in text_blocks(batch, 1):
                found, firsts = block_words(block, offsets)
                own = np.zeros((2, len(found) + 1), dtype=np.int64)
                for start, buckets in features(found, firsts, vocabulary.value):
                    own[0, start + 1] += 1
                    own[1, start + 1] += gains[buckets]
                n, weight = np.diff(own.cumsum(axis=1)[:, firsts])
                ids = batch.column(0).slice(first, len(n))
                yield pa.record_batch([ids, *map(pa.array, (np.diff(firsts), n, weight))], names)

    names = ["doc_id", "n_words", "n_features", "weight"]
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {key}, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number that ``seed`` and ``key`` decide, floored."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` percent of the longer ones.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns
    are ignored. The result has doc_id, n_words, n_features, weight, score and
    rank: 1 for the highest score drawn and so on, null for documents that are not
    drawn. Only documents of at least ``min_words`` words can be drawn, and
    ``percent`` is of their number, rounded down. Equal scores: the smaller id
    comes first. Null and empty texts have no features and weigh 0. Repeated rows
    are drawn each on its own. Empty tables are allowed: without target texts,
    every gain comes from the corpus alone, and no documents give no rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.of(frequent_words(docs)))
    scored = weighed(docs, vocabulary, bucket_gains(docs, target, vocabulary)).withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    )
    scored = stored(scored.withColumn("_drawable", F.when(F.col("n_words") >= min_words, F.col("score"))), "scores")
    drawn = scored.agg(F.count("_drawable")).first()[0] * percent // 100
    # Documents that are too short have no drawable score and come last.
    ranked = global_position(scored, "_drawable", "rank", descending=True, tiebreak=("doc_id",))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("_drawable")
