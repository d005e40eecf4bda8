"""Remove passages that occur more than once, to the byte.

A byte is removed if a window of ``WINDOW`` bytes around it also starts
somewhere else, in the same document or another. Comparing every window would
make a row for every byte, so windows are first gathered into fragments:

1. In every window, the smallest hash among its short byte ranges names an
   anchor. Equal windows have equal anchors at equal places, and neighbouring
   windows mostly share theirs; such a run of windows is one fragment.
2. A fragment that occurs twice as a whole is repeated as a whole. This settles
   copies and the inside of long passages.
3. What is left are different fragments around equal anchors, mostly at the
   edges of passages. They are suffix-sorted from the anchor on, and from the
   anchor back: a merge sort compares two suffixes by binary search for their
   longest common extension, with hashes of prefixes. Common lengths of
   neighbours in the sorted order, read from the bytes themselves, tell for
   every window whether another fragment has it too.

Anchors with very many different fragments are not gathered in one task; their
windows are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.hashing import PrefixHashes, mixed, text_blocks, whole_groups
from tillcast.llm.storage import stored

WINDOW = 400
ANCHOR = 100
POSITION_BITS = 28
# Fragments around one anchor that are sorted together in a task.
TOGETHER = 20_000
BATCH_FRAGMENTS = 4_000


def smallest_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbouring values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def fragments(block: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fragments of the texts in ``block``: text, start in it, length, anchor hash, anchor's place, content hash."""
    if len(block) < WINDOW:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    hashes = PrefixHashes(block)
    places = np.arange(len(block) - ANCHOR + 1)
    anchors = mixed(hashes.ranges(places, places + ANCHOR))
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = smallest_in_windows((anchors & ~low) | places.astype(np.uint64), WINDOW - ANCHOR + 1)
    at = (least & low).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(len(at)), side="right") - 1
    inside = np.arange(len(at)) + WINDOW <= offsets[text + 1]
    first = inside.copy()
    first[1:] &= (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    last = inside.copy()
    last[:-1] &= (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | ~inside[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + WINDOW
    own, place = text[starts], at[starts]
    shape = (ends - starts).astype(np.uint64) << np.uint64(32) | (place - starts).astype(np.uint64)
    content = mixed(hashes.ranges(starts, ends) + mixed(shape))
    return own, starts - offsets[own], ends - starts, anchors[place].view(np.int64), place - starts, content.view(np.int64)


def find_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column(0).to_numpy()
        for first, offsets, block in text_blocks(batch, 1):
            own, *columns = fragments(block, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[first + own]), *map(pa.array, columns)],
                ["row", "start", "length", "anchor", "place", "content"],
            )


class Suffixes:
    """Suffixes of fragments in one block of bytes, sorted inside groups."""

    def __init__(self, block: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray):
        """``groups`` are sorted: members of a group follow each other."""
        self.block, self.starts, self.lengths = block, starts, lengths
        self.hashes = PrefixHashes(block)
        fresh = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
        sizes = np.diff(fresh, append=len(groups))
        self.group_start = np.repeat(fresh, sizes)
        self.group_size = np.repeat(sizes, sizes)
        self.order = self._sorted()
        self.common = self._common()

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common extension of suffixes ``a`` and ``b``, by binary search over prefix hashes."""
        starts_a, starts_b = self.starts[a], self.starts[b]
        low, high = np.zeros(len(a), dtype=np.int64), np.minimum(self.lengths[a], self.lengths[b])
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            same = self.hashes.ranges(starts_a, starts_a + middle) == self.hashes.ranges(starts_b, starts_b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` comes before ``b``; equal ones and beginnings go by length, then number."""
        common = self.extension(a, b)
        inside = (common < self.lengths[a]) & (common < self.lengths[b])
        last = len(self.block) - 1
        byte_a = self.block[np.minimum(self.starts[a] + common, last)]
        byte_b = self.block[np.minimum(self.starts[b] + common, last)]
        shorter = (self.lengths[a] < self.lengths[b]) | ((self.lengths[a] == self.lengths[b]) & (a < b))
        return np.where(inside, byte_a < byte_b, shorter)

    def _sorted(self) -> np.ndarray:
        """Merge sort of all groups side by side: each turn merges pairs of sorted runs."""
        order = np.arange(len(self.starts))
        inside = order - self.group_start
        width = 1
        while width < self.group_size.max(initial=1):
            # A suffix moves up by the suffixes of the other run that come before it.
            run = inside // width
            other = self.group_start + (run ^ 1) * width
            stop = np.minimum(other + width, self.group_start + self.group_size)
            active = np.flatnonzero(other < stop)
            low, high = other[active], stop[active]
            own = order[active]
            while (open_ := low < high).any():
                middle = (low + high) >> 1
                smaller = np.zeros(len(low), dtype=bool)
                smaller[open_] = self.before(order[middle[open_]], own[open_])
                low, high = np.where(open_ & smaller, middle + 1, low), np.where(open_ & ~smaller, middle, high)
            target = np.arange(len(order))
            pair = self.group_start[active] + run[active] // 2 * 2 * width
            target[active] = pair + inside[active] % width + low - other[active]
            merged = np.empty_like(order)
            merged[target] = order
            order = merged
            width *= 2
        return order

    def _common(self) -> np.ndarray:
        """Bytes that each sorted suffix has in common with the one before it; -1 at the start of a group."""
        out = np.full(len(self.order), -1, dtype=np.int64)
        rows = np.flatnonzero(np.arange(len(self.order)) != self.group_start)
        steps = np.arange(WINDOW + 1)
        last = len(self.block) - 1
        for part in np.array_split(rows, len(rows) // 2048 + 1):
            a, b = self.order[part - 1], self.order[part]
            same = self.block[np.minimum(self.starts[a, None] + steps, last)] == self.block[np.minimum(self.starts[b, None] + steps, last)]
            same[:, -1] = False
            out[part] = np.minimum(same.argmin(axis=1), np.minimum(self.lengths[a], self.lengths[b]))
        return out

    def classes(self, length: int) -> np.ndarray:
        """A number for each suffix, the same for those in a group that share their first ``length`` bytes."""
        out = np.empty(len(self.order), dtype=np.int64)
        out[self.order] = np.cumsum(self.common < length)
        return out


def repeated_windows(texts: list[bytes], places: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that two fragments of a group share: (fragment, start of the window in it).

    ``places`` are the anchors' places. A window that holds ``back`` bytes before
    the anchor is shared if both the bytes before and those after it are.
    """
    lengths = np.array([len(t) for t in texts])
    block = np.frombuffer(b"".join(texts), dtype=np.uint8)
    starts = np.cumsum(lengths) - lengths
    after = Suffixes(block, starts + places, lengths - places, groups)
    before = Suffixes(block[::-1], len(block) - starts - places, places, groups)
    found_rows, found_starts = [], []
    for back in range(int(places.max(initial=0)) + 1):
        rows = np.flatnonzero((back <= places) & (places - back + WINDOW <= lengths))
        if not len(rows):
            continue
        key = after.classes(WINDOW - back)[rows] * (len(texts) + 1) + before.classes(back)[rows]
        order = np.argsort(key, kind="stable")
        same = np.diff(key[order]) == 0
        shared = np.zeros(len(rows), dtype=bool)
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        found_rows.append(rows[shared])
        found_starts.append(places[rows[shared]] - back)
    return np.concatenate([np.zeros(0, np.int64), *found_rows]), np.concatenate([np.zeros(0, np.int64), *found_starts])


def runs_of_windows(rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows joined: (row, start, end)."""
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    fresh = np.ones(len(rows), dtype=bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(rows))[: len(first)] - 1
    return rows[first], starts[first], starts[last] + WINDOW


def compare_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated parts of the unsettled fragments; rows come sorted by anchor."""

    def compared(table: pa.Table) -> pa.RecordBatch:
        rows, starts = repeated_windows(
            table["part"].to_pylist(), table["place"].to_numpy().astype(np.int64), table["anchor"].to_numpy()
        )
        unsettled = ~table["settled"].to_numpy(zero_copy_only=False)
        rows, starts, ends = runs_of_windows(rows[unsettled[rows]], starts[unsettled[rows]])
        base = table["start"].to_numpy()[rows]
        return pa.RecordBatch.from_arrays(
            [pa.array(table["row"].to_numpy()[rows]), pa.array(base + starts), pa.array(base + ends)], ["row", "start", "end"]
        )

    yield from map(compared, whole_groups(batches, "anchor", BATCH_FRAGMENTS))


def count_windows(parts: DataFrame) -> DataFrame:
    """Repeated windows of unsettled fragments, found by counting every window."""
    size = F.length("part")
    windows = parts.select(
        "row", "start", "settled", "part", F.explode(F.sequence(F.lit(0), size - WINDOW)).alias("at")
    ).withColumn("window", F.substring("part", F.col("at") + 1, F.lit(WINDOW)))
    windows = windows.select(
        "row",
        (F.col("start") + F.col("at")).alias("start"),
        "settled",
        F.xxhash64("window").alias("x"),
        F.xxhash64(F.lit(1), "window").alias("y"),
    )
    often = windows.groupBy("x", "y").agg(F.count("*").alias("n")).where("n > 1").select("x", "y")
    found = windows.where("not settled").join(often, ["x", "y"])
    return found.select("row", "start", (F.col("start") + WINDOW).alias("end"))


def repeated_spans(rows: DataFrame) -> DataFrame:
    """Repeated byte ranges of the texts in ``rows`` (row, text): (row, start, end); ranges may overlap."""
    schema = "row long, start long, length long, anchor long, place long, content long"
    found = stored(rows.mapInArrow(find_fragments, schema), "passage-fragments")
    distinct = stored(
        found.groupBy("anchor", "content").agg(
            F.count("*").alias("copies"), F.min(F.struct("row", "start", "length", "place")).alias("first")
        ),
        "distinct-fragments",
    )
    whole = found.join(distinct.where("copies > 1").select("content"), "content", "left_semi")
    settled = whole.select("row", "start", (F.col("start") + F.col("length")).alias("end"))

    around = (
        distinct.groupBy("anchor")
        .agg(F.count("*").alias("fragments"), F.min("copies").alias("least"))
        .where("fragments > 1 and least = 1")
    )
    wanted = (
        distinct.join(around, "anchor")
        .select("first.*", "anchor", "fragments", (F.col("copies") > 1).alias("settled"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "length", "place", "anchor", "fragments", "settled")).alias("wanted"))
    )
    parts = stored(
        rows.join(wanted, "row")
        .select("row", F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("w"))
        .select(
            "row",
            "w.*",
            F.substring("text", F.col("w.start").cast("int") + 1, F.col("w.length").cast("int")).alias("part"),
        ),
        "passage-edges",
    )
    sorted_parts = parts.where(F.col("fragments") <= TOGETHER).repartition("anchor").sortWithinPartitions("anchor")
    edges = sorted_parts.mapInArrow(compare_fragments, "row long, start long, end long")
    return settled.union(edges).union(count_windows(parts.where(F.col("fragments") > TOGETHER)))


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the byte ranges in the last column out of the texts in the column before."""
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, ranges in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1), strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if ranges.is_valid:
                own = ranges.values
                np.add.at(change, own.field("start").to_numpy(), 1)
                np.add.at(change, own.field("end").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0)
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            [*batch.schema.names[:-2], "n_removed", "n_spans", "kept"],
        )


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without repeated passages: (doc_id, n_bytes, n_removed, n_spans, kept).

    Texts are taken as UTF-8 bytes and judged as they come, not after removals;
    ``kept`` holds the remaining bytes, which may start or end inside a
    character. Null texts are empty; texts shorter than the window stay whole.
    A repeated row is a repetition of its text. Other columns are not looked at.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows.select("row", "text")).groupBy("row").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )
    own = rows.join(spans, "row", "left").select(
        F.col("doc_id").cast("long"), F.octet_length("text").cast("long").alias("n_bytes"), "text", "ranges"
    )
    return own.mapInArrow(cut_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
