"""Remove lines that nearly repeat an earlier line of the corpus.

Lines are compared as sets of words, exactly, by a set-similarity join:

1. Lines with equal word sets are taken as one, at their first place.
2. The words of a line are dealt by their hashes into small groups, and the groups
   are put in order of rarity. A word by which two lines differ changes one group,
   so lines that are similar enough share one of their first, rarest groups (the
   prefix) and are listed under these only. Several rare words at once seldom
   meet by chance, which keeps lists short however large the corpus is. Most lists
   hold one line only; a narrow shuffle finds the others. Entries outnumber lines
   many times, so they travel packed, many to a row.
3. In a list, lengths, the places of the shared group and sketches rule out
   nearly all wrong pairs before any pair is made. Lines that meet by chance grow
   with the square of the corpus, so they must not leave the list.
4. Each line's most promising earlier line is verified first. Only lines for
   which it fails go through all their other candidates.

Lines made from one template share all their keys, so a list can hold a large part
of the corpus. Long lists are dealt in parts: lines are first compared inside
their part, where most lines of a template find a match, and only lines without
one are then compared with all parts, each pair of parts in a group of its own.

A frequency table of fixed size gives the order of rarity. Any fixed order gives
the same result, so words that share an entry cost time, not correctness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.hashing import PrefixHashes, mixed, text_blocks, whole_groups, words
from tillcast.llm.storage import recorded_tables, remove_tables, stored, stored_join

# Lines below both are short: they are alike by chance.
MIN_WORDS = 5
MIN_BYTES = 40
PERCENT = 80
TABLE_BITS = 20
# Information of words is counted in this part of a bit.
BIT_PARTS = 64
# Larger sums of information count as this one.
RARITY = 1 << 18
BATCH_ENTRIES = 200_000
# Lines of a list that are compared with each other in one group.
TOGETHER = 5000
SLOT_BITS = 16
# Entries travel in packs, one for each value of a key's first bits, with the next 32 bits of their keys.
# Keys that differ only in later bits become one list, which costs time, not correctness.
PACK_BITS = 12
PACKED_ENTRIES = 1 << 20
ENTRY = np.dtype([("key", "<u4"), ("content", "<i8"), ("place", "u1")])
# Slots of the frequency table that travel in one row.
SLICE = 1 << 14
BATCH_PACKS = 1000
DESCRIBED = ["doc_id", "line", "size", "content", "sketch", "pack", "entries"]
# Words of 64 bits in the sketch of a word set; enough for lines of some 500 different words.
SKETCH_WORDS = 4


def word_hashes(block: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed(PrefixHashes(block).ranges(starts, ends) + (ends - starts).astype(np.uint64))


def table_entry(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def order_inside(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The order by ``owner`` (from 0) and then ``values``, as ``lexsort`` gives it but for equal rows, in less time."""
    order = np.argsort(values)
    own = owner[order]
    # Small integers are sorted by counting.
    return order[np.argsort(own.astype(np.uint16) if own.max(initial=0) < 1 << 16 else own, kind="stable")]


class Lines:
    """Distinct words of the lines in a block of texts, sorted by line."""

    def __init__(self, block: np.ndarray, offsets: np.ndarray):
        starts, ends = words(block, offsets)
        hashes = word_hashes(block, starts, ends)
        breaks = np.union1d(offsets[:-1], np.flatnonzero(block == 10) + 1)
        line = np.searchsorted(breaks, starts, side="right") - 1
        long = np.bincount(line, minlength=len(breaks)) >= MIN_WORDS
        long |= np.bincount(line, ends - starts, minlength=len(breaks)) >= MIN_BYTES
        line, hashes = line[long[line]], hashes[long[line]]
        order = order_inside(line, hashes)
        line, hashes = line[order], hashes[order]
        fresh = np.ones(len(line), dtype=bool)
        fresh[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
        line, hashes = line[fresh], hashes[fresh]
        self.hashes = hashes
        self.first = np.flatnonzero(np.diff(line, prepend=-1))
        self.size = np.diff(self.first, append=len(line))
        own = line[self.first]
        self.text = np.searchsorted(offsets, breaks[own], side="right") - 1
        # Line numbers count from 0 in each text.
        self.number = own - np.searchsorted(breaks, offsets[self.text])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words of each entry of the frequency table occur, in slices of the table."""
    table = np.zeros(1 << TABLE_BITS, dtype=np.int64)
    for batch in batches:
        for _, offsets, block in text_blocks(batch, 1):
            hashes = word_hashes(block, *words(block, offsets))
            table += np.bincount(table_entry(hashes), minlength=len(table))
    yield table_slices(dict(enumerate(table.reshape(-1, SLICE))))


def table_slices(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array([x.tobytes() for x in slices.values()], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([*slices], pa.int64()), counts], ["slice", "words"])


def add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all counts of each slice."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch["slice"].to_pylist(), batch["words"].to_pylist(), strict=True):
            total[number] = total.get(number, 0) + np.frombuffer(counts, dtype=np.int64)
    yield table_slices(total)


def least_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Words that sets of sizes ``a`` and ``b`` must share to be similar enough."""
    return -(-(a + b) * PERCENT // (100 + PERCENT))


def rarest(owner: np.ndarray, tokens: np.ndarray, weight: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``most[i] + 1`` rarest tokens of each line i: (line, token, place from 0)."""
    # Rarity and the first bits of the token in one number: any fixed order will do.
    common = np.uint64(RARITY - 1) - np.minimum(weight, RARITY - 1).astype(np.uint64)
    order = order_inside(owner, common * np.uint64(2**64 // RARITY) | tokens // np.uint64(RARITY))
    owner, tokens = owner[order], tokens[order]
    count = np.bincount(owner, minlength=len(most))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    first = place <= most[owner]
    return owner[first], tokens[first], place[first]


def list_keys(lines: Lines, information: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys under which lines are listed: (line, key, place of the group or word).

    Similar lines must deal their words into equally many groups. The number
    belongs to a range of sizes, from one power of two to the next; a line whose
    partners may be in the next range is listed for that one as well.

    If no group is equal, every group of both lines has a word by which they
    differ, so both have few groups. Such lines are listed under their rarest
    words too.
    """
    largest = lines.size * 100 // PERCENT
    # No similar line differs by more words than this.
    apart = (lines.size + largest) * (100 - PERCENT) // (100 + PERCENT)
    level, reach = np.frexp(lines.size)[1], np.frexp(largest)[1]
    weight = information[table_entry(lines.hashes)]
    found = []
    for step in (0, 1):
        # Very small sets are similar to equal ones only, which need no list.
        used = (level + step <= reach) & (largest > lines.size)
        line = np.repeat(np.flatnonzero(used), lines.size[used])
        own = np.repeat(used, lines.size)
        hashes, bits = lines.hashes[own], weight[own]
        if not len(line):
            continue
        # Somewhat more groups than the largest lines of the range can differ by.
        groups = 3 * ((1 << (level + step).astype(np.int64)) - 1) // 10 + 1
        # Words are sorted by hash, so those of a group stand together.
        group = (hashes >> np.uint64(32)) * groups[line].astype(np.uint64) >> np.uint64(32)
        start = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(group, prepend=group[:1]) != 0))
        tokens = np.add.reduceat(mixed(hashes), start)
        few = (np.bincount(line[start], minlength=len(used)) <= apart)[line]
        for kind, parts in enumerate(
            (
                rarest(line[start], tokens, np.add.reduceat(bits, start), apart),
                rarest(line[few], hashes[few], bits[few], apart),
            )
        ):
            owner, token, place = parts
            salt = (2 * (level[owner] + step) + kind).astype(np.uint64)
            found.append((owner, mixed(token + mixed(salt)), place))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    owner, keys, places = map(np.concatenate, zip(*found, strict=True))
    return owner, keys, places


def sketches(lines: Lines) -> np.ndarray:
    """The parity of each line's words on each of many bits, one row a line. Two sets differ in no more bits than words."""
    bit = np.uint64(1) << (lines.hashes & np.uint64(63))
    own = (lines.hashes >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
    parts = [np.bitwise_xor.reduceat(np.where(own == i, bit, np.uint64(0)), lines.first) for i in range(SKETCH_WORDS)]
    return np.stack(parts, axis=1)


def packed(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """List entries (keys, contents, places) as packs: one row for each value of the keys' first bits."""
    keys, contents, places = map(np.concatenate, zip(*parts, strict=True))
    pack = (keys >> np.uint64(64 - PACK_BITS)).astype(np.uint16)
    order = np.argsort(pack, kind="stable")
    entries = np.empty(len(keys), dtype=ENTRY)
    entries["key"] = (keys[order] >> np.uint64(32 - PACK_BITS)).astype(np.uint32)
    entries["content"] = contents[order]
    # A smaller place rules out fewer pairs.
    entries["place"] = np.minimum(places[order], 255)
    numbers, starts = np.unique(pack[order], return_index=True)
    bounds = np.append(starts, len(keys)).astype(np.int32) * np.int32(ENTRY.itemsize)
    packs = pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(bounds), pa.py_buffer(entries)])
    missing = [pa.nulls(len(numbers), kind) for kind in (*[pa.int64()] * 4, pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays([*missing, pa.array(numbers.astype(np.int32)), packs], DESCRIBED)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries (key, content, place) of packs that come sorted, by key and content. Keys that occur once are left out."""
    for table in whole_groups(batches, "pack", BATCH_PACKS):
        packs = table["entries"].to_pylist()
        entries = np.frombuffer(b"".join(packs), dtype=ENTRY)
        pack = np.repeat(table["pack"].to_numpy().astype(np.uint64), [len(x) // ENTRY.itemsize for x in packs])
        keys = pack << np.uint64(64 - PACK_BITS) | entries["key"].astype(np.uint64) << np.uint64(32 - PACK_BITS)
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        order = order[np.append(same, False) | np.append(False, same)]
        order = order[np.lexsort((entries["content"][order], keys[order]))]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys[order].view(np.int64)),
                pa.array(entries["content"][order]),
                pa.array(entries["place"][order].astype(np.int32)),
            ],
            ["key", "content", "place"],
        )


def describe_lines(information) -> object:
    """A function over batches of (doc_id, text) that describes every line that is not short.

    Rows with a ``pack`` hold list entries, all others a line each.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A set of words is listed once in a partition, however often it occurs there.
        seen: set[int] = set()
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        count = 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, offsets, block in text_blocks(batch, 1):
                lines = Lines(block, offsets)
                if not len(lines.size):
                    continue
                content = np.add.reduceat(mixed(lines.hashes), lines.first)
                bits = pa.array(sketches(lines).view(np.int64).ravel())
                sketch = pa.ListArray.from_arrays(pa.array(np.arange(len(content) + 1, dtype=np.int32) * SKETCH_WORDS), bits)
                fresh = np.zeros(len(content), dtype=bool)
                values, firsts = np.unique(content, return_index=True)
                fresh[[i for value, i in zip(values.tolist(), firsts.tolist(), strict=True) if value not in seen]] = True
                seen.update(values.tolist())
                owner, keys, places = list_keys(lines, information.value)
                listed = fresh[owner]
                waiting.append((keys[listed], content[owner[listed]].view(np.int64), places[listed]))
                count += len(waiting[-1][0])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[first + lines.text]),
                        pa.array(lines.number),
                        pa.array(lines.size),
                        pa.array(content.view(np.int64)),
                        sketch,
                        pa.nulls(len(content), pa.int32()),
                        pa.nulls(len(content), pa.binary()),
                    ],
                    DESCRIBED,
                )
                if count >= PACKED_ENTRIES:
                    yield packed(waiting)
                    waiting, count = [], 0
        if count:
            yield packed(waiting)

    return describe


def shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries (key, content, place), sorted by key and content, of the lists with more than one word set."""
    # The last entry waits for the next batch, which may hold more of its list.
    waiting: list[pa.RecordBatch] = []
    follows = False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*waiting, batch])
        key, content = table["key"].to_numpy(), table["content"].to_numpy()
        fresh = np.ones(len(key), dtype=bool)
        fresh[1:] = (key[1:] != key[:-1]) | (content[1:] != content[:-1])
        own = np.flatnonzero(fresh)
        same = key[own[1:]] == key[own[:-1]]
        shared = np.zeros(len(own), dtype=bool)
        shared[0] = follows
        shared[1:] |= same
        shared[:-1] |= same
        follows = bool(shared[-1])
        yield from table.take(pa.array(own[:-1][shared[:-1]])).to_batches()
        waiting = table.take(pa.array(own[-1:])).combine_chunks().to_batches()
    if follows:
        yield from waiting


def long_lists(entries: DataFrame) -> list[tuple[int, int]]:
    """Ranges of key hashes with lists of more than ``TOGETHER`` lines: (slot, parts to deal them in)."""
    counts = entries.groupBy(slot_of("key").alias("slot")).count().toArrow()
    table = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    table[counts["slot"].to_numpy()] = counts["count"].to_numpy()
    # Short lists fill all slots alike; what is above that comes from long ones.
    parts = -(-(table - int(np.median(table))) // TOGETHER)
    return [(int(slot), int(parts[slot])) for slot in np.flatnonzero(parts > 1)]


def slot_of(key: str) -> Column:
    return F.shiftrightunsigned(key, 64 - SLOT_BITS)


def with_parts(entries: DataFrame, lists: list[tuple[int, int]], name: str) -> DataFrame:
    """``entries`` with the number of parts of their list."""
    if not lists:
        return entries.withColumn(name, F.lit(1))
    parts = entries.sparkSession.createDataFrame(lists, f"_slot long, {name} int")
    found = entries.join(F.broadcast(parts), slot_of("key") == F.col("_slot"), "left").drop("_slot")
    return found.withColumn(name, F.coalesce(name, F.lit(1)))


def inside_parts(entries: DataFrame, lists: list[tuple[int, int]]) -> DataFrame:
    """``entries`` with the parts of long lists as lists of their own."""
    if not lists:
        return entries
    part = F.xxhash64("key", F.pmod("content", "parts"))
    return with_parts(entries, lists, "parts").withColumn("key", F.when(F.col("parts") > 1, part).otherwise(F.col("key"))).drop("parts")


def across_parts(entries: DataFrame, lists: list[tuple[int, int]], asking: list[tuple[int, int]]) -> DataFrame:
    """``entries`` with a list for each part of the lines ``asked`` about and each part of all lines.

    ``asked`` and ``listed`` tell as which of the two an entry is in the list.
    """
    if not lists:
        return entries.withColumn("listed", F.lit(True))
    dealt = with_parts(with_parts(entries, lists, "parts"), asking, "asking")
    row, column = (F.pmod("content", n).cast("int") for n in ("asking", "parts"))
    rows = F.transform(F.sequence(F.lit(0), F.col("asking") - 1), lambda i: F.struct(i.alias("row"), column.alias("column")))
    columns = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(row.alias("row"), i.alias("column")))
    cells = F.when(F.col("asked"), F.array_union(rows, columns)).otherwise(rows)
    group = F.xxhash64("key", "cell.row", "cell.column")
    return (
        dealt.withColumn("cell", F.explode(cells))
        .withColumn("asked", F.col("asked") & (F.col("cell.row") == row))
        .withColumn("listed", F.col("cell.column") == column)
        .withColumn("key", F.when((F.col("parts") > 1) | (F.col("asking") > 1), group).otherwise(F.col("key")))
        .drop("cell", "parts", "asking")
    )


def promising_pairs(every: bool) -> object:
    """A function over list entries sorted by key that gives pairs (later, earlier) worth verifying.

    Without ``every``, each line of a list gives its most promising earlier line
    only, with the number of its candidates in the list. If entries have the
    columns ``asked`` and ``listed``, only pairs of an asked line and an earlier
    listed one count.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", BATCH_ENTRIES):
            key, size, place = (table[c].to_numpy().astype(np.int64) for c in ("key", "size", "place"))
            content = table["content"].to_numpy()
            sketch = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
            # All words of a sketch in one: a quick look before the whole sketch.
            parity = np.bitwise_xor.reduce(sketch, axis=1)
            best, choice = np.full(len(key), 64 * SKETCH_WORDS), np.full(len(key), -1)
            count = np.zeros(len(key), dtype=np.int64)

            def chosen(a: np.ndarray, b: np.ndarray, content=content, count=count) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [pa.array(content[a]), pa.array(content[b]), pa.array(count[a])], ["later", "earlier", "candidates"]
                )

            parted = "asked" in table.column_names
            later = np.flatnonzero(table["asked"].to_numpy()) if parted else np.arange(len(key))
            listed = table["listed"].to_numpy() if parted else np.ones(len(key), dtype=bool)
            found: list[tuple[np.ndarray, np.ndarray]] = []
            waiting, step = 0, 1
            while len(later := later[later >= step]) and len(later := later[key[later] == key[later - step]]):
                earlier = later - step
                need = least_overlap(size[later], size[earlier])
                # Groups before the first shared one differ, each by a word or more.
                before = np.maximum(place[later], place[earlier])
                most = size[later] + size[earlier] - 2 * need
                good = (before <= most) & (np.bitwise_count(parity[later] ^ parity[earlier]) <= most) & listed[earlier]
                a, b, most = later[good], earlier[good], most[good]
                apart = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
                good = apart <= most
                a, b, apart = a[good], b[good], apart[good]
                if every:
                    found.append((a, b))
                    waiting += len(found[-1][0])
                    if waiting >= BATCH_ENTRIES:
                        yield chosen(*map(np.concatenate, zip(*found, strict=True)))
                        found, waiting = [], 0
                else:
                    count[a] += 1
                    nearer = apart <= best[a]
                    best[a[nearer]], choice[a[nearer]] = apart[nearer], b[nearer]
                step += 1
            if not every:
                found = [(np.flatnonzero(choice >= 0), choice[choice >= 0])]
            if found:
                yield chosen(*map(np.concatenate, zip(*found, strict=True)))

    return pairs


def word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of every line of (text, contents) whose word set is in ``contents``."""
    for batch in batches:
        for first, offsets, block in text_blocks(batch, 0):
            lines = Lines(block, offsets)
            if not len(lines.size):
                continue
            contents = np.add.reduceat(mixed(lines.hashes), lines.first).view(np.int64)
            wanted = [set(batch.column(1)[first + i].as_py()) for i in range(len(offsets) - 1)]
            rows = []
            for i, (text, content) in enumerate(zip(lines.text.tolist(), contents.tolist(), strict=True)):
                # A line that a text repeats is given once.
                if content in wanted[text]:
                    wanted[text].remove(content)
                    rows.append(i)
            values = [lines.hashes[lines.first[i] : lines.first[i] + lines.size[i]] for i in rows]
            bounds = np.cumsum([0, *map(len, values)], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, dtype=np.uint64), *values]).view(np.int64)
            found = pa.array(contents[np.array(rows, dtype=np.int64)])
            sets = pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))
            yield pa.RecordBatch.from_arrays([found, sets], ["content", "words"])


def verified(pairs: DataFrame, places: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (later, earlier) whose word sets are similar enough, as a stored table."""
    used = pairs.select(F.col("later").alias("content")).union(pairs.select("earlier")).distinct()
    wanted = places.join(used, "content").select("content", "first.doc_id")
    by_text = wanted.groupBy("doc_id").agg(F.collect_list("content").alias("contents"))
    with recorded_tables() as spent:
        texts = stored_join(docs, by_text, "doc_id", "inner", "lines-wanted").select("text", "contents")
        sets = stored(texts.mapInArrow(word_sets, "content long, words array<long>"), "line-words")
        both = pairs
        for side in ("later", "earlier"):
            both = both.join(sets.select(F.col("content").alias(side), F.col("words").alias(f"{side}_words")), side)
        shared = F.size(F.array_intersect("later_words", "earlier_words"))
        union = F.size("later_words") + F.size("earlier_words") - shared
        # Repeated rows of a document give their lines, and so their pairs, again.
        similar = both.where(shared * 100 >= union * PERCENT).select("later", "earlier").distinct()
    result = stored(similar, "similar-lines")
    remove_tables(docs.sparkSession, spent)
    return result


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove: (doc_id, line), numbered from 0 in their text.

    A line goes if an earlier line, by doc_id and place, has a Jaccard
    similarity of at least ``PERCENT`` % to it as a set of words. Lines with
    fewer than ``MIN_WORDS`` words and ``MIN_BYTES`` bytes in them are never
    removed: such short lines are alike by chance. Null and empty texts have no
    lines with words.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    slices = "slice long, words binary"
    counts = rows.mapInArrow(count_words, slices).repartition("slice").mapInArrow(add_slices, slices).toArrow()
    often = np.zeros(((1 << TABLE_BITS) // SLICE, SLICE), dtype=np.int64)
    for number, words_of in zip(counts["slice"].to_pylist(), counts["words"].to_pylist(), strict=True):
        often[number] = np.frombuffer(words_of, dtype=np.int64)
    often = often.ravel()
    # Rare words fill all entries alike; what is above that comes from frequent ones.
    often = np.maximum(1, often - int(np.median(often)))
    information = np.round(BIT_PARTS * np.log2(often.sum() / often)).astype(np.int32)
    shared = docs.sparkSession.sparkContext.broadcast(information)
    schema = "doc_id long, line long, size long, content long, sketch array<long>, pack int, entries binary"
    with recorded_tables() as described:
        table = stored(rows.mapInArrow(describe_lines(shared), schema), "lines")
    lines = table.where("pack is null")
    first = F.min(F.struct("doc_id", "line", "size", "sketch")).alias("first")
    places = stored(lines.groupBy("content").agg(first), "first-lines")
    numbers = stored(lines.select("doc_id", "line", "content"), "line-numbers")

    packs = table.where("pack is not null").select("pack", "entries").repartition("pack").sortWithinPartitions("pack")
    with recorded_tables() as met:
        entry = "key long, content long, place int"
        shared_keys = stored(packs.mapInArrow(lambda batches: shared_lists(unpacked(batches)), entry), "shared-keys")
    # Entries of lists with one line take most of the table.
    remove_tables(docs.sparkSession, described)
    listed = ("first.doc_id", "first.line", "first.size", "content", "first.sketch", "key", "place")
    entries = stored(shared_keys.join(places, "content").select(*listed), "line-lists")
    remove_tables(docs.sparkSession, met)
    pair = "later long, earlier long, candidates long"

    def candidates(table: DataFrame, every: bool) -> DataFrame:
        ordered = table.repartition("key").sortWithinPartitions("key", "doc_id", "line")
        return ordered.mapInArrow(promising_pairs(every), pair)

    lists = long_lists(entries)
    likely = stored(candidates(inside_parts(entries, lists), every=False), "line-candidates")
    near = verified(likely.select("later", "earlier").distinct(), places, rows)
    # A line whose best candidates failed may still match another one, and a line of a long list one in another part.
    unsure = likely.groupBy("later").agg(F.max("candidates").alias("most")).where("most > 1").select("later")
    if lists:
        parted = with_parts(entries, lists, "parts").where("parts > 1")
        unsure = unsure.union(parted.select(F.col("content").alias("later"))).distinct()
    for every in (False, True) if lists else (True,):
        unsure = stored(unsure.join(near, "later", "left_anti"), "unsure-lines")
        if unsure.isEmpty():
            break
        asked = unsure.select(F.col("later").alias("content"), F.lit(True).alias("asked"))
        asking = entries.join(unsure.select(F.col("later").alias("content")), "content", "left_semi")
        wider = stored_join(entries, asking.select("key").distinct(), "key", "left_semi", "lists-asked")
        wider = wider.join(asked, "content", "left").withColumn("asked", F.coalesce("asked", F.lit(False)))
        rest = candidates(across_parts(wider, lists, long_lists(asking) if lists else []), every)
        rest = stored(rest.select("later", "earlier").distinct(), "line-candidates")
        near = near.union(verified(rest, places, rows))
    similar = near.select(F.col("later").alias("content")).distinct().withColumn("similar", F.lit(True))
    return (
        numbers.join(places.select("content", "first"), "content")
        .join(similar, "content", "left")
        .where(F.col("similar") | (F.col("doc_id") != F.col("first.doc_id")) | (F.col("line") != F.col("first.line")))
        .select("doc_id", "line")
    )


def other_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the lines numbered in ``gone``, in time that grows with the text alone."""

    def left(text: str | None, numbers: np.ndarray | None) -> str | None:
        if text is None or numbers is None:
            return text
        leave = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in leave)

    return pd.Series([left(*row) for row in zip(texts, gone, strict=True)], dtype=object)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_removed_lines``.

    Everything else stays as it is; see ``repeated_lines`` for what counts as
    repeated. Repeated rows of one document lose the same lines.
    """
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    kept = docs.drop("n_removed_lines").join(gone, "doc_id", "left")
    left = F.pandas_udf(other_lines, "string")(F.when(F.col("_gone").isNotNull(), F.col("text")), "_gone")
    return kept.select(
        *(
            F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else c
            for c in docs.columns
            if c != "n_removed_lines"
        ),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed_lines"),
    )
