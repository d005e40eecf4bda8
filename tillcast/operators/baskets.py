"""Sets of items that many baskets hold together.

The search goes by size: two frequent sets that differ only in their last item
form a candidate with one item more, and one pass over the baskets counts all
candidates of a size. Each task packs its baskets into one row of bits an item,
so a candidate costs an ``and`` and a bit count, and returns one count for each.
What is held beside the baskets depends on the number of frequent sets, not on
the number of baskets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.tables import checkpointed

FREQUENT = pa.schema([("items", pa.list_(pa.string())), ("baskets", pa.int64())])

Batches = Iterator[pa.RecordBatch]


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """Every set of ``items`` that at least ``least`` baskets hold, with their number.

    ``baskets`` has one row a basket with the array ``items``, without repeats.
    """
    single = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    table = single.where(F.col("n") >= least).orderBy("item").toArrow()
    items = table["item"].combine_chunks()
    sets, counts = np.arange(len(items)).reshape(-1, 1), table["n"].to_numpy()
    levels = [_named(sets, counts, items)]
    numbered = checkpointed(baskets.mapInArrow(_numbering(items), "items array<int>")) if len(sets) > 1 else None
    while len(sets) > 1:
        pairs = _joined(sets)
        found = numbered.mapInArrow(_counting(sets, pairs), "candidate long, n long").groupBy("candidate").agg(F.sum("n").alias("n"))
        table = found.where(F.col("n") >= least).orderBy("candidate").toArrow()
        first, last = pairs[table["candidate"].to_numpy()].T
        sets, counts = np.hstack([sets[first], sets[last, -1:]]), table["n"].to_numpy()
        levels.append(_named(sets, counts, items))
    return baskets.sparkSession.createDataFrame(pa.concat_tables(levels), "items array<string>, baskets long")


def _named(sets: np.ndarray, counts: np.ndarray, items: pa.Array) -> pa.Table:
    ends = np.arange(len(sets) + 1, dtype=np.int32) * sets.shape[1]
    return pa.table([pa.ListArray.from_arrays(ends, items.take(pa.array(sets.ravel()))), counts], schema=FREQUENT)


def _joined(sets: np.ndarray) -> np.ndarray:
    """Pairs of rows, in order, whose sets differ only in the last item; ``sets`` is sorted."""
    new = np.append(np.any(sets[1:, :-1] != sets[:-1, :-1], axis=1), True)
    stops = np.flatnonzero(new) + 1
    rows = np.arange(len(sets))
    partners = stops[np.searchsorted(stops, rows, side="right")] - rows - 1
    first = np.repeat(rows, partners)
    return np.column_stack([first, first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners)])


def _numbering(items: pa.Array) -> Callable[[Batches], Batches]:
    """Baskets with the numbers of their frequent items; those with fewer than two are left out."""

    def number(batches: Batches) -> Batches:
        for batch in batches:
            baskets = batch.column(0)
            found = pc.index_in(baskets.flatten(), value_set=items)
            known = pc.is_valid(found)
            basket = pc.list_parent_indices(baskets).filter(known).to_numpy()
            sizes = np.bincount(basket, minlength=len(baskets))
            several = sizes > 1
            ends = np.append(0, np.cumsum(sizes[several])).astype(np.int32)
            numbers = found.filter(known).filter(pa.array(several[basket]))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, numbers)], ["items"])

    return number


def _counting(sets: np.ndarray, pairs: np.ndarray) -> Callable[[Batches], Batches]:
    """How many baskets of a task hold each candidate: a set of ``pairs`` and the last item of its partner."""
    starts = np.flatnonzero(np.append(True, pairs[1:, 0] != pairs[:-1, 0])) if len(pairs) else []

    def count(batches: Batches) -> Batches:
        totals = np.zeros(len(pairs), np.int64)
        for batch in batches:
            baskets = batch.column(0)
            held = np.zeros((sets.max() + 1, -(-len(baskets) // 64) * 64), bool)
            numbers, basket = baskets.flatten().to_numpy(), pc.list_parent_indices(baskets).to_numpy()
            used = numbers < len(held)
            held[numbers[used], basket[used]] = True
            bits = np.packbits(held, axis=1).view(np.uint64)
            for start, stop in zip(starts, [*starts[1:], len(pairs)]):
                together = np.bitwise_and.reduce(bits[sets[pairs[start, 0]]])
                more = bits[sets[pairs[start:stop, 1], -1]]
                totals[start:stop] += np.bitwise_count(more & together).sum(axis=1, dtype=np.int64)
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["candidate", "n"])

    return count
