"""Link near-duplicate vectors found by lattice hashing.

Unit vectors are projected at random to a few dimensions and moved to the
nearest points of the E8 lattice, the densest packing in eight dimensions; a few
lattice points side by side name a cell. Vectors that are close mostly share a
cell, or lie in neighbouring ones, so every vector is entered at its own cell
and searched for at its own and the nearest neighbouring cells, in several
tables with projections of their own. Each candidate pair's cosine is then
computed in double precision, so no pair below the threshold is linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import components
from tillcast.llm.hashing import mixed
from tillcast.llm.storage import stored

# Share of the pairs exactly at the threshold that may be missed.
MISSED = 1 / 2000
PROBES = 6
CELL = 0.55


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point, doubled to be whole, of each row of eight numbers."""
    best = None
    for shift in (0.0, 0.5):
        moved = points - shift
        whole = np.rint(moved)
        off = moved - whole
        # The coordinates' sum must be even: turn the one that rounding moved most.
        worst = np.abs(off).argmax(axis=1)
        rows = np.flatnonzero(whole.sum(axis=1) % 2 != 0)
        column = worst[rows]
        whole[rows, column] += np.where(off[rows, column] >= 0, 1, -1)
        whole += shift
        distance = ((points - whole) ** 2).sum(axis=1)
        if best is None:
            best, least = whole, distance
        else:
            best = np.where((distance < least)[:, None], whole, best)
    return np.rint(best * 2).astype(np.int64)


def e8_neighbours() -> np.ndarray:
    """The 240 shortest lattice vectors, doubled."""
    signs = np.array(np.meshgrid(*[[-1, 1]] * 8)).reshape(8, -1).T
    halves = signs[(signs < 0).sum(axis=1) % 2 == 0]
    pairs = [
        a * 2 * np.eye(8, dtype=int)[i] + b * 2 * np.eye(8, dtype=int)[j]
        for i in range(8)
        for j in range(i)
        for a in (-1, 1)
        for b in (-1, 1)
    ]
    return np.concatenate([halves, np.array(pairs)])


def cells(vectors: np.ndarray, table: int, blocks: int, probes: int = PROBES, seed: int = 11) -> np.ndarray:
    """Hashed cells of unit ``vectors`` in one table: their own first, then the nearest neighbours."""
    draw = np.random.default_rng([seed, table])
    around = e8_neighbours()
    weights = mixed(draw.integers(1, 2**63, 8 * blocks, dtype=np.uint64)) | np.uint64(1)
    own, steps, costs = np.zeros(len(vectors), dtype=np.uint64), [], []
    for block in range(blocks):
        places = vectors @ draw.standard_normal((vectors.shape[1], 8)) * CELL
        points = nearest_e8(places)
        part = weights[8 * block : 8 * block + 8]
        own += (points.astype(np.uint64) * part).sum(axis=1, dtype=np.uint64)
        # Distance to a neighbouring point beyond that to the own point.
        cost = (around**2).sum(axis=1) / 4 - (places - points / 2) @ around.T
        near = np.argpartition(cost, probes, axis=1)[:, :probes]
        costs.append(np.take_along_axis(cost, near, axis=1))
        steps.append((around.astype(np.uint64) * part).sum(axis=1, dtype=np.uint64)[near])
    cost, step = np.concatenate(costs, axis=1), np.concatenate(steps, axis=1)
    chosen = np.take_along_axis(step, np.argpartition(cost, probes, axis=1)[:, :probes], axis=1)
    return mixed(np.concatenate([own[:, None], own[:, None] + chosen], axis=1) + np.uint64(table))


def lattice_points(count: int) -> int:
    """How many lattice points name a cell, so that cells of ``count`` vectors stay small."""
    return max(2, int(np.ceil(np.log(max(2, count)) / np.log(240) - 0.2)))


def tables_needed(blocks: int, cosine: float) -> int:
    """Tables that together miss at most ``MISSED`` of the pairs with this ``cosine``.

    The chance that one table finds a pair depends on nothing but the cosine and
    the number of lattice points, so it is measured on random pairs.
    """
    draw = np.random.default_rng(5)
    one, side = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in draw.standard_normal((2, 2000, 64)))
    side -= (side * one).sum(axis=1, keepdims=True) * one
    other = cosine * one + np.sqrt(max(0.0, 1 - cosine**2)) * side / np.linalg.norm(side, axis=1, keepdims=True)
    found = []
    for table in range(10):
        a, b = cells(one, table, blocks), cells(other, table, blocks)
        found.append((a == b[:, :1]).any(axis=1) | (b == a[:, :1]).any(axis=1))
    share = np.clip(np.mean(found), 1 / np.size(found), 1 - MISSED)
    return int(np.ceil(np.log(MISSED) / np.log(1 - share)))


def unit_vectors(lists: pa.Array) -> np.ndarray:
    """The lists, which hold equally many finite numbers that are not all 0, as rows of length 1."""
    table = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(lists), -1)
    # Scaling first keeps very large and very small numbers exact.
    table = table / np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def vector_links(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Pairs (a, b), a < b, of ``vectors`` (id, vector) whose cosine is at least ``cosine``.

    Vectors must be comparable (see ``comparable``). A cell is named by more
    lattice points when there are more vectors, which keeps cells small at any
    size. A table then finds fewer pairs, so there are more tables: pairs exactly
    at the threshold are missed about once in two thousand, closer ones less.
    """
    blocks = lattice_points(vectors.count())
    tables = tables_needed(blocks, cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                table = unit_vectors(part.column(1))
                for number in range(tables):
                    found = cells(table, number, blocks)
                    own = np.zeros(found.shape, dtype=bool)
                    own[:, 0] = True
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(part.column(0).to_numpy(), found.shape[1])),
                            pa.array(found.ravel().view(np.int64)),
                            pa.array(own.ravel()),
                        ],
                        ["id", "cell", "own"],
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.einsum("ij,ij->i", unit_vectors(batch.column(2)), unit_vectors(batch.column(3))) >= cosine
            yield batch.select(["a", "b"]).filter(pa.array(near))

    placed = stored(vectors.mapInArrow(place, "id long, cell long, own boolean"), "vector-cells")
    entered = placed.where("own").select("cell", F.col("id").alias("entered"))
    pairs = (
        placed.join(entered, "cell")
        .where("id <> entered")
        .select(F.least("id", "entered").alias("a"), F.greatest("id", "entered").alias("b"))
        .distinct()
    )
    sides = [vectors.select(F.col("id").alias(x), F.col("vector").alias(f"vector_{x}")) for x in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "vector_a", "vector_b")
    return stored(both.mapInArrow(compare, "a long, b long"), "vector-links")


def comparable(vectors: DataFrame) -> DataFrame:
    """``vectors`` without those that have no direction: null or empty, all 0, or with a null or non-finite number."""
    return vectors.where(
        (F.size("vector") > 0)
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0)
    )


def linked_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links and groups of near-duplicate vectors: (id, n_links, component_id).

    ``vectors`` has an integer ``id`` and a list ``vector``; other columns are
    ignored. ``n_links`` counts the other vectors linked directly, and
    ``component_id`` is the smallest id reachable over links. Equal vectors are
    linked with each other and compared with others once. A vector without a
    direction has no links, and vectors of different lengths are not compared.
    """
    own = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>"))
    groups = stored(
        comparable(own).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors"
    )
    sizes = [r[0] for r in groups.select(F.size("vector")).distinct().collect()]
    links = groups.sparkSession.createDataFrame([], "a long, b long")
    for size in sizes:
        same = groups.where(F.size("vector") == size).select(F.col("first").alias("id"), "vector")
        links = links.union(vector_links(same, cosine))
    copies = groups.select("first", "copies")
    both = links.union(links.select("b", "a"))
    near = both.join(copies, both["b"] == copies["first"]).groupBy("a").agg(F.sum("copies").alias("near"))
    found = (
        groups.join(near, groups["first"] == near["a"], "left")
        .join(components(links), F.col("first") == F.col("id"), "left")
        .select(
            F.col("vector").alias("_vector"),
            (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    return own.join(found, own["vector"] == found["_vector"], "left").select(
        own["id"], F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", own["id"]).alias("component_id")
    )
