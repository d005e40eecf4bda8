"""Frequent baskets against counting every set of items."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillcast.operators import baskets as sets_of
from tillcast.operators.sales import frequent_baskets


@pytest.mark.parametrize("invoices", [1, 100, 101, 700])
def test_frequent_baskets_equal_counting_all_sets(spark, invoices):
    draw = random.Random(invoices)
    baskets = {f"{i}": set(draw.sample("ABCDEFGHijkl", draw.choice([1, 2, 3, 7]))) for i in range(invoices)}
    lines = [(invoice, item) for invoice, items in baskets.items() for item in [*items, *items]]
    lines += [("C1", "A"), (None, "A"), ("c1", "Z"), ("c1", "POST")]
    baskets["c1"] = {"Z", "POST"}
    counts = Counter(
        found for items in baskets.values() for n in range(1, len(items) + 1) for found in itertools.combinations(sorted(items), n)
    )
    expected = {k: n for k, n in counts.items() if 100 * n >= len(baskets)}
    rows = frequent_baskets(spark.createDataFrame(lines, "invoice string, stock_code string")).collect()
    assert len(rows) == len(expected)
    assert {tuple(r["items"]): r["baskets"] for r in rows} == expected
    assert all(r["item_count"] == len(r["items"]) and r["support"] == r["baskets"] / len(baskets) for r in rows)


def test_no_invoices_have_no_baskets(spark):
    assert frequent_baskets(spark.createDataFrame([("C1", "A")], "invoice string, stock_code string")).count() == 0


def test_a_task_returns_one_count_for_each_candidate_however_many_baskets_it_reads():
    # Made-up baskets of the items 0, 1 and 2.
    batch = pa.RecordBatch.from_pydict({"items": pa.array([[0, 1], [1, 2], [0, 1, 2]], pa.list_(pa.int32()))})
    singles = np.array([[0], [1], [2]])
    pairs = sets_of._joined(singles)
    assert pairs.tolist() == [[0, 1], [0, 2], [1, 2]]
    (counts,) = sets_of._counting(singles, pairs)(iter([batch] * 1000))
    assert counts.to_pydict() == {"candidate": [0, 1, 2], "n": [2000, 1000, 2000]}
