"""Metrics and ranking against brute force on small made-up data with ties."""

from __future__ import annotations

import random

import pytest

from tillcast.operators import metrics
from tillcast.operators.ranking import global_position


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed,levels", [(1, 3), (2, 20), (3, 1000)])
def test_exact_auc_matches_pairwise_count(spark, seed, levels):
    rnd = random.Random(seed)
    pairs = [(float(rnd.randrange(levels)), int(rnd.random() < 0.3)) for _ in range(400)]
    df = spark.createDataFrame(pairs, "score double, label int")
    row = metrics.exact_auc(df, "score", buckets=8).first()
    assert row["rows"] == 400
    assert row["positives"] == sum(y for _, y in pairs)
    assert row["auc"] == pytest.approx(brute_auc(pairs), abs=1e-12)


def test_auc_is_null_without_negatives(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "score double, label int")
    assert metrics.exact_auc(df, "score").first()["auc"] is None
    assert metrics.approx_auc(df, "score").first()["auc"] is None


def test_approx_auc_close_to_exact(spark):
    rnd = random.Random(5)
    pairs = [(rnd.random(), int(rnd.random() < 0.4)) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "score double, label int")
    exact = metrics.exact_auc(df, "score").first()["auc"]
    assert abs(metrics.approx_auc(df, "score", num_bins=1000).first()["auc"] - exact) < 0.01


def test_accuracy(spark):
    df = spark.createDataFrame([(1, 1), (0, 1), (0, 0), (1, 0), (1, 1)], "prediction int, label int")
    row = metrics.accuracy(df, "prediction").first()
    assert (row["rows"], row["correct"]) == (5, 3)
    assert row["accuracy"] == pytest.approx(0.6) and row["test_error"] == pytest.approx(0.4)
    empty = metrics.accuracy(df.where("label = 7"), "prediction").first()
    assert empty["accuracy"] is None and empty["test_error"] is None


def test_global_position_matches_sort(spark):
    rnd = random.Random(11)
    rows = [(f"c{i:04d}", float(rnd.randrange(30))) for i in range(500)]
    df = spark.createDataFrame(rows, "customer_id string, total_spend double")
    got = {r["customer_id"]: r["rank"] for r in
           global_position(df.repartition(5), "total_spend", "rank", descending=True, tiebreak=("customer_id",)).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {cid: i + 1 for i, (cid, _) in enumerate(expected)}
