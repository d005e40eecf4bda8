"""Model pipelines: label order, decoding, scaling, categories and a planted signal."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tillcast.operators import metrics
from tillcast.operators import modeling as ml
from tillcast.settings import FEATURE_COLUMNS


def _rows_with_signal(spark, positive_from: int):
    """100 made-up rows whose first feature alone separates the labels."""
    rows = []
    for x in range(100):
        values = [float(x)] + [float((x * 7 + i) % 13) for i in range(1, 12)]
        rows.append(("2011-05", f"c{x:03d}", *values, int(x >= positive_from)))
    cols = ["target_month", "customer_id", *FEATURE_COLUMNS, "label"]
    return spark.createDataFrame(rows, cols)


@pytest.mark.parametrize("positive_from", [75, 25])
def test_label_one_is_index_one_whatever_the_balance(spark, positive_from):
    rows = _rows_with_signal(spark, positive_from)
    model = ml.fit_boosted(rows)
    scored = model.transform(rows).select("label", ml.probability_of_one().alias("p1"))
    assert metrics.exact_auc(scored, "p1").first()["auc"] == pytest.approx(1.0)


def test_frequency_order_differs_from_alphabetical(spark):
    table = {r["label"]: r for r in ml.label_index_table(_rows_with_signal(spark, 25)).collect()}
    assert table["1"]["frequency_index"] == 0.0 and table["1"]["alphabet_index"] == 1.0
    assert table["0"]["label_count"] == 25


def test_forest_decodes_labels(spark):
    rows = _rows_with_signal(spark, 25)
    model = ml.fit_forest(rows)
    out = model.transform(rows).select("prediction", "predictedLabel").collect()
    assert {r["predictedLabel"] for r in out} <= {"0", "1"}
    assert all(r["predictedLabel"] == str(int(r["prediction"])) for r in out)


def test_minmax_scaling(spark):
    train = spark.createDataFrame([(Vectors.dense([0.0, 7.0]),), (Vectors.dense([10.0, 7.0]),)], ["features"])
    test = spark.createDataFrame([(Vectors.dense([5.0, 7.0]),), (Vectors.dense([20.0, 9.0]),)], ["features"])
    from pyspark.ml.feature import MinMaxScaler

    scaler = MinMaxScaler(inputCol="features", outputCol="scaled").fit(train)
    got = [list(r["scaled"]) for r in scaler.transform(test).collect()]
    assert got == [[0.5, 0.5], [2.0, 0.5]]


def test_categories_index_zero_first_and_keep_unseen(spark):
    train = spark.createDataFrame([(Vectors.dense([v]),) for v in (-1.0, 0.0, 3.0, 5.0)], ["scaled"])
    indexer = ml.category_model(train)
    apply = spark.createDataFrame([(Vectors.dense([v]),) for v in (-1.0, 0.0, 3.0, 5.0, 9.0)], ["scaled"])
    got = [r["indexed"][0] for r in indexer.transform(apply).collect()]
    assert got == [1.0, 0.0, 2.0, 3.0, 4.0]


def test_customer_split_keeps_customers_on_one_side(spark, hand_lines):
    from tillcast.operators import features

    snaps = features.snapshots(hand_lines, ["2011-02", "2011-03"])
    sides = ml.with_customer_split(snaps).groupBy("customer_id").agg(F.count_distinct("split").alias("n")).collect()
    assert all(r["n"] == 1 for r in sides)


def test_split_bucket_matches_md5_rule(spark):
    import hashlib

    ids = [str(i) for i in range(50)] + ["30007", "1001051"]
    df = spark.createDataFrame([(i,) for i in ids], ["customer_id"])
    got = {r["customer_id"]: r["split"] for r in ml.with_customer_split(df).collect()}
    for i in ids:
        bucket = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100
        assert got[i] == ("train" if bucket < 70 else "test")


def test_planted_signal_is_learned(spark):
    """2,000 made-up customers over 18 months: half buy with probability 0.8, half with 0.1."""
    from tillcast.operators import features
    from tillcast import schemas
    import datetime as dt
    from decimal import Decimal

    rnd = random.Random(7)
    rows = []
    for c in range(2000):
        p = 0.8 if c % 2 == 0 else 0.1
        for m in range(18):
            if rnd.random() < p:
                day = dt.datetime(2010 + (m // 12), m % 12 + 1, 1 + rnd.randrange(27), 10)
                rows.append((f"I{c}-{m}", "A", "item", 1 + rnd.randrange(5), day, Decimal("2.50"), str(c), "UK", day))
    lines = spark.createDataFrame(rows, schemas.INVOICE_LINES)
    snaps = features.snapshots(lines, ["2010-09", "2010-10", "2010-11", "2010-12", "2011-01", "2011-03"])
    train = snaps.where("target_month < '2011-03'")
    hold = snaps.where("target_month = '2011-03'")
    for model in (ml.fit_boosted(train), ml.fit_forest(train)):
        scored = model.transform(hold).select("label", ml.probability_of_one().alias("p1"))
        assert metrics.exact_auc(scored, "p1").first()["auc"] > 0.75


def test_feature_vectors_keep_order(spark, hand_lines):
    from tillcast.operators import features

    snaps = features.snapshots(hand_lines, ["2011-03"])
    vec = {r["customer_id"]: list(r["features"]) for r in ml.feature_vectors(snaps).collect()}
    plain = {r["customer_id"]: [float(r[c]) for c in FEATURE_COLUMNS] for r in snaps.collect()}
    assert vec == plain


def test_null_feature_fails(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    with pytest.raises(Exception):
        VectorAssembler(inputCols=["a", "b"], outputCol="v", handleInvalid="error").transform(df).collect()
