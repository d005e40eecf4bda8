"""Saved models, ranked targets, campaign gains and the running score stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillcast.operators import features
from tillcast.operators import modeling as ml
from tillcast.plans import campaign_jobs as campaigns
from tillcast.plans import review_jobs, snapshot_jobs
from tillcast.sources.tables import read_invoice_lines

MONTH = campaigns.COMING_MONTH


@pytest.fixture(scope="module")
def store_dir(spark, small_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("targets"))
    campaigns.next_month_targets(spark, small_dir, folder)
    return folder


def current_features(lines) -> dict:
    rows = ml.assembler().transform(features.customer_profile(lines, MONTH)).collect()
    return {r["customer_id"]: list(r["features"].toArray()) for r in rows}


def test_gains_of_a_small_campaign(spark):
    # 13 customers, four of whom buy; equal scores are ordered by customer.
    rows = [(f"c{i:02d}", 1.0 - i // 2 / 10, int(i in (0, 1, 5, 12))) for i in range(13)]
    table = spark.createDataFrame(rows, "customer_id string, probability double, label int")
    found = {r["tenth"]: r for r in campaigns.gains(table.repartition(3)).collect()}
    buyers: dict[int, list[int]] = {}
    for i, row in enumerate(rows):
        buyers.setdefault(-(-10 * (i + 1) // 13), []).append(row[2])
    assert {k: (r["rows"], r["buyers"]) for k, r in found.items()} == {k: (len(v), sum(v)) for k, v in buyers.items()}
    assert found[1]["cumulative_share"] == 0.25 and found[10]["cumulative_share"] == 1.0
    assert found[1]["lift"] == pytest.approx(1 / (4 / 13))
    nobody = campaigns.gains(table.withColumn("label", F.lit(0))).collect()
    assert all(r["cumulative_share"] is None and r["lift"] is None for r in nobody)
    assert campaigns.gains(table.limit(0)).count() == 0


def test_reviews_go_on_after_the_last_recorded_one(spark, data_root, scratch, monkeypatch):
    folder = os.path.join(data_root, "sf0.1")
    months = review_jobs.REVIEW_MONTHS
    fitted = []
    fit = ml.fit_boosted
    monkeypatch.setattr(ml, "fit_boosted", lambda *args: fitted.append(1) or fit(*args))
    first = review_jobs.model_review_cycle(spark, folder, scratch, months[:2]).collect()
    assert [r["review_month"] for r in sorted(first)] == [*months[:2]] and len(fitted) == 3
    rows = sorted(review_jobs.model_review_cycle(spark, folder, scratch, months).collect())
    assert rows[:2] == sorted(first) and len(rows) == 4 and len(fitted) == 5
    assert sorted(review_jobs.model_review_cycle(spark, folder, scratch, months).collect()) == rows and len(fitted) == 5
    champion = "2011-05"
    for r in rows:
        assert r["champion_trained_to"] == champion and min(r["champion_auc"], r["challenger_auc"]) >= 0.6
        assert r["replaced"] == (r["challenger_auc"] > r["champion_auc"])
        champion = r["challenger_trained_to"] if r["replaced"] else champion


def test_spend_forecast_is_in_proportion(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = campaigns.spend_forecast(spark, folder).collect()
    assert len(rows) == snapshot_jobs.month_snapshot(spark, folder).count()
    actual = sum(r["actual_spend"] for r in rows)
    purchases = read_invoice_lines(spark, folder).where("invoice_date >= '2011-11-01' AND invoice_date < '2011-12-01'")
    scored = spark.createDataFrame([(r["customer_id"],) for r in rows], "customer_id string")
    spent = purchases.where("NOT startswith(invoice, 'C')").join(scored, "customer_id").agg(F.sum(F.expr("quantity * price")))
    assert actual == pytest.approx(float(spent.first()[0]))
    assert actual / 3 <= sum(r["expected_spend"] for r in rows) <= 3 * actual
    best = sorted(rows, key=lambda r: -r["expected_spend"])[: -(-len(rows) // 10)]
    assert sum(r["actual_spend"] for r in best) >= 0.15 * actual
