"""Model jobs on the given tables: brute-force category indexing and quality laws."""

from __future__ import annotations

import os

import pytest

from tillcast.operators import metrics
from tillcast.plans import model_jobs


def _as_list(v):
    return [float(x) for x in v.toArray()]


def test_categorical_index_matches_rule(spark, medium_dir):
    """Features with at most four distinct train values map to their rank among
    those values (0.0 first); unseen values map to the number of categories."""
    scaled = {(r["target_month"], r["customer_id"]): (r["split"], _as_list(r["scaled"]))
              for r in model_jobs.minmax_scale(spark, medium_dir).collect()}
    indexed = {(r["target_month"], r["customer_id"]): _as_list(r["indexed"])
               for r in model_jobs.categorical_index(spark, medium_dir).collect()}
    assert set(scaled) == set(indexed)
    width = len(next(iter(scaled.values()))[1])
    for i in range(width):
        train_values = sorted({v[i] for split, v in scaled.values() if split == "train"})
        categorical = len(train_values) <= 4
        if categorical and 0.0 in train_values:
            train_values = [0.0] + [v for v in train_values if v != 0.0]
        for key, (_, v) in scaled.items():
            got = indexed[key][i]
            if not categorical:
                assert got == pytest.approx(v[i])
            elif v[i] in train_values:
                assert got == train_values.index(v[i])
            else:
                assert got == len(train_values)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def test_boosted_and_forest_quality(spark, large_dir):
    gbt = model_jobs.gbt_propensity_job(spark, large_dir).first()
    assert gbt["test_auc"] >= 0.65 and gbt["holdout_auc"] >= 0.65
    forest_scored = model_jobs.forest_train(spark, large_dir)
    acc = metrics.accuracy(forest_scored, "prediction").first()["accuracy"]
    majority = forest_scored.agg({"label": "avg"}).first()[0]
    assert acc >= max(majority, 1 - majority) - 0.02
    assert all(r["predicted_label"] == str(int(r["prediction"])) for r in forest_scored.collect())
    auc = metrics.exact_auc(forest_scored, "probability").first()["auc"]
    assert auc >= 0.65


def test_walk_forward_and_regression_quality(spark, large_dir):
    months = {r["holdout_month"]: r for r in model_jobs.walk_forward_backtest(spark, large_dir).collect()}
    assert set(months) == {"2011-10", "2011-11", "2011-12"}
    assert all(r["auc"] >= 0.6 for r in months.values())
    reg = model_jobs.boosted_regression(spark, large_dir).first()
    assert reg["test_error"] == pytest.approx(1 - reg["accuracy"])
    test_rows = model_jobs.forest_train(spark, large_dir)  # the same customer split's test side
    assert reg["test_rows"] == test_rows.count()
    share = test_rows.agg({"label": "avg"}).first()[0]
    assert reg["accuracy"] >= max(share, 1 - share) - 0.02


def test_prediction_preview_takes_first_keys(spark, medium_dir):
    preview = model_jobs.prediction_preview(spark, medium_dir).collect()
    scored = model_jobs.forest_train(spark, medium_dir).collect()
    first = sorted((r["target_month"], r["customer_id"]) for r in scored)[:5]
    assert [(r["target_month"], r["customer_id"]) for r in preview] == first
    assert all(len(r["features"]) == 12 for r in preview)


def test_random_row_split_is_repeatable(spark, medium_dir):
    first = {(r["target_month"], r["customer_id"]): r["split"] for r in model_jobs.random_row_split(spark, medium_dir).collect()}
    second = {(r["target_month"], r["customer_id"]): r["split"] for r in model_jobs.random_row_split(spark, medium_dir).collect()}
    assert first == second
    share = sum(v == "train" for v in first.values()) / len(first)
    assert 0.6 < share < 0.8


@pytest.fixture(scope="module")
def snapshot_labels(spark, medium_dir):
    """Labels of the training and holdout rows, by target month and customer."""
    from tillcast.plans import snapshot_jobs

    rows = snapshot_jobs.training_set(spark, medium_dir).unionByName(snapshot_jobs.month_snapshot(spark, medium_dir))
    return {(r["target_month"], r["customer_id"]): r["label"] for r in rows.collect()}


def test_scored_rows_are_the_sides_of_the_split(spark, medium_dir, snapshot_labels):
    """The boosted model scores each side of the customer split, and the holdout month, once and whole."""
    split = {(r["target_month"], r["customer_id"]): r["split"] for r in model_jobs.train_test_split(spark, medium_dir).collect()}
    holdout = {k for k in snapshot_labels if k not in split}
    sides = {
        model_jobs.gbt_train: {k for k, side in split.items() if side == "train"},
        model_jobs.score_test: {k for k, side in split.items() if side == "test"},
        model_jobs.score_holdout_month: holdout,
    }
    assert {k[0] for k in holdout} == {"2011-11"}
    for job, keys in sides.items():
        rows = job(spark, medium_dir).collect()
        assert len(rows) == len(keys)
        assert {(r["target_month"], r["customer_id"]): r["label"] for r in rows} == {k: snapshot_labels[k] for k in keys}
        for r in rows:
            p = r["probability"]
            if job is model_jobs.score_test:
                raw, p = r["raw_prediction"], p[1]
                assert raw[0] == -raw[1] and r["probability"][0] + p == pytest.approx(1)
                assert (raw[1] > 0) == (p > 0.5)
            assert 0 <= p <= 1 and r["prediction"] == (p > 0.5)


def test_job_figures_equal_those_of_the_scored_rows(spark, medium_dir):
    report = {r["model"]: r for r in model_jobs.propensity_report(spark, medium_dir).collect()}
    assert set(report) == {"boosted_trees", "random_forest"}
    scored = model_jobs.score_holdout_month(spark, medium_dir)
    assert report["boosted_trees"]["holdout_auc"] == pytest.approx(metrics.exact_auc(scored, "probability").first()["auc"])
    assert report["boosted_trees"]["holdout_error"] == pytest.approx(metrics.accuracy(scored, "prediction").first()["test_error"])
    forest = model_jobs.forest_train(spark, medium_dir)
    job = model_jobs.forest_propensity_job(spark, medium_dir).first()
    error = metrics.accuracy(forest, "predicted_label").first()["test_error"]
    assert report["random_forest"]["test_error"] == pytest.approx(error)
    assert (job["test_error"], job["test_accuracy"], job["test_rows"]) == (pytest.approx(error), pytest.approx(1 - error), forest.count())
    assert job["holdout_error"] == pytest.approx(report["random_forest"]["holdout_error"])
