"""Score reasons against trying every combination of changed features with the model itself."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from tillcast.operators import modeling as ml
from tillcast.operators import reasons
from tillcast.plans import snapshot_jobs
from tillcast.settings import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def training(spark, medium_dir):
    return snapshot_jobs.training_set(spark, medium_dir).cache()


def test_medians_are_values_that_half_the_rows_do_not_exceed(training):
    found = reasons.lower_medians(training)
    for i, name in enumerate(FEATURE_COLUMNS):
        values = sorted(float(r[i]) for r in training.select(*FEATURE_COLUMNS).collect())
        assert found[name] == values[(len(values) + 1) // 2 - 1]


def test_effects_equal_the_average_over_all_orders(spark, training):
    model, n = ml.fit_boosted(training), len(FEATURE_COLUMNS)
    # Features that sit at their range's ends and in the middle, so that customers differ from the baseline in most.
    baseline = reasons.lower_medians(training)
    chosen = training.orderBy(F.desc("total_spend_c"), "customer_id").limit(1).unionByName(training.orderBy(F.desc("total_spend")).limit(1))
    rows = chosen.collect()
    found = {}
    for r in reasons.score_reasons(model, chosen, baseline).collect():
        found[r["target_month"], r["customer_id"], r["feature"]] = r
    for row in rows:
        mixed = [
            (sum(1 << i for i in changed), *(float(row[c]) if i in changed else baseline[c] for i, c in enumerate(FEATURE_COLUMNS)))
            for k in range(n + 1)
            for changed in itertools.combinations(range(n), k)
        ]
        table = spark.createDataFrame(mixed, ["changed", *FEATURE_COLUMNS])
        p = dict(model.transform(table).select("changed", ml.probability_of_one()).collect())
        odds = {k: math.log(v / (1 - v)) for k, v in p.items()}
        for i, name in enumerate(FEATURE_COLUMNS):
            expected = sum(
                (odds[s | 1 << i] - odds[s]) / (n * math.comb(n - 1, s.bit_count())) for s in odds if not s >> i & 1
            )
            r = found[row["target_month"], row["customer_id"], name]
            assert r["effect"] == pytest.approx(expected, abs=1e-9)
            assert (r["value"], r["baseline"]) == (float(row[name]), baseline[name])
            assert (r["probability"], r["base_probability"]) == (pytest.approx(p[(1 << n) - 1]), pytest.approx(p[0]))
    assert any(r["effect"] for r in found.values())
