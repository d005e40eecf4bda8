"""Explain scores of boosted trees: how far each feature moves a customer's log-odds from those of a typical one.

The effect of a feature is its Shapley value: the change when it goes from the
baseline to the customer's value, averaged over all orders in which the features
can change. Log-odds are a sum over the leaves of all trees, and a leaf's share
follows from counting: it is reached once all features that only the customer's
value lets through have changed, and none that only the baseline lets through. So
the average over all orders is exact without trying any.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators import modeling as ml
from tillcast.operators.ranking import running_sums
from tillcast.settings import FEATURE_COLUMNS

TREE = re.compile(r"\s*Tree \d+ \(weight (\S+)\):")
TEST = re.compile(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>|in|not in) (.*)\)")
LEAF = re.compile(r"(\s*)Predict: (\S+)")


@dataclass
class Leaf:
    """A leaf's part of the log-odds, and the tests on the way to it: (feature, comparison, values)."""

    value: float
    tests: list[tuple[int, str, list[float]]] = field(default_factory=list)

    def passes(self, rows: np.ndarray) -> dict[int, np.ndarray]:
        """For each feature on the way, which of ``rows`` its tests let through."""
        out: dict[int, np.ndarray] = {}
        for feature, comparison, values in self.tests:
            column = rows[:, feature]
            low = column <= values[0] if comparison in ("<=", ">") else np.isin(column, values)
            passed = low if comparison in ("<=", "in") else ~low
            out[feature] = out.get(feature, True) & passed
        return out


def leaves(trees: str) -> list[Leaf]:
    """The leaves of all trees in a boosted model's description (``toDebugString``)."""
    found, way, weight = [], [], 1.0
    for line in trees.splitlines():
        if match := TREE.match(line):
            way, weight = [], float(match[1])
        elif match := TEST.match(line):
            # A line's indent tells its depth; deeper tests belong to another branch.
            way = [step for step in way if step[0] < len(match[1])]
            values = [float(v) for v in match[4].strip("{}").split(",") if v]
            way.append((len(match[1]), (int(match[2]), match[3], values)))
        elif match := LEAF.match(line):
            # The model's log-odds are twice the weighted sum of its trees.
            found.append(Leaf(2 * weight * float(match[2]), [test for depth, test in way if depth < len(match[1])]))
    return found


def effects(found: list[Leaf], rows: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Effect of every feature for every row, in log-odds."""
    out = np.zeros(rows.shape)
    deepest = max((len(leaf.tests) for leaf in found), default=0) + 1
    fact = [factorial(i) for i in range(2 * deepest)]
    # Shares of the orders in which a leaf is gained or lost with one of the features that have to change, or must not.
    gain, loss = np.zeros((2, deepest, deepest))
    for a in range(deepest):
        for b in range(deepest):
            gain[a, b] = fact[a - 1] * fact[b] / fact[a + b] if a else 0
            loss[a, b] = fact[a] * fact[b - 1] / fact[a + b] if b else 0
    for leaf in found:
        own, typical = leaf.passes(rows), leaf.passes(baseline[None])
        must = {f: passed & ~typical[f] for f, passed in own.items()}
        must_not = {f: ~passed & typical[f] for f, passed in own.items()}
        reachable = np.logical_and.reduce([passed | typical[f] for f, passed in own.items()], initial=True) & np.ones(len(rows), bool)
        a, b = (sum((x.astype(int) for x in sides.values()), np.zeros(len(rows), int)) for sides in (must, must_not))
        for f in own:
            out[:, f] += leaf.value * reachable * (must[f] * gain[a, b] - must_not[f] * loss[a, b])
    return out


def lower_medians(snapshots: DataFrame) -> dict[str, float]:
    """Of each feature, the smallest value that at least half of the rows don't exceed."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS])
    counts = snapshots.select(F.inline(values)).groupBy("feature", "value").agg(F.count("*").alias("n"))
    below = running_sums(counts, "feature", "value", ("n",))
    rows = snapshots.count()
    return dict(below.where(F.col("n_below") * 2 >= rows).groupBy("feature").agg(F.min("value")).collect())


def score_reasons(model: PipelineModel, snapshots: DataFrame, baseline: dict[str, float]) -> DataFrame:
    """One row for each of ``snapshots`` and each feature, with its effect on the score of the boosted ``model``.

    ``baseline`` has a typical value of every feature. A row's effects add up to
    the log-odds of ``probability`` less those of ``base_probability``.
    """
    spark = snapshots.sparkSession
    columns = [F.lit(baseline[c]).alias(c) for c in FEATURE_COLUMNS]
    typical = model.transform(spark.range(1).select(*columns)).select("indexed", ml.probability_of_one().alias("p")).first()
    base, found = typical["indexed"].toArray(), leaves(model.stages[-1].toDebugString)

    @F.pandas_udf("array<double>")
    def effect(indexed: pd.Series) -> pd.Series:
        return pd.Series([*effects(found, np.stack(indexed.to_list()), base)])

    scored = model.transform(snapshots).select(
        *ml.KEYS, "features", ml.probability_of_one().alias("probability"), effect(vector_to_array("indexed")).alias("effects")
    )
    names, bases = (F.array(*map(F.lit, x)) for x in (FEATURE_COLUMNS, [baseline[c] for c in FEATURE_COLUMNS]))
    each = F.arrays_zip(names.alias("feature"), vector_to_array("features").alias("value"), bases.alias("baseline"), F.col("effects").alias("effect"))
    rows = scored.select(*ml.KEYS, "probability", F.explode(each).alias("r"))
    return rows.select(
        *ml.KEYS, *[F.col("r")[i].alias(i) for i in ("feature", "value", "baseline", "effect")],
        "probability", F.lit(typical["p"]).alias("base_probability"),
    )
