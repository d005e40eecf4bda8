"""Model quality metrics, each returned as a one-row DataFrame.

The exact AUC is the rank-sum statistic with ties counting one half. Scores
are first aggregated to distinct values (partial aggregation), cut into
quantile ranges, and ordered within each range; negatives in lower ranges come
from a table with one row per range. No step orders all scores in one task,
and the sums are exact integers until the final division. Several groups
(test and holdout rows, or several months) are evaluated in the same pass.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators.ranking import range_buckets
from tillcast.sources.tables import checkpointed


def exact_auc(df: DataFrame, score: str, label: str = "label", buckets: int = 256, by: tuple[str, ...] = ()) -> DataFrame:
    """rows, positives and auc (null without positives or negatives), per group of ``by``."""
    keys = list(by)
    is_pos = (F.col(label) == 1).cast("long")
    # One row per distinct score (and group); written once so that the quantile
    # pass and the counting pass do not each recompute the scores.
    g = checkpointed(
        df.groupBy(*keys, F.col(score).cast("double").alias("s")).agg(
            F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg")
        )
    )
    b = range_buckets(g, "s", buckets)
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.sum("neg").alias("bucket_neg"))
    lower = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, "_bucket", F.coalesce(F.sum("bucket_neg").over(lower), F.lit(0)).alias("neg_offset")
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = b.join(F.broadcast(offsets), [*keys, "_bucket"]).select(
        *keys, "pos", "neg",
        (F.col("neg_offset") + F.coalesce(F.sum("neg").over(within), F.lit(0))).alias("neg_below"),
    )
    totals = ranked.groupBy(*keys).agg(
        F.sum(F.col("pos") + F.col("neg")).cast("bigint").alias("rows"),
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(2 * F.col("pos") * F.col("neg_below") + F.col("pos") * F.col("neg")).alias("twice_wins"),
    )
    pn = F.col("positives") * F.col("negatives")
    return totals.select(
        *keys,
        F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce(F.col("positives"), F.lit(0).cast("bigint")).alias("positives"),
        F.when(pn > 0, F.col("twice_wins").cast("double") / (F.lit(2.0) * pn)).alias("auc"),
    )


def approx_auc(df: DataFrame, score: str, label: str = "label", num_bins: int = 1000) -> DataFrame:
    """AUC from at most ``num_bins`` score thresholds (MLlib's binary evaluator)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum((F.col(label) == 1).cast("long")), F.lit(0)).alias("positives")
    ).first()
    rows, positives = int(counts["rows"]), int(counts["positives"])
    value = None
    if 0 < positives < rows:
        scored = df.select(F.col(score).cast("double").alias("raw"), F.col(label).cast("double").alias("y"))
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="raw", labelCol="y", metricName="areaUnderROC", numBins=num_bins
        )
        value = float(evaluator.evaluate(scored))
    schema = T.StructType(
        [T.StructField("rows", T.LongType()), T.StructField("positives", T.LongType()), T.StructField("auc", T.DoubleType())]
    )
    return df.sparkSession.createDataFrame([(rows, positives, value)], schema)


def accuracy(df: DataFrame, prediction: str, label: str = "label", by: tuple[str, ...] = ()) -> DataFrame:
    """rows, correct, accuracy and test_error (null without rows), per group of ``by``."""
    keys = list(by)
    hit = (F.col(prediction).cast("double") == F.col(label).cast("double")).cast("long")
    t = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct"))
    acc = F.when(F.col("rows") > 0, F.col("correct") / F.col("rows"))
    return t.select(
        *keys,
        F.col("rows").cast("bigint").alias("rows"),
        F.col("correct").cast("bigint").alias("correct"),
        acc.alias("accuracy"),
        (F.lit(1.0) - acc).alias("test_error"),
    )
