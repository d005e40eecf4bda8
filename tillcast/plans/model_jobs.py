"""Propensity model jobs: vectors, splits, indexing, fitting, scoring and metrics.

Snapshots for training and scoring are built once per job in a single pass
over the lines (all needed target months together) and written to the shared
folder. Fitting reads that written table, so its many passes neither recompute
the snapshot plan nor depend on a long lineage when executors are lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast import schemas
from tillcast.functions.months import add_months, normalise_months
from tillcast.operators import features, metrics
from tillcast.operators import modeling as ml
from tillcast.settings import DEFAULT_PLAN, FEATURE_COLUMNS, PropensityPlan
from tillcast.sources.tables import read_invoice_lines, run_folder

PLAN = DEFAULT_PLAN


def written_snapshots(spark: SparkSession, data_dir: str, months, folder: str) -> DataFrame:
    """Build the snapshots of ``months`` in one pass, write them partitioned by month, read them back."""
    path = os.path.join(folder, "snapshots")
    snaps = features.snapshots(read_invoice_lines(spark, data_dir), normalise_months(months))
    # Rebalance by month so each month is written as a few evenly sized files
    # instead of one small file per task and month.
    snaps.hint("rebalance", "target_month").write.mode("overwrite").partitionBy("target_month").parquet(path)
    return spark.read.schema(schemas.SNAPSHOTS).parquet(path).select(*features.SNAPSHOT_COLUMNS)


def _training_and_holdout(spark: SparkSession, data_dir: str, job: str, plan: PropensityPlan = PLAN):
    folder = run_folder(spark, job)
    snaps = written_snapshots(spark, data_dir, [*plan.training_months, plan.holdout_month], folder)
    training = snaps.where(F.col("target_month").isin(list(plan.training_months)))
    holdout = snaps.where(F.col("target_month") == plan.holdout_month)
    return folder, training, holdout


def _training(spark: SparkSession, data_dir: str, job: str, plan: PropensityPlan = PLAN) -> DataFrame:
    folder = run_folder(spark, job)
    return written_snapshots(spark, data_dir, plan.training_months, folder)


def _snapshot_rows(spark: SparkSession, data_dir: str, months) -> DataFrame:
    """Snapshots of ``months`` for jobs that read them once, so they are not written."""
    return features.snapshots(read_invoice_lines(spark, data_dir), months)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the twelve features packed into one vector."""
    return ml.feature_vectors(_snapshot_rows(spark, data_dir, PLAN.training_months))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 70/30 split by customer."""
    return ml.with_customer_split(_snapshot_rows(spark, data_dir, PLAN.training_months)).select(*ml.KEYS, "split")


def train_test_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 70/30 split by row key."""
    return ml.with_row_split(_snapshot_rows(spark, data_dir, PLAN.training_months)).select(*ml.KEYS, "split")


def random_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 70/30 row split (depends on partitioning)."""
    rows = ml.stable_layout(_training(spark, data_dir, "random_row_split"))
    return ml.with_random_split(rows, PLAN.seed).select(*ml.KEYS, "split")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values with their counts, frequency index and alphabetical index."""
    return ml.label_index_table(_training(spark, data_dir, "label_index"))


def _split_training(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return ml.with_customer_split(_training(spark, data_dir, job))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features scaled to the range of the train side; test values are not clipped."""
    rows = ml.assembler().transform(_split_training(spark, data_dir, "minmax_scale"))
    scaler = ml.minmax_model(rows.where(F.col("split") == "train").drop("features"))
    return scaler.transform(rows).select(*ml.KEYS, "split", "scaled")


def categorical_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features with at most four train values indexed as categories."""
    rows = ml.assembler().transform(_split_training(spark, data_dir, "categorical_index"))
    train = rows.where(F.col("split") == "train")
    scaler = ml.minmax_model(train.drop("features"))
    scaled = scaler.transform(rows)
    indexer = ml.category_model(scaler.transform(train))
    return indexer.transform(scaled).select(*ml.KEYS, "split", "indexed")


def _holdout(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    folder = run_folder(spark, job)
    return written_snapshots(spark, data_dir, [PLAN.holdout_month], folder)


def auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of total_distinct_month as a score on the holdout month."""
    return metrics.exact_auc(_snapshot_rows(spark, data_dir, [PLAN.holdout_month]), "total_distinct_month")


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of total_distinct_month on the holdout month from at most 1,000 thresholds."""
    return metrics.approx_auc(_holdout(spark, data_dir, "approx_auc"), "total_distinct_month", num_bins=1000)


RULE_MONTHS = 3


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and error on the holdout month of the rule total_distinct_month >= 3."""
    rows = _snapshot_rows(spark, data_dir, [PLAN.holdout_month]).withColumn(
        "prediction", (F.col("total_distinct_month") >= RULE_MONTHS).cast("int")
    )
    return metrics.accuracy(rows, "prediction")


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stand-in predictions (total_distinct_month >= 3) with the fitted label index."""
    from pyspark.ml.feature import IndexToString

    training = _training(spark, data_dir, "label_decode")
    labels = ml.label_indexer().fit(training).labels
    predicted = training.withColumn("prediction", (F.col("total_distinct_month") >= RULE_MONTHS).cast("double"))
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    return decoder.transform(predicted).select(*ml.KEYS, "prediction", "predicted_label")


def _fit_boosted_on_split(spark: SparkSession, data_dir: str, job: str):
    folder, training, holdout = _training_and_holdout(spark, data_dir, job)
    return folder, *_boosted_on_split(training), holdout


def _boosted_on_split(training: DataFrame):
    """The boosted model fitted on the train side, with the train and test rows."""
    split = ml.with_customer_split(training)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return ml.fit_boosted(train), train, test


def gbt_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model fitted on the train side, scoring its own train rows."""
    model, train, _ = _boosted_on_split(_training(spark, data_dir, "gbt_train"))
    scored = model.transform(train)
    p1 = ml.probability_of_one()
    return scored.select(*ml.KEYS, "label", p1.alias("probability"), (p1 > 0.5).cast("double").alias("prediction"))


def score_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test side scored by the boosted model fitted on the train side."""
    model, _, test = _boosted_on_split(_training(spark, data_dir, "score_test"))
    scored = model.transform(test)
    return scored.select(
        *ml.KEYS, "label", F.col("rawPrediction").alias("raw_prediction"), "probability", "prediction"
    )


def score_holdout_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout month scored by the boosted model fitted on the training months."""
    _, model, _, _, holdout = _fit_boosted_on_split(spark, data_dir, "score_holdout_month")
    p1 = ml.probability_of_one()
    return model.transform(holdout).select(
        *ml.KEYS, "label", p1.alias("probability"), (p1 > 0.5).cast("double").alias("prediction")
    )


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the holdout month's customers score as they do, against a customer typical of the training months."""
    from tillcast.operators import reasons

    _, training, holdout = _training_and_holdout(spark, data_dir, "score_reasons")
    model, _, _ = _boosted_on_split(training)
    return reasons.score_reasons(model, holdout, reasons.lower_medians(training))


def _forest_on_split(training: DataFrame):
    """The forest fitted on the train side, with the train and test rows."""
    split = ml.with_customer_split(training)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return ml.fit_forest(train), train, test


def _forest_scored(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        *ml.KEYS,
        "label",
        ml.probability_of_one().alias("probability"),
        "prediction",
        F.col("predictedLabel").alias("predicted_label"),
        "features",
    )


def forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest fitted on the train side, scoring the test side with decoded labels."""
    model, _, test = _forest_on_split(_training(spark, data_dir, "forest_train"))
    return _forest_scored(model, test).drop("features")


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` forest-scored test rows by (target_month, customer_id)."""
    model, _, test = _forest_on_split(_training(spark, data_dir, "prediction_preview"))
    scored = _forest_scored(model, test)
    return scored.orderBy(*ml.KEYS).limit(n).select(*ml.KEYS, "predicted_label", "label", "features")


def boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted regression trees on the 0/1 label, thresholded at 0.5; test accuracy."""
    split = _split_training(spark, data_dir, "boosted_regression")
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = ml.fit_boosted_regression(train)
    scored = model.transform(test).withColumn("predicted_class", (F.col("prediction") > 0.5).cast("int"))
    acc = metrics.accuracy(scored, "predicted_class")
    return acc.select(F.col("rows").alias("test_rows"), "accuracy", "test_error")


def _write_one_row(spark: SparkSession, row: dict, schema: T.StructType, path: str) -> DataFrame:
    spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _by_part(metric_rows: DataFrame) -> dict:
    return {r["part"]: r for r in metric_rows.collect()}


def _value(rows: dict, part: str, field: str, default=None):
    return rows[part][field] if part in rows else default


def gbt_propensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots, customer split, boosted fit, scored test and holdout rows, AUC.

    Writes the fitted model, the scored rows and the metrics below the run folder.
    """
    folder, model, train, test, holdout = _fit_boosted_on_split(spark, data_dir, "gbt_propensity_job")
    model.write().overwrite().save(os.path.join(folder, "model"))
    p1 = ml.probability_of_one()
    cols = [*ml.KEYS, "label", p1.alias("p1"), "prediction"]
    scored_path = os.path.join(folder, "scored")
    model.transform(test).select(*cols, F.lit("test").alias("part")).unionByName(
        model.transform(holdout).select(*cols, F.lit("holdout").alias("part"))
    ).write.mode("overwrite").partitionBy("part").parquet(scored_path)
    auc = _by_part(metrics.exact_auc(spark.read.parquet(scored_path), "p1", by=("part",)))
    row = {
        "train_rows": train.count(),
        "test_rows": _value(auc, "test", "rows", 0),
        "holdout_rows": _value(auc, "holdout", "rows", 0),
        "test_auc": _value(auc, "test", "auc"),
        "holdout_auc": _value(auc, "holdout", "auc"),
    }
    schema = T.StructType(
        [T.StructField(n, T.LongType()) for n in ("train_rows", "test_rows", "holdout_rows")]
        + [T.StructField(n, T.DoubleType()) for n in ("test_auc", "holdout_auc")]
    )
    return _write_one_row(spark, row, schema, os.path.join(folder, "metrics"))


def forest_propensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots, customer split, forest fit, decoded test and holdout predictions, error.

    Writes the fitted model, the decoded predictions and the metrics below the run folder.
    """
    folder, training, holdout = _training_and_holdout(spark, data_dir, "forest_propensity_job")
    model, train, test = _forest_on_split(training)
    model.write().overwrite().save(os.path.join(folder, "model"))
    scored_path = os.path.join(folder, "predictions")
    _forest_scored(model, test).withColumn("part", F.lit("test")).unionByName(
        _forest_scored(model, holdout).withColumn("part", F.lit("holdout"))
    ).drop("features").write.mode("overwrite").partitionBy("part").parquet(scored_path)
    acc = _by_part(metrics.accuracy(spark.read.parquet(scored_path), "predicted_label", by=("part",)))
    test_acc, hold_acc = _value(acc, "test", "accuracy"), _value(acc, "holdout", "accuracy")
    row = {
        "train_rows": train.count(),
        "test_rows": _value(acc, "test", "rows", 0),
        "holdout_rows": _value(acc, "holdout", "rows", 0),
        "test_accuracy": test_acc,
        "holdout_accuracy": hold_acc,
        "test_error": None if test_acc is None else 1.0 - test_acc,
        "holdout_error": None if hold_acc is None else 1.0 - hold_acc,
    }
    schema = T.StructType(
        [T.StructField(n, T.LongType()) for n in ("train_rows", "test_rows", "holdout_rows")]
        + [T.StructField(n, T.DoubleType()) for n in
           ("test_accuracy", "holdout_accuracy", "test_error", "holdout_error")]
    )
    return _write_one_row(spark, row, schema, os.path.join(folder, "metrics"))


def propensity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both classifiers on one split of one snapshot build: test and holdout AUC and error."""
    folder, training, holdout = _training_and_holdout(spark, data_dir, "propensity_report")
    split = ml.with_customer_split(training)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    models = {"boosted_trees": ml.fit_boosted(train), "random_forest": ml.fit_forest(train)}
    rows = []
    for name, model in models.items():
        cols = [*ml.KEYS, "label", ml.probability_of_one().alias("p1"), F.col("prediction").alias("predicted_index")]
        path = os.path.join(folder, "scored", name)
        model.transform(test).select(*cols, F.lit("test").alias("part")).unionByName(
            model.transform(holdout).select(*cols, F.lit("holdout").alias("part"))
        ).write.mode("overwrite").partitionBy("part").parquet(path)
        scored = spark.read.parquet(path)
        auc = _by_part(metrics.exact_auc(scored, "p1", by=("part",)))
        acc = _by_part(metrics.accuracy(scored, "predicted_index", by=("part",)))
        t_acc, h_acc = _value(acc, "test", "accuracy"), _value(acc, "holdout", "accuracy")
        rows.append(
            {
                "model": name,
                "test_auc": _value(auc, "test", "auc"),
                "holdout_auc": _value(auc, "holdout", "auc"),
                "test_error": None if t_acc is None else 1.0 - t_acc,
                "holdout_error": None if h_acc is None else 1.0 - h_acc,
            }
        )
    schema = T.StructType(
        [T.StructField("model", T.StringType())]
        + [T.StructField(n, T.DoubleType()) for n in ("test_auc", "holdout_auc", "test_error", "holdout_error")]
    )
    path = os.path.join(folder, "metrics")
    spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.schema(schema).parquet(path)


BACKTEST_MONTHS = ("2011-10", "2011-11", "2011-12")


def walk_forward_backtest(spark: SparkSession, data_dir: str, holdout_months=BACKTEST_MONTHS) -> DataFrame:
    """For each holdout month H: fit on the five months from H-6 to H-2, score H, report AUC.

    All snapshots the backtest needs are built in one pass and written once.
    """
    holdouts = normalise_months(holdout_months)
    needed = sorted({add_months(h, k) for h in holdouts for k in range(-6, -1)} | set(holdouts))
    folder = run_folder(spark, "walk_forward_backtest")
    snaps = written_snapshots(spark, data_dir, needed, folder)
    per_month = {r["target_month"]: r["count"] for r in snaps.groupBy("target_month").count().collect()}
    scored_parts = []
    for h in holdouts:
        train_months = [add_months(h, k) for k in range(-6, -1)]
        model = ml.fit_boosted(snaps.where(F.col("target_month").isin(train_months)))
        hold = snaps.where(F.col("target_month") == h)
        scored_parts.append(model.transform(hold).select("target_month", "label", ml.probability_of_one().alias("p1")))
    scored = scored_parts[0]
    for part in scored_parts[1:]:
        scored = scored.unionByName(part)
    auc = {r["target_month"]: r for r in metrics.exact_auc(scored, "p1", by=("target_month",)).collect()}
    rows = []
    for h in holdouts:
        train_rows = sum(per_month.get(add_months(h, k), 0) for k in range(-6, -1))
        m = auc.get(h)
        rows.append((h, train_rows, int(m["rows"]) if m else 0, int(m["positives"]) if m else 0, m["auc"] if m else None))
    schema = T.StructType(
        [
            T.StructField("holdout_month", T.StringType()),
            T.StructField("train_rows", T.LongType()),
            T.StructField("holdout_rows", T.LongType()),
            T.StructField("positives", T.LongType()),
            T.StructField("auc", T.DoubleType()),
        ]
    )
    path = os.path.join(folder, "metrics")
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


# Reference SQL over the training snapshots (and the holdout snapshot).
def _sql(snapshot_sql: str) -> dict[str, str]:
    vector = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS) + "]"
    bucket = "CAST(('0x' || substr(md5({key}), 1, 8)) AS UBIGINT) % 100"
    by_customer = bucket.format(key="'42:' || customer_id")
    by_row = bucket.format(key="'42:' || target_month || ':' || customer_id")
    split = f"CASE WHEN {by_customer} < 70 THEN 'train' ELSE 'test' END"
    mins = ", ".join(f"min({c}) FILTER (WHERE split = 'train') AS lo_{i}" for i, c in enumerate(FEATURE_COLUMNS))
    maxs = ", ".join(f"max({c}) FILTER (WHERE split = 'train') AS hi_{i}" for i, c in enumerate(FEATURE_COLUMNS))
    scaled = "[" + ", ".join(
        f"CASE WHEN hi_{i} = lo_{i} THEN 0.5 ELSE ({c} - lo_{i}) / (hi_{i} - lo_{i}) END"
        for i, c in enumerate(FEATURE_COLUMNS)
    ) + "]"
    return {
        "feature_vectors": f"SELECT target_month, customer_id, label, {vector} AS features FROM ({snapshot_sql})",
        "train_test_split": f"SELECT target_month, customer_id, {split} AS split FROM ({snapshot_sql})",
        "train_test_split_rows": (
            f"SELECT target_month, customer_id, CASE WHEN {by_row} < 70 THEN 'train' ELSE 'test' END AS split "
            f"FROM ({snapshot_sql})"
        ),
        "label_index": f"""
SELECT label, label_count,
  CAST(row_number() OVER (ORDER BY label_count DESC, label) - 1 AS DOUBLE) AS frequency_index,
  CAST(row_number() OVER (ORDER BY label) - 1 AS DOUBLE) AS alphabet_index
FROM (SELECT CAST(label AS VARCHAR) AS label, count(*) AS label_count FROM ({snapshot_sql}) GROUP BY 1)
""",
        "minmax_scale": f"""
WITH s AS (SELECT *, {split} AS split FROM ({snapshot_sql})),
r AS (SELECT {mins}, {maxs} FROM s)
SELECT target_month, customer_id, split, {scaled} AS scaled FROM s, r
""",
        "label_decode": f"""
SELECT target_month, customer_id,
  CASE WHEN total_distinct_month >= 3 THEN 1.0 ELSE 0.0 END AS prediction,
  CASE WHEN total_distinct_month >= 3 THEN '1' ELSE '0' END AS predicted_label
FROM ({snapshot_sql})
""",
    }


def _holdout_sql(snapshot_sql: str) -> dict[str, str]:
    return {
        "auc": f"""
WITH s AS ({snapshot_sql}),
g AS (SELECT total_distinct_month AS sc, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY 1),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY sc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
      FROM g)
SELECT CAST(sum(pos + neg) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN CAST(sum(2 * pos * nb + pos * neg) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS auc
FROM r
""",
        "accuracy": f"""
WITH s AS ({snapshot_sql})
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE (CASE WHEN total_distinct_month >= 3 THEN 1 ELSE 0 END) = label) AS BIGINT) AS correct,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (CASE WHEN total_distinct_month >= 3 THEN 1 ELSE 0 END) = label)
       / count(*) END AS accuracy,
  CASE WHEN count(*) > 0 THEN 1.0 - count(*) FILTER (WHERE (CASE WHEN total_distinct_month >= 3 THEN 1 ELSE 0 END)
       = label) / count(*) END AS test_error
FROM s
""",
    }


def reference_sql() -> dict[str, str]:
    """Reference SQL of the model queries whose results are fixed."""
    from tillcast.plans.snapshot_jobs import MONTH_SNAPSHOT_SQL, TRAINING_SET_SQL

    return {**_sql(TRAINING_SET_SQL), **_holdout_sql(MONTH_SNAPSHOT_SQL)}
