"""Propensity models over labelled snapshots, as MLlib pipelines.

* Features are the twelve snapshot columns in a fixed order, packed by
  ``VectorAssembler``; a null feature fails the job rather than being imputed.
* Splits are deterministic hash buckets of the customer (or of the row key),
  so a customer never lands on both sides and results do not depend on
  partitioning. A seeded ``randomSplit`` is offered for comparison.
* Labels are indexed alphabetically, so label ``1`` is always index 1 and
  probabilities and AUC refer to label 1 whatever the class balance.
* The boosted pipeline scales features to the training range and indexes
  features with at most four training values as categories; unseen values
  are kept in an extra category instead of failing.
* The forest decodes its predicted index back to label text with the labels
  of the fitted label index.

Training input is laid out deterministically (hash partitioned by key and
sorted within partitions) before fitting, so seeded learners give the same
trees on every run with the same settings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import IndexToString, MinMaxScaler, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.hashing import split_side
from tillcast.settings import DEFAULT_PLAN, FEATURE_COLUMNS, PropensityPlan

KEYS = ("target_month", "customer_id")


def assembler(output: str = "features", columns: Sequence[str] = FEATURE_COLUMNS) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def feature_vectors(snapshots: DataFrame) -> DataFrame:
    """target_month, customer_id, label and the 12 features as one vector."""
    return assembler().transform(snapshots).select(*KEYS, "label", "features")


def with_customer_split(df: DataFrame, plan: PropensityPlan = DEFAULT_PLAN) -> DataFrame:
    """Add ``split`` ('train'/'test') from the hash bucket of the customer id."""
    return df.withColumn("split", split_side(plan.seed, plan.train_share, "customer_id"))


def with_row_split(df: DataFrame, plan: PropensityPlan = DEFAULT_PLAN) -> DataFrame:
    """Add ``split`` from the hash bucket of (target_month, customer_id)."""
    return df.withColumn("split", split_side(plan.seed, plan.train_share, "target_month", "customer_id"))


def with_random_split(df: DataFrame, seed: int = 42, weights: tuple[float, float] = (0.7, 0.3)) -> DataFrame:
    """Seeded ``randomSplit``; the result depends on the input's partitioning."""
    train, test = df.randomSplit(list(weights), seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


# Training rows per partition while fitting: tree learners make one pass per
# level and iteration, so partitions far smaller than this only add task overhead.
ROWS_PER_FIT_PARTITION = 100_000


def fit_partitions(df: DataFrame) -> int:
    """Partitions for fitting ``df``: one per ``ROWS_PER_FIT_PARTITION`` rows, at least one."""
    return max(1, -(-df.count() // ROWS_PER_FIT_PARTITION))


def stable_layout(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash partition by the row key and sort within partitions: a fixed layout for fitting."""
    n = partitions or fit_partitions(df)
    return df.repartition(n, *KEYS).sortWithinPartitions(*KEYS)


def label_indexer(order: str = "alphabetAsc") -> StringIndexer:
    return StringIndexer(inputCol="label", outputCol="indexedLabel", stringOrderType=order)


def label_index_table(train: DataFrame) -> DataFrame:
    """One row per label text with its count, frequency index and alphabetical index."""
    labels = train.select(F.col("label").cast("string").alias("label"))
    by_freq = label_indexer("frequencyDesc").fit(labels).labels
    by_alpha = label_indexer("alphabetAsc").fit(labels).labels

    def position(order: list[str]) -> Column:
        return (F.array_position(F.array(*[F.lit(x) for x in order]), F.col("label")) - 1).cast("double")

    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("label_count")).select(
        "label", "label_count", position(by_freq).alias("frequency_index"), position(by_alpha).alias("alphabet_index")
    )


def minmax_model(train: DataFrame):
    """Fit the unit-range scaler on assembled train rows."""
    return MinMaxScaler(inputCol="features", outputCol="scaled").fit(assembler().transform(train))


def category_model(scaled_train: DataFrame, plan: PropensityPlan = DEFAULT_PLAN):
    return VectorIndexer(
        inputCol="scaled", outputCol="indexed", maxCategories=plan.max_categories, handleInvalid="keep"
    ).fit(scaled_train)


def boosted_pipeline(plan: PropensityPlan = DEFAULT_PLAN, columns: Sequence[str] = FEATURE_COLUMNS) -> Pipeline:
    return Pipeline(
        stages=[
            assembler(columns=columns),
            MinMaxScaler(inputCol="features", outputCol="scaled"),
            VectorIndexer(inputCol="scaled", outputCol="indexed", maxCategories=plan.max_categories, handleInvalid="keep"),
            label_indexer(),
            GBTClassifier(
                labelCol="indexedLabel",
                featuresCol="indexed",
                maxIter=plan.tree_count,
                maxDepth=plan.tree_depth,
                maxBins=plan.max_bins,
                stepSize=plan.step_size,
                lossType="logistic",
                seed=plan.seed,
            ),
        ]
    )


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit on a fixed layout of ``train``, kept in memory (spilling to disk) while
    the scaler, indexers and trees make their passes."""
    laid_out = stable_layout(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(laid_out)
    finally:
        laid_out.unpersist()


def fit_boosted(
    train: DataFrame, plan: PropensityPlan = DEFAULT_PLAN, columns: Sequence[str] = FEATURE_COLUMNS
) -> PipelineModel:
    return _fit(boosted_pipeline(plan, columns), train)


def fit_forest(train: DataFrame, plan: PropensityPlan = DEFAULT_PLAN) -> PipelineModel:
    """Label index, 10-tree gini forest on raw features, and a decoder built from the fitted labels."""
    indexer = label_indexer().fit(train)
    forest = RandomForestClassifier(
        labelCol="indexedLabel",
        featuresCol="features",
        numTrees=plan.tree_count,
        maxDepth=plan.tree_depth,
        maxBins=plan.max_bins,
        impurity="gini",
        bootstrap=True,
        seed=plan.seed,
    )
    fitted = _fit(Pipeline(stages=[indexer, assembler(), forest]), train)
    decoder = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=indexer.labels)
    return PipelineModel(stages=[*fitted.stages, decoder])


def fit_boosted_regression(train: DataFrame, plan: PropensityPlan = DEFAULT_PLAN) -> PipelineModel:
    regressor = GBTRegressor(
        labelCol="label_value",
        featuresCol="features",
        maxIter=plan.tree_count,
        maxDepth=plan.tree_depth,
        maxBins=plan.max_bins,
        stepSize=plan.step_size,
        lossType="squared",
        seed=plan.seed,
    )
    prepared = train.withColumn("label_value", F.col("label").cast("double"))
    return _fit(Pipeline(stages=[assembler(), regressor]), prepared)


def fit_spend(train: DataFrame, plan: PropensityPlan = DEFAULT_PLAN) -> PipelineModel:
    """A regression forest for the column ``spend``; each tree's leaves hold mean spends, so the totals are in proportion."""
    forest = RandomForestRegressor(
        labelCol="spend", featuresCol="features", numTrees=4 * plan.tree_count, maxDepth=plan.tree_depth, maxBins=plan.max_bins,
        minInstancesPerNode=20, seed=plan.seed,
    )
    return _fit(Pipeline(stages=[assembler(), forest]), train)


def probability_of_one(col: str = "probability") -> Column:
    """Probability of label 1 (index 1 under the alphabetical label index)."""
    return vector_to_array(F.col(col)).getItem(1)

