"""Jobs that choose whom to contact: saved models, ranked targets and the gains of a campaign."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions import lines as L
from tillcast.functions.months import add_months, month_start
from tillcast.operators import features, metrics
from tillcast.operators import modeling as ml
from tillcast.operators.ranking import global_position
from tillcast.operators.recent import RECENT_COLUMNS, recent_activity
from tillcast.plans.model_jobs import score_holdout_month, written_snapshots
from tillcast.settings import DEFAULT_PLAN, FEATURE_COLUMNS
from tillcast.sources.lasting import Parts, TableStore
from tillcast.sources.tables import checkpointed, read_invoice_lines, run_folder

COMING_MONTH = "2012-01"

TARGETS = T.StructType(
    [
        T.StructField("target_month", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("target_rank", T.LongType()),
    ]
)

MODELS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("training_months", T.ArrayType(T.StringType())),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("path", T.StringType()),
    ]
)


def latest_full_months(target_month: str) -> list[str]:
    """The five months to fit on when ``target_month`` lies ahead and the month before it is still short."""
    return [add_months(target_month, k) for k in range(-6, -1)]


def saved_model(store: TableStore, name: str, model: PipelineModel, training_months, feature_names) -> Parts:
    """Save ``model`` below the store; it can be loaded once the returned part is switched in."""
    path = os.path.join(store.folder, "models", f"{name}-{uuid.uuid4().hex}")
    model.write().save(path)
    row = store.spark.createDataFrame([(name, list(training_months), list(feature_names), path)], MODELS)
    return store.write(row.coalesce(1), name)


def load_model(store: TableStore, name: str) -> PipelineModel:
    """The model last saved under ``name``."""
    row = store.read("models", MODELS, [name]).first()
    if row is None:
        raise LookupError(f"no model named {name!r} in {store.folder}")
    return PipelineModel.load(row["path"])


def next_month_targets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, target_month: str = COMING_MONTH
) -> DataFrame:
    """Every customer with purchases so far, ranked by the chance of buying in the coming month.

    The boosted model is fitted on the latest full months and saved with the
    ranked targets in the store ``store_dir`` (a new one by default). A re-run
    replaces the model and the targets of its own month only.
    """
    store = TableStore(spark, store_dir or run_folder(spark, "next_month_targets"))
    months = latest_full_months(target_month)
    snaps = written_snapshots(spark, data_dir, [*months, target_month], run_folder(spark, "target_snapshots"))
    model = ml.fit_boosted(snaps.where(F.col("target_month").isin(months)))
    scored = model.transform(snaps.where(F.col("target_month") == target_month).drop("label"))
    chances = checkpointed(scored.select(*ml.KEYS, ml.probability_of_one().alias("probability")))
    ranked = global_position(chances, "probability", "target_rank", descending=True, tiebreak=("customer_id",))
    store.switch(
        {
            "models": saved_model(store, target_month, model, months, FEATURE_COLUMNS),
            "targets": store.write(ranked.select(*TARGETS.names), target_month),
        }
    )
    return store.read("targets", TARGETS, [target_month])


def gains(scored: DataFrame, score: str = "probability", parts: int = 10) -> DataFrame:
    """Buyers reached by contacting customers in order of their score, a tenth after the other.

    Equal scores are ordered by customer. ``cumulative_share`` and ``lift`` are
    null if nobody bought.
    """
    placed = global_position(checkpointed(scored), score, "place", descending=True, tiebreak=("customer_id",))
    total = placed.count()
    # The place times ten over the number of rows, rounded up, in whole numbers.
    tenth = F.expr(f"(place * {parts} + {total} - 1) div {max(total, 1)}").cast("int")
    # At most ``parts`` rows from here on.
    counts = placed.groupBy(tenth.alias("tenth")).agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("buyers"))
    all_buyers = F.nullif(F.sum("buyers").over(Window.partitionBy()), F.lit(0))
    reached = F.sum("buyers").over(Window.orderBy("tenth"))
    return counts.select(
        "tenth",
        "rows",
        "buyers",
        (reached / all_buyers).alias("cumulative_share"),
        (F.col("buyers") / F.col("rows") / (all_buyers / F.lit(total))).alias("lift"),
    )


def campaign_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the holdout month's buyers in each tenth of the customers, best scores first."""
    return gains(score_holdout_month(spark, data_dir))


def month_spend(lines: DataFrame, months) -> DataFrame:
    """(target_month, customer_id, spend): purchases dated in each of ``months``."""
    purchases = features.dated_identified_lines(lines).where(~L.is_cancellation("invoice"))
    month = L.month_text().alias("target_month")
    # Month bounds as dates let the scan leave out all other months.
    bounds = (F.col("invoice_date") >= month_start(min(months))) & (F.col("invoice_date") < month_start(add_months(max(months), 1)))
    spends = purchases.where(bounds).groupBy(month, "customer_id").agg(F.sum(L.line_spend()).cast("double").alias("spend"))
    return spends.where(F.col("target_month").isin(list(months)))


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend to expect of each customer in the holdout month, beside what they then spent."""
    months = [*DEFAULT_PLAN.training_months, DEFAULT_PLAN.holdout_month]
    snaps = written_snapshots(spark, data_dir, months, run_folder(spark, "spend_snapshots"))
    rows = snaps.join(month_spend(read_invoice_lines(spark, data_dir), months), list(ml.KEYS), "left").fillna(0.0, ["spend"])
    held_out = F.col("target_month") == DEFAULT_PLAN.holdout_month
    model = ml.fit_spend(rows.where(~held_out))
    return model.transform(rows.where(held_out)).select(
        *ml.KEYS, F.col("prediction").alias("expected_spend"), F.col("spend").alias("actual_spend")
    )


VALIDATION_MONTH = "2011-10"
FEATURE_SETS = {
    "all": FEATURE_COLUMNS,
    "small": (
        "total_spend", "total_distinct_items", "total_buying_days", "delay_between_2_buying_act", "total_distinct_items_c",
    ),
    "recent": (*FEATURE_COLUMNS, *RECENT_COLUMNS),
}

SELECTION = T.StructType(
    [
        T.StructField("feature_set", T.StringType()),
        *[T.StructField(f"{part}_rows", T.LongType()) for part in ("train", "validation", "holdout")],
        T.StructField("validation_auc", T.DoubleType()),
        T.StructField("holdout_auc", T.DoubleType()),
        T.StructField("chosen", T.BooleanType()),
    ]
)


def feature_set_selection(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fit the boosted model on several feature sets and choose the one that ranks the validation month best.

    The months' snapshots, with recent activity, are built and written once for
    all sets. The chosen model, the names of its features and the metrics of every
    set stay in the store ``store_dir`` (a new one by default).
    """
    store = TableStore(spark, store_dir or run_folder(spark, "feature_set_selection"))
    train_months, holdout_month = list(DEFAULT_PLAN.training_months), DEFAULT_PLAN.holdout_month
    months = [*train_months, VALIDATION_MONTH, holdout_month]
    lines = read_invoice_lines(spark, data_dir)
    rows = features.snapshots(lines, months).join(recent_activity(lines, months).drop("label"), list(ml.KEYS))
    snaps = store.read_parts(store.write(rows, F.col("target_month")), rows.schema)
    train = snaps.where(F.col("target_month").isin(train_months))
    later = snaps.where(F.col("target_month").isin(VALIDATION_MONTH, holdout_month))

    models = {name: ml.fit_boosted(train, columns=columns) for name, columns in FEATURE_SETS.items()}
    scored = [
        model.transform(later).select("target_month", "label", F.lit(name).alias("feature_set"), ml.probability_of_one().alias("p1"))
        for name, model in models.items()
    ]
    quality = metrics.exact_auc(reduce(DataFrame.unionByName, scored), "p1", by=("feature_set", "target_month"))
    found = {(r["feature_set"], r["target_month"]): r for r in quality.collect()}

    def value(name: str, month: str, column: str):
        return found[name, month][column] if (name, month) in found else None

    # No AUC counts as the lowest; the first name wins a tie.
    chosen = min(FEATURE_SETS, key=lambda name: (-(value(name, VALIDATION_MONTH, "auc") or -1), name))
    train_rows = train.count()
    report = [
        (
            name, train_rows, value(name, VALIDATION_MONTH, "rows") or 0, value(name, holdout_month, "rows") or 0,
            value(name, VALIDATION_MONTH, "auc"), value(name, holdout_month, "auc"), name == chosen,
        )
        for name in FEATURE_SETS
    ]
    store.switch(
        {
            "models": saved_model(store, "selected", models[chosen], train_months, FEATURE_SETS[chosen]),
            "selection": store.write(spark.createDataFrame(report, SELECTION), "latest"),
        }
    )
    return store.read("selection", SELECTION)
