"""Monthly model reviews: the model in use against a newly fitted one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.months import add_months, month_range, normalise_months
from tillcast.operators import metrics
from tillcast.operators import modeling as ml
from tillcast.plans.campaign_jobs import latest_full_months, load_model, saved_model
from tillcast.plans.model_jobs import written_snapshots
from tillcast.settings import FEATURE_COLUMNS
from tillcast.sources.lasting import TableStore
from tillcast.sources.tables import run_folder

REVIEW_MONTHS = tuple(month_range("2011-08", "2011-11"))

REVIEWS = T.StructType(
    [
        T.StructField("review_month", T.StringType()),
        T.StructField("scored_rows", T.LongType()),
        T.StructField("champion_trained_to", T.StringType()),
        T.StructField("challenger_trained_to", T.StringType()),
        T.StructField("champion_auc", T.DoubleType()),
        T.StructField("challenger_auc", T.DoubleType()),
        T.StructField("replaced", T.BooleanType()),
    ]
)


def trained_to(model_month: str) -> str:
    """The last month that the model of ``model_month`` is fitted on."""
    return latest_full_months(model_month)[-1]


def model_review_cycle(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, review_months=REVIEW_MONTHS
) -> DataFrame:
    """Compare the champion with a newly fitted challenger on each month's customers; the better one stays.

    The model of a month is fitted on the five months that end two months before
    it. The first champion is the model of the month before the first review. A
    champion is scored as it was saved. Every review is recorded in the store
    ``store_dir`` together with its challenger, and a later run goes on after the
    last recorded one.
    """
    months = normalise_months(review_months)
    store = TableStore(spark, store_dir or run_folder(spark, "model_reviews"))
    done = store.read("reviews", REVIEWS).orderBy("review_month").collect()
    todo = [m for m in months if not done or m > done[-1]["review_month"]]
    if todo:
        fitted = todo if store.parts("models") else [add_months(months[0], -1), *todo]
        needed = {*todo, *(t for m in fitted for t in latest_full_months(m))}
        snaps = written_snapshots(spark, data_dir, needed, run_folder(spark, "review_snapshots"))

        def fit(month: str) -> dict[str, str]:
            train = latest_full_months(month)
            model = ml.fit_boosted(snaps.where(F.col("target_month").isin(train)))
            return saved_model(store, month, model, train, FEATURE_COLUMNS)

        if not store.parts("models"):
            store.switch({"models": fit(fitted[0])})
        champion = next((r["review_month"] for r in reversed(done) if r["replaced"]), add_months(months[0], -1))
        for month in todo:
            challenger = fit(month)
            store.switch({"models": challenger})
            rows = snaps.where(F.col("target_month") == month)
            scored = [
                load_model(store, name).transform(rows).select("label", F.lit(name).alias("model"), ml.probability_of_one().alias("p1"))
                for name in (champion, month)
            ]
            found = {r["model"]: r for r in metrics.exact_auc(scored[0].unionByName(scored[1]), "p1", by=("model",)).collect()}
            old, new = (found[name]["auc"] if name in found else None for name in (champion, month))
            replaced = old is not None and new > old
            count = found[month]["rows"] if month in found else 0
            review = (month, count, trained_to(champion), trained_to(month), old, new, replaced)
            store.switch({"reviews": store.write(spark.createDataFrame([review], REVIEWS).coalesce(1), month)})
            champion = month if replaced else champion
    return store.read("reviews", REVIEWS)
