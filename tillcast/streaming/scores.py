"""Every customer's features and score for the coming month, kept current by a running stream.

One query keeps all totals and distinct counts of a customer (see
:func:`tillcast.streaming.lines.customer_history`), so the features always rest
on the same arrived lines.

Each micro-batch scores the customers it touched with the saved model and adds
them to a lasting table, whose parts are merged from time to time.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators import modeling as ml
from tillcast.operators.features import feature_columns
from tillcast.sources.lasting import TableStore
from tillcast.streaming.common import BATCH, latest_per_key, state_on_disk
from tillcast.streaming.lines import customer_history

SCORES = T.StructType(
    [
        T.StructField("target_month", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("features", VectorUDT()),
        T.StructField("probability", T.DoubleType()),
        T.StructField(BATCH, T.LongType()),
    ]
)

# Micro-batches kept beside each other before they are merged.
MERGE_EVERY = 20


def start_next_month_scores(
    lines: DataFrame, model: PipelineModel, month: str, store: TableStore, checkpoint: str, every: str = "1 minute"
) -> StreamingQuery:
    """Score customers for ``month`` as ``lines`` arrive, until the returned query is stopped.

    ``lines`` is a stream of invoice lines in any order. Started again with the
    same checkpoint, the query goes on where it stopped; a micro-batch that has
    to be repeated replaces what it wrote before.
    """

    def score(touched: DataFrame, batch_id: int) -> None:
        buyers = touched.where(F.col("p_days") > 0)
        rows = model.transform(buyers.select(F.lit(month).alias("target_month"), "customer_id", *feature_columns(buyers)))
        scores = rows.select(
            *ml.KEYS, "features", ml.probability_of_one().alias("probability"), F.lit(batch_id).cast("bigint").alias(BATCH)
        )
        store.switch({"scores": store.write(scores, f"batch-{batch_id}")})
        if len(store.parts("scores")) > MERGE_EVERY:
            merged = store.write(latest_scores(store), "merged")
            store.switch({"scores": {**dict.fromkeys(store.parts("scores")), **merged}})

    with state_on_disk(lines.sparkSession):
        writer = customer_history(lines, month).writeStream.outputMode("update").foreachBatch(score)
        return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def latest_scores(store: TableStore) -> DataFrame:
    values = ["features", "probability", BATCH]
    return latest_per_key(store.read("scores", SCORES), list(ml.KEYS), values).select(*SCORES.names)


def read_next_month_scores(store: TableStore) -> DataFrame:
    """The current features and score of every customer."""
    return latest_scores(store).drop(BATCH)
