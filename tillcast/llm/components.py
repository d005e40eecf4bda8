"""Connected components of a link graph that need not fit anywhere at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id: (id, component).

    ``links`` has pairs (a, b); order, repeats and loops do not matter. Ids
    without links do not appear. In turns, every id hands its larger neighbours
    and then its smaller ones to its smallest neighbour, until only stars are
    left; each turn shortens the longest paths by about half.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct(), "links"
    )
    size = None
    while True:
        # Both directions of every link, then the smallest neighbour or the id itself.
        both = edges.union(edges.select("to", "id").toDF("id", "to"))
        least = both.groupBy("id").agg(F.min("to").alias("least")).withColumn("least", F.least("id", "least"))
        large = (
            both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        )
        large = stored(large.where("id <> to"), "links")
        least = large.groupBy("id").agg(F.min("to").alias("least"))
        small = large.join(least, "id").select(
            F.when(F.col("to") == F.col("least"), F.col("id")).otherwise(F.col("to")).alias("id"), F.col("least").alias("to")
        )
        edges = stored(small.where("id <> to").distinct(), "links")
        # Done when every id has one link and no id links to one that links on.
        state = edges.agg(F.count("*").alias("n"), F.sum(F.col("to").cast("decimal(38,0)")).alias("sum"), F.countDistinct("id").alias("ids")).first()
        if state["n"] == state["ids"] and size == tuple(state):
            return edges.select("id", F.col("to").alias("component")).union(
                edges.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct()
            )
        size = tuple(state)
