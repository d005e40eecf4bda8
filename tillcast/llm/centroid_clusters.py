"""Group vectors around centroids with exact integer arithmetic.

Components are scaled and floored to integers, so distances, sums and centroids
are exact and do not depend on how rows are dealt over tasks. Every round is one
pass of built-in expressions: the distance to each centroid, which is a literal
array, the smallest (distance, number) pair as the cluster, and one sum per
component and cluster. Only those sums, a fixed number of values, reach the
session that runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.storage import stored

Centroid = list[int]

# Larger integer components are cut to this, so that the distance of two vectors fits a long.
LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(id, vector) with integer components, of the vectors that have ``dimensions`` finite components."""
    usable = (F.size("vector") == dimensions) & F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale)))

    return vectors.where(usable).select("id", F.transform("vector", whole).alias("vector"))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> list[Centroid]:
    """The vectors with the smallest hashes of seed and id; equal ids are ordered by their vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return [row["vector"] for row in points.orderBy(order, "vector").limit(clusters).collect()]


def squared_distance(vector: str, centroid: Centroid) -> Column:
    # One literal text is quicker to hand over than one literal for each component.
    fixed = F.split(F.lit(",".join(map(str, centroid))), ",").cast("array<bigint>")
    squares = F.zip_with(vector, fixed, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, x: total + x)


def assigned(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """``points`` with the nearest centroid (the smaller number of equally near ones) and its squared distance."""
    near = F.array_min(
        F.array(*[F.struct(squared_distance("vector", c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)])
    )
    return points.select("*", near.alias("near")).select("id", "vector", "near.cluster", "near.distance")


def moved(points: DataFrame, centroids: list[Centroid], dimensions: int) -> list[Centroid]:
    """The floored mean of every cluster; a cluster without vectors keeps its centroid."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"sum_{i}") for i in range(dimensions)]
    found = assigned(points, centroids).groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect()
    means = {row["cluster"]: [row[f"sum_{i}"] // row["n"] for i in range(dimensions)] for row in found}
    return [means.get(i, centroid) for i, centroid in enumerate(centroids)]


def clustered_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, scale: int = 1024
) -> DataFrame:
    """Cluster of every vector after ``rounds`` rounds of moving the centroids.

    ``vectors`` has ``id`` and ``vector`` (an array of numbers); other columns
    are ignored. The result has id, cluster, distance (squared, in scaled
    integers), cluster_inertia and inertia (distances summed over the cluster and
    over all vectors, null where a sum exceeds a long) and centroid.

    Vectors that are null, have another number of components or hold a null or
    non-finite component are left out. Equally near centroids: the smaller number
    wins. Repeated rows count each time. With fewer vectors than clusters, every
    vector is a centroid; an empty table gives an empty result.
    """
    points = stored(integer_vectors(vectors, dimensions, scale), "integer-vectors")
    centroids = first_centroids(points, clusters, seed)
    if not centroids:
        centroids = [[0] * dimensions]
    for _ in range(rounds):
        last, centroids = centroids, moved(points, centroids, dimensions)
        # Unmoved centroids stay where they are in all further rounds.
        if centroids == last:
            break
    last = stored(assigned(points, centroids).drop("vector"), "clusters")
    # One row for each centroid.
    sums = {row["cluster"]: row["sum"] for row in last.groupBy("cluster").agg(F.try_sum("distance").alias("sum")).collect()}
    total = sum(x or 0 for x in sums.values())
    fits = None not in sums.values() and total < 1 << 63
    rows = [(i, sums.get(i, 0), total if fits else None, centroid) for i, centroid in enumerate(centroids)]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    return last.join(F.broadcast(vectors.sparkSession.createDataFrame(rows, schema)), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
