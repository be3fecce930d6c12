"""Cluster integer vectors around centroids with Spark's own expressions.

Vectors stay in the JVM: the centroids are literal arrays in the query, each
distance is a fold over a zipped pair of arrays, and sums of single components
give the next centroids.  Only the centroids, a few rows, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import materialise

# One unit of a component is cut into this many steps.
STEPS = 64


def whole_vectors(vectors: DataFrame, components: int) -> DataFrame:
    """(vec_id, v) of vectors with exactly ``components`` finite numbers, as integers ``floor(STEPS * x)``."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return (vectors.filter((F.size("embedding") == components) & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * STEPS)).alias("v")))


def first_centroids(whole: DataFrame, clusters: int) -> list[list[int]]:
    """The vectors whose hashed id comes first; vectors without an id start no centroid."""
    rank = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return [r["v"] for r in whole.filter("vec_id is not null").orderBy(rank, "v").limit(clusters).collect()]


def _literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{v}L' for v in values)})")


def assign(whole: DataFrame, centroids: Sequence[Sequence[int]]) -> DataFrame:
    """Each vector with its nearest centroid: ``cluster`` and the squared ``distance``; ties take the smaller number."""
    def distance(centroid: Sequence[int]) -> Column:
        squares = F.zip_with("v", _literal(centroid), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, s: total + s)

    nearest = F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centroids)]))
    return whole.select("vec_id", "v", nearest.alias("nearest")).select("vec_id", "v", "nearest.cluster", "nearest.distance")


def moved(assigned: DataFrame, centroids: Sequence[Sequence[int]]) -> list[list[int]]:
    """Each centroid at the exact floor of its vectors' mean; one without vectors stays."""
    size = len(centroids[0])
    sums = assigned.groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(F.col("v")[k]).alias(f"s{k}") for k in range(size)])
    new = [list(c) for c in centroids]
    for r in sums.collect():
        new[r["cluster"]] = [r[f"s{k}"] // r["n"] for k in range(size)]
    return new


def cluster_vectors(vectors: DataFrame, components: int = 64, clusters: int = 16, rounds: int = 3) -> DataFrame:
    """Cluster the rows of ``vec_id, embedding`` that hold ``components`` finite numbers; others are left out.

    Returns vec_id, cluster, distance (squared, in steps of 1 / ``STEPS``),
    cluster_inertia and inertia (distance summed over the cluster and over all)
    and centroid, the final one.  Repeated rows each count and each stay; with
    fewer vectors than ``clusters`` there are fewer centroids; without any, or
    without ids, the result is empty.  Integers beyond 64 bits raise an error.
    """
    whole = materialise(whole_vectors(vectors, components), "vectors")
    centroids = first_centroids(whole, clusters)
    if not centroids:
        return whole.limit(0).selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "v as centroid")
    for _ in range(rounds):
        centroids = moved(assign(whole, centroids), centroids)
    final = materialise(assign(whole, centroids).drop("v"), "clusters")
    sums = {r["cluster"]: r["s"] for r in final.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    inertia = _literal([sums.get(k, 0) for k in range(len(centroids))])
    return final.select("vec_id", "cluster", "distance", inertia[F.col("cluster")].alias("cluster_inertia"),
                        F.lit(sum(sums.values())).cast("long").alias("inertia"),
                        F.array(*[_literal(c) for c in centroids])[F.col("cluster")].alias("centroid"))
