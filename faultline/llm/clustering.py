"""Group vectors around centroids with whole-number arithmetic, so that every run gives the same clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.frames import packed, stored, unpacked
from faultline.llm.topk import whole_codes


def _nearest(codes: Column, centroids: list[list[int]]) -> Column:
    """(``distance``, ``cluster``) of the nearest centroid, the smaller number if several are as near.

    The centroids are one literal in the expression; Spark sends it to the tasks with their code.
    """
    squared = lambda centroid: F.aggregate(F.zip_with(codes, centroid, lambda x, c: (x - c) * (x - c)), F.lit(0).cast("long"), lambda a, d: a + d)
    numbered = F.from_json(F.lit(str(centroids)), "array<array<bigint>>")
    return F.array_min(F.transform(numbered, lambda centroid, i: F.struct(squared(centroid).alias("distance"), i.alias("cluster"))))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The codes of the ``k`` vectors whose hash of seed and id is smallest: a repeatable random choice."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [row["codes"] for row in vectors.select("codes", order.alias("order")).orderBy("order", "codes").limit(k).collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the mean, rounded down, of the vectors nearest to it; one without any stays.

    Sums are taken column by column before anything is shuffled, so a cluster that holds most of the vectors costs
    no more than a small one, and the driver receives one row for each cluster.
    """
    sums = [F.sum(F.get("codes", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    found = vectors.select("codes", _nearest(F.col("codes"), centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(F.count("*").alias("n"), *sums)
    moved = {cluster: [total // n for total in totals] for cluster, n, *totals in found.collect()}
    return [moved.get(i, centroid) for i, centroid in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, scale: int = 64, dimensions: int = 64,
                    vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign every vector to the nearest of ``k`` centroids after moving these ``rounds`` times.

    Components are taken times ``scale`` and rounded down; distances are squared and exact. ``k`` rows of
    ``dimensions`` numbers are all that the driver holds.

    Returns the input's columns, then ``cluster`` (int), ``distance``, ``cluster_inertia`` and ``inertia`` (the distances
    summed over the cluster and over all vectors) and ``centroid`` (the cluster's final centroid); these replace
    input columns of their names. Vectors that are null, of another length, or hold a null or non-finite component
    are left out. Rows that repeat an id each count. With fewer than ``k`` vectors each is a centroid, and an empty
    table gives no rows. Spark stops with an overflow error where a squared distance doesn't fit 64 bits.
    """
    rows = vectors.select(packed(vectors), F.col(f"`{vec_id}`").alias("id"), whole_codes(F.col(f"`{vector}`"), scale).alias("codes"))
    rows = stored(rows.where(F.col("codes").isNotNull() & (F.size("codes") == dimensions)), "vectors")
    centroids = first_centroids(rows, k, seed)
    if centroids:
        for _ in range(rounds):
            centroids = moved_centroids(rows, centroids)
    else:
        centroids = [[0] * dimensions]
    assigned = stored(rows.select("row", _nearest(F.col("codes"), centroids).alias("nearest")).select("row", "nearest.*"), "assigned")

    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = vectors.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), centroid) for i, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    names = ["cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    return assigned.join(F.broadcast(clusters), "cluster").select(*unpacked(vectors.columns, [F.col(n) for n in names], names))  # k rows


def centroid_sha256(centroid: str | Column) -> Column:
    """SHA-256 of a centroid's numbers in decimal, joined by commas."""
    return F.sha2(F.array_join(F.transform(centroid, lambda x: x.cast("string")), ","), 256)
