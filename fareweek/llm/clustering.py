"""K-means clusters of vectors in whole numbers, with an exact search for the nearest centroid.

The search (equal-average equal-variance nearest neighbour search) never compares a vector with all
centroids. Centroids are sorted by the mean of their components. A vector starts at its own mean and
looks outward; two inequalities tell, from means and deviations alone, which centroids are too far
away: ``distance >= n * (mean - mean')**2`` ends the search in a direction, and
``distance >= n * (mean - mean')**2 + (deviation - deviation')**2`` skips single centroids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweek.llm.words import slices
from fareweek.session import stored

#: Larger whole-number components would overflow the distance, a 64-bit integer.
LARGEST = 1 << 27
#: Bounds are floating-point numbers; a centroid goes only if it is too far by more than their error.
SLACK = 1 + 1e-9


def outline(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each vector, its mean and its deviation (the distance to the vector of its mean), both
    scaled so that their squared differences are lower bounds of squared distances."""
    own = vectors.astype(np.float64)
    means = own.mean(axis=1)
    return means * np.sqrt(own.shape[1]), np.sqrt(((own - means[:, None]) ** 2).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smallest number) and its squared distance."""
    (mean, deviation), (means, deviations) = outline(vectors), outline(centroids)
    order = np.argsort(means, kind="stable")
    means, deviations, last = means[order], deviations[order], len(order) - 1
    cluster, distance = np.full(len(vectors), last + 1), np.full(len(vectors), np.iinfo(np.int64).max)
    above = np.searchsorted(means, mean)
    below, going = above - 1, np.arange(len(vectors))
    while len(going):
        low, high, own = below[going], above[going], mean[going]
        down = np.where(low >= 0, own - means[np.maximum(low, 0)], np.inf)
        up = np.where(high <= last, means[np.minimum(high, last)] - own, np.inf)
        step = np.minimum(down, up)
        near = step**2 <= distance[going] * SLACK
        going, at, step = going[near], np.where(down <= up, low, high)[near], step[near]
        below[going] -= (down <= up)[near]
        above[going] += (down > up)[near]
        near = step**2 + (deviation[going] - deviations[at]) ** 2 <= distance[going] * SLACK
        rows, number = going[near], order[at[near]]
        exact = ((vectors[rows] - centroids[number]) ** 2).sum(axis=1)
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (number < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = number[better], exact[better]
        if len(going):
            going = going[(below[going] >= 0) | (above[going] <= last)]
    return cluster, distance


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def whole_vectors(table: DataFrame, vector: str, size: int, scale: float) -> DataFrame:
    """``table`` with each component ``x`` of ``vector`` as the integer ``floor(scale * x)``.

    Rows are left out whose vector is null, has another number of components, or has one that is
    null, not finite or beyond ``LARGEST``.
    """
    number = F.transform(vector, lambda x: F.floor(F.when(F.abs(x) <= LARGEST / scale, x.cast("double")) * scale).cast("int"))
    rows = table.filter(F.size(vector) == size).withColumn(vector, number)
    return rows.filter(F.forall(vector, lambda x: x.isNotNull()))


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the floor of the mean of the vectors that are nearest to them.

    Each task adds up its vectors first, so one row for each centroid leaves it.
    """
    count, size = centroids.shape

    def sums(batches):
        total, n = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for rows in slices(batch, 4096):
                own = matrix(rows.column(0), size)
                cluster, _ = nearest(own, centroids)
                np.add.at(total, cluster, own)
                n += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = vectors.mapInArrow(sums, "cluster long, n long, total array<long>")
    spread = parts.select("cluster", "n", F.posexplode("total").alias("place", "total"))
    summed = spread.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    out = centroids.copy()
    for row in summed.collect():  # as many rows as all centroids have components
        out[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return out


def clustered(
    table: DataFrame, key: str, vector: str, size: int, clusters: int, rounds: int, scale: float = 256.0, seed: int = 2
) -> DataFrame:
    """``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid``.

    Vectors become whole numbers (see ``whole_vectors``, which also tells which rows are left out),
    so every run gives the same clusters. The first centroids are the vectors with the smallest
    SHA-256 of ``<seed>:<key>``. Each round assigns every vector to its nearest centroid and moves the
    centroids that have any; a last pass assigns all vectors again.

    Repeated rows count and are returned as often as they occur. Rows with a null key are clustered
    but never start a cluster. With fewer vectors than ``clusters`` there are fewer clusters, and
    without any there are no rows. Other columns are ignored.
    """
    rows = stored(whole_vectors(table.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector", size, scale), "vectors")
    ranked = rows.withColumn("hash", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256))
    first = ranked.filter("hash is not null").orderBy("hash", "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, size)
    if not len(centroids):
        rows = rows.limit(0)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(rows.select("vector"), centroids)

    def assigned(batches):
        for batch in batches:
            for part in slices(batch, 4096):
                cluster, distance = nearest(matrix(part.column(1), size), centroids)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["key", "cluster", "distance"])

    kind = rows.schema["key"].dataType.simpleString()
    found = stored(rows.select("key", "vector").mapInArrow(assigned, f"key {kind}, cluster int, distance long"), "clusters")
    sums = {row["cluster"]: row["s"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    about = [(i, s, sum(sums.values()), centroids[i].tolist()) for i, s in sums.items()]
    about = table.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    joined = found.join(F.broadcast(about), "cluster")
    return joined.select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
