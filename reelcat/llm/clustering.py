"""Centroid clustering with an incremental distance matrix.

Vectors are turned into whole numbers, so all sums are exact and no order of
adding them changes a result.  Each vector keeps its products with all centroids.
When a centroid moves, only the components that changed are multiplied again;
distances follow from the products, and the nearest centroid is chosen anew.

Centroids start as the vectors with the smallest hashes of their ids.  A centroid
becomes the mean of its vectors, rounded down; one without vectors stays.  Of
equally near centroids a vector takes the one with the smaller number.

Vectors of another length, or with a component that is missing or not finite, are
left out.  Components are held within 2^26, so that distances fit a long.  Rows
that repeat an id each count; those without one are the last to be centroids.  With
fewer vectors than clusters there are as many clusters as vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm import tables
from reelcat.session import SavedSteps, materialize

LARGEST = 1 << 26
STATE = "vec_id long, vector array<int>, products array<long>, cluster int, distance long"


def whole_vectors(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    numbers = F.transform(x, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(v * scale))).cast("int"))
    return vectors.where((F.size("embedding") == length) & finite).select("vec_id", numbers.alias("vector"))


def lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def assign(state: DataFrame, centroids: np.ndarray, before: np.ndarray) -> DataFrame:
    """Bring each vector's products up to date with the centroids, which were
    ``before`` when they were last computed, and choose its nearest centroid."""
    moves = [(changed, (new - old)[changed]) for new, old in zip(centroids, before) for changed in [np.flatnonzero(new != old)]]
    lengths = (centroids * centroids).sum(axis=1)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            products = batch.column("products").flatten().to_numpy().reshape(batch.num_rows, -1).copy()
            for k, (changed, by) in enumerate(moves):
                products[:, k] += vectors[:, changed] @ by
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * products + lengths
            nearest = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), lists(products), pa.array(nearest, pa.int32()),
                 pa.array(distances[np.arange(len(nearest)), nearest])],
                names=["vec_id", "vector", "products", "cluster", "distance"])

    return state.mapInArrow(assigned, STATE)


def moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids as the means of their vectors, rounded down."""
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
    new = centroids.copy()
    for cluster, count, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():  # one row a cluster
        new[cluster] = [s // count for s in total]
    return new


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, length: int = 64,
                    scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) around so many centroids.

    Returns ``vec_id``, ``cluster`` and ``distance`` (squared, in scaled units)
    per vector, and the scaled centroids, a row each."""
    whole = materialize(whole_vectors(vectors, length, scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, length)
    if not len(centroids):
        return whole.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids

    steps, before = SavedSteps(), np.zeros_like(centroids)
    state = whole.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    for _ in range(rounds):
        state = steps.save(assign(state, centroids, before))
        before, centroids = centroids, moved(state, centroids)
        if (before == centroids).all():  # further rounds would change nothing
            break
    else:
        state = steps.save(assign(state, centroids, before))
    return state.select("vec_id", "cluster", "distance"), centroids


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector in ``embeddings``, with the sum of distances in
    its cluster and in all, and a digest of its centroid."""
    found, centroids = cluster_vectors(tables.read(spark, folder, "embeddings"))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def of_cluster(values: list, kind: str):
        return F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("cluster")]

    return found.select("vec_id", "cluster", "distance",
                        of_cluster([inertia.get(k, 0) for k in range(len(centroids))], "long").alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                        of_cluster(digests, "string").alias("centroid_sha256"))
