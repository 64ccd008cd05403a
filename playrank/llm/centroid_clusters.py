"""Cluster vectors around centroids by an exact progressive search on Walsh-Hadamard coefficients.

The transform turns a vector of integers into sums and differences of its parts,
from the coarsest to the finest, again integers. Squared differences between the
coefficients of two vectors add up to their squared distance times the number of
components, and every partial sum is a lower bound of it. A centroid is dropped as
soon as its partial sum is above the finished distance of another one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.session import work_folder

#: Components must be integers below this in absolute value, so that squared distances of transformed vectors fit 64 bits.
COMPONENT_LIMIT = 1 << 21
#: Coefficients that are compared for all centroids before any is dropped.
COARSE = 8
#: Vector and centroid pairs that are compared at once.
PAIRS_AT_ONCE = 1 << 17


def walsh_hadamard(x: np.ndarray) -> np.ndarray:
    """Coefficients of each row, coarse to fine; the row length is a power of two. Applied twice, it multiplies by the length."""
    length = x.shape[1]
    x = x[:, None, :]
    while x.shape[2] > 1:
        even, odd = x[..., ::2], x[..., 1::2]
        x = np.stack([even + odd, even - odd], axis=2).reshape(len(x), -1, even.shape[2])
    return x.reshape(len(x), length)


def nearest_centroid(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of each row's nearest centroid (ties: the smaller), their squared distance, and how many coefficient pairs were compared.

    Both arguments hold coefficients; the distance is that of the original vectors.
    """
    size = x.shape[1]
    start = min(COARSE, size)
    partial = ((x[:, None, :start] - centroids[None, :, :start]) ** 2).sum(2)
    limit = ((x - centroids[partial.argmin(1)]) ** 2).sum(1)  # the distance of one centroid, finished
    compared = partial.size * start + x.size
    row, number = np.nonzero(partial <= limit[:, None])
    partial = partial[row, number]
    while start < size:
        end = min(2 * start, size)
        partial = partial + ((x[row, start:end] - centroids[number, start:end]) ** 2).sum(1)
        compared += len(row) * (end - start)
        left = partial <= limit[row]
        row, number, partial, start = row[left], number[left], partial[left], end
    order = np.lexsort((number, partial, row))
    best = order[np.searchsorted(row[order], np.arange(len(x)))]
    return number[best], partial[best] // size, compared


def _coefficients(batches, size: int):
    for batch in batches:
        values = batch.column("value")
        yield batch, values.flatten().to_numpy().astype(np.int64).reshape(len(values), size)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, size: int = 64, seed: int = 1,
                    vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key, cluster, distance, centroid`` of every vector, after ``rounds`` rounds of assigning vectors and moving centroids.

    A component x counts as the integer floor(``scale`` * x). The first centroids are the ``clusters`` vectors
    whose ``"<seed>:<key>"`` has the smallest SHA-256. A round gives each vector to the nearest
    centroid (squared Euclidean distance; ties: the smaller number) and moves each centroid to the mean of
    its vectors, rounded down; one without vectors stays. Fewer vectors than ``clusters`` make as many centroids.

    ``size`` is a power of two. Vectors that are null, of another length, with a null or non-finite component,
    or with an integer of ``COMPONENT_LIMIT`` or more take no part and have no row. Rows that share a key,
    or have none, count as separate vectors.
    """
    spark = vectors.sparkSession
    x = F.col(vector)
    fits = lambda v: v.isNotNull() & (F.abs(v.cast("double")) * scale < COMPONENT_LIMIT - 1)
    whole = vectors.where((F.size(x) == size) & F.forall(x, fits)).select(
        F.col(key).alias("key"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("value"))

    def transform(batches):
        for batch, rows in _coefficients(batches, size):
            flat = pa.array(walsh_hadamard(rows).astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(
                pa.array(np.arange(0, len(flat) + 1, size, dtype=np.int32)), flat)], names=["key", "value"])

    path = work_folder(spark, "coefficients")
    whole.mapInArrow(transform, whole.schema).write.parquet(path)
    stored = spark.read.parquet(path)
    first = stored.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256).asc_nulls_last(), "value").limit(clusters).collect()
    centroids = np.array([r.value for r in first], np.int64).reshape(len(first), size)
    rows_at_once = max(1, PAIRS_AT_ONCE // max(1, len(first)))

    def assigned(batches, centroids):
        for batch, rows in _coefficients(batches, size):
            for a in range(0, len(rows), rows_at_once):
                part = rows[a:a + rows_at_once]
                yield batch.slice(a, rows_at_once), part, *nearest_centroid(part, centroids)[:2]

    for _ in range(rounds if first else 0):
        def sums(batches, centroids=centroids):
            total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, rows, number, _ in assigned(batches, centroids):
                np.add.at(total, number, rows)
                count += np.bincount(number, minlength=len(centroids))
            held = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held]), pa.array(list(total[held]), pa.list_(pa.int64()))],
                                             names=["cluster", "n", "total"])

        parts = stored.mapInArrow(sums, "cluster long, n long, total array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(size)]).alias("total"))
        centroids = centroids.copy()
        for r in parts.collect():  # a row for each centroid
            mean = walsh_hadamard(np.array([r.total], np.int64)) // size // r.n
            centroids[r.cluster] = walsh_hadamard(mean)[0]

    def assign(batches, centroids=centroids):
        for batch, _, number, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(number.astype(np.int32)), pa.array(distance)],
                                             names=["key", "cluster", "distance"])

    kind = stored.schema["key"].dataType.simpleString()
    found = stored.mapInArrow(assign, f"key {kind}, cluster int, distance long")
    plain = (walsh_hadamard(centroids) // size).tolist() if first else []
    names = spark.createDataFrame(list(enumerate(plain)), "cluster int, centroid array<long>")
    return found.join(F.broadcast(names), "cluster").select(F.col("key").alias(key), "cluster", "distance", "centroid")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding, with the summed distances of its cluster and of all, and a digest of the centroid."""
    path = work_folder(spark, "clusters")
    cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet")).write.parquet(path)
    found = spark.read.parquet(path)
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"), F.first("centroid").alias("of"))
    everything = found.agg(F.sum("distance").alias("inertia"))
    totals = totals.select("cluster", "cluster_inertia", F.sha2(F.array_join("of", ","), 256).alias("centroid_sha256"))
    # One row for each cluster, and one for all.
    return found.join(F.broadcast(totals), "cluster").join(F.broadcast(everything), F.lit(True)).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
