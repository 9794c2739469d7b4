"""Clustering of vectors around centroids, with the threshold algorithm for the nearest centroid.

Every dimension keeps its centroids sorted by value.  For a vector the search
starts in each list at the vector's own value and walks outward, one centroid a
step.  A centroid met for the first time gets its exact distance.  One not yet
met in any list lies at least as far off in every dimension as that list's
frontier, so the search ends once the frontiers' squared distances add up to
strictly more than the best exact distance; equal distances are thus all seen.

All arithmetic is on whole numbers, so that results do not depend on how rows
are divided among tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import share_package, stored
from cairn.session import read_table

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
#: A component x becomes the whole number floor(SCALE * x).
SCALE = 1024
#: Larger whole numbers are set to this one, so that squared distances fit 64 bits.
LARGEST = 1 << 27
SEED = 3
#: Vectors that a search handles together.
ROWS = 4096
_BEYOND = 1 << 40


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones, the first."""
    n, (k, dims) = len(vectors), centroids.shape
    every = np.arange(dims)
    order = np.argsort(centroids, axis=0, kind="stable")
    ends = np.full((1, dims), _BEYOND)
    values = np.vstack([-ends, np.take_along_axis(centroids, order, 0), ends])
    names = np.vstack([np.zeros((1, dims), int), order, np.zeros((1, dims), int)])
    below = np.column_stack([np.searchsorted(values[1:-1, d], vectors[:, d]) for d in every])
    above = below + 1
    exact = np.full((n, k), np.iinfo(np.int64).max)
    seen = np.zeros((n, k), bool)
    open_rows = np.arange(n)
    for _ in range(k):
        at = vectors[open_rows]
        down, up = at - values[below, every], values[above, every] - at
        rising = up < down
        met = names[np.where(rising, above, below), every]
        frontier = np.where(rising, up, down)
        new = np.zeros((len(at), k), bool)
        new[np.arange(len(at))[:, None], met] = True
        new &= ~seen[open_rows]
        rows, which = np.nonzero(new)
        away = at[rows] - centroids[which]
        exact[open_rows[rows], which] = np.einsum("ij,ij->i", away, away)
        seen[open_rows[rows], which] = True
        going = ((np.einsum("ij,ij->i", frontier, frontier) <= exact[open_rows].min(axis=1))
                 & ~seen[open_rows].all(axis=1))
        open_rows = open_rows[going]
        if not len(open_rows):
            break
        below, above = (below - ~rising)[going], (above + rising)[going]
    best = exact.argmin(axis=1)
    return best, exact[np.arange(n), best]


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, dims: int = DIMENSIONS) -> DataFrame:
    """``_id`` and ``_vector`` (whole numbers) of every vector with ``dims`` components, all of them finite."""
    chosen = rows.select(F.col(id_col).alias("_id"), F.col(vector_col).cast("array<double>").alias("_vector"))
    ids = chosen.schema["_id"].dataType.simpleString()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
            finite = np.isfinite(found).all(axis=1)
            with np.errstate(over="ignore"):
                numbers = np.clip(np.floor(found[finite] * SCALE), -LARGEST, LARGEST).astype(np.int32)
            starts = np.arange(0, numbers.size + 1, dims, dtype=np.int32)
            vectors = pa.ListArray.from_arrays(pa.array(starts), pa.array(numbers.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(finite)), vectors],
                                             names=["_id", "_vector"])

    return chosen.filter(F.size("_vector") == dims).mapInArrow(convert, f"_id {ids}, _vector array<int>")


def _parts(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of a batch in parts of at most ``ROWS``, each with the place of its first row."""
    vectors = batch.column(batch.num_columns - 1).flatten().to_numpy().astype(np.int64).reshape(-1, dims)
    for start in range(0, len(vectors), ROWS):
        yield start, vectors[start:start + ROWS]


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down; those without any stay."""
    k, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place of a row counts the vectors.
        sums = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            for _, part in _parts(batch, dims):
                cluster, _ = nearest(part, centroids)
                for c in range(k):
                    mine = part[cluster == c]
                    sums[c] += np.append(mine.sum(axis=0), len(mine))
        place = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel())], names=["place", "total"])

    totals = (vectors.select("_vector").mapInArrow(add_up, "place long, total long")
                     .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38, 0)")).alias("total")))
    sums = {row.place: int(row.total) for row in totals.collect()}  # one row per cluster and dimension
    moved = centroids.copy()
    for c in range(k):
        start = c * (dims + 1)
        if sums.get(start + dims):
            moved[c] = [sums[start + d] // sums[start + dims] for d in range(dims)]
    return moved


def cluster(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = CLUSTERS,
            rounds: int = ROUNDS, dims: int = DIMENSIONS, seed: int = SEED) -> DataFrame:
    """One row per vector: id, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` (the distances'
    sum over the cluster and over all), ``centroid_sha256``.

    The first centroids are the ``k`` vectors whose ids hash lowest with
    ``seed``, all of them if there are fewer.  Vectors that are null, of another
    length, or with a null or non-finite component are left out; a table without
    others gives no rows.  Rows that repeat an id each count; a null id hashes as
    empty text.  Other columns are ignored.
    """
    spark = rows.sparkSession
    share_package(spark)
    vectors = stored(whole_vectors(rows, id_col, vector_col, dims), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "_vector").limit(k).collect()
    centroids = np.array([row._vector for row in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if first else 0):
        centroids = _moved(vectors, centroids)
    ids = vectors.schema["_id"].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in _parts(batch, dims):
                number, distance = nearest(part, centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(part)), pa.array(number.astype(np.int32)), pa.array(distance)],
                    names=["_id", "cluster", "distance"])

    found = stored(vectors.mapInArrow(assign, f"_id {ids}, cluster int, distance long"), "clusters")
    digests = [(c, hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest())
               for c, row in enumerate(centroids)]
    sums = (found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
                 .join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"))
    total = found.agg(F.sum("distance")).scalar()
    # ``sums`` has at most one row per centroid.
    return found.join(F.broadcast(sums), "cluster").select(
        F.col("_id").alias(id_col), "cluster", "distance", "cluster_inertia", total.alias("inertia"),
        "centroid_sha256")


def clusters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the embeddings table."""
    return cluster(read_table(spark, data_dir, "embeddings"))
