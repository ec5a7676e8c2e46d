"""Exact k-means over integer vectors that compares few centroids.

Every vector remembers its nearest and second-nearest centroid and a lower
bound on the distance to all but the nearest.  After the centroids have moved,
a vector whose own centroid is surely the nearest is left alone.  For any
other the search starts at the closer of the two remembered centroids and
walks through that one's neighbours in order of distance.  By the triangle
inequality only neighbours in a ball can matter; the ball shrinks with every
closer centroid found.  Bounds are floating-point with a margin, distances that
decide are compared as integers, so the result is that of a full search.

Vectors stay in stored tables.  The driver holds the centroids alone, and gets
one sum per centroid and component, added up in the tasks first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.llm import scratch

COMPONENTS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
# Squared distances of larger components could pass 64 bits.
LARGEST = 1 << 19
_MARGIN = 1 + 1e-9

_STATE = "vec_id long, vector array<int>, near int, other int, lower double, distance long"


def integer_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of ``scale`` times each component,
    of the rows with exactly ``components`` finite ones."""
    values = F.col("embedding").cast("array<double>")
    fit = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return (vectors.filter((F.size("embedding") == components) & fit)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(values, lambda x: F.floor(x * scale).cast("int")).alias("vector")))


def first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids hash lowest, in that order."""
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.filter("vec_id is not null").orderBy(order, "vector").select("vector").limit(clusters).collect()
    return np.array([r.vector for r in rows], dtype=np.int64)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


class CentroidSearch:
    """Finds the nearest and the second-nearest of some centroids; of equally
    near ones the smaller number comes first."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.between = np.sqrt(((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2))
        ranked = self.between.copy()
        np.fill_diagonal(ranked, -1)  # first of its own neighbours, also before equal centroids
        self.neighbours = np.argsort(ranked, axis=1, kind="stable")
        np.fill_diagonal(ranked, np.inf)
        self.half_gap = ranked.min(axis=1) / 2

    def __call__(self, vectors: np.ndarray, near: np.ndarray, other: np.ndarray,
                 lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Updated ``near``, ``other`` and ``lower``, and squared distances."""
        near, other, lower = near.copy(), other.copy(), lower.copy()
        distance = _squared(vectors, self.centroids[near])
        rows = np.flatnonzero(np.sqrt(distance) * _MARGIN >= np.maximum(lower, self.half_gap[near]))
        if not len(rows):
            return near, other, lower, distance
        x, first, second = vectors[rows], near[rows], other[rows]
        best, following = distance[rows], _squared(x, self.centroids[second])
        swap = (following < best) | ((following == best) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        best, following = np.minimum(best, following), np.maximum(best, following)
        start, known, reach = first.copy(), second.copy(), np.sqrt(best)

        searching = np.arange(len(rows))
        for place in range(1, len(self.centroids)):
            found = self.neighbours[start[searching], place]
            ball = (reach[searching] + np.sqrt(following[searching])) * _MARGIN
            inside = self.between[start[searching], found] <= ball
            searching, found = searching[inside], found[inside]
            if not len(searching):
                break
            fresh = found != known[searching]
            at, found = searching[fresh], found[fresh]
            gap = _squared(x[at], self.centroids[found])
            wins = (gap < best[at]) | ((gap == best[at]) & (found < first[at]))
            places = ~wins & ((gap < following[at]) | ((gap == following[at]) & (found < second[at])))
            won, placed = at[wins], at[places]
            second[won], following[won] = first[won], best[won]
            first[won], best[won] = found[wins], gap[wins]
            second[placed], following[placed] = found[places], gap[places]

        near[rows], other[rows], distance[rows], lower[rows] = first, second, best, np.sqrt(following)
        return near, other, lower, distance


def _assigned(state: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Each vector with its nearest centroid, after centroids have moved."""
    # What the centroids other than a vector's own can have come closer by.
    others = np.array([np.delete(moved, c).max(initial=0) for c in range(len(moved))])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            near, other, lower = (batch.column(c).to_numpy() for c in ("near", "other", "lower"))
            near, other, lower, distance = search(vectors, near, other, lower - others[near] * _MARGIN)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(near, pa.int32()), pa.array(other, pa.int32()),
                 pa.array(lower), pa.array(distance)], names=["vec_id", "vector", "near", "other", "lower", "distance"])

    return scratch.written(state.mapInArrow(assign, _STATE), "vector-clusters")


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The componentwise floor of each cluster's mean; empty ones stay."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
                near = batch.column("near").to_numpy()
                order = np.argsort(near, kind="stable")
                present, starts = np.unique(near[order], return_index=True)
                total[present] += np.add.reduceat(vectors[order], starts)
                count += np.bincount(near, minlength=len(centroids))
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(count[held]), pa.array(total[held].tolist(), pa.list_(pa.int64()))],
            names=["near", "n", "total"])

    # One row per task and cluster, added up exactly over any number of tasks.
    parts = state.select("vector", "near").mapInArrow(sums, "near int, n long, total array<long>")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    cells = parts.select("near", "n", F.posexplode("total").alias("place", "value"))
    means = centroids.copy()
    for row in cells.groupBy("near", "place").agg(exact("n").alias("n"), exact("value").alias("value")).collect():
        means[row.near, row.place] = int(row.value) // int(row.n)
    return means


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS,
                    scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Clusters ``vectors`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``cluster`` and ``distance`` (squared, between
    integers) per vector, and the centroids.  Each of ``rounds`` rounds assigns
    all vectors and moves the centroids to the floor of their means; then the
    vectors are assigned once more.

    Rows with a null vector, another number of components, or a component
    that is null, not finite or of 2^19 and more are left out.  With fewer
    vectors than ``clusters``, each starts a cluster.  Repeated rows count as
    often as they stand; a row without an id starts no cluster.  An empty
    table gives no rows and no centroids.  Other columns are not used.
    """
    prepared = scratch.written(integer_vectors(vectors, components, scale), "vectors")
    centroids = first_centroids(prepared, clusters)
    if not len(centroids):
        return prepared.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    state = prepared.select("*", F.lit(0).alias("near"), F.lit(min(1, len(centroids) - 1)).alias("other"),
                            F.lit(0.0).alias("lower"))
    moved = np.zeros(len(centroids))
    for _ in range(rounds):
        state = _assigned(state, centroids, moved)
        before, centroids = centroids, _means(state, centroids)
        moved = np.sqrt(_squared(centroids, before))
    state = _assigned(state, centroids, moved)
    return state.select("vec_id", F.col("near").alias("cluster"), "distance"), centroids


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, with the spread of each
    cluster and a digest of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
    # One row per centroid comes back, and goes out again.
    spread = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(c, spread.get(c, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
             for c, row in enumerate(centroids.tolist())]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
