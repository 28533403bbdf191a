"""Clustering vectors around centroids in exact integers, with most distances ruled out by bounds.

Vectors become integer points (``floor(scale * x)``), so assignments and centroids are the same on every machine and
in every order of rows.  A few vectors serve as pivots.  A point's distances to the pivots are computed once; they fix
its place above the simplex that the pivots span: coordinates within the simplex and a height above it.  Two points
are at least as far apart as their places, and at most as far as if one stood below the simplex.  A centroid whose
lower bound exceeds another's upper bound cannot be nearest; the others are compared in exact integers.

Each round is one pass over the stored points.  A task hands on one row of sums per centroid, so what is shuffled and
what reaches Spark's driver depends on the number of centroids, not of vectors.

Vectors of another length, and those that are null or hold null or non-finite numbers, are left out; so are those with
a component of ``LIMIT / scale`` or more, whose squared distances would not fit 64 bits.  Equal distances go to the
centroid with the smaller number.  Repeated rows count each time.  With fewer vectors than centroids, each vector
starts one.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejido.llm.shared import stored

LIMIT = 1 << 27  # integer components stay below this
PIVOTS = 8
POOL = 256  # vectors among which pivots are sought
FLAT = 0.05  # a pivot must rise above the others by this share of the first distance
ROUNDING = 1e-5  # share of the squared distances by which bounds may be off


def _squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances in floating point, one column per row of ``others``."""
    points, others = points.astype(float), others.astype(float)
    return np.maximum((points ** 2).sum(1)[:, None] + (others ** 2).sum(1) - 2 * points @ others.T, 0)


class Simplex:
    """The simplex spanned by pivots, and the places of points above it."""

    def __init__(self, pool: np.ndarray, most: int = PIVOTS):
        """Takes the pivots from ``pool``: each time the vector that rises highest above those taken."""
        self.pivots = pool[:1]
        while True:
            between = _squared(self.pivots, self.pivots)
            self.lengths = between[0, 1:]
            # corners relative to the first pivot, from distances alone
            self.corners = np.linalg.cholesky((self.lengths[:, None] + self.lengths - between[1:, 1:]) / 2)
            heights = self.place(_squared(pool, self.pivots))[:, -1]
            top = int(heights.argmax())
            if len(self.pivots) == 1:
                first = heights[top]
            if len(self.pivots) == most or heights[top] <= FLAT * first:
                return
            self.pivots = np.vstack([self.pivots, pool[top]])

    def place(self, squared: np.ndarray) -> np.ndarray:
        """Coordinates within the simplex and, last, the height above it, from squared distances to the pivots."""
        within = np.linalg.solve(self.corners, ((squared[:, :1] - squared[:, 1:] + self.lengths) / 2).T).T
        return np.column_stack([within, np.sqrt(np.maximum(squared[:, 0] - (within ** 2).sum(1), 0))])


def nearest(points: np.ndarray, places: np.ndarray, centroids: np.ndarray,
            simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid and squared distance of each point, and how many distances were computed in full."""
    afar = _squared(centroids, simplex.pivots)
    targets = simplex.place(afar)
    within = _squared(places[:, :-1], targets[:, :-1])
    low = within + (places[:, -1:] - targets[:, -1]) ** 2
    high = within + (places[:, -1:] + targets[:, -1]) ** 2
    slack = ROUNDING * ((places ** 2).sum(1) + afar.max() + simplex.lengths.max(initial=0) + 1)
    possible = low <= high.min(1, keepdims=True) + slack[:, None]
    best, cluster = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int32)
    for i, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, i])
        gap = points[rows] - centroid
        distance = np.einsum("ij,ij->i", gap, gap)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], i
    return cluster, best, int(possible.sum())


def _matrix(column: pa.Array, n: int, kind: type) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(n, -1)


def _places(simplex: Simplex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                places = simplex.place(_squared(_matrix(batch["point"], len(batch), np.int64), simplex.pivots))
                cuts = np.arange(len(batch) + 1, dtype=np.int32) * places.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(cuts, places.ravel())],
                                                 [*batch.schema.names, "place"])
    return run


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex):
    for batch in batches:
        if len(batch):
            points = _matrix(batch["point"], len(batch), np.int64)
            yield batch, points, *nearest(points, _matrix(batch["place"], len(batch), float), centroids, simplex)[:2]


def _next_centroids(points: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """Componentwise ``floor(sum / count)`` of each centroid's points; a centroid without points stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)  # the last column counts
        for _, rows, cluster, _ in _assigned(batches, centroids, simplex):
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            sums[found, :-1] += np.add.reduceat(rows[order], starts)
            sums[found, -1] += np.diff([*starts, len(rows)])
        own, column = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(column), pa.array(sums[own, column])],
                                         ["cluster", "at", "sum"])

    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    parts = points.mapInArrow(add_up, "cluster long, at long, sum long")
    for row in parts.groupBy("cluster", "at").agg(F.sum("sum").alias("sum")).collect():
        sums[row["cluster"], row["at"]] = row["sum"]
    filled = sums[:, -1] > 0
    moved = centroids.copy()
    moved[filled] = sums[filled, :-1] // sums[filled, -1:]
    return moved


def clusters(vectors: DataFrame, count: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, salt: str = "3:",
             id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` per vector after ``rounds`` rounds.

    The first centroids are the ``count`` vectors with the smallest SHA-256 of ``salt`` and their id.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT / scale))
    integers = (vectors.where((F.size(vector) == width) & usable)
                .select(F.col(id_col).alias("vec_id"), F.transform(vector, lambda x: F.floor(x * scale).cast("int")).alias("point")))
    drawn = (integers.withColumn("draw", F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256))
             .orderBy("draw", "point").limit(max(POOL, count)).select("point").collect())
    if not drawn:
        return integers.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))])
    pool = np.array([row["point"] for row in drawn], np.int64)
    simplex, centroids = Simplex(pool), pool[:count]
    points = stored(integers.mapInArrow(_places(simplex), "vec_id long, point array<int>, place array<double>"), "points")
    for _ in range(rounds):
        before, centroids = centroids, _next_centroids(points, centroids, simplex)
        if (before == centroids).all():
            break  # further rounds would change nothing

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, centroids, simplex):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    placed = stored(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    totals = {row["cluster"]: row["total"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(i, total, sum(totals.values()), hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
             for i, total in totals.items()]  # one row per centroid
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
