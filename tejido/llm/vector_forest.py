"""Near-duplicate embeddings through a forest of random-projection trees.

Each tree splits the vectors again and again by their projection on a random direction.  Vectors close to a split go to
both sides, so near vectors rarely part, and several trees make it rarer still.  All vectors of a leaf are compared by exact
cosine in double precision.  The splits are fitted on a sample of at most ``SAMPLE`` vectors; every vector is placed and compared.

A dense group has no good split: most of its vectors would go to both sides, be copied at every level, and part all the same.
So a node is split only where that leaves at most ``WORTH`` of its comparisons, and is compared whole otherwise.

Equal vectors are one class with a count, so copies are never compared.  A leaf above ``BLOCK`` vectors is compared in pairs of
blocks, each a task of its own.  A pair that meets in several leaves counts in the first; each comparison passes on one row
per vector (its number of links and the lowest vector it reaches), never all pairs.

Vectors that are null, all zero, or hold null or non-finite numbers link with nothing.  Vectors of different lengths never link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejido.llm.shared import connected_components, local_forest, stored

LEAST = 0.95
TREES = 4
LEAF = 500  # vectors that a leaf should hold
SAMPLE = 20_000
BLOCK = 2_000
SPILL = 0.6  # half-width of the overlap, in typical projected distances of a pair at the threshold
WORTH = 0.85
CHOICES = 4  # random directions that each node tries
FEW = 250  # sampled vectors that a split needs


class Forest:
    """Splits of all trees, fitted on ``sample`` (unit vectors, one per row) for ``n`` vectors.

    Nodes are numbered over all trees; -1 stands for a leaf.  Where a side would keep fewer than ``FEW`` sampled vectors, both
    sides share one node, fitted on the vectors of their parent along new directions.
    """

    def __init__(self, sample: np.ndarray, n: int, least: float = LEAST, trees: int = TREES, leaf: int = LEAF):
        self.leaf, width = leaf, sample.shape[1]
        self.levels = 2 * max(0, math.ceil(math.log2(max(n, 1) / leaf)))
        draw = np.random.default_rng(7).standard_normal((trees, self.levels, width, CHOICES))
        self.directions = draw / np.linalg.norm(draw, axis=2, keepdims=True)
        self.margin = SPILL * math.sqrt(max(0.0, 2 - 2 * least) / max(width, 1))
        nodes: list[tuple[int, float, int, int]] = []
        self.roots = [self._grow(nodes, t, 0, sample, n) for t in range(trees)]
        self.choice, self.cut, self.low, self.high = (np.array(c) for c in zip(*nodes)) if nodes else [np.zeros(0, int)] * 4

    def _grow(self, nodes: list, tree: int, level: int, own: np.ndarray, size: float) -> int:
        """Adds the node of the sampled vectors ``own``, which stand for ``size`` vectors, and all below it."""
        if size <= self.leaf or level == self.levels:
            return -1
        along = own @ self.directions[tree, level]
        cuts = np.quantile(along, np.linspace(0.3, 0.7, 9), axis=0)[:, None]
        low, high = along <= cuts + self.margin, along > cuts - self.margin
        shares = low.mean(1), high.mean(1)
        work = shares[0] ** 2 + shares[1] ** 2
        cut, choice = np.unravel_index(work.argmin(), work.shape)
        if work[cut, choice] > WORTH:
            return -1
        sides = [own[side[cut, :, choice]] for side in (low, high)]
        sizes = [size * share[cut, choice] for share in shares]
        if min(map(len, sides)) < FEW:
            below = [self._grow(nodes, tree, level + 1, own, max(sizes))] * 2
        else:
            below = [self._grow(nodes, tree, level + 1, *side) for side in zip(sides, sizes)]
        nodes.append((choice, cuts[cut, 0, choice], *below))
        return len(nodes) - 1

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs; a leaf's number tells its tree and the sides taken."""
        rows, leaves = [], []
        for tree, root in enumerate(self.roots):
            row, node, path = np.arange(len(unit)), np.full(len(unit), root), np.ones(len(unit), np.int64)
            for level in range(self.levels + 1):
                inner = node >= 0
                rows.append(row[~inner])
                leaves.append(path[~inner] * len(self.roots) + tree)
                row, node, path = row[inner], node[inner], path[inner]
                if not len(row):
                    break
                gap = (unit @ self.directions[tree, level])[row, self.choice[node]] - self.cut[node]
                low, high = gap <= self.margin, gap > -self.margin
                row, path = np.concatenate([row[low], row[high]]), np.concatenate([2 * path[low], 2 * path[high] + 1])
                node = np.concatenate([self.low[node[low]], self.high[node[high]]])
        return np.concatenate(rows), np.concatenate(leaves)


def _unit(vectors: list | np.ndarray) -> np.ndarray:
    matrix = np.stack([np.asarray(v, float) for v in vectors])
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)  # keeps squares of very large or small numbers finite
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _earlier(leaves: pa.ListArray, leaf: int) -> np.ndarray:
    """One row of bits per vector: the leaves before ``leaf`` that it shares with others here."""
    row, cell = pc.list_parent_indices(leaves).to_numpy(), pc.list_flatten(leaves).to_numpy()
    row, cell = row[cell < leaf], cell[cell < leaf]
    _, cell, shared = np.unique(cell, return_inverse=True, return_counts=True)
    column = np.cumsum(shared > 1) - 1
    row, cell = row[shared[cell] > 1], column[cell[shared[cell] > 1]]
    bits = np.zeros((len(leaves), (shared > 1).sum() // 8 + 1), np.uint8)
    np.bitwise_or.at(bits, (row, cell // 8), np.uint8(1) << (cell % 8).astype(np.uint8))
    return bits


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table["cls"].to_numpy(), kind="stable")
        table = table.take(pa.array(order))
        cls, copies, side = (table[c].to_numpy() for c in ("cls", "copies", "side"))
        unit, leaf = _unit(table["vector"].to_pylist()), table["leaf"][0].as_py()
        met = _earlier(table["leaves"].combine_chunks(), leaf)
        left, right = [], []
        for at in range(0, len(unit), 500):
            i, j = np.nonzero(unit[at:at + 500] @ unit.T >= least)
            i += at
            # within one block all pairs, between two blocks only those across
            ok = (i < j) & ((side[i] != side[j]) | (table["b0"][0].as_py() == table["b1"][0].as_py()))
            i, j = i[ok], j[ok]
            new = np.ones(len(i), bool)
            for k in range(0, len(i), 100_000):
                part = slice(k, k + 100_000)
                new[part] = ~(met[i[part]] & met[j[part]]).any(1)
            left.append(i[new])
            right.append(j[new])
        left, right = np.concatenate(left), np.concatenate(right)
        links = np.bincount(left, copies[right], len(cls)) + np.bincount(right, copies[left], len(cls))
        reached = local_forest(len(cls), left, right)
        own = np.flatnonzero(links)
        return pa.table({"cls": cls[own], "links": links[own].astype(np.int64), "root": cls[reached[own]]})
    return run


def near_vectors(vectors: DataFrame, least: float = LEAST, id_col: str = "vec_id", vector_col: str = "embedding",
                 leaf: int = LEAF) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row: links at cosine ``least`` or more, and the smallest id reachable."""
    vector = F.col(vector_col).cast("array<double>")
    fine = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = stored(vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector"),
                                 (fine & F.exists(vector, lambda x: x != 0)).alias("fine"))
                  .withColumn("cls", F.when(F.col("fine"), F.xxhash64("vector"))), "vectors")
    classes = stored(rows.where("fine").groupBy("cls").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
                                                          F.first("vector").alias("vector"))
                     .withColumn("width", F.size("vector")), "vector-classes")
    found = None
    for width, n in classes.groupBy("width").count().collect():  # one row per length of vectors
        own = classes.where(F.col("width") == width)
        sample = own.orderBy("cls").limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist()
        part = _links(own, Forest(_unit(sample), n, least, leaf=leaf), least)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    members = connected_components(found, "cls", "root")
    counted = stored(found.groupBy(F.col("cls").alias("of")).agg(F.sum("links").alias("links")), "link-counts")
    placed = stored(classes.join(members, classes["cls"] == members["node"], "left")
                    .join(counted, classes["cls"] == counted["of"], "left")
                    .select(F.col("cls").alias("at"), "first_id", F.coalesce("component", "cls").alias("component"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "placed")
    names = stored(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "names")
    named = stored(placed.join(names, "component").select("at", "n_links", "component_id"), "named")
    return (rows.select("vec_id", "cls").join(named, F.col("cls") == F.col("at"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _links(classes: DataFrame, forest: Forest, least: float) -> DataFrame:
    """``(cls, links, root)``: what each comparison found for a vector."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                row, leaf = forest.leaves(_unit(batch["vector"].to_pylist()))
                order = np.lexsort((leaf, row))
                cuts = np.searchsorted(row[order], np.arange(len(batch) + 1)).astype(np.int32)
                leaves = pa.ListArray.from_arrays(pa.array(cuts), pa.array(leaf[order]))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], ["cls", "copies", "vector", "leaves"])

    placed = stored(classes.select("cls", "copies", "vector").mapInArrow(
        place, "cls long, copies long, vector array<double>, leaves array<long>"), "leaves")
    spread = placed.select("*", F.explode("leaves").alias("leaf"))
    blocks = spread.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    block = F.pmod(F.xxhash64("cls", "leaf"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = (spread.join(blocks, "leaf", "left").withColumn("side", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
             .select("leaf", F.least("side", "other").alias("b0"), F.greatest("side", "other").alias("b1"), "side",
                     "cls", "copies", "vector", "leaves"))
    return dealt.groupBy("leaf", "b0", "b1").applyInArrow(_compare(least), "cls long, links long, root long")
