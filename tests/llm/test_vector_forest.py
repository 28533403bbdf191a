"""Links of near vectors against a comparison of all pairs, with leaves so small that trees split many times."""

from __future__ import annotations

import numpy as np
import pytest

from tejido.llm import vector_forest

SCHEMA = "vec_id long, embedding array<double>, cls string, links string, node long"


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _near(unit: np.ndarray) -> np.ndarray:
    return (unit @ unit.T >= vector_forest.LEAST) & ~np.eye(len(unit), dtype=bool)


def _pairs(rng: np.random.Generator, n: int, width: int = 64) -> np.ndarray:
    """Pairs of vectors whose cosine is close to the threshold."""
    return _unit(np.repeat(_unit(rng.standard_normal((n // 2, width))), 2, 0) + 0.22 / width ** 0.5 * rng.standard_normal((n, width)))


def _dense(rng: np.random.Generator, n: int, width: int = 64) -> np.ndarray:
    """One group in which most vectors are linked and none are equal."""
    return _unit(_unit(rng.standard_normal((1, width))) + 0.2 / width ** 0.5 * rng.standard_normal((n, width)))


@pytest.mark.parametrize("dense_share", [0, 0.3, 1])
def test_near_vectors_meet_in_deep_trees(dense_share):
    rng = np.random.default_rng(3)
    dense = int(3000 * dense_share)
    unit = rng.permutation(np.concatenate([_dense(rng, dense), _pairs(rng, 3000 - dense)]))
    forest = vector_forest.Forest(unit, 10_000_000)  # as deep as for ten million vectors of this kind
    row, leaf = forest.leaves(unit)
    assert dense_share == 1 or np.log2(leaf.max() / vector_forest.TREES) > 12
    _, leaf = np.unique(leaf, return_inverse=True)
    left, right = np.nonzero(np.triu(_near(unit)))
    some = rng.permutation(len(left))[:5000]
    cells = [set() for _ in unit]
    for r, c in zip(row, leaf):
        cells[r].add(c)
    assert np.mean([not cells[i].isdisjoint(cells[j]) for i, j in zip(left[some], right[some])]) > 0.95
    if dense_share == 1:  # a group without a good split stays whole: no copies but one per tree
        assert len(row) == vector_forest.TREES * len(unit)


def test_links_are_counted_once_over_leaves_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "BLOCK", 150)
    rng = np.random.default_rng(4)
    unit = np.concatenate([_dense(rng, 400), _pairs(rng, 800)])
    unit = np.concatenate([unit, unit[:5], unit[:5]])  # repeated rows
    table = spark.createDataFrame([(i, (3 * v).tolist(), "x", None, 7) for i, v in enumerate(unit)], SCHEMA)
    got = {r.vec_id: r for r in vector_forest.near_vectors(table, leaf=20).collect()}
    near = _near(unit)
    wanted = near.sum(1)
    found = np.array([got[i].n_links for i in range(len(unit))])
    assert (found <= wanted).all() and found.sum() > 0.99 * wanted.sum()
    assert len({got[i].component_id for i in range(400)}) < 10 and got[len(unit) - 1].component_id == got[4].component_id


def test_no_vectors(spark):
    assert vector_forest.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = spark.createDataFrame([(1, None, None, None, None), (None, [0.0], None, None, None)], SCHEMA)
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in vector_forest.near_vectors(odd).collect()} == {
        (1, 0, 1, True), (None, 0, None, True)}
