"""Near-duplicate vectors against a comparison of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from strongroom.llm import vector_duplicates as module
from strongroom.llm.vector_duplicates import near_duplicate_vectors


def plain(rows: list[tuple], similarity: float) -> list[tuple]:
    """Links of every row, and the smallest id of its component."""
    def direction(x):
        x = np.array([np.nan if v is None else v for v in x or []], float)
        if not len(x) or not np.isfinite(x).all() or not x.any():
            return None
        x = x / abs(x).max()
        return x / np.linalg.norm(x)

    units = [direction(x) for _, x in rows]
    near = [[i != j and u is not None and v is not None and len(u) == len(v) and u @ v >= similarity for j, v in enumerate(units)]
            for i, u in enumerate(units)]
    component = list(range(len(rows)))
    for _ in rows:
        component = [min([component[i], *(component[j] for j in np.flatnonzero(near[i]))]) for i in range(len(rows))]
    low = [min((rows[j][0] for j in range(len(rows)) if component[j] == c and rows[j][0] is not None), default=None) for c in component]
    return sorted(((row[0], int(sum(near[i])), low[i], row[0] == low[i]) for i, row in enumerate(rows)), key=str)


def made_up_rows(n: int = 400) -> list[tuple]:
    draw = np.random.default_rng(5)
    base = draw.normal(size=(n, 12))
    copies = base[draw.integers(0, 60, n)] * 3 + draw.normal(size=(n, 12)) * draw.choice([0, 0.2, 0.7], (n, 1))
    rows = [(i, x.tolist()) for i, x in enumerate(np.concatenate([base, copies]))]
    return rows + [(2000, None), (2001, []), (2002, [0.0] * 12), (2003, [1.0, None] * 6), (2004, [float("nan")] * 12), (None, rows[3][1]),
                   (2005, [float("inf")] * 12), (2006, [1e200] * 12), (2007, [1e-200] * 12), (3, rows[9][1]), (2008, [1.0] * 3), (2009, [2.0] * 3)]


@pytest.mark.parametrize("bucket", [100_000, 60])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, bucket):
    rows = made_up_rows()
    monkeypatch.setattr(module, "BUCKET_VECTORS", bucket)
    monkeypatch.setattr(module, "CELL_VECTORS", 20)
    monkeypatch.setattr(module, "COMPARED_AT_ONCE", 500)
    vectors = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, n_links int")
    found = near_duplicate_vectors(vectors, recall=1.0).collect()
    assert sorted(map(tuple, found), key=str) == plain(rows, 0.9)


def test_tables_without_vectors(spark):
    vectors = spark.createDataFrame([(1, None), (1, None)], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, near_duplicate_vectors(vectors).collect())) == [(1, 0, 1, True)] * 2
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_pairs_at_the_limit_are_found_with_the_target_recall():
    draw = np.random.default_rng(2)
    sample = draw.normal(size=(6000, 64))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    grid = module.train_grid(sample, 50_000, 0.9, 0.95)
    fresh = draw.normal(size=(500, 64))
    fresh /= np.linalg.norm(fresh, axis=1, keepdims=True)
    aside = draw.normal(size=fresh.shape)
    aside -= (aside * fresh).sum(axis=1, keepdims=True) * fresh
    near = 0.9 * fresh + 0.19 ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    seen = []
    for rows in (fresh, near):
        owner, cells = grid.visited(rows)
        seen.append([cells[owner == i] for i in range(len(rows))])
    assert np.mean([b[0] in a or a[0] in b for a, b in zip(*seen)]) > 0.9
    assert np.mean([len(a) for a in seen[0]]) < 0.1 * len(grid.first) ** 2
