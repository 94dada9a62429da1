"""Near-duplicate vectors against the cosine of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from secmaster.llm import embeddings
from tests.llm.test_simhash import plain_components

SCHEMA = "vec_id long, embedding array<float>, label int, links long"


def brute_force(rows, threshold):
    good = {i: (np.array(v, np.float32).astype(float), label) for i, v, label in rows
            if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    links = {i: [j for j, (w, other) in good.items() if i != j and label == other and len(v) == len(w)
                 and v @ w / (np.linalg.norm(v) * np.linalg.norm(w)) >= threshold] for i, (v, label) in good.items()}
    component = {}
    for i in sorted(good):
        todo = [i]
        while todo:
            if (j := todo.pop()) not in component:
                component[j] = i
                todo += links[j]
    return sorted(((i, len(links.get(i, [])), component.get(i, i), component.get(i, i) == i) for i, _, _ in rows), key=str)


@pytest.mark.parametrize("tile", [4096, 16])
def test_matches_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE_ROWS", tile)
    rng = np.random.default_rng(tile)
    centres = rng.normal(size=(25, 32)) + 0.5
    rows = []
    for i in range(300):
        v = centres[rng.integers(25)] * rng.uniform(0.1, 9) + rng.normal(size=32) * rng.choice([0, 0.02, 0.1, 0.5])
        rows.append((i, v.astype(np.float32).tolist(), int(rng.integers(3))))
    rows += [(400 + i, rows[5][1], rows[5][2]) for i in range(4)]
    rows += [(500, None, 1), (501, [0.0] * 32, 1), (502, [None, *rows[0][1][1:]], 0), (503, [math.nan, *rows[0][1][1:]], 0),
             (504, rows[5][1], None), (505, [], 1), (506, [1.0, 2.0], 1), (507, [2.0, 4.0], 1), (508, [math.inf] * 32, 1),
             (None, rows[5][1], rows[5][2])]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3)
    got = sorted(map(tuple, embeddings.near_duplicate_vectors(df).collect()), key=str)
    assert got == [(i, n, c, True if i is None else k) for i, n, c, k in brute_force(rows, 0.98)]


def test_empty_table(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
