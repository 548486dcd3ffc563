"""Mined negatives against a comparison of all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstar.llm import hard_negatives

ROWS = "vec_id long, label int, embedding array<float>, part string, score int"


def expected(ids, labels, vectors) -> list[tuple]:
    rows = []
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[anchor]
        order = [i for i in np.lexsort((ids, -scores)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            fits = [i for i in order if labels[i] != labels[anchor] and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            rows += [(ids[anchor], ids[positive], k, ids[i], scores[positive], scores[i]) for k, i in enumerate(fits[:10], 1)]
    return sorted(tuple(int(x) for x in row) for row in rows)


@pytest.mark.parametrize("small", [False, True])
def test_negatives_match_a_full_comparison(spark, monkeypatch, small):
    if small:  # many leaves, tasks and query blocks
        for name, value in (("LEAF", 20), ("VECTORS", 60), ("QUERIES", 15)):
            monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    values = np.concatenate([centres[rng.integers(0, 6, 500)] + rng.normal(scale=0.2, size=(500, 8)), np.tile(centres[0], (150, 1)), np.zeros((3, 8))])
    values = values.astype(np.float32)
    ids, labels = rng.permutation(len(values)), rng.integers(0, 4, len(values))
    rows = [(int(i), int(l), v.tolist(), "x", 1) for i, l, v in zip(ids, labels, values)]
    odd = [(2000, None, [1.0] * 8, "x", 1), (2010, 1, None, "x", 1), (2020, 1, [1.0, None] * 4, "x", 1), (2030, 1, [float("nan")] * 8, "x", 1)]
    table = spark.createDataFrame(rows + odd, ROWS)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(ids, labels, np.floor(256 * values.astype(float)).astype(int))


def test_odd_tables(spark):
    mine = lambda rows: hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).collect()
    assert mine([]) == []
    assert mine([(0, 1, [1.0], "x", 1)]) == []
    # Vectors of another size are never compared; a huge component does not overflow.
    rows = [(0, 1, [1.0, 0.0], "x", 1), (1, 1, [1.0, 0.0], "x", 1), (2, 2, [0.5, 9.0], "x", 1), (3, 2, [0.5], "x", 1), (4, 3, [0.5, 1e30], "x", 1)]
    assert sorted(tuple(r) for r in mine(rows)) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 4, 65536, 32768)]
