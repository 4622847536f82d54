"""Hard negatives against scores of all pairs, over random vectors with ties and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillflow.llm import hard_negatives
from tillflow.llm.hard_negatives import MultiIndex, mine_hard_negatives

VECTORS = "vec_id bigint, embedding array<float>, label int, id string, shard string"


def _expected(rows, every):
    ids = np.array([i for i, _, _ in rows])
    labels = np.array([label for _, _, label in rows])
    vectors = np.floor(256 * np.array([v for _, v, _ in rows], np.float32).astype(np.float64))
    found = []
    for anchor in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[anchor]
        order = np.lexsort((ids, -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            score = scores[positive]
            hard = [i for i in order if labels[i] != labels[anchor] and 50 * score <= 100 * scores[i] <= 95 * score][:3]
            found += [(ids[anchor], ids[positive], n, ids[i], score, scores[i]) for n, i in enumerate(hard, 1)]
    return sorted(tuple(map(int, row)) for row in found)


def test_equals_scores_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 9))
    vectors = centres[draw.integers(0, 6, 500)] + 0.5 * draw.normal(size=(500, 9))
    vectors[::3] = vectors[0]  # a third of the rows are alike
    rows = [(i, [float(np.float32(x)) for x in v], int(draw.integers(0, 3))) for i, v in enumerate(vectors)]
    odd = [
        (5000, None, 1), (5010, [1.0] * 9, None), (5020, [None] + [1.0] * 8, 1), (5030, [float("nan")] * 9, 1), (None, [1.0] * 9, 1),
        (5040, [float("inf")] * 9, 1), (5050, [1.0] * 4, 1), (5060, [], 1), (10, rows[10][1], rows[10][2]),
    ]
    table = spark.createDataFrame([(*row, "x", "y") for row in rows + odd], VECTORS)
    found = mine_hard_negatives(table, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == _expected(rows, 10)


def test_tables_without_anchors_positives_or_rows(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0], i, "x", "y") for i in range(4)], VECTORS)
    assert mine_hard_negatives(table, F.col("id") == 0).count() == 0
    assert mine_hard_negatives(table, F.col("id") > 9).count() == 0
    assert mine_hard_negatives(table.limit(0), F.col("id") == 0).count() == 0


def test_cells_come_by_falling_bounds_that_hold_and_are_not_all_visited():
    draw = np.random.default_rng(4)
    vectors = np.floor(256 * np.repeat(draw.normal(size=(8, 6)), 50, 0) + draw.normal(size=(400, 6)))
    codebooks = [hard_negatives._codebook(vectors[:, :3]), hard_negatives._codebook(vectors[:, 3:])]
    index = MultiIndex(np.arange(400), np.zeros(400), vectors, codebooks)
    cells = list(index.cells(vectors[7]))
    assert sum(cell.stop - cell.start for _, cell in cells) == 400
    assert [bound for bound, _ in cells] == sorted((bound for bound, _ in cells), reverse=True)
    assert all((index.vectors[cell] @ vectors[7]).max() <= bound for bound, cell in cells)

    visited = []

    def allowed(cell):
        visited.append(cell)
        return np.ones(cell.stop - cell.start, bool)

    index.windows(vectors[7], allowed, np.array([-np.inf]), np.array([np.inf]), 5)
    assert len(visited) < len(cells)
