"""Hard negatives: rows of another label that score almost as high as a positive.

Vectors are searched through an inverted multi-index.  Each half of a vector is
coded by the nearest entry of a small codebook, and the two codes name its cell.
No vector of a cell can score more than the sum of two bounds, one for each half:
the score of the codebook entry plus the length of the query times the radius
around the entry.  A heap visits cells from the highest sum down, and a search
ends when no later cell can change its result, so results are exact.

The rows are dealt evenly over shards and the anchors over blocks; each pair of a
shard and a block is one task of bounded size, and the best rows of all shards are
then merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.storage import stored

SHARD_ROWS = 4096
BLOCK_ANCHORS = 2048
CODES = 8  # entries of each half's codebook
SAMPLE_ROWS = 4096  # rows that the codebooks are fitted on, those with the least hashes


def _codebook(vectors: np.ndarray) -> np.ndarray:
    """Up to ``CODES`` centres of the vectors, by k-means from spread-out starts."""
    centres = vectors[:1]
    while len(centres) < min(CODES, len(vectors)):
        distances = ((vectors[:, None] - centres[None]) ** 2).sum(2).min(1)
        centres = np.concatenate([centres, vectors[[int(distances.argmax())]]])
    for _ in range(10):
        nearest = ((vectors[:, None] - centres[None]) ** 2).sum(2).argmin(1)
        centres = np.stack([vectors[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def _matrix(vectors: pa.ChunkedArray | pa.Array, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers: each component times ``scale``, rounded down."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 2))


class MultiIndex:
    """The rows of one shard, ordered by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.codebooks = codebooks
        self.middle = codebooks[0].shape[1]
        codes, self.radii = [], []
        for half, centres in zip((vectors[:, : self.middle], vectors[:, self.middle :]), codebooks, strict=True):
            distances = np.stack([((half - c) ** 2).sum(1) for c in centres], 1)
            code = distances.argmin(1)
            radius = np.full(len(centres), -np.inf)
            np.maximum.at(radius, code, np.sqrt(distances[np.arange(len(half)), code]))
            codes.append(code)
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells that hold rows, each with a bound that no score in it exceeds, from the highest bound down."""
        bounds, orders = [], []
        for half, centres, radii in zip((query[: self.middle], query[self.middle :]), self.codebooks, self.radii, strict=True):
            bound = centres @ half + np.sqrt(half @ half) * radii
            order = np.argsort(-bound)
            order = order[np.isfinite(bound[order])]
            orders.append(order.tolist())
            bounds.append(bound[order].tolist())
        (first, second), (one, other) = bounds, orders
        if not first:
            return
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if not j and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = one[i] * len(self.codebooks[1]) + other[j]
            if self.starts[cell] < self.starts[cell + 1]:
                margin = abs(bound) * 1e-9 + 1e-3  # for rounding in the bound; scores are whole numbers
                yield margin - bound, slice(self.starts[cell], self.starts[cell + 1])

    def windows(
        self, query: np.ndarray, allowed: Callable[[slice], np.ndarray], lows: np.ndarray, highs: np.ndarray, count: int
    ) -> list[list[tuple[float, int]]]:
        """For each window of scores from ``lows`` to ``highs``, the ``count`` allowed rows with the highest scores in it,
        as (score, id); of equal scores the smaller id first."""
        found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in lows]
        needed = lows.astype(np.float64)  # the least score that can still enter each window
        top = highs.max()
        for bound, cell in self.cells(query):
            if bound < needed.min():
                break  # every window is certain
            scores = self.vectors[cell] @ query
            use = np.flatnonzero((scores <= top) & (scores >= needed.min()) & allowed(cell))
            if not len(use):
                continue
            scores, ids = scores[use], self.ids[cell][use]
            for w, (low, high) in enumerate(zip(needed.tolist(), highs.tolist(), strict=True)):
                enter = (scores >= low) & (scores <= high)
                if enter.any():
                    s, i = np.concatenate([found[w][0], scores[enter]]), np.concatenate([found[w][1], ids[enter]])
                    best = np.lexsort((i, -s))[:count]
                    found[w] = s[best], i[best]
                    if len(best) == count:
                        needed[w] = max(low, s[best[-1]])
        return [list(zip(s.tolist(), i.tolist(), strict=True)) for s, i in found]


def _search(rows: DataFrame, anchors: DataFrame, find: Callable, schema: str, codebooks: list[np.ndarray], scale: int) -> DataFrame:
    """What ``find(index, anchor)`` yields for every shard of ``rows`` and every row of ``anchors``.

    Both are stored tables, so counting them is cheap.  Each shard is copied once per block of anchors."""
    shards, blocks = (max(ceil(t.count() / n), 1) for t, n in ((rows, SHARD_ROWS), (anchors, BLOCK_ANCHORS)))

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        own_part = F.pmod(F.xxhash64("id"), F.lit(parts)).alias(own)
        numbers = F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint"))
        return table.select("*", own_part, F.explode(numbers).alias(other)).groupBy("shard", "block")

    def task(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(shard) and len(block):
            ids, labels = shard["id"].to_numpy(), shard["label"].to_numpy()
            index = MultiIndex(ids, labels, _matrix(shard["vector"], scale), codebooks)
            queries = _matrix(block["vector"], scale)
            for query, anchor in zip(queries, block.drop_columns(["vector"]).to_pylist(), strict=True):
                found.extend(find(index, query, anchor))
        columns = list(zip(*found, strict=True)) or [()] * len(names)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns, strict=True)})

    names = [field.split()[0] for field in schema.split(", ")]
    return dealt(rows, "shard", shards, "block", blocks).cogroup(dealt(anchors, "block", blocks, "shard", shards)).applyInArrow(task, schema)


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that can take part.

    Rows with a null id, label, vector or component, an infinite component or one that is not a number are left out, as
    are vectors of another length than most.  Rows that repeat an id count once, with the least label and vector."""
    named = vectors.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"), F.col(vector_column).alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite & (F.size("vector") > 0))
    lengths = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").take(1)
    rows = whole.where(F.size("vector") == (lengths[0].n if lengths else 0))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Hard negatives for every row that ``is_anchor`` (a condition on ``id``) picks.

    Scores are inner products of vectors whose components are multiplied by ``scale`` and rounded down.  Higher scores
    come first, ties by smaller id.  An anchor's positives are its best other rows of the same label.  For each, the
    ``negatives`` best rows of other labels are returned that score ``low`` to ``high`` percent of the positive, as
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.  A positive
    without such rows, or with a negative score, has none; so has an empty table.  ``usable_vectors`` says which rows
    take part."""
    rows = stored(usable_vectors(vectors, id_column, vector_column, label_column))
    anchors = stored(rows.where(is_anchor))
    sample = _matrix(rows.select("vector").orderBy(F.xxhash64(rows.id), rows.id).limit(SAMPLE_ROWS).toArrow()["vector"], scale)
    if not len(sample):
        sample = np.zeros((1, 2))
    middle = sample.shape[1] // 2
    codebooks = [_codebook(sample[:, :middle]), _codebook(sample[:, middle:])]

    def nearest(index: MultiIndex, query: np.ndarray, anchor: dict):
        def allowed(cell: slice) -> np.ndarray:
            return (index.labels[cell] == anchor["label"]) & (index.ids[cell] != anchor["id"])

        (found,) = index.windows(query, allowed, np.array([-np.inf]), np.array([np.inf]), positives)
        return [(anchor["id"], i, int(score)) for score, i in found]

    near = _search(rows, anchors, nearest, "anchor_id bigint, positive_id bigint, positive_score bigint", codebooks, scale)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
    pairs = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = stored(anchors.join(pairs, "id"))

    def harder(index: MultiIndex, query: np.ndarray, anchor: dict):
        pairs = anchor["positives"]
        scores = np.array([pair["positive_score"] for pair in pairs], np.float64)
        windows = index.windows(
            query, lambda cell: index.labels[cell] != anchor["label"], np.ceil(scores * low / 100), np.floor(scores * high / 100), negatives
        )
        for pair, found in zip(pairs, windows, strict=True):
            for score, i in found:
                yield anchor["id"], pair["positive_id"], i, pair["positive_score"], int(score)

    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    hard = _search(rows, with_positives, harder, schema, codebooks, scale)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        hard.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
