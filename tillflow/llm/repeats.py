"""Removal of long passages that an earlier document already has.

Runs of k words are the edges of a de Bruijn graph: a document is a walk through it, and what documents share is what
several of them walk.  Each run has one shorter run inside it that stands for it, its anchor, the same one wherever the
run occurs.  The edges that follow each other under one anchor are a path, so a copied passage is a few paths instead
of many edges.

Whole copies are found first and need no graph.  Of the other documents, only paths whose anchor several documents have
are built.  Equal paths belong to the earliest document that has them.  Where all paths under an anchor are equal, the
walks do not branch and nothing is left to compare; where they branch off, the edges of each different path are compared
one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import words
from tillflow.sources.tables import read_table

_ANCHOR = 5  # words of the shorter run that stands for a longer one


def _anchors(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` words, the least hash of the shorter runs inside it."""
    inner = min(_ANCHOR, size)
    least, width, wanted = words.window_hashes(hashes, inner), 1, size - inner + 1
    while width < wanted and len(least):
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _anchor_lists(text, size: int):
    @F.arrow_udf("array<bigint>")
    def anchors(texts: pa.Array) -> pa.Array:
        found = [np.unique(_anchors(words.word_hashes(t), size)).view(np.int64) for t in words.text_bytes(texts)]
        return words.lists(found, np.int64)

    return anchors(text)


def _rows(places: list[dict[str, np.ndarray]], kinds: dict[str, type]) -> pa.Array:
    """An Arrow array of lists of structs from one dict of columns per row."""
    ends = pa.array(np.cumsum([0, *(len(p["at"]) for p in places)], dtype=np.int32))
    columns = [pa.array(np.concatenate([p[c].astype(k) for p in places] or [np.zeros(0, k)])) for c, k in kinds.items()]
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, list(kinds)))


def _shared_paths(text, anchors, size: int):
    """The paths of a text under ``anchors``: place, number of edges, anchor and hash.

    A path has at most ``size`` edges, so that its first and last edge hold all of its words."""

    @F.arrow_udf("array<struct<at:int,edges:int,anchor:bigint,path:bigint>>")
    def paths(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        found = []
        for text, some in zip(words.text_bytes(texts), wanted, strict=True):
            hashes = words.word_hashes(text)
            inner, edges = _anchors(hashes, size), words.window_hashes(hashes, size)
            place = np.arange(len(inner))
            changes = np.concatenate([[0], np.where(inner[1:] != inner[:-1], place[1:], 0)])[: len(inner)]
            starts = np.flatnonzero((place - np.maximum.accumulate(changes)) % size == 0)
            lengths = np.diff(np.append(starts, len(inner)))
            keep = np.isin(inner[starts], some.values.to_numpy().view(np.uint64))
            starts, lengths = starts[keep], lengths[keep]
            ends = words.mix(edges[starts + lengths - 1] + lengths.astype(np.uint64))
            path = words.mix(edges[starts] * np.uint64(3) + ends)
            found.append({"at": starts, "edges": lengths, "anchor": inner[starts].view(np.int64), "path": path.view(np.int64)})
        return _rows(found, {"at": np.int32, "edges": np.int32, "anchor": np.int64, "path": np.int64})

    return paths(text, anchors)


def _edges(text, spans, size: int):
    """The place and hash of each edge of the ``spans`` of a text that branch off."""

    @F.arrow_udf("array<struct<at:int,edge:bigint>>")
    def edges(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        found = []
        for text, some in zip(words.text_bytes(texts), wanted, strict=True):
            at, length, known = (some.values.field(c).to_numpy(zero_copy_only=False) for c in ("at", "edges", "known"))
            at, length = at[~known], length[~known]
            inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            at = np.repeat(at, length) + inside
            hashes = words.window_hashes(words.word_hashes(text), size) if len(at) else np.zeros(0, np.uint64)
            found.append({"at": at, "edge": hashes[at].view(np.int64)})
        return _rows(found, {"at": np.int32, "edge": np.int64})

    return edges(text, spans)


def _without(text, copied, spans, edges, size: int):
    """Counts and the words left of a text without its known ``spans`` and single ``edges``; ``copied`` texts lose all."""

    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def remove(texts: pa.Array, copied: pa.Array, spans: pa.Array, edges: pa.Array) -> pa.Array:
        counts, kept = [], []
        for text, copy, some, single in zip(words.text_bytes(texts), copied.to_pylist(), spans, edges, strict=True):
            written = text.tobytes().split()
            drop = np.zeros(len(written) + 1, np.int64)
            if copy and len(written) >= size:
                drop[0] = 1
            if some.is_valid:
                at, length, known = (some.values.field(c).to_numpy(zero_copy_only=False) for c in ("at", "edges", "known"))
                np.add.at(drop, at[known], 1)
                np.add.at(drop, (at + length)[known] + size - 1, -1)
            if single.is_valid:
                at = single.values.to_numpy()
                np.add.at(drop, at, 1)
                np.add.at(drop, at + size, -1)
            keep = np.cumsum(drop[:-1]) == 0
            left = written if keep.all() else [w for w, k in zip(written, keep.tolist(), strict=True) if k]
            counts.append((len(written), len(written) - len(left)))
            kept.append(b" ".join(left).decode())
        n_words, n_removed = np.array(counts, np.int64).reshape(-1, 2).T
        return pa.StructArray.from_arrays(
            [pa.array(n_words), pa.array(n_removed), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"]
        )

    return remove(text, copied, spans, edges)


def remove_repeats(
    docs: DataFrame, size: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document with ``n_words``, ``n_removed`` and the ``kept`` words, joined by single spaces.

    A word is removed if it lies in a run of ``size`` words that also occurs in a document with a smaller id.  Runs are
    judged on the texts as they came.  Passages repeated within one document stay.  Null texts have no words; a document
    without an id keeps all its words; rows that share an id count as one document each with that id; further columns
    of ``docs`` are left out.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    named = texts.where("id is not null")
    dealt = named.repartition("id")  # read several times below, written once
    originals = named.groupBy(F.sha2("text", 256)).agg(F.min("id").alias("id")).select("id").distinct()
    distinct = dealt.join(originals, "id")  # a semi-join would move below the shuffle and have texts shuffled twice

    anchors = distinct.select("id", F.explode(_anchor_lists(F.col("text"), size)).alias("anchor"))
    shared = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    wanted = anchors.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))

    paths = distinct.join(wanted, "id").select("id", F.inline(_shared_paths(F.col("text"), F.col("anchors"), size)))
    firsts = paths.groupBy("path").agg(F.min("id").alias("first"), F.min("anchor").alias("anchor"))
    # An anchor whose different paths all come from one document has nothing to compare.
    branching = firsts.groupBy("anchor").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    branching = branching.select("anchor", F.lit(True).alias("branches"))
    firsts = firsts.join(branching, "anchor", "left").select("path", "first", "branches")
    spans = (
        paths.select("id", "at", "edges", "path")
        .join(firsts, "path")
        .where("first < id or branches")
        .groupBy("id")
        .agg(F.collect_list(F.struct("at", "edges", (F.col("first") < F.col("id")).alias("known"))).alias("spans"))
    )

    edges = distinct.join(spans, "id").select("id", F.inline(_edges(F.col("text"), F.col("spans"), size)))
    sources = edges.groupBy("edge").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    single = (
        edges.join(sources.select("edge", "first"), "edge")
        .where("first < id")
        .groupBy("id")
        .agg(F.collect_list("at").alias("places"))
    )
    judged = (
        dealt.join(originals.withColumn("original", F.lit(True)), "id", "left")
        .join(spans, "id", "left")
        .join(single, "id", "left")
    )
    return (
        judged.unionByName(texts.where("id is null").withColumn("original", F.lit(True)), allowMissingColumns=True)
        .select(
            F.col("id").alias(id_column),
            _without(F.col("text"), F.col("original").isNull(), F.col("spans"), F.col("places"), size).alias("r"),
        )
        .select(id_column, "r.*")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder without the 13-word runs that an earlier one has."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
