"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents and n-grams form a sparse 0/1 matrix; the product of the matrix with
its transpose holds the number of n-grams that two documents share.  That
product is never formed whole.  The n-gram columns are dealt into blocks by
hash, and each document is described by one digest per block:

* A similarity of s or more bounds how many n-grams two sets of given sizes may
  differ in, and so in how many blocks.  One digest more than that bound is kept of
  each document, and documents without a common one are never compared.
* For documents with an equal block, a parity bit per column group gives a lower
  bound on the number of differing n-grams; pairs above the size-derived bound
  are discarded.  A set has two groups or more per n-gram, so that the bound is as
  close for long texts as for short ones.
* The remaining pairs are compared n-gram by n-gram.

Documents with equal sets count as one throughout.  Within a group of documents
that share a block, each is first compared with a few of them only; documents
that are in one component by then need no comparison, and only those left apart
are compared with each other.  Where that leaves a crowd, its part of the matrix
product is formed after all, in tiles: a task takes the columns in which two slices
of the crowd depart from its largest component, adds up their overlaps and returns
only links between components.  So large groups of near copies are never paired off,
and no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm import words
from tillflow.llm.components import connected_components
from tillflow.llm.storage import stored
from tillflow.sources.tables import read_table

PIVOT_TURNS = 3  # how often a document is compared with one other of its blocks before all that are left apart
CROWD = 64  # documents of a block beyond which those left apart are compared in tiles
TILE = 512  # documents on each side of a tile
_TILE_COLUMNS = 4096  # columns multiplied at a time


def shingles(text: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``size`` words, ignoring the case of A to Z.

    A text with fewer words has its whole word sequence as its only run."""
    found = words.word_hashes(text, lower_ascii=True)
    return np.unique(words.window_hashes(found, min(size, len(found)))) if len(found) else found


class SizeClass:
    """Sets of ``least`` to ``most`` n-grams, with the greatest difference that similar sets up to that size have.

    There are so many ``blocks`` that even the smallest set compared here rarely has too few non-empty ones."""

    def __init__(self, least: int, percent: int):
        self.least = least
        self.most = least * 100 * 100 // (percent * percent)
        self.differing = 2 * self.most * (100 - percent) // (100 + percent)
        fewest = max(1, least * percent // 100)
        self.blocks = self.differing + 1
        while self.blocks < 8 * fewest:
            empty = exp(-fewest / self.blocks)
            if self.blocks * (1 - empty) - 2 * sqrt(self.blocks * empty * (1 - empty)) > self.differing:
                break
            self.blocks += 1 + self.blocks // 64


@lru_cache(maxsize=4)
def _size_classes(percent: int, up_to: int) -> list[SizeClass]:
    classes = [SizeClass(1, percent)]
    while classes[-1].most < up_to:
        classes.append(SizeClass(classes[-1].most + 1, percent))
    return classes


def _block_digests(found: np.ndarray, size_class: SizeClass, percent: int) -> Iterator[np.ndarray]:
    """Digests of a set's non-empty column blocks, the least of them: one more than similar sets may differ in.

    Of two sets that differ in at most d blocks, the d + 1 least digests have one in common.  That bound is taken for
    the set's own size and the largest similar one of the class; both sets of a pair keep at least as many as it needs.
    If so few blocks are non-empty that a similar set could differ in all of them, the columns are dealt anew as
    well.  A similar set with which no block is shared has as few, so it is dealt the same way."""
    largest = min(size_class.most, len(found) * 100 // percent)
    differing = (len(found) + largest) * (100 - percent) // (100 + percent)
    deal = 0
    while differing:
        dealt = np.sort(words.mix(found + np.uint64(deal)))
        block = ((dealt >> np.uint64(32)) * np.uint64(size_class.blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(block, prepend=np.uint64(size_class.blocks)))
        tag = block[starts] + np.uint64((size_class.least << 24) + (deal << 56))
        digests = words.mix(np.add.reduceat(dealt, starts) ^ words.mix(tag))
        yield np.sort(digests)[: differing + 1]
        if len(starts) > differing:
            return
        deal += 1


def signatures(found: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two different sets with a similarity of ``percent`` % or more share at least one."""
    n = len(found)
    reach = n * 100 // percent
    parts = [
        part
        for c in _size_classes(percent, 1 << max(16, reach.bit_length()))
        if c.least <= reach and c.most >= n and c.differing
        for part in _block_digests(found, c, percent)
    ]
    return np.concatenate(parts) if n and parts else found[:0]


def _parity(found: np.ndarray) -> np.ndarray:
    """For each group of columns, whether the set has an odd number of them: the least power of two of groups, 64 or
    more, that is at least twice the set's size."""
    groups = max(64, 1 << max(0, 2 * len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(groups - 1)).astype(np.int64), minlength=groups) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    return words.lists([row.view(np.int64) for row in rows], np.int64)


def described(text, size: int, percent: int):
    """A struct column: number of n-grams, a digest of their set, its parity bits and its signatures."""

    @F.arrow_udf("n_shingles bigint, digest bigint, parity array<bigint>, signatures array<bigint>")
    def describe(texts: pa.Array) -> pa.Array:
        sets = [shingles(t, size) for t in words.text_bytes(texts)]
        digests = [int(words.mix(np.add.reduce(words.mix(s), keepdims=True)).view(np.int64)[0]) for s in sets]
        return pa.StructArray.from_arrays(
            [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.int64()),
                _lists([_parity(s) for s in sets]),
                _lists([signatures(s, percent) for s in sets]),
            ],
            ["n_shingles", "digest", "parity", "signatures"],
        )

    return describe(text)


def shingle_arrays(text, size: int):
    """An array column of a text's distinct n-gram hashes."""

    @F.arrow_udf("array<bigint>")
    def list_shingles(texts: pa.Array) -> pa.Array:
        return _lists([shingles(t, size) for t in words.text_bytes(texts)])

    return list_shingles(text)


def _folded(parity: str, length):
    """The parity bits that the same set has with fewer groups, in an array of ``length``."""
    bits = F.col(parity)
    return F.when(F.size(bits) == length, bits).otherwise(
        F.aggregate(
            F.sequence(F.lit(1), F.size(bits), length),
            F.array_repeat(F.lit(0).cast("bigint"), length),
            lambda folded, at: F.zip_with(folded, F.slice(bits, at, length), lambda x, y: x.bitwiseXOR(y)),
        )
    )


def _possible_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) whose sizes and parity bits allow a similarity of ``percent`` %."""
    for side in "ab":
        pairs = pairs.join(
            sets.select(
                F.col("digest").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("parity").alias(f"p_{side}")
            ),
            side,
        )
    length = F.least(F.size("p_a"), F.size("p_b"))
    differing = F.aggregate(
        F.zip_with(_folded("p_a", length), _folded("p_b", length), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0),
        lambda total, x: total + x,
    )
    total = F.col("n_a") + F.col("n_b")
    near_in_size = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return (
        pairs.where(near_in_size)
        .where(differing * (100 + percent) <= total * (100 - percent))
        .select("a", "b", "n_a", "n_b")
    )


def _columns(wanted: DataFrame, sets: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The n-grams (``columns``) of each ``digest`` in ``wanted``.

    The list of what is wanted is stored first: where it is short, Spark then broadcasts it and moves no text."""
    shown = stored(wanted.distinct().join(sets.select("digest", "id"), "digest"))
    return stored(docs.join(shown, "id").select("digest", shingle_arrays(F.col("text"), size).alias("columns")))


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) of set digests that have a similarity of ``percent`` % or more."""
    close = stored(_possible_links(pairs, sets, percent))
    columns = _columns(close.select(F.col("a").alias("digest")).union(close.select("b")), sets, docs, size)
    shared = F.size(F.array_intersect("c_a", "c_b"))
    for side in "ab":
        close = close.join(columns.select(F.col("digest").alias(side), F.col("columns").alias(f"c_{side}")), side)
    return close.where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")


def ngram_components(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the least id it is linked with through any chain.

    Two documents are linked when their sets of ``size``-word runs have a Jaccard similarity of ``percent`` % or
    more; the case of A to Z is ignored.  Null texts and texts without words have no runs and are linked with
    nothing.  Ids must be unique; further columns of ``docs`` are left out.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = stored(docs.select("id", described(F.col("text"), size, percent).alias("d")).select("id", "d.*"))
    sets = rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "parity", "signatures"))
    )
    by_digest = Window.partitionBy("signature").orderBy("digest")
    blocks = stored(
        sets.select("digest", F.explode("signatures").alias("signature"))
        .select("*", F.lag("digest").over(by_digest).alias("before"), F.lead("digest").over(by_digest).alias("after"))
        .where("before is not null or after is not null")
        .select("signature", "digest")
    )
    sets = stored(
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity"))
    )
    components = sets.select(F.col("digest").alias("node"), F.col("digest").alias("component")).limit(0)
    links = None
    for turn in range(PIVOT_TURNS):
        pairs = _pairs_with_pivot(_blocks_apart(blocks, components), turn)
        found = stored(_links(pairs, sets, docs, size, percent))
        links = found if links is None else links.union(found)
        components = connected_components(links)
    apart = _with_largest(_blocks_apart(blocks, components))
    crowd = apart.where(F.col("size") > CROWD).select(F.col("largest").alias("hub"), "digest", "component").distinct()
    changed = stored(_changes(crowd, sets, docs, size, percent))
    found = _links(_all_pairs(apart.where(F.col("size") <= CROWD)), sets, docs, size, percent)
    found = found.union(_links_in_tiles(changed, percent))
    with_hub = changed.where("like_hub and component != hub").select(F.col("digest").alias("a"), F.col("hub").alias("b"))
    components = connected_components(links.union(found).union(with_hub))
    return _with_components(rows, sets, components, id_column)


def _blocks_apart(blocks: DataFrame, components: DataFrame) -> DataFrame:
    """Rows of ``blocks`` whose block is shared by more than one component, with the component of each."""
    labelled = blocks.join(components.withColumnRenamed("node", "digest"), "digest", "left").select(
        "signature", "digest", F.coalesce("component", "digest").alias("component")
    )
    mixed = labelled.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return stored(labelled.join(mixed.where("low != high"), "signature").select(labelled.columns))


def _pairs_with_pivot(apart: DataFrame, turn: int) -> DataFrame:
    """Each document with one document of each block that it shares with another component.

    In the first turn that is the block's least digest, so that a group of copies meets the same one in all its
    blocks.  In later turns it differs from block to block."""
    order = F.col("digest") if turn == 0 else F.xxhash64("digest", "signature", F.lit(turn))
    in_block = Window.partitionBy("signature").orderBy(order, "digest")
    return (
        apart.select("*", F.first(F.struct("digest", "component")).over(in_block).alias("pivot"))
        .where("component != pivot.component")
        .select(F.least("digest", "pivot.digest").alias("a"), F.greatest("digest", "pivot.digest").alias("b"))
        .distinct()
    )


def _with_largest(apart: DataFrame) -> DataFrame:
    """``apart`` with the number of documents (``size``) and the largest component (``largest``) of each block."""
    counts = apart.groupBy("signature", "component").count()
    blocks = counts.groupBy("signature").agg(
        F.sum("count").alias("size"), F.max_by("component", F.struct("count", "component")).alias("largest")
    )
    return stored(apart.join(blocks, "signature"))


def _all_pairs(apart: DataFrame) -> DataFrame:
    """Every two documents of different components that share a block.

    Only documents outside a block's largest component are paired with the block's others, so a large component does
    not meet itself."""
    few = apart.where("component != largest").select("signature", "digest", "component")
    other = apart.select("signature", F.col("digest").alias("other"), F.col("component").alias("with"))
    return (
        few.join(other, "signature")
        .where("component != with")
        .select(F.least("digest", "other").alias("a"), F.greatest("digest", "other").alias("b"))
        .distinct()
    )


def _changes(crowd: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The n-grams in which each document of ``crowd`` and its ``hub`` differ (``changes``).

    A hub is the document that gives the largest component its name.  Documents similar to it (``like_hub``) are in its
    component."""
    columns = _columns(crowd.select("digest").union(crowd.select("hub")), sets, docs, size)
    of_hub = columns.select(F.col("digest").alias("hub"), F.col("columns").alias("hub_columns"))
    changed = crowd.where("digest != hub").join(columns, "digest").join(of_hub, "hub")
    changes = F.concat(F.array_except("columns", "hub_columns"), F.array_except("hub_columns", "columns"))
    total = F.size("columns") + F.size("hub_columns")
    like_hub = F.size("changes") * (100 + percent) <= F.col("total") * (100 - percent)
    return changed.select(
        "hub", "digest", "component", F.size("columns").alias("n"), total.alias("total"), changes.alias("changes")
    ).withColumn("like_hub", like_hub)


def _links_in_tiles(changed: DataFrame, percent: int) -> DataFrame:
    """Links between different components of each hub's crowd, found in the product of tiles.

    Documents outside the hub's component (rows) meet all of the crowd (columns), so that component does not meet
    itself.  Both are dealt into slices; every pair of slices is one task."""
    component = F.when(F.col("like_hub"), F.col("hub")).otherwise(F.col("component"))
    crowd = changed.select("hub", "digest", component.alias("component"), "n", "changes")
    outside = F.col("component") != F.col("hub")
    slices = crowd.groupBy("hub").agg(
        F.ceil(F.count_if(outside) / TILE).alias("rows"), F.ceil(F.count(F.lit(1)) / TILE).alias("columns")
    )
    dealt = crowd.join(slices.where("rows > 0"), "hub")

    def side(docs: DataFrame, own: str, other: str) -> DataFrame:
        all_slices = F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)
        return docs.select(
            "hub", "digest", "component", "n", "changes",
            F.pmod(F.xxhash64("digest"), F.col(own)).alias(f"{own}_slice"), F.explode(all_slices).alias(f"{other}_slice"),
            F.lit(own == "rows").alias("is_row"),
        )

    def tile(both: pa.Table) -> pa.Table:
        is_row = both["is_row"]
        return pa.table(_tile_links(both.filter(is_row), both.filter(pc.invert(is_row)), percent), ["a", "b"])

    tiles = side(dealt.where(outside), "rows", "columns").unionByName(side(dealt, "columns", "rows"))
    return tiles.groupBy("hub", "rows_slice", "columns_slice").applyInArrow(tile, "a bigint, b bigint")


def _tile_links(rows: pa.Table, columns: pa.Table, percent: int) -> list[pa.Array]:
    """One link for each pair of components that a tile joins.

    Sets that depart from a third one in x and y n-grams, c of them alike, differ from each other in x + y - 2c."""
    if not len(rows) or not len(columns):
        return [pa.array([], pa.int64())] * 2
    sides = []
    for table in (rows, columns):
        changes = table["changes"].combine_chunks()
        counts = np.diff(changes.offsets.to_numpy())
        sides.append((np.repeat(np.arange(len(table)), counts), changes.flatten().to_numpy(), counts))
    shared = np.intersect1d(sides[0][1], sides[1][1])
    common = np.zeros((len(rows), len(columns)), np.float32)
    placed = []
    for doc, change, _ in sides:
        place = np.minimum(np.searchsorted(shared, change), max(len(shared) - 1, 0))
        known = shared[place] == change if len(shared) else np.zeros(len(change), bool)
        order = np.argsort(place[known], kind="stable")
        placed.append((doc[known][order], place[known][order]))
    for start in range(0, len(shared), _TILE_COLUMNS):
        factors = []
        for (doc, place), table in zip(placed, (rows, columns), strict=True):
            low, high = np.searchsorted(place, [start, start + _TILE_COLUMNS])
            factor = np.zeros((len(table), _TILE_COLUMNS), np.float32)
            factor[doc[low:high], place[low:high] - start] = 1
            factors.append(factor)
        common += factors[0] @ factors[1].T
    sizes = [table["n"].to_numpy().astype(np.float64) for table in (rows, columns)]
    components = [table["component"].to_numpy() for table in (rows, columns)]
    differing = sides[0][2][:, None] + sides[1][2][None] - 2.0 * common
    alike = differing * (100 + percent) <= (sizes[0][:, None] + sizes[1][None]) * (100 - percent)
    a, b = np.nonzero(alike & (components[0][:, None] != components[1][None]))
    _, first = np.unique(np.stack([components[0][a], components[1][b]]), axis=1, return_index=True)
    digests = [table["digest"].to_numpy() for table in (rows, columns)]
    return [pa.array(digests[0][a[first]]), pa.array(digests[1][b[first]])]


def _with_components(rows: DataFrame, sets: DataFrame, components: DataFrame, id_column: str) -> DataFrame:
    named = sets.join(components.withColumnRenamed("node", "digest"), "digest", "left").select(
        "digest", "id", F.coalesce("component", "digest").alias("component")
    )
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    by_digest = named.join(least, "component").select("digest", "component_id")
    return rows.join(by_digest, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def ngram_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word runs."""
    return ngram_components(read_table(spark, folder, "documents"), size=4, percent=85)
