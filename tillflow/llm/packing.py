"""Packing documents into training sequences of a fixed length.

Documents are tokenized, closed with an end token and, only where they are longer
than a sequence, cut into pieces.  Pieces are dealt evenly over groups and every
group is packed in a task of its own, the longest piece first: among the open
sequences with enough room, a piece goes where the sum of the squared numbers of
open sequences per remaining gap becomes least.  That keeps gaps of many sizes
open, so that later pieces find one that they fill exactly.  A new sequence is
opened when none has room.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from functools import lru_cache
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillflow.llm.storage import stored
from tillflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 32_768  # pieces packed by one task; a group wastes about one sequence

# How the vocabulary's own encoder splits a text into words, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"

_LOOSE = 0.005  # share of sequences above the least possible at which a second order is tried


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    ids = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={SPECIAL: len(ids)})


def piece_starts(n_tokens: int, capacity: int) -> list[int]:
    """Where a document's pieces start.  All but the first are full."""
    first = n_tokens % capacity or capacity
    return [0, *range(first, n_tokens, capacity)]


def _pieces(text, ranks: bytes, capacity: int, end_id: int, with_ids: bool):
    fields = "piece:int,start:bigint,length:bigint,ids_crc32:bigint" + (",ids:array<int>" if with_ids else "")

    @F.arrow_udf(f"array<struct<{fields}>>")
    def cut(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        ends, columns = [0], ([], [], [], [])
        all_ids = []
        for text in texts:
            found = encoding.encode(text.as_py() or "", allowed_special="all")
            ids = np.array([*found, end_id], "<u4")
            starts = piece_starts(len(ids), capacity)
            for i, start in enumerate(starts):
                part = ids[start : starts[i + 1] if i + 1 < len(starts) else None]
                for column, value in zip(columns, (i, start, len(part), zlib.crc32(part.tobytes())), strict=True):
                    column.append(value)
            ends.append(len(columns[0]))
            if with_ids:
                all_ids.append(ids)
        arrays = [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:])]
        names = ["piece", "start", "length", "ids_crc32"]
        if with_ids:
            offsets = np.cumsum([0, *columns[2]])
            tokens = np.concatenate(all_ids).astype(np.int32) if all_ids else np.zeros(0, np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens)))
            names.append("ids")
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(arrays, names))

    return cut(text)


def token_pieces(
    docs: DataFrame,
    ranks_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each document's pieces: its id, ``piece`` (from 0), ``start`` (tokens before it), ``length``, a checksum of the
    piece's ids as little-endian 32-bit numbers and, unless left out, the ``ids``.

    A null or empty text has one piece that holds the end token.  Repeated rows are cut one by one; further columns of
    ``docs`` are left out."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = _pieces(F.col(text_column), Path(path).read_bytes(), capacity, end_id, with_ids)
    return docs.select(F.col(id_column), F.inline(pieces))


class _Sequences:
    """Open and full sequences of one group."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open = np.zeros(capacity + 1, np.int64)  # number of open sequences for each gap
        self.with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def add(self, length: int, may_open: bool) -> tuple[int, int]:
        """Places a piece and returns its sequence and its offset there.

        With ``may_open`` a new sequence competes with the open ones; else it is opened only when none has room."""
        gaps = length + np.flatnonzero(self.open[length:])
        # taking a sequence from gap g to gap g' changes the sum of squares by 2 (open[g'] - open[g] + 1)
        left = self.open[gaps - length]
        change = np.where(gaps == length, 1 - 2 * self.open[gaps], 2 * (left - self.open[gaps] + 1))
        best = int(np.argmin(change)) if len(gaps) else -1
        rest = self.capacity - length
        if best < 0 or (may_open and rest and 2 * self.open[rest] + 1 < change[best]):
            gap, sequence = self.capacity, self.count
            self.count += 1
        else:
            gap = int(gaps[best])
            sequence = self.with_gap[gap].pop()
            self.open[gap] -= 1
        if gap > length:
            self.open[gap - length] += 1
            self.with_gap[gap - length].append(sequence)
        return sequence, self.capacity - gap


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, for pieces of these lengths (1 to ``capacity``).

    Where the longest first leaves many more sequences than the tokens need, as with many pieces of just over half a
    sequence, the pieces are also packed as they come, and the smaller result is taken."""
    least = ceil(lengths.sum() / capacity)
    results = []
    for order, may_open in ((np.argsort(-lengths, kind="stable"), False), (np.arange(len(lengths)), True)):
        sequences = _Sequences(capacity)
        places = np.zeros((len(lengths), 2), np.int64)
        for i in order.tolist():
            places[i] = sequences.add(int(lengths[i]), may_open)
        results.append((sequences.count, places))
        if sequences.count <= least * (1 + _LOOSE) + 1:
            break
    places = min(results, key=lambda result: result[0])[1]
    return places[:, 0], places[:, 1]


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces``, which have a ``length``, with the ``sequence_id`` and the ``offset`` of each.

    Sequences hold ``capacity`` tokens at most and have no gaps before or between their pieces.  The table should be
    stored, as it is counted first."""
    groups = max(ceil(pieces.count() / group_pieces), 1)
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        sequence, offset = pack(group["length"].to_numpy(), capacity)
        placed = group.drop_columns(["group_"])
        return placed.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32))).append_column("offset", pa.array(offset))

    # rows are dealt by all they hold but long lists, so that neither a long document nor a common id lands in one group
    values = [c for c, kind in pieces.dtypes if not kind.startswith("array")]
    dealt = pieces.withColumn("group_", F.pmod(F.xxhash64(*values), F.lit(groups)))
    return dealt.groupBy("group_").applyInArrow(place, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence: its ``sequence_id`` and its ``ids``, from placed pieces that carry theirs."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda part: part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a folder's documents goes, with a checksum in place of its ids."""
    return place_pieces(stored(token_pieces(read_table(spark, folder, "documents"), with_ids=False)))
