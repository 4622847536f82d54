"""Numbers of word pieces by greedy longest match, in time linear in the text.

The vocabulary is held as a trie whose nodes also know what happens when a match
fails: how many whole pieces have been matched up to there, and at which node
the rest of what was read continues.  One pass over a word's bytes then counts
its pieces; the pieces themselves are never built.
"""

from __future__ import annotations

import os
from base64 import b64decode
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.words import text_bytes
from tillflow.sources.tables import read_table

_KEPT = 500_000  # words a worker remembers; the memory is emptied when it holds more


class PieceCounts(dict):
    """Number of pieces of each word, over a vocabulary of byte strings that holds every single byte.

    A piece that starts a word is written with a leading space."""

    def __init__(self, vocabulary: list[bytes]):
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for token in vocabulary:
            node = 0
            for byte in token:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][byte]
            whole[node] = True
        if len(self.next[0]) < 256:
            raise ValueError("the vocabulary must hold every single byte")
        self.popped = [0] * len(whole)
        self.failure = [0] * len(whole)
        level = [0]
        while level:
            level = [self._link(node, byte, below, whole) for node in level for byte, below in self.next[node].items()]

    def _link(self, parent: int, byte: int, node: int, whole: list[bool]) -> int:
        if whole[node]:
            self.popped[node] = 1
        else:
            count, at = self.popped[parent], self.failure[parent]
            while byte not in self.next[at]:
                count += self.popped[at]
                at = self.failure[at]
            self.popped[node], self.failure[node] = count, self.next[at][byte]
        return node

    def __missing__(self, word: bytes) -> int:
        node = count = 0
        for byte in b" " + word:
            while byte not in self.next[node]:
                count += self.popped[node]
                node = self.failure[node]
            node = self.next[node][byte]
        while node:
            count += self.popped[node]
            node = self.failure[node]
        self[word] = count
        return count


@lru_cache(maxsize=1)
def _counts(ranks: bytes) -> PieceCounts:
    return PieceCounts([b64decode(line.split()[0]) for line in ranks.splitlines() if line.strip()])


def piece_counts(text, ranks: bytes):
    """A struct column with a text's ``n_words`` and ``n_tokens``, for a vocabulary given as a rank file's content."""

    @F.arrow_udf("n_words bigint, n_tokens bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts, rows = _counts(ranks), []
        for text in text_bytes(texts):
            found = text.tobytes().split()
            rows.append((len(found), sum(map(counts.__getitem__, found))))
            if len(counts) > _KEPT:
                counts.clear()
        n_words, n_tokens = np.array(rows, np.int64).reshape(-1, 2).T
        return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_tokens)], ["n_words", "n_tokens"])

    return count(text)


def count_tokens(
    docs: DataFrame, ranks_path: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_words`` and ``n_tokens``.

    Null and empty texts have none; repeated rows are counted one by one; further columns of ``docs`` are left out."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    counted = piece_counts(F.col(text_column), Path(path).read_bytes())
    return docs.select(F.col(id_column), counted.alias("c")).select(id_column, "c.*")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document of a folder."""
    return count_tokens(read_table(spark, folder, "documents"))
