"""Quality rules on how a public tokenizer's vocabulary fits a text.

Well-formed prose of one language keeps to a narrow band of three figures:

* characters per token: junk, markup and random strings split into many short
  pieces, and endless runs of one character into few long ones;
* the share of tokens that are single bytes of longer characters, which stand
  for what the vocabulary lacks, as in broken encodings;
* the entropy of the tokens.  It falls steadily with a text's length, so it is
  compared with what other texts of the language have at that length.  Text
  padded with symbols, tables or repeated phrases has clearly less.

The first two bands are fixed for each script.  The third is measured for each
language over all documents.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator, Mapping
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import words
from tillflow.llm.storage import stored
from tillflow.sources.tables import read_table


class Band(NamedTuple):
    """What a script's texts may show: characters per token from ``least`` to ``most``, and at most ``byte_share``
    tokens that are single bytes of longer characters."""

    least: float
    most: float
    byte_share: float


BANDS: dict[str, Band] = {
    "latin": Band(1.2, 8.0, 0.15),
    "greek": Band(0.5, 6.0, 0.50),
    "cyrillic": Band(0.5, 8.0, 0.50),
    "hebrew": Band(0.4, 6.0, 0.80),
    "arabic": Band(0.4, 6.0, 0.80),
    "indic": Band(0.2, 6.0, 0.80),
    "rare indic": Band(0.2, 6.0, 1.00),  # the vocabulary has next to no tokens for these, so good text is all bytes
    "cjk": Band(0.2, 4.0, 0.55),
    "hangul": Band(0.2, 4.0, 0.40),
    "none": Band(1.0, 8.0, 0.15),
}

# The first byte of a character's UTF-8 form tells its script well enough to choose a band.
_SCRIPT_BYTES = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD5)],
    "hebrew": [0xD6, 0xD7],
    "arabic": [*range(0xD8, 0xDC)],
    "indic": [0xE0],
    "cjk": [*range(0xE3, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
}
# The second byte after 0xE0 in Gujarati, Odia, Lao and Tibetan.
_RARE_INDIC = [0xAA, 0xAB, 0xAC, 0xAD, *range(0xBA, 0xC0)]

_SYMBOLS = list(b"#*$%&|<>")
_LONGEST = 1 << 14  # characters that go to the tokenizer at a time
_NO_IDS = np.zeros(0, np.int32)

# How the tokenizers of the rank files split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "script": pa.string(),
    "n_tokens": pa.int64(),
    "chars_per_token": pa.float64(),
    "byte_share": pa.float64(),
    "token_entropy": pa.float64(),
}
_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "script string, n_tokens bigint, chars_per_token double, byte_share double, token_entropy double"
)


class _Vocabulary:
    """A byte-level tokenizer read from a file of ranks."""

    def __init__(self, ranks: bytes):
        import tiktoken

        tokens = {b64decode(token): int(rank) for token, rank in (x.split() for x in ranks.splitlines() if x.strip())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.is_byte = np.zeros(max(tokens.values()) + 1, bool)
        self.is_byte[[tokens[bytes([x])] for x in range(128, 256)]] = True

    def ids(self, text: str) -> np.ndarray:
        parts = (text[at : at + _LONGEST] for at in range(0, len(text), _LONGEST))
        return np.concatenate([np.array(self.encoding.encode_ordinary(x), np.int32) for x in parts] or [_NO_IDS])


@lru_cache(maxsize=1)
def _vocabulary(ranks: bytes) -> _Vocabulary:
    return _Vocabulary(ranks)


def _script(text: np.ndarray) -> str:
    counts = np.bincount(text, minlength=256)
    sizes = {name: int(counts[first].sum()) for name, first in _SCRIPT_BYTES.items()}
    best = max(sizes, key=sizes.__getitem__)
    if best == "indic" and sizes[best]:
        second = text[1:][text[:-1] == 0xE0]
        return "rare indic" if 2 * np.isin(second, _RARE_INDIC).sum() > len(second) else best
    return best if sizes[best] else "none"


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    windows = words.window_hashes(hashes, size)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    if len(times) == len(windows):
        return 0
    return int(words.covered(times[which] > 1, size, len(hashes)).sum())


def _measure(text: np.ndarray, vocabulary: _Vocabulary) -> tuple:
    hashes = words.word_hashes(text)
    inside = text[~words.IS_SPACE[text]]
    word_chars = int(np.count_nonzero((inside & 0xC0) != 0x80))
    symbols = int(np.bincount(text, minlength=256)[_SYMBOLS].sum())
    written = text.tobytes().decode("utf-8", "replace")
    ids = vocabulary.ids(written)
    per_token = byte_share = entropy = None
    if len(ids):
        per_token = word_chars / len(ids)
        byte_share = float(vocabulary.is_byte[ids].mean())
        ids.sort()
        share = np.diff(np.flatnonzero(np.diff(ids, prepend=-1, append=-1))) / len(ids)
        entropy = float(-(share * np.log(share)).sum() / np.log(len(ids))) if len(ids) > 1 else 1.0
    return (
        len(hashes), word_chars, symbols, _repeated_lines(written), _repeated_words(hashes),
        _script(text), len(ids), per_token, byte_share, entropy,
    )


def measures(text, ranks: bytes):
    """A struct column of a text's counts and of its fit to the tokenizer with these ``ranks`` (a rank file's content).

    A null or empty text has zero counts, script ``none`` and null token figures."""

    @F.arrow_udf(_SCHEMA)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            rows = [_measure(t, vocabulary) for t in words.text_bytes(batch)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(_FIELDS)
            yield pa.StructArray.from_arrays(
                [pa.array(list(c), kind) for c, kind in zip(columns, _FIELDS.values(), strict=True)], list(_FIELDS)
            )

    return measure(text)


def within_bands(script, chars_per_token, byte_share, bands: Mapping[str, Band] = BANDS):
    """Whether a text's token figures lie inside its script's band; true where there are no tokens to judge."""
    inside = F.lit(True)
    for name, band in bands.items():
        fits = chars_per_token.between(band.least, band.most) & (byte_share <= band.byte_share)
        inside = F.when(script == name, F.coalesce(fits, F.lit(True))).otherwise(inside)
    return inside


def least_entropies(measured: DataFrame, quartiles: float, rounds: int = 3) -> DataFrame:
    """Per ``language``, the lowest usual token entropy of a text of n tokens: ``slope * ln(n) + floor``.

    Copies of a text, which share a ``digest``, count once.  The floor lies below the median text by ``quartiles`` times
    the distance from the median to the upper quartile, and by 0.02 at least: junk has too little entropy, so it widens
    the lower half only.  A line is fitted through all texts first.  Each further round fits it through those above the
    last median and takes the quartiles without those below the last floor, so that much junk moves neither."""
    length = F.log("n_tokens")
    above = F.col("token_entropy") - F.col("slope") * length
    first = [F.first(c).alias(c) for c in ("n_tokens", "token_entropy")]
    texts = usual = upper = stored(measured.groupBy("language", "digest").agg(*first))
    for _ in range(rounds):
        slope = F.coalesce(F.regr_slope("token_entropy", length), F.lit(0.0)).alias("slope")
        line = stored(upper.groupBy("language").agg(slope))
        spread = usual.join(line, "language").groupBy("language").agg(
            F.first("slope").alias("slope"), F.percentile_approx(above, [0.5, 0.75]).alias("q")
        )
        middle, high = F.col("q")[0], F.col("q")[1]
        floor = middle - F.greatest(quartiles * (high - middle), F.lit(0.02))
        floors = stored(spread.select("language", "slope", floor.alias("floor"), middle.alias("middle")))
        placed = texts.join(floors, "language")
        usual = placed.where(above >= F.col("floor")).select(texts.columns)
        upper = placed.where(above >= F.col("middle")).select(texts.columns)
    return floors.drop("middle")


def judge_documents(
    docs: DataFrame,
    ranks_path: str | None = None,
    bands: Mapping[str, Band] = BANDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    quartiles: float = 5.0,
) -> DataFrame:
    """One row per document with its counts, token figures and verdict ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words, or with more than ``max_repeat_percent`` % of
    their words in repeated three-word runs.  ``kept`` is false for those, for texts outside their script's band and
    for texts with less token entropy than their language's floor (see ``least_entropies``).  A document without a
    language is compared with those of its script.  Null and empty texts fail; repeated rows are judged one by one;
    further columns of ``docs`` are left out.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = stored(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(language_column).alias("language"),
            F.xxhash64(text_column).alias("digest"),
            measures(F.col(text_column), Path(path).read_bytes()).alias("m"),
        )
        .select("id", "language", "digest", "m.*")
        .withColumn("language", F.coalesce("language", "script"))
        .withColumn("base_failed", failed)
    )
    floors = least_entropies(measured.where(~F.col("base_failed")), quartiles)
    usual = F.col("token_entropy") >= F.col("slope") * F.log("n_tokens") + F.col("floor")
    fits = within_bands(F.col("script"), F.col("chars_per_token"), F.col("byte_share"), bands)
    return measured.join(floors, "language", "left").select(
        F.col("id").alias(id_column),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
        (~F.col("base_failed") & fits & F.coalesce(usual, F.lit(True))).alias("kept"),
        *("script", "n_tokens", "chars_per_token", "byte_share", "token_entropy"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of every document of a folder."""
    return judge_documents(read_table(spark, folder, "documents"))
