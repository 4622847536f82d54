"""Languages of documents, also of those that mix several.

A document is taken as a mixture: each stretch of a few words was written in one
of its languages.  Letter trigrams say how likely a stretch is in each language.
Expectation-maximisation then estimates the languages' shares.  The set of
languages grows one at a time, as long as the likelihood gains more than the
penalty for a further language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.words import text_bytes
from tillflow.sources.tables import read_table

BUCKETS = 1 << 16  # trigrams are counted by hash, so a language's model has a fixed size
_STRETCH = 8  # words that are taken to be in one language
_PIECE = 1 << 20  # bytes whose trigrams are looked up at a time
_STEPS = 10

# Letters keep their bytes, in lower case; everything else separates words.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _trigrams(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around each letter, and where each word starts among them."""
    letters = np.full(len(text) + 2, 32, np.uint8)
    letters[1:-1] = _LETTERS[text]
    at = np.flatnonzero(letters[1:-1] != 32)
    before, here, after = (letters[at + i].astype(np.uint32) for i in range(3))
    codes = before | (here << np.uint32(8)) | (after << np.uint32(16))
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(16), np.flatnonzero(before == 32)


def _pieces(text: np.ndarray) -> Iterator[np.ndarray]:
    for at in range(0, len(text), _PIECE):
        yield text[at : at + _PIECE]


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """Rows (``lang``, ``bucket``, ``n``) of how often texts of each language hold each trigram bucket.

    Every task adds up its own rows first, so it sends on a bounded number per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), text_bytes(batch["text"]), strict=True):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for piece in _pieces(text):
                    total += np.bincount(_trigrams(piece)[0], minlength=BUCKETS)
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(total[found])],
                ["lang", "bucket", "n"],
            )

    counted = labelled.select("lang", "text").mapInArrow(count, "lang string, bucket bigint, n bigint")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Trigram log-likelihoods: one row of ``BUCKETS`` numbers per language, whatever the corpus size."""

    def __init__(self, languages: list[str], log_likelihoods: np.ndarray, penalty: float):
        self.languages = languages
        self.table = np.ascontiguousarray(log_likelihoods.T, np.float32)
        self.penalty = penalty

    def _stretches(self, text: np.ndarray) -> np.ndarray:
        """The log-likelihood of each stretch of words in each language."""
        parts = []
        for piece in _pieces(text):
            buckets, starts = _trigrams(piece)
            if len(buckets):
                parts.append(np.add.reduceat(self.table[buckets], np.union1d(0, starts[::_STRETCH])))
        return np.concatenate(parts).astype(np.float64) if parts else np.zeros((0, len(self.languages)))

    def shares(self, text: np.ndarray) -> dict[str, float]:
        """The languages of a text with their shares; empty if it has no letter."""
        likely = self._stretches(text)
        if not likely.size or (text.max() >= 128 and not _has_letter(text)):
            return {}
        chosen = [int(likely.sum(axis=0).argmax())]
        share, best = np.ones(1), likely[:, chosen[0]].sum()
        price = self.penalty * np.log(max(len(text), 2))
        while len(chosen) < len(self.languages):
            gains = np.maximum(likely - likely[:, chosen].max(axis=1, keepdims=True), 0).sum(axis=0)
            if gains.max() <= price:
                break
            tried = [*chosen, int(gains.argmax())]
            new_share, total = _mixture(likely[:, tried])
            if total - best <= price:
                break
            chosen, share, best = tried, new_share, total
        return {self.languages[i]: float(s) for i, s in zip(chosen, share, strict=True)}


def _has_letter(text: np.ndarray) -> bool:
    return any(c.isalpha() for c in text.tobytes().decode("utf-8", "replace"))


def _mixture(likely: np.ndarray) -> tuple[np.ndarray, float]:
    """The shares that make the stretches most likely, and their log-likelihood."""
    top = likely.max(axis=1, keepdims=True)
    scaled = np.exp(likely - top)
    share = np.full(likely.shape[1], 1 / likely.shape[1])
    for _ in range(_STEPS):
        part = scaled * share
        share = (part / part.sum(axis=1, keepdims=True)).mean(axis=0)
    return share, float((np.log(scaled @ share) + top[:, 0]).sum())


def fit_languages(labelled: DataFrame, penalty: float = 2.0) -> LanguageModel:
    """A model from all rows of ``labelled`` (``lang``, ``text``) with a language.

    ``penalty`` times the logarithm of a text's length is what a further language must add to its log-likelihood."""
    counts = trigram_counts(labelled.where("lang is not null")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.zeros((len(names), BUCKETS))
    table[np.searchsorted(names, counts["lang"]), counts["bucket"]] = counts["n"]
    return LanguageModel(names, np.log((table + 0.5) / (table.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)), penalty)


def identified(text, model: LanguageModel):
    """A struct column: the language with the greatest share, that share as ``score``, and all ``shares``.

    The language is ``und`` with score 0 for a null text, one without a letter, or a model without languages."""

    @F.arrow_udf("lang_pred string, score double, shares map<string,double>")
    def identify(texts: pa.Array) -> pa.Array:
        shares = [model.shares(t) for t in text_bytes(texts)]
        best = [max(s.items(), key=lambda x: (x[1], x[0]), default=("und", 0.0)) for s in shares]
        return pa.StructArray.from_arrays(
            [
                pa.array([name for name, _ in best], pa.string()),
                pa.array([score for _, score in best], pa.float64()),
                pa.array([list(s.items()) for s in shares], pa.map_(pa.string(), pa.float64())),
            ],
            ["lang_pred", "score", "shares"],
        )

    return identify(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the other third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = fit_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", identified(F.col("text"), model).alias("l")).select(
        "doc_id", "held_out", "l.*"
    )
