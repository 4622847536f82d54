"""Made-up documents for the corpus tests."""

from __future__ import annotations

import random

import pytest

# Extra columns are named like the operators' own, which must not disturb them.
SCHEMA = "doc_id bigint, text string, lang string, source string, id bigint, digest string, n_words int, path string"


@pytest.fixture(scope="session")
def words():
    """Word lists from a fixed seed, so that each text is like no other."""
    draw = random.Random(7)

    def some(n: int) -> list[str]:
        return ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n)]

    return some


@pytest.fixture(scope="session")
def documents(spark):
    def table(texts: dict[int | None, str | None] | list[tuple], lang="en", source="web1"):
        rows = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, lang, source, 1, "x", 2, "y") for i, t in rows], SCHEMA)

    return table


@pytest.fixture(scope="session")
def odd_texts(words):
    """Null, empty, blank, one-word, repeated and very long texts, and one of many scripts."""
    long = " ".join(words(60_000))
    return {
        1: None, 2: "", 3: " \t\n\r ", 4: "one", 5: "a b c d e f", 6: "a b c d e f",
        7: "naïve Ωμέγα 数据处理 🎉🎉 текст here\x0bnext", 8: long, 9: "x" * 100_000,
    }
