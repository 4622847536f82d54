"""Document fingerprints from phrases that do not depend on where a text starts.

A text is cut into phrases by deterministic coin tossing: each symbol is labelled
by the lowest bit in which it differs from the one before, twice over, and
phrases start where the labels have a local minimum.  Where a phrase starts thus
depends on a few symbols around it only.  Phrases are named by their content and
the names are cut into phrases again, so equal passages get equal names at all
levels except at their edges, at whatever offset they stand.

The fingerprint keeps the least names of a fixed number of groups, from all levels
but the first, whose phrases are only a few characters long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillflow.llm.words import mix, text_bytes

LEVELS = 3
GROUPS = 64
_EMPTY = "----"
_PIECE = 1 << 20  # characters parsed at a time


def _labels(symbols: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which a symbol differs from the one before, plus that bit."""
    before = np.concatenate([~symbols[:1], symbols[:-1]])
    differing = symbols ^ before
    lowest = differing & (~differing + symbols.dtype.type(1))
    place = np.bitwise_count(lowest - symbols.dtype.type(1))
    return (place << np.uint8(1)) | ((symbols & lowest) != 0)


def phrase_names(symbols: np.ndarray) -> np.ndarray:
    """The names of the phrases of a sequence of names.  Runs of one symbol count as a symbol of their own."""
    starts = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
    if len(starts) < len(symbols):
        runs = np.diff(np.append(starts, len(symbols))).astype(np.uint64)
        symbols = np.where(runs > 1, mix(symbols[starts] + runs * np.uint64(0x9E3779B97F4A7C15)), symbols[starts])
    labels = _labels(_labels(symbols)).astype(np.int8)
    lower = labels[1:] < labels[:-1]
    starts = np.flatnonzero(np.concatenate([[True], lower[:-1] & ~lower[1:], [False]])[: len(symbols)])
    place = np.arange(len(symbols), dtype=np.uint64) - np.repeat(
        starts, np.diff(np.append(starts, len(symbols)))
    ).astype(np.uint64)
    return mix(np.add.reduceat(mix(symbols + (place << np.uint64(56))), starts))


def _least_names(text: np.ndarray) -> np.ndarray:
    """For each group, the least name of the text's phrases in it; the greatest number where there are none."""
    least = np.full(GROUPS, np.iinfo(np.uint64).max, np.uint64)
    points = np.frombuffer(text.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    for at in range(0, len(points), _PIECE):
        names = points[at : at + _PIECE].astype(np.uint64)
        levels = []
        for _ in range(LEVELS):
            names = phrase_names(names)
            levels.append(names)
        names = np.sort(np.concatenate(levels[1:]))
        group = names >> np.uint64(58)
        firsts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        where = group[firsts].astype(np.int64)
        least[where] = np.minimum(least[where], names[firsts])
    return least


def fingerprinted(text):
    """A text's fingerprint: four hexadecimal digits per group, dashes where a group is empty.

    Equal texts have equal fingerprints.  Null and empty texts have dashes only."""

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = []
        for text in text_bytes(texts):
            least = _least_names(text)
            digits = (mix(least) >> np.uint64(48)).astype(">u2").tobytes().hex()
            full = least != np.iinfo(np.uint64).max
            found.append("".join(digits[4 * i : 4 * i + 4] if full[i] else _EMPTY for i in range(GROUPS)))
        return pa.array(found, pa.string())

    return fingerprint(text)


def likeness(one, other):
    """How much of their text two fingerprints share, from 0 to 1; 1 for two without phrases, null for a null one."""
    places = F.sequence(F.lit(1), F.lit(4 * GROUPS - 3), F.lit(4))

    def group(fingerprint, at):
        return F.substring(fingerprint, at, F.lit(4))

    used = F.size(F.filter(places, lambda i: (group(one, i) != _EMPTY) | (group(other, i) != _EMPTY)))
    same = F.size(F.filter(places, lambda i: (group(one, i) == group(other, i)) & (group(one, i) != _EMPTY)))
    return F.when(one.isNull() | other.isNull(), None).when(used == 0, 1.0).otherwise(2 * same / (used + same))
