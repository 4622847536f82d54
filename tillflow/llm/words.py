"""Hashes of a text's words and of its runs of consecutive words.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Those bytes never occur inside a UTF-8
character, so texts are scanned as bytes.  All hashes are 64 bits wide and
are the same on every machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_PIECE = 1 << 18  # bytes hashed at a time, so that a long text needs little memory
_BASE = 0x9E3779B97F4A7C15 | 1

with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(_PIECE + 1, _BASE, np.uint64))
    _INVERSES = np.cumprod(np.full(_PIECE + 1, pow(_BASE, -1, 1 << 64), np.uint64))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER_ASCII = np.arange(256, dtype=np.uint8)
_LOWER_ASCII[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result; distinct inputs stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def text_bytes(texts: pa.Array):
    """Yields each text's UTF-8 bytes as an array without copying; a null gives an empty one."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    ends = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    valid = np.asarray(wide.is_valid())
    for i in range(len(wide)):
        yield data[ends[i] : ends[i + 1]] if valid[i] else data[:0]


def word_hashes(text: np.ndarray, lower_ascii: bool = False) -> np.ndarray:
    """One hash per word of a text given as bytes, in order; ``lower_ascii`` ignores the case of A to Z."""
    if lower_ascii:
        text = _LOWER_ASCII[text]
    if len(text) <= _PIECE:
        return _hashes(text)
    found, at = [], 0
    while at < len(text):
        end = min(at + _PIECE, len(text))
        if end < len(text):
            spaces = np.flatnonzero(IS_SPACE[text[at:end]])
            if not len(spaces):
                rest = np.flatnonzero(IS_SPACE[text[end:]])
                end += int(rest[0]) if len(rest) else len(text) - end
                found.append(_long_word(text[at:end]))
                at = end
                continue
            end = at + int(spaces[-1]) + 1
        found.append(_hashes(text[at:end]))
        at = end
    return np.concatenate(found)


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte offsets where words start and end."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[text]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _hashes(text: np.ndarray) -> np.ndarray:
    starts, ends = word_bounds(text)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[text] * _POWERS[: len(text)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSES[starts] + (ends - starts).astype(np.uint64))


def _long_word(word: np.ndarray) -> np.ndarray:
    """The hash of one word longer than a piece: its pieces' hashes, chained."""
    if len(word) <= _PIECE:
        return _hashes(word)
    total = np.zeros(1, np.uint64)
    for at in range(0, len(word), _PIECE):
        total = mix(total * np.uint64(3) + _hashes(word[at : at + _PIECE]))
    return total


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return words[:0]
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + n]
    return mix(total)


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words that starts where ``starts`` is true."""
    steps = np.zeros(n_words + 1, np.int64)
    at = np.flatnonzero(starts)
    steps[at] += 1
    steps[at + size] -= 1
    return np.cumsum(steps[:-1]) > 0


def lists(rows: list[np.ndarray], kind: type) -> pa.Array:
    """An Arrow array of lists from one array per row."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else np.zeros(0, kind)))
