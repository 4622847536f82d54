"""Packing into sequences: whole documents, no gaps, few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from math import ceil

import numpy as np
from tokenizers import Tokenizer

from tillflow.llm import packing
from tillflow.llm.storage import stored


def _check_places(rows, capacity):
    """Fails on overlaps, gaps or overlong sequences; returns how many sequences there are."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_packed_documents_hold_the_tokens_of_the_library(spark, documents, odd_texts):
    odd_texts = {**odd_texts, 20: "before<|endoftext|>after", 21: "  \n\n  indented 　x  ", 22: " " * 50_000 + "x"}
    capacity = 256
    rows = [*odd_texts.items(), (5, odd_texts[5]), (None, "no id")]
    placed = packing.place_pieces(stored(packing.token_pieces(documents(rows), capacity=capacity)), capacity, group_pieces=300)
    placed = placed.collect()
    tokens = sum(row.length for row in placed)
    assert len({row.sequence_id >> 32 for row in placed}) > 1
    assert _check_places(placed, capacity) <= ceil(tokens / capacity) + 2 * ceil(len(placed) / 300)

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for row in placed:
        assert zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32 and len(row.ids) == row.length
        pieces[row.doc_id].append(row)
    assert [p.ids for p in pieces.pop(5)] == [[*library.encode(odd_texts[5], add_special_tokens=False).ids, 0]] * 2
    assert len(pieces.pop(None)) == 1
    for doc_id, parts in pieces.items():
        parts.sort(key=lambda p: p.piece)
        ids = [i for p in parts for i in p.ids]
        assert ids == [*library.encode(odd_texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
        assert all(p.length == capacity for p in parts[1:]) and [p.piece for p in parts] == list(range(len(parts)))


def test_sequences_join_their_pieces_in_order(spark, documents):
    docs = documents({i: "word " * i for i in range(1, 40)})
    placed = packing.place_pieces(stored(packing.token_pieces(docs, capacity=64)), 64)
    sequences = {row.sequence_id: row.ids for row in packing.packed_sequences(placed).collect()}
    rows = placed.collect()
    assert sum(map(len, sequences.values())) == sum(row.length for row in rows)
    assert all(sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids for row in rows)


def _least(lengths, capacity):
    """A number of sequences that no packing can go below: each piece weighs at most its share of a sequence, if
    shares are rounded down to multiples of 1/k after a slight stretch, so weights add up to at most 1 in a sequence."""
    weights = [lengths / capacity]
    for k in range(1, 20):
        stretched = (k + 1) * lengths
        weights.append(np.where(stretched % capacity == 0, lengths / capacity, stretched // capacity / k))
    return ceil(max(weight.sum() for weight in weights) - 1e-9)


def test_few_sequences_for_many_kinds_of_lengths():
    draw = np.random.default_rng(3)
    kinds = {
        "even": (draw.integers(1, 2049, 4000), 1.01),
        "short": (draw.integers(1, 300, 4000), 1.01),
        "a third alike": (np.concatenate([draw.integers(1, 1500, 4000), np.full(2000, 683)]), 1.01),
        "full": (np.full(50, 2048), 1.0),
    }
    for kind, (lengths, most) in kinds.items():
        sequence, offset = packing.pack(lengths)
        used = np.zeros(sequence.max() + 1, np.int64)
        np.add.at(used, sequence, lengths)
        assert used.max() <= 2048 and (np.maximum(offset, 0) == offset).all()
        assert len(used) <= most * _least(lengths, 2048) + 2, kind


def test_each_piece_goes_where_the_squares_become_least():
    draw = np.random.default_rng(5)
    sequences = packing._Sequences(40)
    for length in draw.integers(1, 41, 500).tolist():
        before = sequences.open.copy()
        options = {}
        for gap in [*range(length, 40), 40]:
            if gap == 40 or before[gap]:
                after = before.copy()
                after[gap] -= gap < 40
                after[gap - length] += gap > length
                options[gap] = int((after**2).sum())
        sequences.add(length, may_open=True)
        assert int((sequences.open**2).sum()) == min(options.values())


def test_no_documents(spark, documents):
    assert packing.place_pieces(stored(packing.token_pieces(documents({})))).count() == 0
