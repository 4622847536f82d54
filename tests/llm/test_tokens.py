"""Token ids and counts against the tokenizers' own libraries."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from pathlib import Path

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.bpe import decoded, encode_documents, read_definition
from tillflow.llm.token_counts import count_tokens

# Texts made up to look like special tokens, or to have unusual spacing.
TRICKY = {30: "<unk> [UNK] </s> <s>", 31: "  two  spaces ", 32: "don't re-use 3.14, ok?", 33: "İstanbul é"}


def test_ids_and_decoded_text_equal_the_library(documents, odd_texts):
    texts = odd_texts | TRICKY
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokens = encode_documents(documents(texts))
    rows = tokens.withColumn("from_ids", decoded(F.col("ids"), read_definition())).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(row.ids) == ids, row.doc_id
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False), row.doc_id
        assert row.from_ids == row.decoded, row.doc_id


def test_other_kinds_of_space_do_not_mix_up_remembered_parts(documents):
    texts = {1: "a \u00a0 x\u00a0y", 2: "b \u00a0 c", 3: "x\u00a0y \u3000 d"}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in encode_documents(documents(texts).coalesce(1)).collect():  # one worker, in this order
        assert list(row.ids) == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, row.doc_id


def _greedy(word: bytes, vocabulary: set[bytes], longest: int) -> int:
    pieces = at = 0
    while at < len(word):
        at += next(n for n in range(min(longest, len(word) - at), 0, -1) if word[at : at + n] in vocabulary)
        pieces += 1
    return pieces


def test_piece_counts_equal_greedy_longest_match(documents, odd_texts):
    texts = {i: t and t[:30_000] for i, t in (odd_texts | TRICKY).items()}
    path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken"
    vocabulary = {b64decode(line.split()[0]) for line in path.read_bytes().splitlines() if line.strip()}
    longest = max(map(len, vocabulary))
    for row in count_tokens(documents(texts), str(path)).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        assert row.n_words == len(found)
        assert row.n_tokens == sum(_greedy(b" " + w.encode(), vocabulary, longest) for w in found), row.doc_id
