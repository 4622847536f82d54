"""Byte-pair encoding and decoding, split where no token can reach across.

A merge only ever forms tokens of the vocabulary.  Two neighbouring bytes that
occur side by side in no token therefore stay apart whatever is merged around
them, and the text can be cut between them for certain.  Each fragment is
encoded on its own and the results are joined.  Parts between
spaces recur often, so a worker remembers those it has seen.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.words import lists
from tillflow.sources.tables import read_table

_KEPT = 500_000  # parts of texts that a worker remembers; the memory is emptied when it holds more
_TEXTS = 256  # texts whose ids and decoded forms a worker holds at a time
_SPACE = re.compile(r"\s")


class _Fragments:
    """Encodes words fragment by fragment, with the merges of a tokenizer's ``model``."""

    def __init__(self, model: dict):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        suffix = model["end_of_word_suffix"] or ""
        rules = {"vocab": model["vocab"], "merges": merges, "unk_token": model["unk_token"]}
        self.inner = Tokenizer(BPE(**rules))
        self.last = Tokenizer(BPE(**rules, end_of_word_suffix=suffix)) if suffix else self.inner
        bare = [token.removesuffix(suffix) for token in model["vocab"]]
        characters = sorted({c for token in bare for c in token})
        self.number = np.zeros(0x110000, np.int16)  # of each character; 0 stands for those that no token holds
        self.number[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.joined = np.zeros((len(characters) + 1, len(characters) + 1), bool)
        for token in bare:
            numbers = self.number[[ord(c) for c in token]]
            self.joined[numbers[:-1], numbers[1:]] = True

    def encode(self, text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words of ``text`` between ``starts`` and ``ends``, and the number of the word of each id.

        Words are cut at every pair of characters that no token holds."""
        numbers = self.number[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        cuts = np.flatnonzero(~self.joined[numbers[:-1], numbers[1:]]) + 1
        word = np.searchsorted(starts, cuts, "right") - 1
        within = (word >= 0) & (cuts > starts[word]) & (cuts < ends[word])
        cuts, word = cuts[within], word[within]
        begins = np.sort(np.concatenate([starts, cuts]))
        stops = np.sort(np.concatenate([ends, cuts]))
        of_word = np.searchsorted(starts, begins, "right") - 1
        is_last = stops == ends[of_word]
        ids, fragment = [], []
        for model, chosen in ((self.last, np.flatnonzero(is_last)), (self.inner, np.flatnonzero(~is_last))):
            if len(chosen):
                pieces = [text[i:j] for i, j in zip(begins[chosen].tolist(), stops[chosen].tolist(), strict=True)]
                found = model.encode(pieces, is_pretokenized=True, add_special_tokens=False)
                ids.append(np.array(found.ids, np.int32))
                fragment.append(chosen[np.array(found.word_ids, np.int64)])
        order = np.argsort(np.concatenate(fragment), kind="stable")
        return np.concatenate(ids)[order], of_word[np.concatenate(fragment)[order]]


class _Codec:
    """Token ids of texts under a tokenizer definition; remembers the parts between spaces that it has seen."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        content = json.loads(definition)
        if content["decoder"] or content["model"]["type"] != "BPE":
            raise ValueError("only byte-pair tokenizers without a decoder are supported")
        self.rules = Tokenizer.from_str(definition)
        self.fragments = _Fragments(content["model"])
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "($.)")
        known = content["model"]["vocab"] | self.special
        self.tokens = np.empty(max(known.values()) + 1, object)
        self.tokens[list(known.values())] = list(known)
        self._forget()

    def _forget(self) -> None:
        """Starts a new memory: the ids of the part numbered i are ``ids[ends[i] : ends[i + 1]]``."""
        self.known = {"": 0}
        self.ids, self.ends = array("i", [0]), array("q", [1, 1])

    def _remember(self, part: str, ids: list[int]) -> None:
        self.known[part] = len(self.ends) - 1
        self.ids.extend(ids)
        self.ends.append(len(self.ids))

    def _learn(self, parts: list[str]) -> None:
        """Encodes ``parts``: those with a special token or another kind of space one by one, the rest all at once.

        Normalization turns other spaces into plain ones, which would move the borders between joined parts."""
        alone = [part for part in parts if self.split.search(part) or _SPACE.search(part)]
        for part in alone:
            self._remember(part, self._with_special(part))
        if alone:
            apart = set(alone)
            parts = [part for part in parts if part not in apart]
        if not parts:
            return
        clean = self.rules.normalizer.normalize_str(" ".join(parts))
        ends = list(accumulate(len(part) + 1 for part in clean.split(" ")))
        if len(ends) != len(parts):
            for part in parts:
                self._remember(part, self._ids(self.rules.normalizer.normalize_str(part)))
            return
        starts, ids, word = self._words(clean)
        part = np.searchsorted(ends, starts, "right")[word]
        sizes = np.bincount(part, minlength=len(parts))
        self.known.update(zip(parts, range(len(self.ends) - 1, len(self.ends) - 1 + len(parts)), strict=True))
        self.ends.frombytes((len(self.ids) + np.cumsum(sizes)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.tobytes())

    def _words(self, clean: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the words of a normalized text start, their ids, and the number of the word of each id."""
        found = self.rules.pre_tokenizer.pre_tokenize_str(clean)
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64)
        words = [word for word, _ in found]
        ends = np.cumsum([len(word) for word in words])
        starts = np.concatenate([[0], ends[:-1]])
        return np.array([start for _, (start, _) in found]), *self.fragments.encode("".join(words), starts, ends)

    def _ids(self, clean: str) -> list[int]:
        return self._words(clean)[1].tolist()

    def _with_special(self, part: str) -> list[int]:
        ids = []
        for piece in self.split.split(part):
            if piece in self.special:
                ids.append(self.special[piece])
            elif piece:
                ids.extend(self._ids(self.rules.normalizer.normalize_str(piece)))
        return ids

    def encode(self, text: str) -> np.ndarray:
        for space in "\t\n\v\f\r":
            text = text.replace(space, " ")
        parts = text.split(" ")
        if len(self.known) > _KEPT:
            self._forget()
        numbers = np.fromiter(map(self.known.get, parts, repeat(-1)), np.int64, len(parts))
        if len(new := np.flatnonzero(numbers < 0)):
            self._learn(list(dict.fromkeys(parts[i] for i in new)))
            numbers[new] = [self.known[parts[i]] for i in new]
        ends = np.frombuffer(self.ends, np.int64)
        starts, sizes = ends[numbers], ends[numbers + 1] - ends[numbers]
        shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return np.frombuffer(self.ids, np.int32)[shift + np.arange(len(shift))]

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.tokens[ids])


@lru_cache(maxsize=1)
def _codec(definition: str) -> _Codec:
    return _Codec(definition)


def encoded(text, definition: str):
    """A struct column of a text's token ``ids`` under a tokenizer ``definition`` (a tokenizer file's content) and the
    text ``decoded`` from them.

    A null text has no tokens."""

    @F.arrow_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(definition)
        for texts in batches:
            for at in range(0, len(texts), _TEXTS):
                ids = [codec.encode(t.as_py() or "") for t in texts[at : at + _TEXTS]]
                yield pa.StructArray.from_arrays(
                    [lists(ids, np.int32), pa.array(map(codec.decode, ids), pa.string())], ["ids", "decoded"]
                )

    return encode(text)


def decoded(ids, definition: str):
    """A text column: the tokens with these ``ids``, joined by spaces."""

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        codec = _codec(definition)
        ends = batch.offsets.to_numpy()
        flat = batch.values.to_numpy(zero_copy_only=False)
        return pa.array([codec.decode(flat[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.string())

    return decode(ids)


def read_definition(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the word tokenizer in the folder ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()


def encode_documents(
    docs: DataFrame, path: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, token ``ids`` and the text ``decoded`` from them.

    Null and empty texts give no ids and an empty text; repeated rows are encoded one by one; further columns of
    ``docs`` are left out."""
    definition = read_definition(path)
    tokens = docs.select(F.col(id_column), encoded(F.col(text_column), definition).alias("tokens"))
    return tokens.select(id_column, "tokens.ids", "tokens.decoded")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of a folder's documents, with digests of their ids and of the decoded text."""
    return encode_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
