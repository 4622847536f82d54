"""Near-duplicate documents, repeated passages and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import ngram_join
from tillflow.llm.components import connected_components
from tillflow.llm.ngram_join import ngram_components
from tillflow.llm.phrases import fingerprinted, likeness
from tillflow.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _components(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        found = WORD.findall((text or "").lower())
        sets[i] = {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in texts}


def test_near_duplicates_are_those_of_all_pairs(documents, words, odd_texts):
    base = words(200)
    texts = {i: t for i, t in odd_texts.items() if i < 8}
    for i in range(24):  # ever more changed words, so that some pairs lie on either side of the threshold
        changed = list(base)
        for at in range(i // 2):
            changed[(at * 37 + i * 11) % 200] = words(1)[0]
        texts[100 + i] = " ".join(changed).upper() if i % 5 == 0 else "\t".join(changed)
    passage = words(60)
    texts |= {200 + i: " ".join(words(60) + passage) for i in range(6)}  # a shared passage alone is no duplicate
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(documents(texts)).collect()}
    assert found == _components(texts, 5, 80)
    assert len({c for _, c in found.values()}) > 8


@pytest.mark.parametrize(("crowd", "size", "percent"), [(0, 5, 80), (0, 4, 85), (64, 4, 85)])
def test_near_duplicates_in_a_crowd_of_edited_copies(documents, words, monkeypatch, crowd, size, percent):
    monkeypatch.setattr(ngram_join, "CROWD", crowd)
    monkeypatch.setattr(ngram_join, "TILE", 20)
    monkeypatch.setattr(ngram_join, "_TILE_COLUMNS", 50)
    draw, base, texts = random.Random(3), words(160), {}
    for i in range(90):  # copies about as far apart as the threshold, some of them edited further from one another
        changed = list(texts[i - 1].split() if i % 6 == 5 else base)
        for at in draw.sample(range(160), 2 if i % 6 == 5 else i % 7):
            changed[at] = words(1)[0]
        texts[i] = " ".join(changed)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(documents(texts), size, percent).collect()}
    expected = _components(texts, size, percent)
    assert found == expected
    assert len({c for _, c in found.values()}) > 3


def test_sets_keep_few_signatures_and_similar_ones_share_one():
    percent, draw = 80, np.random.default_rng(5)
    for n in range(2, 300):
        pool = draw.permutation(np.unique(draw.integers(0, 2**63, 2 * n + 9, dtype=np.int64))).astype(np.uint64)
        a = ngram_join.signatures(np.sort(pool[:n]), percent)
        # two size classes at most, each with one more than similar sets of this size can differ in
        assert len(a) <= 2 * ((n + n * 100 // percent) * (100 - percent) // (100 + percent) + 1)
        moved = n * (100 - percent) // (100 + percent)  # n-grams that both sets have of their own
        if moved:
            other = ngram_join.signatures(np.sort(pool[moved : n + moved]), percent)
            assert len(np.intersect1d(a, other))


def test_long_texts_that_share_half_are_told_apart_without_their_words(spark):
    draw = np.random.default_rng(9)
    pool = draw.permutation(np.unique(draw.integers(0, 2**63, 40_000, dtype=np.int64))).astype(np.uint64)
    cuts = {1: pool[:20_000], 2: pool[10_000:30_000], 3: pool[200:20_200], 4: pool[:16_300], 5: pool[:1000]}
    rows = [(i, len(c), ngram_join._parity(np.sort(c)).tolist()) for i, c in cuts.items()]
    sets = spark.createDataFrame(rows, "digest bigint, n_shingles bigint, parity array<bigint>")
    pairs = spark.createDataFrame([(a, b) for a in cuts for b in cuts if a < b], "a bigint, b bigint")
    found = {(r.a, r.b) for r in ngram_join._possible_links(pairs, sets, 80).collect()}
    assert found == {(1, 3), (1, 4), (3, 4)}  # the fourth has half as many bits as the first and third


def test_near_duplicates_of_an_empty_table(documents):
    assert ngram_components(documents({})).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(spark.createDataFrame([(900, 901), (901, 900), (5, 5)], links.schema)))
    assert {r.node: r.component for r in found.collect()} == {i: 1 for i in range(1, 301)} | {900: 900, 901: 900}


def _without_repeats(texts, size):
    first, result = {}, {}
    for i in sorted(texts):
        found = WORD.findall(texts[i] or "")
        drop = [False] * len(found)
        for k in range(len(found) - size + 1):
            if first.setdefault(tuple(found[k : k + size]), i) < i:
                drop[k : k + size] = [True] * size
        result[i] = (len(found), sum(drop), " ".join(w for w, d in zip(found, drop, strict=True) if not d))
    return result


def test_repeated_passages_go_from_all_but_the_first(documents, words, odd_texts):
    passage = words(40)
    texts = dict(odd_texts) | {
        20: " ".join(words(5) + passage + words(5)),
        21: "\n".join(passage[3:30]),
        22: " ".join(passage[:12]),  # one word short of a run
        23: " ".join(passage + passage),  # repeats itself and an earlier text
        24: " ".join(["same"] * 50),
        25: " ".join(["same"] * 14),
        26: " ".join(passage).upper(),
    }
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(documents(texts)).collect()}
    assert found == _without_repeats(texts, 13)


@pytest.mark.parametrize("size", [3, 7, 13])
def test_repeats_of_passages_that_branch_off_everywhere(documents, size):
    draw, texts = random.Random(size), {}
    for i in range(120):  # few different words, parts of earlier texts, whole copies and endless repetition
        earlier = texts[draw.randrange(i)].split() if i else []
        at = draw.randrange(len(earlier) + 1)
        own = [draw.choice("abc") for _ in range(draw.randrange(40))]
        texts[i] = " ".join(earlier if i % 5 == 4 else own + earlier[at : at + draw.randrange(60)] + own[: i % 3] * 9)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(documents(texts), size).collect()}
    assert found == _without_repeats(texts, size)


def test_repeats_of_rows_that_share_an_id_or_have_none(spark, words):
    passage, other = " ".join(words(20)), " ".join(words(20))
    rows = [(1, passage), (1, passage), (1, other), (2, other), (None, passage), (None, None), (3, passage + " end")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    kept = sorted((r.doc_id or 0, r.n_removed, r.kept) for r in found)
    assert kept == sorted([(1, 0, passage), (1, 0, passage), (1, 0, other), (2, 20, ""), (0, 0, passage), (0, 0, ""), (3, 20, "end")])


def test_fingerprints_show_how_much_two_texts_share(documents, words, odd_texts):
    base = words(900)
    texts = dict(odd_texts) | {
        20: " ".join(base),
        21: " ".join(words(3) + base),  # shifted
        22: " ".join(base[:700] + words(200)),
        23: " ".join(words(900)),
    }
    prints = documents(texts).select("doc_id", fingerprinted(F.col("text")).alias("f"))
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.doc_id") == F.lit(20))
    like = pairs.select("b.doc_id", likeness(F.col("a.f"), F.col("b.f")).alias("l"))
    found = {r.doc_id: r.l for r in like.collect()}
    assert found[20] == 1.0 and found[21] > 0.9 and 0.5 < found[22] < 0.95 and found[23] < 0.2
    by_id = {r.doc_id: r.f for r in prints.collect()}
    assert by_id[5] == by_id[6] and by_id[1] == by_id[2]
    assert len({hashlib.md5(by_id[i].encode()).digest() for i in (5, 7, 8, 20, 23)}) == 5
