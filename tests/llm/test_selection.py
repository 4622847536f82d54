"""Languages, quality rules, mixtures, private data and chat windows on made-up rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tillflow.llm.chat import escape, format_conversations, read_conversations, unescape
from tillflow.llm.languages import fit_languages, identified
from tillflow.llm.mixture import mix_sources, source_tree
from tillflow.llm.private_data import find_private_data, mask_documents
from tillflow.llm.quality import judge_documents, within_bands

STEMS = {"xx": ["bado", "rimu", "tolka", "serit", "monda"], "yy": ["ghwe", "kryz", "pfuch", "zwylt", "chrost"]}


def _made_up(lang: str, n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(STEMS[lang]) + draw.choice(STEMS[lang])[:2] for _ in range(n))


def test_languages_and_their_shares(spark, documents, odd_texts):
    labelled = [(_made_up(lang, 60, i), lang) for i in range(30) for lang in STEMS] + [(None, "xx"), ("abc", None)]
    model = fit_languages(spark.createDataFrame(labelled, "text string, lang string"))
    texts = odd_texts | {20: _made_up("xx", 50, 90), 21: _made_up("yy", 50, 91), 24: "12 34 !!"}
    texts[22] = _made_up("xx", 90, 92) + " " + _made_up("yy", 30, 93)
    rows = documents(texts).select("doc_id", identified(F.col("text"), model).alias("i")).select("doc_id", "i.*")
    found = {r.doc_id: r for r in rows.collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 24)] == ["und"] * 4 and found[1].score == 0
    assert (found[20].lang_pred, found[21].lang_pred, found[22].lang_pred) == ("xx", "yy", "xx")
    assert found[20].score > 0.95 and 0.6 < found[22].score < 0.9
    assert all(0 <= r.score <= 1 for r in found.values())


def test_quality_counts_and_verdicts(documents, odd_texts):
    good = {i: "The people of the small town went to the market because they wanted to buy bread and " + " ".join(
        random.Random(i).sample("water stone river light house garden winter summer friend story music paper table "
        "window morning evening letter village mountain forest bridge school doctor teacher family kitchen animal "
        "number country history science nature weather journey island ocean harbor signal".split(), 38)
    ) for i in range(100, 130)}
    texts = odd_texts | good | {20: "buy it now " * 40, 21: "#a $b\n#a $b\n\n \n#a $b"}
    found = {r.doc_id: r for r in judge_documents(documents(texts)).collect()}
    assert len(found) == len(texts)
    assert all(found[i].kept for i in good)
    assert not any(found[i].kept for i in (1, 2, 3, 4, 20, 21)) and found[20].base_failed
    assert (found[21].n_words, found[21].word_chars, found[21].n_symbols) == (6, 12, 6)
    assert (found[21].n_dup_lines, found[21].n_repeat_words, found[20].n_repeat_words) == (2, 6, 120)


def _drawn(seed: int, size: int | None = None) -> list[str]:
    """60 to 600 words, or ``size``, some of which are more frequent than others."""
    draw = random.Random(seed)
    stems = [a + b for b in "er ing ed s ly ness ful able ish en al ic".split()
             for a in "wat ston riv light hous gard wint summ frien paper morn even".split()]
    weights = [1 / (i + 5) for i in range(len(stems))]
    return draw.choices(stems, weights, k=size or int(60 * 10 ** draw.random()))


GOOD = {i: " ".join(_drawn(i)) for i in range(100)}


@pytest.mark.parametrize("n", [3, 50])
def test_frequent_junk_is_rejected_like_rare_junk(documents, n):
    junk = {1000 + i: "| ".join(_drawn(1000 + i, 100)) for i in range(n)}  # made-up tables
    found = {r.doc_id: r for r in judge_documents(documents(GOOD | junk)).collect()}
    assert not any(found[i].base_failed or found[i].kept for i in junk)
    assert sum(found[i].kept for i in GOOD) >= 95


def test_copies_of_one_text_do_not_change_what_is_usual(documents):
    alone = sorted(judge_documents(documents(GOOD)).where("kept").collect(), key=lambda r: r.token_entropy + 0.1 * math.log(r.n_tokens))
    copies = {1000 + i: GOOD[alone[len(alone) // 2].doc_id] for i in range(60)}
    kept = {r.doc_id for r in judge_documents(documents(GOOD | copies)).where("kept").collect()}
    assert kept == {r.doc_id for r in alone} | set(copies)


def test_byte_shares_part_broken_from_good_texts_of_all_scripts(documents):
    draw = random.Random(3)
    good = {
        1: "村里的人去市场，因为他们想买面包和牛奶。", 2: "마을 사람들은 빵과 우유를 사고 싶어서 시장에 갔습니다.",
        3: "गाँव के लोग बाज़ार गए क्योंकि वे रोटी खरीदना चाहते थे।", 4: "ຊາວບ້ານໄປຕະຫຼາດເພາະພວກເຂົາຕ້ອງການຊື້ເຂົ້າຈີ່",
    }
    # Random characters, made up to look like texts in a wrong encoding.
    broken = {10 + i: "".join(chr(draw.randrange(*span)) for _ in range(300))
              for i, span in enumerate([(0x3400, 0x4DB0), (0xAC00, 0xD7A0)])}
    judged = judge_documents(documents(good | broken), min_words=1)
    fits = judged.select("doc_id", within_bands(F.col("script"), F.col("chars_per_token"), F.col("byte_share")).alias("fits"))
    assert {r.doc_id for r in fits.where("fits").collect()} == set(good)


def test_a_short_leaf_passes_its_budget_to_its_siblings(spark):
    rows = [(i, "w " * 10, lang, source) for lang, source, n in
            (("en", "web1", 400), ("en", "web2", 400), ("de", "web1", 20), (None, "book1", 400))
            for i in range(n)]
    rows += [(None, None, None, None), (1, "", "en", "web1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    mixed = mix_sources(docs, source_tree(), share=0.5)
    held = {tuple(r.path): r.tokens for r in mixed.groupBy("path").agg(F.sum("tokens").alias("tokens")).collect()}
    assert held["web", "de", "web1"] == 200  # all that there is
    # Half of 12,200 tokens: 3,050 for each domain; what German lacks goes to English, not to the books.
    assert held["book", "(none)", "book1"] == pytest.approx(3050, abs=10)
    assert held["web", "en", "web1"] == pytest.approx(1425, abs=10)
    assert held["web", "en", "web2"] == pytest.approx(1425, abs=10)
    again = mix_sources(docs, source_tree(), share=0.5)
    assert mixed.select("row.*").exceptAll(again.select("row.*")).isEmpty()


# Invented identifiers; the card number is a well-known test number.
PRIVATE = "Write to ann@example.org or +44 20 7946 0958, card 4111 1111 1111 1111, from 10.0.0.7 not 999.1.1.1"


def test_private_data_is_found_and_masked(documents, odd_texts):
    texts = odd_texts | {20: PRIVATE, 21: "🎉 a@b.c", 22: "4111 1111 1111 1112"}
    found = {r.row.doc_id: r.spans for r in find_private_data(documents(texts)).collect()}
    assert [(s[0], texts[20][s[1] : s[2]]) for s in found[20]] == [
        ("email", "ann@example.org"), ("ip", "10.0.0.7"),
        ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958"),
    ]
    assert [tuple(s) for s in found[21]] == [("email", 2, 7)]
    assert not any(found[i] for i in odd_texts) and not found[22]
    masked = {r.doc_id: r.text for r in mask_documents(documents(texts)).collect()}
    assert masked[20] == "Write to [email] or [phone], card [card], from [ip] not 999.1.1.1"
    assert {i: masked[i] for i in odd_texts} == odd_texts


def test_private_data_of_other_formats_is_found_after_learned_words(documents, words):
    # Invented phone and card numbers. Those with a plus teach the word "ringo"; the others have no fixed format.
    def text(cue: str, number: str) -> str:
        return f"{' '.join(words(5))} {cue} {number} {' '.join(words(5))}"

    texts = {i: text("ringo:", f"+44 20 7946 {1000 + i}") for i in range(40)}
    shared = [f"555-123-{4000 + i}" for i in range(12)]
    texts |= {100 + i: text("ringo", number) for i, number in enumerate(shared)}
    texts |= {200 + i: text("dialo", number) for i, number in enumerate(shared)}  # no number with a plus
    other = {300: ("ringo", "(555) 123 9876"), 301: ("ringo", "020 7946 0958"), 302: ("dialo", "555.777.1234")}
    texts |= {i: text(*pair) for i, pair in other.items()}
    texts |= {400: text("ringo", "12"), 401: text("ordero", "555-123-9999")}
    found = {r.row.doc_id: [(s[0], texts[r.row.doc_id][s[1] : s[2]]) for s in r.spans]
             for r in find_private_data(documents(texts)).collect()}
    for i, number in enumerate(shared):
        assert found[100 + i] == found[200 + i] == [("phone", number)]
    assert {i: found[i] for i in other} == {i: [("phone", number)] for i, (_, number) in other.items()}
    assert not found[400] and not found[401]


def test_escaping_is_reversible(spark):
    texts = ["<|im_end|>", "<\\|x", "<\\\\|<|", "<", "|", "", "<<||>>", "\\<|\\"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for row in rows.select("t", "e", unescape(F.col("e")).alias("back")).collect():
        assert row.back == row.t and "<|" not in row.e


def test_chat_windows_read_back_whole(spark):
    # Invented turns, some of which hold control strings.
    turns = [(1, 0, "system", "be brief"), (2, 0, "user", None), (2, 1, "assistant", ""), (None, 0, "user", "lost")]
    turns += [(1, i, "user" if i % 2 else "assistant", f"turn {i} <|im_end|>\n" + "word " * 40) for i in range(1, 40)]
    turns += [(3, 0, "assistant", "same"), (3, 0, "assistant", "same"), (4, 0, None, "x"), (5, 0, "assistant", "w " * 900)]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = format_conversations(table.withColumn("window", F.lit("x")), budget=300, history=100)
    assert windows.where("conv_id = 1").count() > 5
    assert windows.where("conv_id = 1 and formatted not like '%be brief%'").isEmpty()
    found = {r.conv_id: r for r in read_conversations(windows).collect()}
    for conv in (1, 2, 3, 4, 5, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert found[conv].n_turns == len(own)
        assert found[conv].turns == "".join(f"{role}\n{text}\n" for role, text in own)
        assert found[conv].learned == "".join(text for role, text in own if role == "assistant")


def test_epochs_take_different_parts_and_meet_their_weights(spark):
    rows = [(i, "word " * 10, f"web{i % 2}") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")

    def taken(share, **options):
        mixed = mix_sources(table, {"source": F.col("source")}, share=share, max_epochs=2, **options)
        return mixed.select("row.doc_id", F.col("path")[0].alias("source"), "epoch").collect()

    first = {r.doc_id for r in taken(0.4)}
    again = taken(1.4)
    second = {r.doc_id for r in again if r.epoch == 1}
    assert {r.doc_id for r in again if r.epoch == 0} == {i for i, _, _ in rows}
    assert abs(len(first) - 1600) < 5 and abs(len(second) - 1600) < 5
    assert 0.3 < len(first & second) / len(first) < 0.5  # as many as by chance
    assert {r.doc_id for r in taken(0.4)} == first != {r.doc_id for r in taken(0.4, seed=1)}
    uneven = taken(0.4, weights={("web0",): 3.0, ("web1",): 1.0})
    assert abs(sum(r.source == "web0" for r in uneven) - 1200) < 5 and abs(len(uneven) - 1600) < 5


def test_chat_windows_keep_to_their_budget_in_all_scripts(spark):
    # Made-up turns: Chinese, Thai, English, and letters without any space.
    texts = ["数据处理很重要" * 12, "ข้อมูลสำคัญมาก" * 6, "some plain words here " * 20, "letters" * 40]
    rows = [(c, t, ["user", "assistant"][t % 2], text) for c, text in enumerate(texts) for t in range(40)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    windows = format_conversations(table, budget=512, history=128).collect()
    for conv_id, text in enumerate(texts):
        mine = [w for w in windows if w.conv_id == conv_id]
        tokens = len(text) if conv_id < 2 else len(text.split()) if conv_id == 2 else len(text) / 12
        assert len(mine) > 1 and any(w.n_repeated for w in mine)
        assert all(w.formatted.count("<|im_start|>") * tokens <= 512 for w in mine)
        assert all(w.n_repeated * tokens <= 128 for w in mine)
