"""Personal data in texts: fixed formats, and further identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers of fixed formats
are found first.  They are the seeds of a bootstrap over patterns, which are the one
or two words before an identifier, whatever the identifier looks like.  A pattern is
trusted as far as the identifiers after it are believed, and an identifier is believed
as far as the patterns it occurs in are trusted.  So belief also reaches patterns that
no seed follows.  A word that mostly stands before other things, as articles do, says
little and is not trusted.  After a few turns the trusted patterns mark identifiers
that no fixed format covers, such as a phone number without a plus.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.storage import stored
from tillflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# What may be an identifier: numbers, also with spaces in them, words with an at sign, and groups between colons.
_NUMBERS = re.compile(r"(?<![\w@])[(+]?[0-9]++(?:[\x20\xa0().\-/]{1,3}+[0-9]++)*+")
_PART = re.compile(r"[^\x20\xa0]+")
_GOES_ON = re.compile(r"(?!x[0-9]|ext)[\w@]")
_AT_WORD = re.compile(r"(?<!\S)[^\s@]++@\S++")
_COLONS = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,}+(?![\w:])")
_FOUR_PARTS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_OUTSIDE = "\"'()[]{}<>,;:!?.="

_SPANS = "array<struct<kind:string,start:int,end:int>>"
_MENTIONS = (
    "array<struct<kind:string,start:int,end:int,fits:array<string>,instance:string,"
    "contexts:array<struct<pattern:string,uses:double>>>>"
)


def _emails(text: str):
    done = 0
    for found in _AT_DOMAIN.finditer(text):
        start = found.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            done = found.end()
            yield start, done


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans of fixed formats, by kind in the order of ``KINDS`` and then by start."""
    spans = [("email", start, end) for start, end in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans.extend(("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15)
    return spans


def _numbers(text: str):
    """The numbers of a text.  Groups of digits between spaces belong together until they make a whole number."""
    for run in _NUMBERS.finditer(text):
        parts = [(m.start(), m.end(), len(_NOT_DIGIT.sub("", m[0]))) for m in _PART.finditer(text, *run.span())]
        if _GOES_ON.match(text, run.end()):
            parts.pop()
        start = end = digits = last = 0
        fours = True
        for begin, stop, n in parts:
            most = 19 if fours and n == 4 else 15
            if digits and n and (last >= 7 or digits + n > most):
                yield start, end
                digits, fours = 0, True
            if n:
                start, end = start if digits else begin, stop
                digits, last, fours = digits + n, n, fours and n == 4
        if digits:
            yield start, end


def _candidates(text: str):
    """(``start``, ``end``, ``fits``) of what may be an identifier, with the kinds that its form allows."""
    if "@" in text:
        for m in _AT_WORD.finditer(text):
            value = m[0].rstrip(_OUTSIDE)
            start = m.end() - len(m[0].lstrip(_OUTSIDE))
            if not value.endswith("@") and text[start] != "@":
                yield start, m.start() + len(value), ["email"]
    if ":" in text:
        for m in _COLONS.finditer(text):
            if _DIGIT.search(m[0]) and ("::" in m[0] or m[0].count(":") > 2):
                yield *m.span(), ["ip"]
    for start, end in _numbers(text):
        if text[start] == "(" and ")" not in text[start:end]:
            start += 1
        digits = len(_NOT_DIGIT.sub("", text[start:end]))
        fits = ["card"] * (12 <= digits <= 19) + ["phone"] * (6 <= digits <= 15)
        if _FOUR_PARTS.fullmatch(text, start, end):
            fits.append("ip")
        if fits:
            yield start, end, fits


def _bare(text: str) -> list[str]:
    return [word for part in text.lower().split() if (word := part.strip(_OUTSIDE))]


def mentions(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Identifiers of a text with the patterns before them: the given spans, and what else may be an identifier.

    ``fits`` are the kinds it can be of.  ``uses`` tells how often the text has a pattern for each identifier after it."""
    rest, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if end > at:
            rest += [text[at:start], "\0" * (end - max(at, start))]
            at = end
    rest = "".join([*rest, text[at:]])
    named = [(kind, start, end, [kind]) for kind, start, end in spans]
    found, after = [], Counter()
    for kind, start, end, fits in [*named, *((None, *c) for c in _candidates(rest))]:
        before = _bare(text[max(0, start - 90) : start])[-2:]
        if before:
            patterns = list(dict.fromkeys([before[-1], " ".join(before)]))
            after.update(patterns)
            value = text[start:end]
            instance = value.lower() if fits in (["email"], ["ip"]) else _NOT_DIGIT.sub("", value)
            found.append({"kind": kind, "start": start, "end": end, "fits": fits, "instance": instance[:80], "contexts": patterns})
    if found:
        words = _bare(text)
        times = Counter(words) + Counter(map(" ".join, zip(words, words[1:], strict=False)))
        for mention in found:
            mention["contexts"] = [{"pattern": p, "uses": max(1.0, times[p] / after[p])} for p in mention["contexts"]]
    return found


def scanned(text: Column) -> Column:
    """A struct column: the ``spans`` of fixed formats and all ``mentions``; both empty for a null text."""

    @F.arrow_udf(f"spans {_SPANS}, mentions {_MENTIONS}")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            written = value.as_py() or ""
            spans = fixed_spans(written)
            named = [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]
            rows.append({"spans": named, "mentions": mentions(written, spans)})
        span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        context = pa.struct([("pattern", pa.string()), ("uses", pa.float64())])
        mention = [*span, ("fits", pa.list_(pa.string())), ("instance", pa.string()), ("contexts", pa.list_(context))]
        return pa.array(
            rows, pa.struct([("spans", pa.list_(pa.struct(span))), ("mentions", pa.list_(pa.struct(mention)))])
        )

    return scan(text)


def trusted_patterns(graph: DataFrame, turns: int = 3, trust: float = 0.8, least: int = 3) -> DataFrame:
    """(``pattern``, ``kind``, ``score``) of the patterns whose identifiers are of one kind.

    ``graph`` links patterns with instances (``pattern``, ``instance``, ``kind``, null if unknown, the kinds that the
    instance ``fits``, and ``uses`` of the pattern).  A pattern's score for a kind is the sum of its instances' beliefs
    over the uses plus one.  An instance of known kind is believed wherever it occurs, another one by the best score among
    its patterns.  Trusted patterns score ``trust`` or more and hold at least ``least`` different instances believed
    to be of that kind.  Patterns that could not be trusted if all their instances were known pass on no belief."""
    links = stored(
        graph.groupBy("pattern", "instance").agg(
            F.max("kind").alias("kind"), F.max("fits").alias("fits"), F.max("uses").alias("uses")
        )
    )
    known = stored(links.where("kind is not null").select("instance", "kind", F.lit(1.0).alias("belief")).distinct())
    sizes = links.groupBy("pattern").agg(F.sum("uses").alias("size"), F.count("*").alias("n"))
    sizes = stored(sizes.where((F.col("n") >= least) & (F.col("n") >= trust * (F.col("size") + 1))).drop("n"))
    links = stored(links.drop("kind", "uses").join(sizes, "pattern"))
    believed = known
    for turn in range(turns):
        scores = stored(
            links.join(believed, "instance")
            .where(F.array_contains("fits", F.col("kind")))
            .groupBy("pattern", "kind")
            .agg((F.sum("belief") / (F.first("size") + 1)).alias("score"), F.count("*").alias("n"))
        )
        if turn < turns - 1:
            guessed = links.join(scores, "pattern").where(F.array_contains("fits", F.col("kind")))
            both = known.unionByName(guessed.select("instance", "kind", F.col("score").alias("belief")))
            believed = both.groupBy("instance", "kind").agg(F.max("belief").alias("belief"))
    best = scores.where((F.col("score") >= trust) & (F.col("n") >= least)).groupBy("pattern")
    return best.agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"), F.max("score").alias("score"))


def _learned_patterns(scans: DataFrame) -> DataFrame:
    """The trusted patterns among the ``mentions`` of all texts."""
    each = scans.select(F.explode("mentions").alias("m")).select("m.*")
    return trusted_patterns(each.select("instance", "kind", "fits", F.inline("contexts")))


def find_private_data(docs: DataFrame, text_column: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs``, without their text unless ``keep_text``, as one column ``row``, with the ``fixed`` spans of each text and all its ``spans``.

    ``spans`` adds to the fixed ones those found by context.  A span has a kind, a start and an end in characters.
    Spans are ordered by kind and start.  Null and empty texts have none; repeated rows are searched one by one."""
    columns = [F.col(c) for c in docs.columns if keep_text or c != text_column]
    scans = docs.select(F.struct(*columns).alias("row"), scanned(F.col(text_column)).alias("s"))
    scans = stored(
        scans.select("row", F.monotonically_increasing_id().alias("key"), F.col("s.spans").alias("fixed"), "s.mentions")
    )
    found = (
        scans.select("key", F.explode("mentions").alias("m"))
        .where("m.kind is null")
        .select("key", "m.start", "m.end", "m.fits", F.inline("m.contexts"))
        .join(_learned_patterns(scans), "pattern")
        .where(F.array_contains("fits", F.col("kind")))
        .groupBy("key", "start", "end")
        .agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("found"))
    )
    spans = F.concat("fixed", F.coalesce("found", F.array().cast(_SPANS)))
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(
        spans,
        lambda s: F.struct(F.array_position(order, s["kind"]), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    ordered = F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return scans.join(found, "key", "left").select("row", "fixed", ordered.alias("spans"))


def mask_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every identifier in their texts replaced by its kind, as in ``[email]``; null texts stay null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans, strict=True)
        return pa.array([_masked(text.as_py(), found.as_py()) for text, found in pairs], pa.string())

    found = find_private_data(docs, text_column, keep_text=True)
    masked = mask(F.col(f"row.{text_column}"), F.col("spans"))
    return found.select(*(masked.alias(c) if c == text_column else F.col(f"row.{c}") for c in docs.columns))


def _masked(text: str | None, spans: list[dict]) -> str | None:
    if not text or not spans:
        return text
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(kind: str) -> Column:
    return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("bigint")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of a folder: counts by kind and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_private_data(docs).select(
        "row.doc_id",
        *(_number(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_joined("fixed").cast("binary"), 256).alias("base_sha256"),
        _joined("spans").alias("spans"),
    )
