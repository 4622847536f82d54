"""Training examples from conversations: budgeted windows in a chat template.

A conversation longer than the budget becomes several windows.  Running sums of
the turns' token counts tell where a window ends, always between two turns.
Each window starts with the system turn and repeats some of the turns before it
as context.  Only assistant texts that are new in a window count for the loss,
so each is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` without control strings: ``<|`` gets a backslash in between, and one more if it has some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\-")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\-"), F.lit("\\"))


# Scripts written without spaces between words.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
_TOKEN = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]{{1,12}}|[^\s\p{{L}}\p{{N}}]|[{_UNSPACED}]"


def token_estimate(text: Column) -> Column:
    """Words and punctuation marks of ``text``, and four tokens for the template.

    Words count once for every 12 letters, and characters of scripts without spaces one by one."""
    return F.regexp_count(text, F.lit(_TOKEN)) + 4


def _in_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Each turn with the windows that show it, and whether it is new there."""
    so_far = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    in_window = Window.partitionBy("conv_id", "window")
    turns = (
        turns.select("*", F.row_number().over(so_far).alias("position"), token_estimate(F.col("text")).alias("tokens"))
        .withColumn("is_system", (F.col("position") == 1) & (F.col("role") == "system"))
        .withColumn("length", F.when(F.col("is_system"), 0).otherwise(F.col("tokens")))
    )
    system = F.when(F.col("is_system"), F.struct("role", "text", "tokens"))
    turns = turns.select(
        "*",
        F.first(system, ignorenulls=True).over(so_far).alias("system"),
        F.sum("length").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
    )
    # New turns that start in the same half of a window's free room fill the window at most.
    room = F.greatest(F.lit(1), F.floor((budget - history - F.coalesce("system.tokens", F.lit(0))) / 2))
    is_long = F.col("length") > room
    turns = turns.select(
        "*", is_long.alias("is_long"), F.floor((F.col("end") - F.col("length")) / room).alias("slot")
    )
    before = F.lag(F.struct("slot", "is_long", "is_system")).over(so_far)
    breaks = before.isNotNull() & ~before["is_system"] & (
        (before["slot"] != F.col("slot")) | F.col("is_long") | before["is_long"]
    )
    turns = turns.select("*", F.coalesce(breaks, F.lit(False)).cast("int").alias("breaks"))
    turns = turns.select("*", F.sum("breaks").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("window"))
    turns = turns.select("*", F.max("end").over(in_window).alias("window_end"))
    repeated = ~F.col("is_system") & (F.col("window_end") - F.col("end") + F.col("length") <= history)
    shown = F.array(F.struct("window", F.lit(True).alias("is_new")))
    later = F.array(F.struct((F.col("window") + 1).alias("window"), F.lit(False).alias("is_new")))
    return turns.select(
        "conv_id", "position", "role", "text", "system",
        F.explode(F.when(repeated, F.concat(shown, later)).otherwise(shown)).alias("at"),
    )


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """One row per window of a conversation, from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (from 0), ``formatted``, ``n_repeated`` (how many turns at its start were shown
    before) and ``loss`` (start from 0 and length, in characters, of the texts to learn).  A window holds at most
    ``budget`` tokens by ``token_estimate``, ``history`` of them repeated, unless one turn alone is longer.

    Null roles and texts count as empty.  Turns are ordered by ``turn``, null last, then by role and text; repeated
    turns all stay.  Rows without ``conv_id`` form one conversation.  Further columns are left out.
    """
    turns = turns.select(
        "conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    )
    shown = (
        _in_windows(turns, budget, history)
        .groupBy("conv_id", F.col("at.window").alias("window"))
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "at.is_new", "role", "text"))).alias("turns"),
            F.first("system").alias("system"),
        )
        .where(F.exists("turns", lambda turn: turn["is_new"]))
    )
    again = F.array(F.struct(F.lit(0).alias("position"), F.lit(False).alias("is_new"), "system.role", "system.text"))
    turns_shown = F.when(
        (F.col("window") > 0) & F.col("system").isNotNull(), F.concat(again, F.col("turns"))
    ).otherwise(F.col("turns"))
    parts = F.transform(
        turns_shown,
        lambda turn: F.struct(
            F.concat(F.lit(START), _escape_role(turn["role"]), F.lit("\n")).alias("head"),
            escape(turn["text"]).alias("text"),
            turn["is_new"].alias("is_new"),
            (turn["is_new"] & (turn["role"] == "assistant")).alias("learned"),
        ),
    )
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start, length = done["at"] + F.length(part["head"]), F.length(part["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END)).alias("at"),
            F.when(part["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return shown.select("conv_id", "window", parts.alias("parts")).select(
        "conv_id",
        "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "").alias("formatted"),
        F.size(F.filter("parts", lambda p: ~p["is_new"])).alias("n_repeated"),
        F.aggregate("parts", nothing, add, lambda done: done["spans"]).alias("loss"),
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """One row per conversation, from the windows of ``format_conversations``.

    Returns ``conv_id``, ``n_turns``, ``turns`` (each turn's role and text, each followed by a line feed),
    ``learned`` (all texts under the loss mask) and ``formatted_chars``."""
    pieces = F.split("formatted", r"<\|im_start\|>")
    new = F.slice(pieces, F.col("n_repeated") + 2, F.size(pieces))

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.concat(_unescape_role(role), F.lit("\n"), unescape(text), F.lit("\n"))

    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    windows = formatted.select(
        "conv_id",
        F.size(new).alias("n_turns"),
        F.length("formatted").alias("chars"),
        F.struct(
            "window", F.array_join(F.transform(new, read), "").alias("turns"), F.array_join(learned, "").alias("learned")
        ).alias("w"),
    )
    whole = windows.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sort_array(F.collect_list("w")).alias("w"),
        F.sum("chars").alias("formatted_chars"),
    )
    return whole.select(
        "conv_id",
        "n_turns",
        F.array_join("w.turns", "").alias("turns"),
        F.array_join("w.learned", "").alias("learned"),
        "formatted_chars",
    )
