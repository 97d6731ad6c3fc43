"""Formatting conversations as token-budgeted training windows with a loss mask."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeledger.llm.totals import running_total

# A turn is written as <|role|>text<|end|>.  A turn that a window only repeats
# for context is written as <|context role|>text<|end|>.
OPEN, CLOSE, END, CONTEXT = "<|", "|>", "<|end|>", "context "

# Control strings of this and other common chat templates.  Inside roles and
# texts they are broken by a backslash after their first character.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_TURN = r"(?s)<\|(context )?(.*?)\|>(.*?)<\|end\|>"


def escape(text: Column) -> Column:
    """The text with backslashes doubled and every control string broken; ``unescape`` gives it back."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, s: F.replace(t, F.lit(s), F.lit(f"{s[0]}\\{s[1:]}")), CONTROL_STRINGS, doubled)


def escape_role(role: Column) -> Column:
    """The role escaped, also where it begins like the mark of repeated context."""
    return F.concat(F.when(F.startswith(role, F.lit(CONTEXT)), "\\").otherwise(""), escape(role))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 128) -> DataFrame:
    """Cut each conversation into windows of whole turns and write each as training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A turn costs its
    words, punctuation marks and three tokens for its marks.  Running totals of
    these costs cut the conversation: a window takes the turns that lie wholly
    in one stretch of ``budget - history`` tokens, and a turn across the end of
    a stretch gets a window of its own, so only a single longer turn can exceed
    that.  A later window first repeats the conversation's system turn and up to
    ``history`` tokens of the turns just before it.  Only the texts of assistant
    turns that are not repeated count for the loss.

    Returns ``conv_id``, ``window`` (rises along the conversation), ``n_tokens``
    (without a repeated system turn), ``formatted`` and ``loss``: an array of
    (start, length) stretches of ``formatted`` in code points, from 0.  Null
    roles and texts count as empty; rows of a null conv_id form a conversation;
    turns with equal numbers follow each other by role and text, null numbers
    come first.  An empty table gives no rows.
    """
    cost = F.regexp_count(F.col("text"), F.lit(r"[\p{L}\p{M}]+|\p{N}|[^\s\p{L}\p{M}\p{N}]")) + 3
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("_conv"), "conv_id", "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.withColumn("cost", cost.cast("long")).withColumn("_part", F.coalesce(F.floor(F.col("turn") / 1024), F.lit(-(2**62))))
    rows = running_total(rows, "_conv", "_part", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "cost", "start")
    stride = budget - history
    first, last = F.floor(F.col("start") / stride), F.floor((F.col("start") + F.col("cost") - 1) / stride)
    whole = Window.partitionBy("_conv", "_stretch")
    rows = (
        rows.withColumn("_stretch", first * 2 + F.when(first == last, 0).otherwise(1))
        .withColumn("_from", F.min("start").over(whole))
        .withColumn("_to", F.max(F.col("start") + F.col("cost")).over(whole))
    )
    # A window is named by the running total at its start, which is where the one before ends.
    repeated = F.col("_to") - F.col("start") <= history
    uses = F.filter(
        F.array(F.struct(F.col("_from").alias("window"), F.lit(False).alias("again")), F.when(repeated, F.struct(F.col("_to").alias("window"), F.lit(True).alias("again")))),
        lambda x: x.isNotNull(),
    )
    placed = rows.withColumn("_use", F.explode(uses)).select("*", "_use.*")
    windows = (
        placed.groupBy("_conv", "conv_id", "window")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "role", "text", "again"))).alias("turns"),
            F.sum("cost").alias("n_tokens"),
            F.bool_and("again").alias("_only_history"),
        )
        .where(~F.col("_only_history"))
    )
    system = rows.where("role = 'system'").groupBy("_conv").agg(F.min(F.struct("start", "role", "text", F.lit(True).alias("again"))).alias("_system"))
    missing = F.col("_system").isNotNull() & ~F.exists("turns", lambda t: t["start"] == F.col("_system.start"))
    windows = windows.join(system, "_conv", "left").withColumn("turns", F.when(missing, F.concat(F.array("_system"), F.col("turns"))).otherwise(F.col("turns")))
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(OPEN), F.when(t["again"], F.lit(CONTEXT)).otherwise(F.lit("")), escape_role(t["role"]), F.lit(CLOSE)).alias("head"),
            escape(t["text"]).alias("body"),
            ((t["role"] == "assistant") & ~t["again"]).alias("learn"),
        ),
    )
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
            F.when(p["learn"], F.concat(acc["spans"], F.array(F.struct((acc["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))))
            .otherwise(acc["spans"]).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return windows.withColumn("pieces", pieces).select("conv_id", "window", "n_tokens", text.alias("formatted"), spans.alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """What formatted windows hold, read from their text and mask alone, as one row per conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text
    and line feed of each turn, in order, repeated context left out),
    ``loss_chars`` and ``loss_sha256`` (all text under the mask, unescaped) and
    ``formatted_chars``.  A conversation's digest needs its whole text, so its
    windows meet in one row.
    """
    found = F.regexp_extract_all("formatted", F.lit(_TURN), F.lit(0))
    turns = F.transform(
        F.filter(found, lambda t: ~F.startswith(t, F.lit(OPEN + CONTEXT))),
        lambda t: F.concat(unescape(F.regexp_extract(t, _TURN, 2)), F.lit("\n"), unescape(F.regexp_extract(t, _TURN, 3)), F.lit("\n")),
    )
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    read = windows.select("conv_id", "window", F.length("formatted").alias("chars"), F.size(turns).alias("n"), F.array_join(turns, "").alias("turns"), learned.alias("learned"))
    whole = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", "turns", "learned"))).alias("all"),
        F.sum("n").cast("long").alias("n_turns"), F.sum("chars").cast("long").alias("formatted_chars"),
    )
    joined = whole.select("*", F.array_join("all.turns", "").alias("_turns"), F.array_join("all.learned", "").alias("_learned"))
    return joined.select(
        "conv_id", "n_turns", F.sha2("_turns", 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"), "formatted_chars",
    )
