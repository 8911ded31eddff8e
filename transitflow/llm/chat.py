"""Rebuild chats from event logs and render them as training text.

A chat service logs events, not messages: a message starts, its text streams in as deltas,
it may be edited, or an answer may be generated anew. ``fold_events`` turns such a log into
the final messages. ``render_chats`` writes each conversation with role marks, escapes any
control string inside the texts so that no message can fake a turn, and says which pieces
the loss covers. ``read_turns`` gets the turns back from the rendered text.

Log columns: ``conv_id``; ``seq``, the order of events; ``turn``, the message's place in the
conversation; ``event``; ``role``; ``text``. Events:

* ``start``: the message begins (again) with this role and text;
* ``delta``: the text is added at the end;
* ``edit``: the text replaces the message's;
* ``regenerate``: as ``start``; and as with an edited question, all later turns written
  before it belonged to the old answer and go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.llm.columns import let

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# After its first character, every control string of the template and of common chat models.
CONTROL_ENDS = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>"
RESETS = ("start", "edit", "regenerate")


def escape(text: Column) -> Column:
    """Break every control string by a backslash after its first character."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL_ENDS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``: take one backslash out of every broken control string."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL_ENDS})", "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of a log: conv_id, turn, role, text.

    The log is partitioned by conversation once; folding a message's events, dropping
    replaced turns and any later step by conversation all use that partitioning. Events of
    a turn apply by ``seq``; equal ones by event name and text, so the result does not
    depend on row order. Null texts are empty, null roles too. Deltas before any start
    begin a message of their own.
    """
    log = events.select("conv_id", "turn", F.struct(
        "seq", "event", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role")).alias("e"))
    by_turn = log.repartition("conv_id").groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list("e")).alias("events"))

    def message(events: Column) -> Column:
        resets = F.filter(F.transform(events, lambda e, i: F.when(e["event"].isin(*RESETS), i)), lambda i: i.isNotNull())
        return let(F.coalesce(F.array_max(resets), F.lit(0)), lambda last: F.struct(
            F.array_join(F.transform(F.slice(events, last + 1, F.size(events)), lambda e: e["text"]), "").alias("text"),
            F.array_max(F.filter(F.transform(events, lambda e: F.when(e["role"] != "", F.struct(e["seq"], e["role"]))), lambda r: r.isNotNull()))["role"].alias("role"),
            F.get(events, last)["seq"].alias("written"),
            F.array_max(F.transform(events, lambda e: F.when(e["event"] == "regenerate", e["seq"]))).alias("regenerated"),
        ))

    final = by_turn.select("conv_id", "turn", message(F.col("events")).alias("m"))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    final = final.withColumn("cut", F.max("m.regenerated").over(before))
    final = final.filter(F.col("cut").isNull() | (F.col("m.written") > F.col("cut")))
    return final.select("conv_id", "turn", F.coalesce("m.role", F.lit("")).alias("role"), "m.text")


def render_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``pieces``.

    A turn reads ``<|im_start|>role``, a line break, the escaped text, ``<|im_end|>`` and a
    line break; roles are URL-encoded. ``pieces`` cuts the same string into (text, trained):
    the loss covers the trained pieces, which are the texts of ``trained_role``. A
    conversation is one training example, so its messages meet in one row.
    """
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("t"))
    pieces = F.flatten(F.transform("t", lambda m: F.array(
        F.struct(F.concat(F.lit(OPEN), F.url_encode(m["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("trained")),
        F.struct(escape(m["text"]).alias("text"), (m["role"] == trained_role).alias("trained")),
        F.struct(F.lit(f"{CLOSE}\n").alias("text"), F.lit(False).alias("trained")))))
    cut = turns.select("conv_id", pieces.alias("pieces"))
    return cut.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation: array of (role, text), unescaped."""
    turns = let(F.split(formatted, r"<\|im_start\|>", -1), lambda t: F.slice(t, 2, F.size(t)))
    return F.transform(turns, lambda t: let(F.substring_index(t, "\n", 1), lambda role: F.struct(
        F.url_decode(role).alias("role"),
        unescape(F.substring(t, F.length(role) + 2, F.length(t) - F.length(role) - len(CLOSE) - 2)).alias("text"))))


def trained_text(pieces: Column) -> Column:
    """All text under the loss, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["trained"]), lambda p: unescape(p["text"])), "")


def chat_digests(events: DataFrame) -> DataFrame:
    """Fold and render a log, then read every conversation back: counts and hashes of its turns and trained text."""
    rendered = render_chats(fold_events(events))
    read = rendered.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("pieces")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
