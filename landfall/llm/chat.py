"""Final conversations from an event log, rendered for training.

The log holds what a chat service records: new messages, streamed pieces, edits and
regenerations. Events are grouped by message and folded in sequence, then messages are
grouped by conversation and rendered. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Openings and closings by role; other roles are named in theirs.
OPEN = {"user": "[INST] ", "assistant": "<s> "}
CLOSE = {"user": " [/INST]", "assistant": " </s>", "": " [/ROLE]"}
#: Where a backslash goes in front in a text: its own, and what could be read as a mark.
CONTROL = r"\\|<(?=/?s>)|\[(?=/?(?:INST|ROLE))"
#: Kinds of event that begin a message's text anew.
FRESH = ("message", "edit", "regenerate")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, f"({CONTROL})", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Each message as its events leave it: ``conversation, seq, role, text``.

    ``events`` has ``conversation, seq, message, kind, role, text``. A ``message`` begins one
    with a first text, a ``delta`` appends, an ``edit`` puts a new text in place, and
    ``regenerate`` drops the text for the deltas to come. A message stands where its first
    event stands and keeps the role of its first event that has one. Null texts are empty;
    a ``delete`` removes the message, whatever follows. Equal sequence numbers are told
    apart by kind and text; extra columns are not read.
    """
    fold = F.array_sort(F.collect_list(F.struct("seq", F.when(F.col("kind") == "delta", 1).otherwise(0).alias("late"), "kind", F.coalesce("text", F.lit("")).alias("text"))))
    grouped = events.groupBy("conversation", "message").agg(
        F.min("seq").alias("seq"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
        F.max(F.col("kind") == "delete").alias("deleted"),
        fold.alias("log"),
    )
    fresh = F.transform("log", lambda e: e.kind.isin(*FRESH))
    last = F.greatest(F.lit(1), F.size("log") + 1 - F.array_position(F.reverse(fresh), F.lit(True)))
    begin = F.when(F.array_contains(fresh, True), last).otherwise(1).cast("int")
    text = F.array_join(F.transform(F.slice("log", begin, F.size("log")), lambda e: e.text), "")
    return grouped.where("NOT coalesce(deleted, false)").select("conversation", "message", "seq", "role", text.alias("text"))


def format_chats(events: DataFrame) -> DataFrame:
    """One row for each conversation: ``formatted`` and its ``segments``.

    The segments, joined, are the formatted text; ``loss`` marks those to learn from, which
    are the assistant's texts alone. A backslash before control strings inside texts keeps
    them from being read as marks; :func:`unescaped` takes it away.
    """
    role = F.coalesce("role", F.lit(""))
    named = F.concat(F.lit("[ROLE "), F.regexp_replace(escaped(role), r"\]", r"\\]"), F.lit("] "))
    head = F.when(role == "user", OPEN["user"]).when(role == "assistant", OPEN["assistant"]).otherwise(named)
    tail = F.when(role == "user", CLOSE["user"]).when(role == "assistant", CLOSE["assistant"]).otherwise(CLOSE[""])
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    turn = F.array(part(head, no), part(escaped(F.col("text")), role == "assistant"), part(tail, no))
    turns = final_messages(events).select("conversation", F.struct("seq", "message", turn.alias("turn")).alias("t"))
    chats = turns.groupBy("conversation").agg(F.array_sort(F.collect_list("t")).alias("t"))
    chats = chats.select("conversation", F.flatten(F.transform("t", lambda t: t.turn)).alias("segments"))
    return chats.select("conversation", F.array_join(F.transform("segments", lambda s: s.text), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    ends = r" (?:\[/INST\]|</s>|\[/ROLE\])"
    pieces = F.filter(F.split(formatted, ends, -1), lambda p: p != "")
    user, assistant = OPEN["user"], OPEN["assistant"]
    other = r"(?s)^\[ROLE ((?:[^\\\]]|\\.)*+)\] (.*)$"
    read = lambda role, text: F.struct(role.alias("role"), unescaped(text).alias("text"))
    return F.transform(
        pieces,
        lambda p: F.when(p.startswith(user), read(F.lit("user"), F.substring(p, len(user) + 1, 1 << 30)))
        .when(p.startswith(assistant), read(F.lit("assistant"), F.substring(p, len(assistant) + 1, 1 << 30)))
        .otherwise(read(unescaped(F.regexp_extract(p, other, 1)), F.regexp_extract(p, other, 2))),
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, text to learn from, and length."""
    chats = format_chats(events).withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = unescaped(F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: s.text), ""))
    return chats.withColumn("loss", loss).select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
