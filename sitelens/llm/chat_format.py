"""Chat formatting from an event log.

A conversation is logged as events: a message begins, streamed deltas extend
it, an edit replaces it, a regeneration replaces it and takes back what came
after. The events of each message are sorted and folded into its final text,
and the messages of a conversation are rendered into one string with marks
around each turn.

Marks begin with ``<|``. Inside texts and roles, ``<|`` becomes ``<\\|``, and an
escaped form gets one more backslash, so a mark never occurs in a text and the
escaping can be undone. Other text is left as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.words import let

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of a log of events.

    Events hold ``conv_id``, ``seq`` (order in the log), ``message`` (which
    message; its order is that of the conversation), ``kind`` (``message``,
    ``delta``, ``edit`` or ``regenerate``; null means ``message``), ``role`` and
    ``text``. A null text counts as empty. The last role given counts. Deltas
    logged before the last whole text of their message are dropped, and so are
    messages begun before an earlier message was regenerated.
    """
    whole = F.coalesce("kind", F.lit("message")) != "delta"
    regenerated = F.when(F.col("kind") == "regenerate", F.col("seq"))
    logged = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("_began"), F.max(regenerated).alias("_regenerated"),
        F.max(F.when(whole, F.col("seq"))).alias("_last_whole"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.sort_array(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))).alias("_parts"))
    taken_back = F.max("_regenerated").over(
        Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1))
    return (logged.withColumn("_taken_back", taken_back)
            .filter("_taken_back is null or _taken_back <= _began")
            .select("conv_id", "message", "role", F.expr(
                "array_join(transform(filter(_parts, p -> _last_whole is null or p.seq >= _last_whole),"
                " p -> p.text), '')").alias("text")))


def render(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id and ``segments``, an array of (text, loss).

    The segments' texts joined are the formatted conversation; ``loss`` marks
    those to learn from, which are the texts of ``learn_role``. A conversation
    is one training example, so its messages meet in one row.
    """
    segments = F.flatten(F.transform("_messages", lambda m: F.array(
        F.struct(F.concat(F.lit(TURN), escape(F.coalesce(m["role"], F.lit(""))), F.lit(TEXT)).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(escape(m["text"]).alias("text"), m["role"].eqNullSafe(F.lit(learn_role)).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return (messages.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("message", "role", "text"))).alias("_messages"))
            .select("conv_id", segments.alias("segments")))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    turns = F.filter(F.split(text, r"<\|end\|>\n", -1), lambda turn: turn != "")
    return F.transform(turns, lambda turn: let(F.split(turn, r"<\|text\|>", 2), lambda halves: F.struct(
        unescape(F.substring(halves[0], len(TURN) + 1, 2 ** 30)).alias("role"), unescape(halves[1]).alias("text"))))


def read_learned(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format a table of (conv_id, turn, role, text) in which each row is one whole message.

    Turns are ordered by ``turn``, null first; rows that share a turn stay separate turns.
    """
    row = F.monotonically_increasing_id()
    events = rows.select("conv_id", row.alias("seq"), F.struct("turn", row.alias("row")).alias("message"),
                         F.lit("message").alias("kind"), "role", "text")
    return render(fold_events(events))
