"""Format pairs of conversations for preference training.

The turns that a chosen and a rejected conversation share are rendered once, as
the prompt. What follows in each is a completion, of which only the
assistant's words are learned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written: before its role, between role and text, and after the text.
OPENS, THEN, CLOSES = "<|", "|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def conversation_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of ``role`` and ``text`` in order.

    Equal turn numbers are ordered by role and text; exact repeats of a turn count once.
    """
    one = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    listed = turns.groupBy(conversation).agg(F.array_sort(F.collect_set(one)).alias("turns"))
    return listed.select(conversation, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPENS), F.coalesce(turn["role"], F.lit("unknown")), F.lit(THEN))


def _body(turn: Column) -> Column:
    # A marker inside a text is broken up, so that no text can end its turn or begin another.
    return F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit(OPENS), F.lit("< |")), F.lit(CLOSES))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def _learned(turns: Column) -> Column:
    """Character ranges (``begin`` from 0, ``end``) of the assistant's texts, their closing marks included."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(_body(turn))
        span = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == LEARNED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, empty, step, lambda s: s["spans"])


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace two arrays of turns (``role``, ``text``) by the texts that preference training reads.

    Adds ``prompt`` (the longest common run of first turns), ``chosen`` and ``rejected`` (the rest
    of each), ``chosen_learned`` and ``rejected_learned`` (character ranges of these that the loss
    covers), ``n_shared`` turns and ``usable``: whether both completions have something to
    learn. A null conversation has no turns; null roles and texts are equal to each other. Other
    columns stay; those with the added names are replaced.
    """
    added = ("prompt", "chosen", "rejected", "chosen_learned", "rejected_learned", "n_shared", "usable")
    rest = [F.col(f"`{c}`") for c in pairs.columns if c.lower() not in (*added, chosen.lower(), rejected.lower())]
    none = F.array().cast("array<struct<role:string,text:string>>")
    rows = pairs.select(F.struct(F.lit(0), *rest).alias("_row"), F.coalesce(chosen, none).alias("_a"), F.coalesce(rejected, none).alias("_b"))
    equal = F.zip_with("_a", "_b", lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(equal, False)
    rows = rows.withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(F.size("_a")).cast("int"))
    tail = lambda turns: F.slice(turns, F.col("n_shared") + 1, F.greatest(F.size(turns) - F.col("n_shared"), F.lit(0)))
    rows = rows.select("*", tail("_a").alias("_a_tail"), tail("_b").alias("_b_tail"), F.slice("_a", F.lit(1), F.col("n_shared")).alias("_head"))
    out = rows.select(
        *[F.col("_row").getField(c).alias(c) for c in rows.schema["_row"].dataType.names[1:]],
        _render(F.col("_head")).alias("prompt"), _render(F.col("_a_tail")).alias("chosen"), _render(F.col("_b_tail")).alias("rejected"),
        _learned(F.col("_a_tail")).alias("chosen_learned"), _learned(F.col("_b_tail")).alias("rejected_learned"), "n_shared")
    return out.withColumn("usable", (F.size("chosen_learned") > 0) & (F.size("rejected_learned") > 0))
