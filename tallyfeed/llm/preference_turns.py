"""Preference pairs of conversations as one prompt and two completions.

The turns that a chosen and a rejected conversation have in common from the
start are the prompt. What follows on each side is a completion, of which only
the assistant's turns are learned from.

Pairs are handled turn by turn and come out as rows in order, so a conversation
of any length is never held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


def preference_turns(turns: DataFrame) -> DataFrame:
    """``turns`` has ``pair_id``, ``side`` (chosen or rejected), ``turn``,
    ``role`` and ``text``; the result has one row per rendered turn:

    ``pair_id``, ``part`` (``prompt``, ``chosen`` or ``rejected``), ``turn``,
    ``rendered``, and ``learned``, true for the assistant's turns of a
    completion. Rendered turns in order of ``turn`` make up a part's text.

    Where both sides are equal throughout, or one has no turns, there are only
    a prompt or only completions. Equal rows count once; several different
    rows with the same turn number are compared together and rendered in order
    of role and text. A null turn number comes first; null texts and roles are
    empty. Rows of another side or without a pair are left out.
    """
    rows = turns.where(F.col("side").isin(*SIDES) & F.col("pair_id").isNotNull()).select(
        "pair_id",
        "side",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.distinct()
    signed = F.when(F.col("side") == "chosen", 1).otherwise(-1)
    content = F.xxhash64("role", "text").cast("decimal(20,0)")
    parting = (
        rows.groupBy("pair_id", "turn")
        .agg(F.sum(signed).alias("rows"), F.sum(content * signed).alias("content"))
        .groupBy("pair_id")
        .agg(F.min(F.when((F.col("rows") != 0) | (F.col("content") != 0), F.col("turn"))).alias("parting"))
    )
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    return (
        rows.join(parting, "pair_id")
        .where(~shared | (F.col("side") == "chosen"))
        .select(
            "pair_id",
            F.when(shared, "prompt").otherwise(F.col("side")).alias("part"),
            "turn",
            F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n")).alias("rendered"),
            (~shared & (F.col("role") == "assistant")).alias("learned"),
        )
    )
