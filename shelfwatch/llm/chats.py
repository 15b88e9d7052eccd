"""Collapse cumulative chat logs and render what remains.

A chat service that logs the whole conversation after every turn stores each
conversation many times, each log a prefix of the next.  A running hash over
the turns identifies every prefix.  A conversation whose full hash is a proper
prefix of another one is dropped by an anti-join, and the maximal ones are
rendered as one training text each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _shown_turn(turn: Column) -> Column:
    """One turn in ChatML; the mark's start is broken up where it occurs in the text."""
    role = F.coalesce(turn["role"], F.lit("unknown"))
    text = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that is no proper prefix of another.

    ``turns`` has ``conv_id, turn, role, text``.  Returns ``conv_id, n_turns,
    copies, chat``.  Conversations with the same turns are one; the smallest
    ``conv_id`` stands for them and ``copies`` counts them.  Turns are ordered
    by ``turn``, null first, then by role and text; a row that occurs twice
    counts once.  A null text counts as empty, a null role is shown as
    ``unknown``, and rows with a null ``conv_id`` form one conversation.  An
    empty table gives an empty result; other columns are ignored.

    Only hashes are compared, so texts are shuffled once, to put the remaining
    conversations together.
    """
    content = ("role", F.coalesce("text", F.lit("")))
    hashed = turns.select(
        "conv_id", "turn", F.xxhash64(*content).alias("one"), F.xxhash64(F.lit(1), *content).alias("two")
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "one", "two")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.withColumn("length", F.row_number().over(order))
    prefixes = placed.select(
        "conv_id",
        "length",
        F.bit_xor(F.xxhash64("length", "one")).over(so_far).alias("one"),
        F.bit_xor(F.xxhash64("length", "two")).over(so_far).alias("two"),
        F.lead("length").over(order).isNull().alias("whole"),
    )
    key = ["length", "one", "two"]
    whole = prefixes.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    kept = whole.join(prefixes.where("not whole").select(*key).distinct(), key, "left_anti").select(
        F.col("conv_id").alias("kept_id"), F.col("length").alias("n_turns"), "copies"
    )
    return (
        turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
        .join(kept, turns["conv_id"].eqNullSafe(kept["kept_id"]))
        .groupBy("conv_id", "n_turns", "copies")
        .agg(F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(-(2**63))).alias("turn"), F.xxhash64(*content).alias("one"), F.xxhash64(F.lit(1), *content).alias("two"), "role", "text"))).alias("turns"))
        .select("conv_id", "n_turns", "copies", F.array_join(F.transform("turns", _shown_turn), "").alias("chat"))
    )
