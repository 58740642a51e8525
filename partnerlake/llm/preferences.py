"""Training texts from pairs of a chosen and a rejected conversation.

The turns that both begin with are the prompt, which is rendered once. What follows in each is
a completion, with the spans of it that count for training: the assistant's turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|%s|>\n%s<|end|>\n"  # role and text of a turn
TRAINED = "assistant"


def _turns(conversations: DataFrame, key: str) -> DataFrame:
    """One row for each conversation and side, with its turns in order."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.select(key, "side", turn.alias("t")).groupBy(key)
            .agg(*(F.array_sort(F.collect_list(F.when(F.col("side") == side, F.col("t")))).alias(side)
                   for side in ("chosen", "rejected"))))


def _rendered(turns: Column) -> Column:
    head, middle, end = TURN.split("%s")
    return F.transform(turns, lambda t: F.concat(F.lit(head), t["role"], F.lit(middle), t["text"], F.lit(end)))


def _spans(turns: Column) -> Column:
    """(start, length) in code points of each trained turn within the joined rendering: its text
    and end mark, without the role that introduces it."""
    head, middle, _ = TURN.split("%s")
    texts = _rendered(turns)
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    sized = F.transform(F.arrays_zip(turns.alias("turn"), texts.alias("text")), lambda z: F.struct(
        F.length(z["text"]).alias("all"),
        (F.length(z["turn"]["role"]) + len(head) + len(middle)).alias("skip"),
        (z["turn"]["role"] == TRAINED).alias("trained")))
    return F.aggregate(sized, zero, lambda s, z: F.struct(
        (s["at"] + z["all"]).alias("at"),
        F.when(z["trained"], F.array_append(s["spans"], F.struct(
            (s["at"] + z["skip"]).alias("start"), (z["all"] - z["skip"]).alias("length"))))
        .otherwise(s["spans"]).alias("spans")), lambda s: s["spans"])


def format_pairs(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, prompt_turns, prompt, chosen, rejected, chosen_mask, rejected_mask).

    `conversations` has a row for each turn: the pair's key, side (`chosen` or `rejected`),
    turn, role and text. prompt holds the longest common beginning of both sides, compared by
    role and text; the masks list (start, length) of the trained spans in each completion, in
    code points. Turns are ordered by their number, null numbers first and equal ones by role
    and text; a null role or text is empty. A pair with one side has an empty completion on
    the other. If both sides are equal, all is prompt."""
    pairs = _turns(conversations, key)
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    common = F.coalesce(F.array_position(same, False) - 1, F.lit(0))
    pairs = pairs.withColumn("prompt_turns", F.when(common < 0, F.size(same)).otherwise(common).cast("int"))
    rest = {side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
            for side in ("chosen", "rejected")}
    return pairs.select(
        key, "prompt_turns",
        F.array_join(_rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns"))), "").alias("prompt"),
        *(F.array_join(_rendered(turns), "").alias(side) for side, turns in rest.items()),
        *(_spans(turns).alias(f"{side}_mask") for side, turns in rest.items()))
