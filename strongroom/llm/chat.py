"""Multi-party dialogues as training samples, once from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURNS_PER_SAMPLE = 256
"""A longer dialogue is rendered in several samples, numbered by ``part``."""

REPEATED_TURNS = 64
"""Turns before a later part that it begins with, as context."""


def rotate_perspectives(conversations: DataFrame, turns_per_sample: int = TURNS_PER_SAMPLE,
                        repeated_turns: int = REPEATED_TURNS) -> DataFrame:
    """One row per conversation, participant and part: conv_id, assistant, part, n_messages, text, loss_spans.

    In a participant's rows its own messages are the assistant's and all others those of named
    users. ``loss_spans`` gives the character ranges (end exclusive) of the assistant's contents
    and end marks in ``text``; the loss is masked elsewhere. Every later part of a long dialogue
    begins with all system messages so far and the last ``repeated_turns`` turns (at most a part's),
    masked from the loss and not counted in ``n_messages``. Messages of the role ``system`` stay
    system messages and are no participant; those without a role come from the user "unknown". A
    null text is empty, and messages without a turn number form a part of their own (null). Ties
    and repeated messages all stay, ordered by role and text. Rows without a conv_id are one
    conversation. Other columns are not read.
    """
    messages = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("name"),
                                    F.coalesce("text", F.lit("")).alias("content"), F.col("role").isNotNull().alias("named"))
    placed = messages.withColumn("part", F.floor(F.col("turn") / turns_per_sample)).withColumn("repeated", F.lit(False))
    is_system = F.col("name") == "system"
    later = placed.select(F.col("conv_id").alias("of"), F.col("part").alias("later")).distinct()
    instructions = placed.where(is_system).join(
        later, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") < F.col("later"))).withColumn("part", F.col("later"))
    before = placed.where(~is_system & (F.pmod("turn", F.lit(turns_per_sample)) >= turns_per_sample - repeated_turns)) \
        .withColumn("part", F.col("part") + 1)
    context = instructions.select(placed.columns).unionByName(before).withColumn("repeated", F.lit(True))
    parts = placed.unionByName(context).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "name", "content", "repeated"))).alias("messages"),
        F.count_if(~F.col("repeated")).cast("int").alias("n_messages")).where("n_messages > 0")
    speakers = messages.where("named AND name != 'system'").select(
        F.col("conv_id").alias("of"), F.col("name").alias("assistant")).distinct()

    own = lambda message: message["name"] == F.col("assistant")
    header = lambda message: F.concat(
        F.lit("<|im_start|>"), F.when(own(message), "assistant").when(message["name"] == "system", "system").otherwise(
            F.concat(F.lit("user name="), message["name"])), F.lit("\n"))
    pieces = F.transform("messages", lambda message: F.struct(
        header(message).alias("header"), F.concat(message["content"], F.lit("<|im_end|>")).alias("body"),
        (own(message) & ~message["repeated"]).alias("learned")))
    walked = F.aggregate("pieces", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
                         lambda seen, piece: F.struct(
        (seen["at"] + F.length(piece["header"]) + F.length(piece["body"]) + 1).alias("at"),
        F.when(piece["learned"], F.concat(seen["spans"], F.array(F.struct(
            (seen["at"] + F.length(piece["header"])).alias("start"),
            (seen["at"] + F.length(piece["header"]) + F.length(piece["body"])).alias("end"))))).otherwise(seen["spans"]).alias("spans")))
    return parts.join(speakers, parts["conv_id"].eqNullSafe(speakers["of"])).withColumn("pieces", pieces).select(
        "conv_id", "assistant", "part", "n_messages",
        F.array_join(F.transform("pieces", lambda piece: F.concat(piece["header"], piece["body"], F.lit("\n"))), "").alias("text"),
        walked["spans"].alias("loss_spans"))
