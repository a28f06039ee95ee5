"""Dialogues rendered once for every participant, for training on all of their voices.

Each speaker of a conversation gets a view of it in which their own turns are the
assistant's, everybody else's are those of users who bear their names, and system
turns stay as they are.  Only the assistant's words are to be learned; ``learn``
holds their spans, in characters of ``text``, end exclusive.

A conversation is rendered in parts of ``TURNS`` turn numbers, so its length is not
bounded by one task's memory.  Every part begins with the conversation's first system
turn, so that it can be learned from alone; apart from that, the parts in order are the
whole dialogue.

Defined results for odd input: repeated rows count once; turns of one number are
ordered by role and text; a turn without a number comes after the others, as a part
of its own; a null role speaks as ``unknown``; a null text is empty; a conversation of
system turns only has no speakers and so no views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 256


def _header(speaker: Column, role: Column) -> Column:
    return (
        F.when(role == "system", "<|system|>\n")
        .when(role == speaker, "<|assistant|>\n")
        .otherwise(F.concat(F.lit("<|user name="), role, F.lit("|>\n")))
    )


def dialogue_views(messages: DataFrame) -> DataFrame:
    """One row per conversation, speaker and part: conv_id, speaker, part, n_turns, text, learn.

    ``messages`` has conv_id, turn, role and text.  Numbered parts begin at 0;
    those of turns without a number are negative.
    """
    said = messages.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).distinct()
    speakers = said.filter("role != 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()
    system = said.filter("role = 'system' and turn is not null").groupBy(F.col("conv_id").alias("system_of")).agg(F.min(F.struct("turn", "role", "text")).alias("system"))
    speakers = speakers.withColumnRenamed("conv_id", "spoken_in")
    speakers = speakers.join(system, F.col("spoken_in").eqNullSafe(F.col("system_of")), "left").drop("system_of")
    unnumbered = -1 - F.shiftrightunsigned(F.xxhash64("role", "text"), 1)
    part = F.coalesce(F.floor(F.col("turn") / TURNS), unnumbered).alias("part")
    parts = said.groupBy("conv_id", part).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def add(done: Column, turn: Column) -> Column:
        header = _header(F.col("speaker"), turn["role"])
        begin = done["size"] + F.length(header)
        end = begin + F.length(turn["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("size"),
            F.when(turn["role"] == F.col("speaker"), F.concat(done["learn"], span)).otherwise(done["learn"]).alias("learn"),
        )

    start = F.struct(F.lit(0).alias("size"), F.array().cast("array<struct<start:int,end:int>>").alias("learn"))
    lines = F.transform("turns", lambda t: F.concat(_header(F.col("speaker"), t["role"]), t["text"], F.lit("\n")))
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("spoken_in"))).select("conv_id", "speaker", "part", "turns", "system")
    is_missing = F.col("system").isNotNull() & ~F.array_contains("turns", F.col("system"))
    views = views.withColumn("turns", F.when(is_missing, F.concat(F.array("system"), "turns")).otherwise(F.col("turns")))
    return views.select(
        "conv_id",
        "speaker",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("text"),
        F.aggregate("turns", start, add)["learn"].alias("learn"),
    )
