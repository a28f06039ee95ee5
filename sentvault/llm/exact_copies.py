"""Exact duplicates: one document of each group of equal texts stays.

Texts are equal when identical after lower-casing A to Z only.  Documents are
grouped by a 128-bit hash of that text together with the text itself, so Spark
compares the bytes inside each hash group and a hash collision never merges two
texts.  The grouping is combined before its shuffle: however many copies a text
has, each task sends it once.

Defined results for odd input: a null text counts as empty; a group whose ids
are all null keeps one of its rows; of rows that repeat one id and text, one is
kept; further columns are carried along untouched.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentvault.llm.common import text_or_empty


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other character kept."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: the id that stays of its group, the group's size, whether it stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.  The largest id of
    a group stays.
    """
    keyed = docs.select("doc_id", lower_ascii(text_or_empty()).alias("body")).withColumn("digest", F.md5("body"))
    groups = (
        keyed.groupBy("digest", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # The two hashes name a text that the grouping has compared byte by byte, so the text itself need not move again.
    members = keyed.select("doc_id", "digest", F.sha2("body", 256).alias("text_sha256"))
    same_row = Window.partitionBy("doc_id", "text_sha256").orderBy("digest")
    members = members.withColumn("nth", F.row_number().over(same_row))
    return members.join(groups, ["digest", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, one row per distinct text, with all their columns."""
    body = lower_ascii(text_or_empty())
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    order = F.struct(F.col("doc_id"), F.col("text"))
    return (
        docs.select(row.alias("row"), order.alias("by"), body.alias("body"))
        .groupBy(F.md5("body").alias("digest"), "body")
        .agg(F.max_by("row", "by").alias("row"))
        .select("row.*")
    )
