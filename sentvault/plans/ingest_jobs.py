"""Ingest jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables
(``<tables_dir>/<table>.parquet``) and returns a lazy DataFrame.  Jobs that
must persist a store write it under the session's shared folder (see
:mod:`sentvault.session`) unless a ``store_root`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentvault.functions.text import render, split_lines, split_sentences, text_sentences
from sentvault.operators.ingest import (
    call_sentence_counts,
    call_sentences,
    distinct_calls,
    distinct_lines,
    document_sentences,
    line_block,
    text_rows,
)
from sentvault.operators.numbering import number_lines
from sentvault.operators.version_order import sentence_moves
from sentvault.operators.skew import join_per_key
from sentvault.session import cut_lineage, fresh_dir
from sentvault.sources import tables
from sentvault.sources.store import SentenceStore, keep_latest

# -- shared documents (a text column standing for files doc_<id>.txt) ------------


def ingest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shared document cut into numbered sentences under ``doc_<doc_id>.txt``."""
    return document_sentences(tables.documents(spark, tables_dir))


def documents_sentence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences per shared document, 0 for null, empty or only-period texts."""
    docs = tables.documents(spark, tables_dir)
    return docs.select(
        F.concat(F.lit("doc_"), F.col("doc_id").cast("string"), F.lit(".txt")).alias("filename"),
        F.size(text_sentences(F.col("text"))).cast("bigint").alias("n_sentences"),
    )


def document_range_slice(
    spark: SparkSession, tables_dir: str, doc_id: int = 1, start: int = 2, stop: int = 5
) -> DataFrame:
    """Sentences ``start``..``stop`` of one shared document, rendered, in order.

    The filter on ``doc_id`` reaches the Parquet scan, so only that document's
    text is cut.
    """
    docs = tables.documents(spark, tables_dir).where(F.col("doc_id") == F.lit(doc_id))
    rows = document_sentences(docs)
    return (
        rows.where(F.col("linenum").between(start, stop))
        .select("filename", "linenum", "line", render().alias("rendered"))
        .orderBy("linenum")
    )


# -- text versions (text-column input) ------------------------------------------


def split_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of every text version, numbered from 0."""
    tv = tables.text_versions(spark, tables_dir)
    return tv.select("text_id", F.posexplode(split_lines(F.col("body"))).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("bigint")
    )


def number_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of every text version numbered from 0 across its lines."""
    return text_rows(tables.text_versions(spark, tables_dir), "body", "text_id")


def sentence_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed sentences per text version, empty ones included; 0 when none."""
    tv = tables.text_versions(spark, tables_dir)
    return tv.select("text_id", "name", F.size(text_sentences(F.col("body"))).cast("bigint").alias("n_sentences"))


def version_text_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence texts that each text version holds more or less often than the version before it.

    Every version's counts are passed on to the version that follows it, so no
    two versions are joined and a name with many versions is no hot key.
    """
    tv = tables.text_versions(spark, tables_dir)
    in_order = Window.partitionBy("name").orderBy("written_at", "text_id")
    following = tv.select("text_id", F.lead("text_id").over(in_order).alias("next_id"))
    counts = (
        text_rows(tv.join(following, "text_id"), "body", "text_id", "next_id", "name")
        .groupBy("text_id", "next_id", "name", "line")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    none = F.lit(0).cast("bigint")
    own = F.struct("text_id", none.alias("n_before"), F.col("n").alias("n_after"))
    passed_on = F.struct(F.col("next_id").alias("text_id"), F.col("n").alias("n_before"), none.alias("n_after"))
    return (
        counts.select("name", "line", F.explode(F.array(own, passed_on)).alias("v"))
        .where("v.text_id is not null")
        .groupBy("v.text_id", "name", "line")
        .agg(F.sum("v.n_before").alias("n_before"), F.sum("v.n_after").alias("n_after"))
        .where("n_before != n_after")
    )


def version_sentence_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences that each text version moved or kept in their order, against the version before it.

    Only ids are put in order by name; the two texts then meet by id, so a name with
    many versions is no hot key.
    """
    tv = tables.text_versions(spark, tables_dir)
    in_order = Window.partitionBy("name").orderBy("written_at", "text_id")
    order = tv.select("text_id", F.lag("text_id").over(in_order).alias("old_id")).where("old_id is not null")
    sentences = tv.select("text_id", F.coalesce(text_sentences(F.col("body")), F.array().cast("array<string>")).alias("after"))
    old = sentences.select(F.col("text_id").alias("old_id"), F.col("after").alias("before"))
    return sentence_moves(sentences.join(order, "text_id").join(old, "old_id"))


def version_writes(versions: DataFrame) -> DataFrame:
    """Sentence writes of text versions, versioned by (written_at, text_id)."""
    return text_rows(versions, "body", "name", "written_at", "text_id").select(
        F.col("name").alias("filename"),
        "linenum",
        "line",
        F.col("written_at").alias("v_at"),
        F.col("text_id").alias("v_id"),
    )


def ingest_text_versions(spark: SparkSession, tables_dir: str, store_root: str | None = None, buckets: int | None = None) -> DataFrame:
    """Apply all text versions in save order to an empty store; one row per final key.

    Save-order application is a last-writer-wins merge per key on the
    version (written_at, text_id), so no version has to wait for another.
    """
    final = keep_latest(version_writes(tables.text_versions(spark, tables_dir)))
    store = SentenceStore(spark, store_root or fresh_dir(spark, "text-versions-store"), buckets)
    store.write(final)
    return store.scan()


def store_upsert(spark: SparkSession, tables_dir: str, store_root: str | None = None, buckets: int | None = None) -> DataFrame:
    """Upsert the latest version of each named text onto the existing store."""
    tv = tables.text_versions(spark, tables_dir)
    latest_ids = tv.groupBy("name").agg(F.max_by("text_id", F.struct("written_at", "text_id")).alias("text_id"))
    latest = tv.join(latest_ids.select("text_id"), "text_id", "left_semi")
    rows = text_rows(latest, "body", "name").select(F.col("name").alias("filename"), "linenum", "line")
    store = SentenceStore(spark, store_root or fresh_dir(spark, "upsert-store"), buckets)
    store.write(tables.stored_sentences(spark, tables_dir))
    store.upsert(cut_lineage(rows))
    return store.scan()


# -- landed file lines of ingest calls ------------------------------------------


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed lines with their 0-based position in their call's reading order."""
    numbered = number_lines(tables.file_lines(spark, tables_dir), with_sentences=False).lines
    return numbered.select("call_id", "file_path", "line_start", "line_no", "value")


def split_sentences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landed line cut at its periods, one row per sentence."""
    lines = distinct_lines(tables.file_lines(spark, tables_dir))
    return lines.select(
        "call_id", "file_path", "line_start", F.posexplode(split_sentences(F.col("value"))).alias("pos", "sentence")
    ).withColumn("pos", F.col("pos").cast("bigint"))


def tag_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed lines of known calls, tagged with their call's name."""
    calls = distinct_calls(tables.ingest_calls(spark, tables_dir)).select("call_id", F.col("name_arg").alias("filename"))
    lines = distinct_lines(tables.file_lines(spark, tables_dir))
    # a call holding many lines is spread over its (file, 2**16-position) blocks
    return join_per_key(lines, calls, ["call_id"], line_block()).select(
        "call_id", "filename", "file_path", "line_start", "value"
    )


def ingest_call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences each distinct ingest call yields, 0 for calls without lines."""
    return call_sentence_counts(tables.ingest_calls(spark, tables_dir), tables.file_lines(spark, tables_dir))


def directory_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file of calls reading several files: lines, sentences, first sentence number."""
    calls = distinct_calls(tables.ingest_calls(spark, tables_dir)).select("call_id")
    files = number_lines(tables.file_lines(spark, tables_dir)).files.join(calls, "call_id")
    multi = files.groupBy("call_id").agg(F.count(F.lit(1)).alias("_nf")).where(F.col("_nf") >= 2)
    return files.join(multi.select("call_id"), "call_id").select(
        "call_id",
        "file_path",
        "n_lines",
        "n_sentences",
        F.when(F.col("n_sentences") > 0, F.col("file_first_sentence")).alias("first_linenum"),
    )


def ingest_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of every call as its own document named by its path.

    When several calls produce the same (file path, linenum), the call last
    in (called_at, call_id) order wins.
    """
    rows = call_sentences(
        tables.ingest_calls(spark, tables_dir), tables.file_lines(spark, tables_dir), per_file=True
    )
    writes = rows.select("filename", "linenum", "line", F.col("called_at").alias("v_at"), F.col("call_id").alias("v_id"))
    return keep_latest(writes).select("filename", "linenum", "line")


def pick_hot_call(calls: DataFrame, lines: DataFrame) -> int | None:
    """The known call with the most distinct lines (ties: smallest id)."""
    per_call = (
        distinct_lines(lines)
        .groupBy("call_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(distinct_calls(calls).select("call_id"), "call_id")
        .orderBy(F.desc("n"), "call_id")
        .first()
    )
    return None if per_call is None else int(per_call["call_id"])


def ingest_call(
    spark: SparkSession, tables_dir: str, call_id: int | None = None, store_root: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Ingest one call into a copy of the store and return the call's rows.

    Without ``call_id`` the call with the most lines is taken.  The rows are
    upserted: keys the call produces are replaced, every other stored row,
    including an older longer tail, stays.  The sentence count is the number
    of rows returned.
    """
    calls = tables.ingest_calls(spark, tables_dir)
    lines = tables.file_lines(spark, tables_dir)
    if call_id is None:
        call_id = pick_hot_call(calls, lines)
    one = F.col("call_id") == F.lit(call_id)
    rows = cut_lineage(call_sentences(calls.where(one), lines.where(one)).select("filename", "linenum", "line"))
    store = SentenceStore(spark, store_root or fresh_dir(spark, "ingest-call-store"), buckets)
    store.write(tables.stored_sentences(spark, tables_dir))
    store.upsert(rows)
    return rows
