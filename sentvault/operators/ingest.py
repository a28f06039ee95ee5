"""Ingest: turn landed input into numbered sentence rows tagged with a document name.

Two kinds of input are handled:

* landed file lines (``call_id, file_path, line_start, value``) of ingest
  calls (``call_id, name_arg, called_at, ...``): a call is one document named
  by its argument exactly as given, its files read in binary path order;
* a text column (one row per document, possibly many lines), numbered with a
  generator over the row's own sentences, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentvault.functions.text import split_sentences, text_sentences
from sentvault.operators.numbering import explode_sentences, number_lines
from sentvault.operators.skew import keep_keys

LINE_KEY = ["call_id", "file_path", "line_start"]


def line_block():
    """A landed line's block: its file and its position shifted by 16 bits."""
    return F.xxhash64("file_path", F.shiftright("line_start", 16))


def lines_of(lines: DataFrame, calls: DataFrame) -> DataFrame:
    """The landed lines of the given calls, a call holding many lines spread over its blocks."""
    return keep_keys(lines, calls, ["call_id"], line_block())


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per call_id; repeated rows of a call are copies."""
    return calls.dropDuplicates(["call_id"])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per landed line; rows equal in (call_id, file_path, line_start) are copies."""
    return lines.dropDuplicates(LINE_KEY)


def call_sentences(calls: DataFrame, lines: DataFrame, per_file: bool = False) -> DataFrame:
    """Numbered sentences of every known call.

    Columns: ``call_id, name_arg, called_at, file_path, filename, linenum, line``.
    ``filename`` is the call's argument exactly as given, or the file path when
    ``per_file`` makes each file its own document.  Lines of calls missing from
    ``calls`` are ignored; calls without lines give no rows.  A column ``n_before`` of
    ``calls`` says how many sentences of the call came before these lines (0 without it).
    """
    n_before = F.col("n_before") if "n_before" in calls.columns else F.lit(0)
    known = distinct_calls(calls).select("call_id", "name_arg", "called_at", n_before.cast("bigint").alias("n_before"))
    numbered = number_lines(lines, per_file=per_file, calls=known).lines
    rows = explode_sentences(numbered, "call_id", "name_arg", "called_at", "file_path", "n_before")
    name = F.col("file_path") if per_file else F.col("name_arg")
    return rows.select(
        "call_id", "name_arg", "called_at", "file_path", name.alias("filename"), (F.col("linenum") + F.col("n_before")).alias("linenum"), "line"
    )


def line_sizes(lines: DataFrame) -> DataFrame:
    """``LINE_KEY`` and ``n_sentences`` of every distinct landed line, without its text.

    Repeated landed rows are copies, so each line's count is taken before
    de-duplication and only keys and counts are shuffled.
    """
    return lines.select(*LINE_KEY, F.size(split_sentences(F.col("value"))).alias("n_sentences")).dropDuplicates(LINE_KEY)


def call_sentence_counts(calls: DataFrame, lines: DataFrame, *extra: str) -> DataFrame:
    """``call_id, name_arg, n_sentences`` (and ``extra`` call columns) per distinct call, 0 without lines.

    Counting needs no numbering: it is a sum of per-line sentence counts,
    aggregated partially before the shuffle, so a call holding many lines
    costs no more than many small calls.
    """
    per_call = line_sizes(lines).groupBy("call_id").agg(F.sum("n_sentences").cast("bigint").alias("n"))
    return (
        distinct_calls(calls)
        .join(per_call, "call_id", "left")
        .select("call_id", "name_arg", *extra, F.coalesce("n", F.lit(0)).cast("bigint").alias("n_sentences"))
    )


def text_rows(df: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """One row per sentence of a text column, numbered from 0 per input row.

    Lines are cut first, then sentences, and numbers run across lines without
    restarting.  A null, empty or only-period text gives no rows.
    """
    return (
        df.select(*keep, F.posexplode(text_sentences(F.col(text_col))).alias("linenum", "line"))
        .withColumn("linenum", F.col("linenum").cast("bigint"))
    )


def document_sentences(documents: DataFrame) -> DataFrame:
    """Sentences of shared documents, each standing for a file ``doc_<doc_id>.txt``."""
    named = documents.select(
        F.concat(F.lit("doc_"), F.col("doc_id").cast("string"), F.lit(".txt")).alias("filename"), "text"
    )
    return text_rows(named, "text", "filename").select("filename", "linenum", "line")
