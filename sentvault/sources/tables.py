"""Readers for the input tables, each bound to an explicit schema.

Reading with a declared schema (instead of trusting the file footer) keeps the
column names, order and types fixed for every job, so a renamed or re-typed
column fails loudly at the scan rather than deep inside a plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENTENCE_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("linenum", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

INGEST_CALLS_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("name_arg", T.StringType()),
        T.StructField("called_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("host", T.StringType()),
    ]
)

FILE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_start", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

TEXT_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("text_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

LOOKUP_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("command", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("arg1", T.StringType()),
        T.StructField("arg2", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
    ]
)

PASSAGE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("start_linenum", T.LongType()),
        T.StructField("stop_linenum", T.LongType()),
    ]
)

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

BENCHMARK_SCHEMA = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("text", T.StringType())])

SCHEMAS = {
    "stored_sentences": SENTENCE_SCHEMA,
    "ingest_calls": INGEST_CALLS_SCHEMA,
    "file_lines": FILE_LINES_SCHEMA,
    "text_versions": TEXT_VERSIONS_SCHEMA,
    "lookup_requests": LOOKUP_REQUESTS_SCHEMA,
    "passage_requests": PASSAGE_REQUESTS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
}


def conform(df: DataFrame, filename: str = "filename", linenum: str = "linenum", line: str = "line") -> DataFrame:
    """Bind any table holding sentences to the three typed store columns.

    Columns are picked by name and cast (``filename`` and ``line`` to string,
    ``linenum`` to a 64-bit integer), in that order, so rows from another
    writer or connector can be scanned, looked up and upserted like the
    store's own.  A value that does not fit fails the cast instead of
    turning silently into a different number.
    """
    from pyspark.sql import functions as F

    return df.select(
        F.col(filename).cast("string").alias("filename"),
        F.col(linenum).cast("bigint").alias("linenum"),
        F.col(line).cast("string").alias("line"),
    )


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema; a column it lacks is an error."""
    path = table_path(tables_dir, name)
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stored_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_sentences")


def ingest_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_calls")


def file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_lines")


def text_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_versions")


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lookup_requests")


def passage_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passage_requests")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "benchmark")
