"""Jobs over the stored sentence table: scans, lookups, rendering, export, layout.

Lookup jobs take their parameters as arguments.  When a parameter is left
out, the job picks it from the data: the filename is the store's largest
document (most rows, ties by name), so the default run exercises the document
that holds the largest share of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentvault.functions.text import render
from sentvault.operators import lookup
from sentvault.operators.ingest import document_sentences
from sentvault.operators.word_index import read_index, write_index
from sentvault.session import cut_lineage, fresh_dir
from sentvault.sources import tables
from sentvault.sources.store import SentenceStore

PREVIEW_BLOCK_BITS = 12
#: Orders to delete are joined within blocks of this many bits of numbers first.
WITHDRAWN_BLOCK_BITS = 16


def largest_document(rows: DataFrame) -> str | None:
    """The filename with the most rows (ties: smallest name in binary order)."""
    top = rows.groupBy("filename").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "filename").first()
    return None if top is None else top["filename"]


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.stored_sentences(spark, tables_dir)


def store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored rows, bound to (filename string, linenum bigint, line string)."""
    return tables.conform(_stored(spark, tables_dir))


def store_write(spark: SparkSession, tables_dir: str, store_root: str | None = None, buckets: int | None = None) -> DataFrame:
    """Write the shared documents' sentences as a new bucketed store and read it back."""
    store = SentenceStore(spark, store_root or fresh_dir(spark, "documents-store"), buckets)
    store.write(document_sentences(tables.documents(spark, tables_dir)))
    return store.scan()


def compact_store(spark: SparkSession, tables_dir: str, store_root: str | None = None, buckets: int | None = None) -> DataFrame:
    """Load the table into a store, rewrite it in sorted bucket layout, read it back.

    The rewrite is a new generation committed by one manifest rename, so
    readers see the old table or the new one, never a mix.
    """
    store = SentenceStore(spark, store_root or fresh_dir(spark, "compact-store"), buckets)
    store.write(_stored(spark, tables_dir))
    store.compact()
    return store.scan()


def _joined(passages: DataFrame, *keys: str) -> DataFrame:
    """``filename, lo, hi``: the passages with those that overlap inside one of ``keys`` joined."""
    in_order = Window.partitionBy(*keys).orderBy("lo", "hi")
    reached = F.max("hi").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reached.isNull() | (F.col("lo") > reached)).cast("bigint")
    numbered = passages.withColumn("_new", begins).withColumn("_nth", F.sum("_new").over(in_order))
    return numbered.groupBy(*keys, "_nth").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).select(
        "filename", "lo", "hi", F.shiftright("lo", WITHDRAWN_BLOCK_BITS).alias("_blk")
    )


def without_passages(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """``rows`` less those that any order (``filename, lo, hi``, both bounds included) covers.

    Orders that overlap are joined first, near ones before all of a document, so a
    row meets one order at most, however many ask for it.
    """
    orders = orders.where("filename is not null and lo <= hi").distinct()
    near = _joined(orders.withColumn("_blk", F.shiftright("lo", WITHDRAWN_BLOCK_BITS)), "filename", "_blk")
    passages = _joined(near.drop("_blk"), "filename").withColumn("request_id", F.xxhash64("filename", "lo")).drop("_blk")
    covered = lookup.passages(cut_lineage(passages), rows).select("filename", "linenum")
    return rows.join(covered, ["filename", "linenum"], "left_anti")


def withdraw_passages(spark: SparkSession, tables_dir: str, store_root: str | None = None, buckets: int | None = None) -> DataFrame:
    """Write the store anew without the passages ordered to be deleted; all other sentences keep their numbers.

    The new store's files hold none of the deleted text.
    """
    bounds = (F.col("start_linenum").alias("lo"), F.col("stop_linenum").alias("hi"))
    orders = tables.passage_requests(spark, tables_dir).select("filename", *bounds)
    store = SentenceStore(spark, store_root or fresh_dir(spark, "withdrawn-store"), buckets)
    store.write(without_passages(_stored(spark, tables_dir), orders))
    return store.scan()


def text_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every stored row, rendered, as one text line to a folder; read the folder back.

    A row holding a line feed cannot be one line of text and is an error.
    """
    out = out_dir or fresh_dir(spark, "text-export")
    broken = F.raise_error(F.concat(F.lit("a line feed inside row "), F.col("row_key")))
    line = F.when(F.contains("row_key", F.lit("\n")), broken).otherwise(F.col("row_key"))
    lookup.key_by_rendered(_stored(spark, tables_dir)).select(line.alias("value")).write.text(out)
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("rendered"))


def render_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row rendered as ``filename linenum line``."""
    return _stored(spark, tables_dir).select("filename", "linenum", render().alias("rendered"))


def key_by_rendered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row paired with its rendered form as ``row_key``."""
    return lookup.key_by_rendered(_stored(spark, tables_dir))


def document_preview(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows of every document by linenum, ranked from 0.

    Ranked in two steps so that no task holds a whole document: first within
    blocks of 4,096 numbers, then among the per-block winners.
    """
    rows = _stored(spark, tables_dir).withColumn("_blk", F.shiftright("linenum", PREVIEW_BLOCK_BITS))
    w1 = Window.partitionBy("filename", "_blk").orderBy("linenum")
    cands = rows.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n)
    w2 = Window.partitionBy("filename").orderBy("linenum")
    return (
        cands.withColumn("rank", (F.row_number().over(w2) - 1).cast("bigint"))
        .where(F.col("rank") < n)
        .select("filename", "rank", "linenum", "line")
    )


def file_rows(spark: SparkSession, tables_dir: str, filename: str | None = None) -> DataFrame:
    """Every stored row of one file by ascending linenum (default: the largest document)."""
    rows = _stored(spark, tables_dir)
    name = filename if filename is not None else largest_document(rows)
    return lookup.file_rows(rows, name).select("filename", "linenum", "line")


def point_lookup(
    spark: SparkSession, tables_dir: str, filename: str | None = None, linenum: int = 1
) -> DataFrame:
    """The stored row at (filename, linenum), rendered, or nothing."""
    rows = _stored(spark, tables_dir)
    name = filename if filename is not None else largest_document(rows)
    return lookup.point(rows, name, linenum)


def range_lookup(
    spark: SparkSession, tables_dir: str, filename: str | None = None, start: int = 0, stop: int = 9
) -> DataFrame:
    """Stored rows of one file with start <= linenum <= stop, in order, keyed by rendering."""
    rows = _stored(spark, tables_dir)
    name = filename if filename is not None else largest_document(rows)
    return lookup.between(rows, name, start, stop)


def first_match(spark: SparkSession, tables_dir: str, filename: str | None = None, linenum: int = 1) -> DataFrame:
    """The point lookup's hit as one rendered string, or no row."""
    rows = _stored(spark, tables_dir)
    name = filename if filename is not None else largest_document(rows)
    return lookup.first_match(rows, name, linenum)


def word_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Index the words of all stored sentences, by word, and return the index."""
    path = index_dir or fresh_dir(spark, "word-index")
    write_index(tables.stored_sentences(spark, tables_dir), path)
    return read_index(spark, path)
