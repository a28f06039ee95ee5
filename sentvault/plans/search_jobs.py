"""Jobs that search the stored sentences by their words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentvault.operators import fragments, repeated_passages as repeats, text_search
from sentvault.operators.ingest import document_sentences, text_rows
from sentvault.operators.ranked_search import ranked_rows
from sentvault.operators.similar_names import suggestions
from sentvault.sources import tables


def find_quotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sentences that quote a sentence of a saved text (four words or more) word for word."""
    saved = text_rows(tables.text_versions(spark, tables_dir), "body", "text_id")
    phrases = saved.select("text_id", F.col("linenum").alias("text_linenum"), "line")
    found = text_search.quotations(phrases, tables.stored_sentences(spark, tables_dir))
    return found.select("text_id", "text_linenum", "filename", "linenum", "word_pos")


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words of every stored document that best set it apart from the others."""
    return text_search.keywords(tables.stored_sentences(spark, tables_dir))


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most relevant sentences of the shared documents for every text of ``benchmark``, best first."""
    return ranked_rows(tables.benchmark(spark, tables_dir), document_sentences(tables.documents(spark, tables_dir)))


def name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest stored document names for every name asked for that the store does not hold."""
    stored = tables.stored_sentences(spark, tables_dir).select(F.col("filename").alias("name"))
    return suggestions(tables.lookup_requests(spark, tables_dir).select("name"), stored)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of several sentences found in more than one place, over the store with the shared documents upserted."""
    new = document_sentences(tables.documents(spark, tables_dir))
    kept = tables.stored_sentences(spark, tables_dir).join(new, ["filename", "linenum"], "left_anti")
    return repeats.repeated_passages(kept.unionByName(new))


def fragment_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of saved texts that stored sentences hold only inside longer words, with how many rows do."""
    return fragments.fragments(tables.text_versions(spark, tables_dir), tables.stored_sentences(spark, tables_dir))
