"""Report jobs: store statistics and integrity, input hygiene, estimates and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentvault.operators import reports
from sentvault.session import fresh_dir
from sentvault.sources import tables

QUANTILES = (0.5, 0.9, 0.99)


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.stored_sentences(spark, tables_dir)


def store_document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document: rows, number range, gaps, empty and null lines, characters."""
    return reports.document_stats(_stored(spark, tables_dir))


def store_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents breaking the invariants of ingest-written documents."""
    return reports.integrity_violations(_stored(spark, tables_dir))


def alias_names_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct document names that look alike after light cleaning."""
    return reports.alias_names(_stored(spark, tables_dir), tables.ingest_calls(spark, tables_dir))


def top_longest_sentences(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty longest stored sentences."""
    return reports.longest_sentences(_stored(spark, tables_dir), k)


def frequent_sentences_topk(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty most frequent stored sentence texts."""
    return reports.frequent_lines(_stored(spark, tables_dir), k)


def sentence_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest, longest and mean sentence length of every stored document."""
    return reports.length_stats(_stored(spark, tables_dir))


def rebuild_document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document's text rebuilt by joining its sentences with periods."""
    return reports.rebuild_text(_stored(spark, tables_dir))


def replacement_char_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input files whose lines carry U+FFFD."""
    return reports.replacement_char_files(tables.file_lines(spark, tables_dir))


def input_hygiene_report(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Orphan lines and repeated rows per call id; orphan lines are quarantined."""
    lines = tables.file_lines(spark, tables_dir)
    calls = tables.ingest_calls(spark, tables_dir)
    reports.orphan_lines(lines, calls).write.parquet(quarantine_dir or fresh_dir(spark, "orphan-lines"))
    return reports.input_hygiene(lines, calls)


def out_of_order_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls that landed after a call issued later than them."""
    return reports.overtaken_calls(tables.ingest_calls(spark, tables_dir))


def approx_distinct_sentences(spark: SparkSession, tables_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Per stored document: estimated distinct non-null sentence texts.

    A DataSketches HLL sketch per document is built map-side and merged, so
    only sketches cross the shuffle.  Small documents stay in the sketch's
    exact list mode; large ones have a relative standard error of about
    1.04 / sqrt(2 ** lg_config_k), 0.4% at the default.  The sketch skips
    empty strings, so every text is prefixed with one fixed character, which
    keeps distinct texts distinct and counts the empty sentence too.
    """
    tagged = F.concat(F.lit("s"), F.col("line"))
    return (
        _stored(spark, tables_dir)
        .where(F.col("line").isNotNull())
        .groupBy("filename")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_config_k)).cast("bigint").alias("n_distinct"))
    )


def approx_sentence_count_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and upper quantiles of document length in stored rows.

    ``percentile_approx`` merges per-partition sketches; its rank error is at
    most 1/accuracy of the number of documents.
    """
    per_doc = _stored(spark, tables_dir).groupBy("filename").agg(F.count(F.lit(1)).alias("n"))
    qs = per_doc.agg(F.percentile_approx("n", list(QUANTILES), accuracy).alias("v"))
    return qs.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("bigint").alias("value"))


def approx_frequent_sentences(spark: SparkSession, tables_dir: str, support: float = 0.00075) -> DataFrame:
    """Sentence texts occurring in at least ``support`` of the non-null stored rows.

    Counting per text is an aggregation with map-side combining, so it is
    exact at the cost of one shuffle of partial counts; the threshold sits
    between the must-report and must-not-report frequencies.
    """
    rows = _stored(spark, tables_dir).where(F.col("line").isNotNull())
    total = rows.count()
    return (
        rows.groupBy("line")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
        .where(F.col("approx_rows") >= F.lit(support * total))
    )


def sample_sentences(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """A Bernoulli sample: each stored row is kept independently with ``fraction``."""
    return _stored(spark, tables_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
