"""Estimates and samples stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from sentvault.plans import report_jobs

from tablecheck import data_dir

FOLDERS = [data_dir("sf0.01"), data_dir("odd")]


def _stored(spark, folder):
    return spark.read.parquet(f"{folder}/stored_sentences.parquet")


def test_approx_distinct_within_five_percent(spark):
    for folder in FOLDERS:
        exact = {
            r["filename"]: r["n"]
            for r in _stored(spark, folder).where(F.col("line").isNotNull()).groupBy("filename")
            .agg(F.countDistinct("line").alias("n")).collect()
        }
        est = {r["filename"]: r["n_distinct"] for r in report_jobs.approx_distinct_sentences(spark, folder).collect()}
        assert est.keys() == exact.keys()
        for name, n in exact.items():
            assert abs(est[name] - n) <= 0.05 * n


def test_quantiles_rank_bound(spark):
    for folder in FOLDERS:
        counts = sorted(r["n"] for r in _stored(spark, folder).groupBy("filename").agg(F.count("*").alias("n")).collect())
        n = len(counts)
        for row in report_jobs.approx_sentence_count_quantiles(spark, folder).collect():
            q, v = row["q"], row["value"]
            ranks = [i + 1 for i, c in enumerate(counts) if c == v]
            assert any((q - 0.01) * n <= r <= (q + 0.01) * n for r in ranks), (q, v)


def test_frequent_sentences_bounds(spark):
    for folder in FOLDERS:
        rows = _stored(spark, folder).where(F.col("line").isNotNull())
        total = rows.count()
        exact = {r["line"]: r["n"] for r in rows.groupBy("line").agg(F.count("*").alias("n")).collect()}
        got = {r["line"]: r["approx_rows"] for r in report_jobs.approx_frequent_sentences(spark, folder).collect()}
        for line, n in exact.items():
            if n >= 0.001 * total:
                assert line in got
            if n < 0.0005 * total:
                assert line not in got
        for line, approx in got.items():
            assert abs(approx - exact[line]) <= 0.0005 * total


def test_sample_size_and_rows(spark):
    folder = data_dir("sf0.01")
    stored = _stored(spark, folder)
    n = stored.count()
    sample = report_jobs.sample_sentences(spark, folder)
    size = sample.count()
    assert abs(size - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1
    s, t = sample.alias("s"), stored.alias("t")
    same = (
        (F.col("s.filename") == F.col("t.filename"))
        & (F.col("s.linenum") == F.col("t.linenum"))
        & F.col("s.line").eqNullSafe(F.col("t.line"))
    )
    assert s.join(t, same, "left_anti").count() == 0
    assert sample.select("filename", "linenum").distinct().count() == size
