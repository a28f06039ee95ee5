"""Ingest in any order and on any restart, and inputs the tables do not hold."""

import datetime

import pytest

from sentvault import commands
from sentvault.plans import store_jobs
from sentvault.plans.replay_jobs import IncrementalIngest
from sentvault.sources import tables
from sentvault.sources.store import SentenceStore

ROW = "filename string, linenum long, line string"
CALL = "call_id long, name_arg string, called_at timestamp, landed_at timestamp, host string"
LINE = "call_id long, file_path string, line_start long, value string"


def _rows(store):
    return sorted(tuple(r) for r in store.scan().collect())


def test_older_call_does_not_undo_a_newer_upsert(spark, scratch):
    store = SentenceStore(spark, f"{scratch}/store", buckets=2)
    store.upsert(spark.createDataFrame([("a", 0, "new")], ROW))
    old = spark.createDataFrame([("a", 0, "old", datetime.datetime(2001, 1, 1), 1)], ROW + ", v_at timestamp, v_id long")
    store.upsert(old, versioned=True)
    assert _rows(store) == [("a", 0, "new")]


def test_repeated_key_is_rejected(spark, scratch):
    store = SentenceStore(spark, f"{scratch}/store", buckets=2)
    with pytest.raises(ValueError, match="more than once"):
        store.upsert(spark.createDataFrame([("a", 0, "x"), ("a", 0, "y")], ROW))


def test_runs_of_calls_without_lines(spark, scratch):
    at = datetime.datetime(2026, 3, 1)
    store = SentenceStore(spark, f"{scratch}/store", buckets=2)
    job = IncrementalIngest(spark, store, f"{scratch}/progress")
    lines = spark.createDataFrame([(1, "f", 0, "one.two")], LINE)
    calls = [(k, f"n{k}", at, at, None) for k in (1, 2, 3)]
    assert [job.run(spark.createDataFrame(calls[:k], CALL), lines) for k in (1, 2, 3, 3)] == [1, 1, 1, 0]
    assert _rows(store) == [("n1", 0, "one"), ("n1", 1, "two")]


def test_several_paths_are_one_document(spark, scratch):
    for name, text in (("a.txt", "one"), ("b.txt", "two.three")):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    both = f"{scratch}/a.txt,{scratch}/b.txt"
    store = SentenceStore(spark, f"{scratch}/store", buckets=2)
    assert commands.ingest(store, both) == 3
    assert _rows(store) == [(both, 0, "one"), (both, 1, "two"), (both, 2, "three")]


def test_missing_column_is_an_error(spark, scratch):
    spark.createDataFrame([("a", 0, "x")], "file string, linenum long, line string").write.parquet(f"{scratch}/stored_sentences.parquet")
    with pytest.raises(ValueError, match="no column filename"):
        tables.stored_sentences(spark, scratch)


def test_export_keeps_carriage_returns_and_refuses_line_feeds(spark, scratch):
    good, bad = f"{scratch}/good", f"{scratch}/bad"
    spark.createDataFrame([("a", 0, "x\ry")], ROW).write.parquet(f"{good}/stored_sentences.parquet")
    spark.createDataFrame([("a", 0, "x\ny")], ROW).write.parquet(f"{bad}/stored_sentences.parquet")
    assert [r.rendered for r in store_jobs.text_export(spark, good).collect()] == ["a 0 x\ry"]
    with pytest.raises(Exception, match="line feed inside row"):
        store_jobs.text_export(spark, bad).collect()
