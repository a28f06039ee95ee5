"""Incremental ingest: runs apply only new calls, and late calls lose to later-issued ones."""

import datetime
import os

from sentvault.plans.replay_jobs import IncrementalIngest
from sentvault.sources.store import SentenceStore

CALLS = "call_id bigint, name_arg string, called_at timestamp, landed_at timestamp, host string"
LINES = "call_id bigint, file_path string, line_start bigint, value string"
T = datetime.datetime(2026, 3, 3, 9, 0)


def _at(minutes):
    return T + datetime.timedelta(minutes=minutes)


def test_runs_apply_each_call_once_in_event_order(spark, scratch):
    # call 2 is issued after call 1 but lands first; both write notes.txt
    calls = spark.createDataFrame(
        [(1, "notes.txt", _at(0), _at(90), None), (2, "notes.txt", _at(10), _at(11), None), (2, "notes.txt", _at(10), _at(11), None)],
        CALLS,
    )
    lines = spark.createDataFrame(
        [(1, "n.txt", 0, "old one. old two. old three"), (2, "n.txt", 0, "new one. new two")], LINES
    )
    stored = spark.createDataFrame([("notes.txt", 5, "kept")], "filename string, linenum bigint, line string")
    store = SentenceStore(spark, os.path.join(scratch, "store"))
    store.write(stored)
    job = IncrementalIngest(spark, store, os.path.join(scratch, "progress"))

    assert job.run(calls.where("landed_at <= '2026-03-03 09:30:00'"), lines) == 1
    assert job.run(calls, lines) == 1
    version = store.version()
    assert job.run(calls, lines) == 0
    assert store.version() == version
    got = sorted(tuple(r) for r in store.scan().collect())
    assert got == [
        ("notes.txt", 0, "new one"),
        ("notes.txt", 1, " new two"),
        ("notes.txt", 2, " old three"),
        ("notes.txt", 5, "kept"),
    ]


def test_a_run_writes_its_own_rows_only(spark, scratch):
    stored = spark.createDataFrame([("notes.txt", n, "kept") for n in range(50)], "filename string, linenum bigint, line string")
    store = SentenceStore(spark, os.path.join(scratch, "store")).write(stored)
    calls = spark.createDataFrame([(1, "notes.txt", _at(0), _at(1), None), (2, "notes.txt", _at(5), _at(60), None)], CALLS)
    lines = spark.createDataFrame([(1, "n.txt", 0, "one. two"), (2, "n.txt", 0, "three")], LINES)
    job = IncrementalIngest(spark, store, os.path.join(scratch, "progress"))
    job.run(calls.where("call_id = 1"), lines)
    job.run(calls, lines)
    sizes = [spark.read.parquet(os.path.join(scratch, "store", "data", f"gen={gen}")).count() for gen in (1, 2, 3)]
    assert sizes == [50, 2, 1]
    assert [r.line for r in store.scan("notes.txt").orderBy("linenum").take(3)] == ["three", " two", "kept"]
