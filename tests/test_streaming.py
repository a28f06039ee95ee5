"""Streaming jobs: input arriving in parts and out of order, restarts, no double counting."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from sentvault.plans import reference_sql as sql
from sentvault.sources.store import SentenceStore
from sentvault.streaming.ingest import StreamingCallIngest, StreamingHourlyIngest, StreamingVersionIngest

from tablecheck import data_dir, duck, rows_of, sql_rows

ODD = data_dir("odd")


def _land(table, folder, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _split_calls_and_lines(scratch):
    """Part one: early calls and, ahead of their calls, half the lines of late ones."""
    calls = pq.read_table(os.path.join(ODD, "ingest_calls.parquet"))
    lines = pq.read_table(os.path.join(ODD, "file_lines.parquet"))
    cut = pc.quantile(calls["landed_at"].cast("int64"), q=0.5)[0].as_py()
    early = pc.less_equal(calls["landed_at"].cast("int64"), cut)
    early_ids = pc.filter(calls["call_id"], early)
    in_early = pc.is_in(lines["call_id"], value_set=early_ids)
    even = pc.equal(pc.bit_wise_and(lines["line_start"], 1), 0)
    lines_one = pc.or_(in_early, even)
    parts = {
        "one": (calls.filter(early), lines.filter(lines_one)),
        "two": (calls.filter(pc.invert(early)), lines.filter(pc.invert(lines_one))),
    }
    return {k: v for k, v in parts.items()}, os.path.join(scratch, "calls"), os.path.join(scratch, "lines")


def test_stream_ingest_calls_resumes_and_matches_replay(spark, scratch):
    parts, calls_dir, lines_dir = _split_calls_and_lines(scratch)
    store = SentenceStore(spark, os.path.join(scratch, "store"))
    store.write(spark.read.parquet(os.path.join(ODD, "stored_sentences.parquet")))
    job = StreamingCallIngest(spark, store, os.path.join(scratch, "state"))
    checkpoint = os.path.join(scratch, "checkpoint")

    # the later half lands first and is applied before the earlier calls arrive
    _land(parts["two"][0], calls_dir, "part-2.parquet")
    _land(parts["two"][1], lines_dir, "part-2.parquet")
    _run(job.start(calls_dir, lines_dir, checkpoint))
    _land(parts["one"][0], calls_dir, "part-1.parquet")
    _land(parts["one"][1], lines_dir, "part-1.parquet")
    _run(job.start(calls_dir, lines_dir, checkpoint))
    version = store.version()
    _run(job.start(calls_dir, lines_dir, checkpoint))
    assert store.version() == version

    cols, expected = sql_rows(duck(ODD), sql.REPLAY_INGEST_CALLS_SQL)
    assert rows_of(store.scan()) == expected


def test_stream_hourly_ingest_counts_each_call_once(spark, scratch):
    parts, calls_dir, lines_dir = _split_calls_and_lines(scratch)
    job = StreamingHourlyIngest(spark, os.path.join(scratch, "state"))
    checkpoint = os.path.join(scratch, "checkpoint")
    for key in ("one", "two"):
        _land(parts[key][0], calls_dir, f"part-{key}.parquet")
        _land(parts[key][1], lines_dir, f"part-{key}.parquet")
        _run(job.start(calls_dir, lines_dir, checkpoint, max_files=1))
    _run(job.start(calls_dir, lines_dir, checkpoint))
    cols, expected = sql_rows(duck(ODD), sql.HOURLY_INGEST_VOLUME_SQL)
    assert rows_of(job.hourly.latest()) == expected


def test_stream_text_versions_out_of_order(spark, scratch):
    versions = pq.read_table(os.path.join(ODD, "text_versions.parquet"))
    ts = versions["written_at"].cast("int64")
    cut = pc.quantile(ts, q=0.5)[0].as_py()
    later = pc.greater(ts, cut)
    folder = os.path.join(scratch, "versions")
    store = SentenceStore(spark, os.path.join(scratch, "store"))
    job = StreamingVersionIngest(spark, store)
    checkpoint = os.path.join(scratch, "checkpoint")
    _land(versions.filter(later), folder, "part-later.parquet")
    _run(job.start(folder, checkpoint))
    _land(versions.filter(pc.invert(later)), folder, "part-earlier.parquet")
    _run(job.start(folder, checkpoint))
    cols, expected = sql_rows(duck(ODD), sql.INGEST_TEXT_VERSIONS_SQL)
    assert rows_of(store.scan()) == expected


def test_a_batch_is_written_without_a_copy_of_its_rows(spark, scratch, monkeypatch):
    calls, lines = f"{scratch}/calls", f"{scratch}/lines"
    _land(pq.read_table(f"{ODD}/ingest_calls.parquet"), calls, "a.parquet")
    _land(pq.read_table(f"{ODD}/file_lines.parquet"), lines, "a.parquet")
    store = SentenceStore(spark, f"{scratch}/store", buckets=4)
    copied = []
    monkeypatch.setattr("sentvault.sources.store.cut_lineage", lambda df: copied.append(df) or df)
    _run(StreamingCallIngest(spark, store, f"{scratch}/state").start(calls, lines, f"{scratch}/checkpoint"))
    assert store.scan().count() > 0 and not copied
