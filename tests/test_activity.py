"""Sessions at their exact gap, and streams that stop, go on and get late rows."""

import datetime

from sentvault.sources.tables import INGEST_CALLS_SCHEMA, LOOKUP_REQUESTS_SCHEMA
from sentvault.streaming.activity import StreamingMissedCalls, StreamingSessions, ingest_sessions

START = datetime.datetime(2026, 3, 1)


def _at(seconds):
    return START + datetime.timedelta(seconds=seconds)


def _calls(spark, *rows):
    names = INGEST_CALLS_SCHEMA.fieldNames()
    known = [dict(call_id=i, name_arg=name, called_at=_at(t), landed_at=_at(landed), host=host) for i, name, t, landed, host in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in known], INGEST_CALLS_SCHEMA)


def test_a_session_goes_on_for_exactly_its_gap(spark):
    calls = _calls(spark, (1, "a", 0, 5, "h"), (2, "a", 1800, 1805, "h"), (3, "b", 3600.000001, 9999, "h"), (3, "b", 3600.000001, 9999, "h"), (4, "a", 0, 1, None))
    got = {(r.host, r.started_at, r.ended_at, r.n_calls, r.n_names) for r in ingest_sessions(calls).collect()}
    assert got == {("h", _at(0), _at(1800), 2, 1), ("h", _at(3600.000001), _at(3600.000001), 1, 1), (None, _at(0), _at(0), 1, 1)}


def test_late_call_joins_two_sessions_after_a_restart(spark, scratch):
    job = StreamingSessions(spark, f"{scratch}/out")
    for rows in ([(1, "a", 0, 5, "h"), (3, "a", 3000, 3005, "h")], [(2, "b", 1500, 9000, "h"), (1, "a", 0, 5, "h")]):
        _calls(spark, *rows).write.mode("append").parquet(f"{scratch}/calls")
        job.start(f"{scratch}/calls", f"{scratch}/checkpoint").awaitTermination()
        got = [tuple(r)[1:5] for r in job.snapshots.latest().orderBy("started_at").collect()]
        assert len(got) == 2 or got == [(_at(0), _at(3000), 3, 2)]
    assert len(got) == 1


def test_missed_calls_whichever_comes_first(spark, scratch):
    names = LOOKUP_REQUESTS_SCHEMA.fieldNames()
    def requests(*rows):
        known = [dict(request_id=i, command="4", name=n, arg1=None, arg2=None, asked_at=_at(t)) for i, n, t in rows]
        return spark.createDataFrame([tuple(r[n] for n in names) for r in known], LOOKUP_REQUESTS_SCHEMA)

    job = StreamingMissedCalls(spark, f"{scratch}/out")
    run = lambda: job.start(f"{scratch}/requests", f"{scratch}/calls", f"{scratch}/checkpoint").awaitTermination()
    requests((1, "a", 10), (2, "a", 8000), (3, "b", 10)).write.parquet(f"{scratch}/requests")
    _calls(spark, (7, "a", 10, 7200, "h")).write.parquet(f"{scratch}/calls")
    run()
    _calls(spark, (7, "a", 10, 7200, "h"), (8, "a", 7000, 9000, "h")).write.mode("append").parquet(f"{scratch}/calls")
    requests((4, "a", 7199), (5, "a", 7200)).write.mode("append").parquet(f"{scratch}/requests")
    run()
    assert sorted((r.request_id, r.call_id) for r in job.missed.read().collect()) == [(1, 7), (2, 8), (4, 7), (4, 8), (5, 8)]
