"""Request validation and batch answering on hand-made requests and rows."""

import datetime
from glob import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sentvault.operators import lookup

T0 = datetime.datetime(2026, 3, 5, 12, 0)
SCHEMA = "request_id bigint, command string, name string, arg1 string, arg2 string, asked_at timestamp"
ROWS = "filename string, linenum bigint, line string"


def _requests(spark, rows):
    return spark.createDataFrame([(i, *r, T0) for i, r in enumerate(rows)], SCHEMA)


def test_checks_run_in_order(spark):
    cases = [
        ("2", "a.txt", "1", None, ("point", 1, 1, True, None)),
        ("3", "a.txt", "2", "+5", ("range", 2, 5, True, None)),
        ("4", "a.txt", "junk", "junk", ("file", None, None, True, None)),
        ("2", "a.txt", "1", "junk", ("point", 1, 1, True, None)),
        (" 2", "a.txt", "1", None, (None, None, None, False, "bad_command")),
        ("02", None, "x", None, (None, None, None, False, "bad_command")),
        (None, "a.txt", "1", None, (None, None, None, False, "bad_command")),
        ("2", None, "x", None, ("point", None, None, False, "no_name")),
        ("3", "a.txt", "1", None, ("range", None, None, False, "bad_number")),
        ("3", "a.txt", "1", "1e3", ("range", None, None, False, "bad_number")),
        ("2", "a.txt", "0x1F", None, ("point", None, None, False, "bad_number")),
        ("2", "a.txt", "99999999999999999999", None, ("point", None, None, False, "bad_number")),
    ]
    df = _requests(spark, [c[:4] for c in cases])
    got = {
        r["request_id"]: (r["kind"], r["start"], r["stop"], r["valid"], r["reason"])
        for r in lookup.validate_requests(df).collect()
    }
    assert [got[i] for i in range(len(cases))] == [c[4] for c in cases]


def test_batch_answers_against_brute_force(spark):
    stored = [("doc", n, f"s{n}") for n in list(range(0, 3000)) + [5000, 9000]] + [("x", 0, None), ("X", 0, "upper")]
    rows = spark.createDataFrame(stored, ROWS)
    reqs = [
        ("2", "doc", "7", None),
        ("2", "x", "0", None),  # a stored null line is a hit
        ("2", "doc", "4000", None),
        ("3", "doc", "1020", "1030"),
        ("3", "doc", "-5", "2"),
        ("3", "doc", "10", "2"),  # inverted
        ("3", "doc", "2990", "9000"),
        ("4", "doc", None, None),
        ("4", "doc", None, None),  # the same file twice gets two full answers
        ("4", "nobody", None, None),
    ] + [("3", "doc", str(i), str(i + 40)) for i in range(0, 3000, 97)] + [("4", "doc", None, None)] * 70
    # seventy whole-file requests share every bucket
    df = _requests(spark, reqs)
    valid = lookup.validate_requests(df)
    got = sorted(tuple(r) for r in lookup.answer_requests(valid, rows).collect())
    expected = []
    for rid, (cmd, name, a1, a2) in enumerate(reqs):
        for f, n, line in stored:
            if f != name:
                continue
            if cmd == "2" and n == int(a1) or cmd == "3" and int(a1) <= n <= int(a2) or cmd == "4":
                expected.append((rid, f, n, line))
    assert got == sorted(expected)
    counts = {r["request_id"]: r["n_rows"] for r in lookup.answer_counts(valid, rows).collect()}
    for rid in range(len(reqs)):
        assert counts[rid] == sum(1 for e in expected if e[0] == rid)
    reasons = {r["request_id"]: r["reason"] for r in lookup.misses(valid, rows).collect()}
    assert reasons == {2: "out_of_range", 5: "inverted", 9: "unknown_name"}


def test_ranges_over_far_apart_numbers(spark):
    numbers = [-(2**62), -1025, -1, 0, 1, 1023, 1024, 5000, 2**40, 2**50, 2**63 - 1]
    rows = spark.createDataFrame([("far", n, f"s{n}") for n in numbers] + [("one", 7, "x")], ROWS)
    bounds = [(a + d, b + e) for a in numbers[1:-1] for b in numbers[1:-1] for d in (-1, 0, 1) for e in (0, 1) if a <= b]
    bounds += [(-(2**63), 2**63 - 1), (2**51, 2**52)]
    df = _requests(spark, [("4", "far", None, None), ("4", "one", None, None)] + [("3", "far", str(a), str(b)) for a, b in bounds])
    valid = lookup.validate_requests(df)
    expected = {(0, n) for n in numbers} | {(1, 7)} | {(i + 2, n) for i, (a, b) in enumerate(bounds) for n in numbers if a <= n <= b}
    got = [(r["request_id"], r["linenum"]) for r in lookup.answer_requests(valid, rows).collect()]
    assert sorted(got) == sorted(expected)
    counts = {r["request_id"]: r["n_rows"] for r in lookup.answer_counts(valid, rows).collect()}
    assert counts == {i: sum(1 for e in expected if e[0] == i) for i in range(len(bounds) + 2)}


@pytest.mark.parametrize("kind, command", [("file", "4"), ("range", "3")])
def test_answers_come_in_order_and_are_not_shuffled(spark, monkeypatch, kind, command):
    monkeypatch.setattr(lookup, "REQUESTS_PER_GROUP", 4)  # so that even few requests make several groups
    rows = spark.createDataFrame([("doc", n, f"s{n}") for n in range(5000, -1, -1)] + [("x", 3, None)], ROWS)
    reqs = [(command, "doc", str(100 * i), str(5000 - 70 * i)) for i in range(30)] + [(command, "x", "0", "9")]
    answers = lookup.answer_requests(lookup.validate_requests(_requests(spark, reqs)), rows, kind=kind)
    plan = answers._jdf.queryExecution().executedPlan().toString()
    # nothing is sorted or dealt out above the step that forms the answers
    above = plan[: plan.index("Generate inline(_asked")]
    assert "Exchange" not in above and "Sort" not in above
    got = {}
    for r in answers.collect():
        got.setdefault(r["request_id"], []).append(r["linenum"])
    whole = kind == "file"
    expected = {i: list(range(0 if whole else 100 * i, 5001 if whole else 5001 - 70 * i)) for i in range(30)} | {30: [3]}
    assert got == expected


def test_answers_store_each_text_about_once(spark, scratch):
    # Many ranges over one large document, and single requests for many small ones.
    text = lambda *of: F.concat_ws("", *(F.sha2(F.concat_ws(" ", F.lit(i), *of), 256) for i in range(5)))
    large = spark.range(4096).select(F.lit("large").alias("filename"), F.col("id").alias("linenum"))
    small = spark.range(40000).select(F.format_string("small %d", F.expr("id div 4")).alias("filename"), (F.col("id") % 4).alias("linenum"))
    rows = large.union(small).withColumn("line", text("filename", "linenum"))
    asks = spark.range(64).select("id", F.lit("large").alias("name")).union(
        spark.range(10000).select(F.col("id") + 64, F.format_string("small %d", "id"))
    )
    valid = asks.select(
        F.col("id").alias("request_id"), "name", F.lit("range").alias("kind"), F.lit(0).cast("bigint").alias("start"),
        F.lit(4095).cast("bigint").alias("stop"), F.lit(True).alias("valid"),
    )
    lookup.answer_requests(valid, rows, kind="range").write.parquet(f"{scratch}/answers")
    answers = spark.read.parquet(f"{scratch}/answers")
    assert answers.count() == answers.distinct().count() == 64 * 4096 + 40000
    files = [pq.ParquetFile(f).metadata for f in glob(f"{scratch}/answers/*.parquet")]
    groups = [m.row_group(i) for m in files for i in range(m.num_row_groups)]
    columns = [g.column(k) for g in groups for k in range(g.num_columns)]
    stored = sum(c.total_uncompressed_size for c in columns if c.path_in_schema == "line")
    assert stored < 1.5 * 320 * (4096 + 40000)
