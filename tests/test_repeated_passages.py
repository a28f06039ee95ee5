"""Repeated passages against a plain search over sorted passages."""

import random

from sentvault.operators import repeated_passages as operator
from sentvault.operators.repeated_passages import _possible_starts, _repeated_by_length, repeated_passages
from sentvault.plans import ingest_jobs, search_jobs
from sentvault.sources import tables

from tablecheck import data_dir


def _plain(rows):
    """Longest repeat of every row, from neighbours in the order of all passages that run to their document's end or gap."""
    lines = {(f, n): line for f, n, line in rows if line is not None}
    passages = []
    run = []
    for place in sorted(lines, reverse=True):
        follows = bool(run) and run[-1] == (place[0], place[1] + 1)
        run = run + [place] if follows else [place]
        passages.append(([lines[p] for p in reversed(run)], place))
    passages.sort()
    longest = dict.fromkeys(lines, 0)
    for (a, at), (b, bt) in zip(passages, passages[1:]):
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        longest[at], longest[bt] = max(longest[at], same), max(longest[bt], same)
    return lines, {p: n for p, n in longest.items() if n >= 2 and longest.get((p[0], p[1] - 1)) != n + 1}


def _check(found, rows):
    lines, expected = _plain(rows)
    got = found.collect()
    assert {(r.filename, r.linenum): r.n_sentences for r in got} == expected and len(got) == len(expected)
    for r in got:
        assert (r.filename, r.linenum) != (r.other_filename, r.other_linenum)
        for i in range(r.n_sentences):
            assert lines[r.filename, r.linenum + i] == lines[r.other_filename, r.other_linenum + i]


def test_repeats_equal_a_plain_search(spark):
    rng = random.Random(5)
    rows = [("a", i, c) for i, c in enumerate("abcd")] + [("b", i, c) for i, c in enumerate("xbcd")]
    rows += [("same", i, "la") for i in range(11)]
    text = [rng.choice(["one", "two", "", None, "five"]) for _ in range(60)]
    for d in range(8):
        start, size = rng.randrange(40), rng.randrange(30)
        rows += [(f"copy {d}", 5 + i, line) for i, line in enumerate(text[start : start + size])]
        rows += [(f"mix {d}", i * rng.choice([1, 1, 1, 50]), rng.choice("pqr")) for i in range(20)]
    rows = list({r[:2]: r for r in rows}.values())
    _check(repeated_passages(spark.createDataFrame(rows, tables.SENTENCE_SCHEMA)), rows)


def test_no_repeats_and_no_rows(spark):
    for rows in ([], [("a", 0, "x"), ("a", 1, "y"), ("b", 0, "x"), ("b", 1, None), ("b", 2, "y")]):
        assert repeated_passages(spark.createDataFrame(rows, tables.SENTENCE_SCHEMA)).collect() == []


def test_repeats_of_the_store_with_documents(spark):
    for folder in map(data_dir, ("sf0.001", "odd")):
        rows = {(r.filename, r.linenum): r.line for r in tables.stored_sentences(spark, folder).collect()}
        rows |= {(r.filename, r.linenum): r.line for r in ingest_jobs.ingest_documents(spark, folder).collect()}
        _check(search_jobs.repeated_passages(spark, folder), [(*k, v) for k, v in rows.items()])


def test_copies_are_measured_from_their_first_row_only(spark):
    rows = spark.createDataFrame([(name, n, f"line {n}") for name in "ab" for n in range(9)], tables.SENTENCE_SCHEMA)
    lines, pairs = _repeated_by_length(rows)[:2]
    assert pairs.count() == 16
    assert sorted((r.filename, r.linenum) for r in _possible_starts(lines, pairs).collect()) == [("a", 0), ("b", 0)]


def test_a_step_reads_its_rows_twice_at_most(spark, monkeypatch):
    plans, keep = [], operator._kept
    monkeypatch.setattr(operator, "_kept", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df))
    rows = [(name, n, f"line {n}") for name in "ab" for n in range(5)] + [(name, 0, "x") for name in "cd"] + [("a", None, "x"), (None, 3, "line 3")]
    found = repeated_passages(spark.createDataFrame(rows, tables.SENTENCE_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("a", 0, 5, "b", 0), ("b", 0, 5, "a", 0)]
    reads = [plan.count("Relation [") for plan in plans]
    # Written rows are read back for the totals of their groups and for the join with these.
    assert reads[1] == 2 and reads[-1] == 2


def test_rows_given_twice_count_as_two_places(spark):
    rows = [(name, n, f"line {n}") for name in "ab" for n in range(4)] + [("a", 1, "line 1"), ("c", 0, "x"), ("c", 0, "x"), (None, 2, "line 2"), ("b", None, "x")]
    found = repeated_passages(spark.createDataFrame(rows, tables.SENTENCE_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("a", 0, 7, "a", 0), ("b", 0, 4, "a", 0)]
