"""Report helpers against brute force on hand-made rows."""

import datetime

import numpy as np
import pytest

from sentvault.operators.reports import overtaken_calls


@pytest.mark.parametrize("unit", ["minutes", "microseconds"])
def test_overtaken_calls_brute_force(spark, unit):
    base = datetime.datetime(2026, 3, 1)
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        called = base + datetime.timedelta(**{unit: int(rng.integers(0, 3000 if unit == "minutes" else 40))})
        landed = called + datetime.timedelta(**{unit: int(rng.choice([0, 1, 5, 90, 2000]))})
        rows.append((i, f"name{rng.integers(0, 30)}", called, landed, None))
    old, late = datetime.datetime(1961, 1, 1), datetime.datetime(2090, 1, 1)
    rows += [(300, "name1", old, late, None), (301, "name2", old, old, None), (302, "name3", late, old, None)]
    rows += rows[:10]  # repeated call rows are copies
    df = spark.createDataFrame(rows, "call_id bigint, name_arg string, called_at timestamp, landed_at timestamp, host string")
    got = {r["call_id"]: (r["n_overtaking"], r["same_name"]) for r in overtaken_calls(df).collect()}
    calls = {r[0]: r for r in rows}.values()
    expected = {}
    for c in calls:
        over = [d for d in calls if d[2] > c[2] and d[3] < c[3]]
        if over:
            expected[c[0]] = (len(over), any(d[1] == c[1] for d in over))
    assert got == expected


def test_input_hygiene_and_orphans(spark):
    from sentvault.operators.reports import input_hygiene, orphan_lines

    t = datetime.datetime(2026, 3, 1)
    calls = spark.createDataFrame(
        [(1, "a", t, t, None), (1, "a", t, t, None), (2, "b", t, t, None), (4, "d", t, t, None)],
        "call_id bigint, name_arg string, called_at timestamp, landed_at timestamp, host string",
    )
    lines = spark.createDataFrame(
        [(1, "f", 0, "x"), (1, "f", 0, "x"), (1, "f", 9, "y"), (2, "g", 0, "z"), (3, "h", 0, "orphan"), (3, "h", 5, "orphan2"), (3, "h", 5, "orphan2")],
        "call_id bigint, file_path string, line_start bigint, value string",
    )
    got = {r["call_id"]: (r["orphan"], r["extra_call_rows"], r["extra_line_rows"]) for r in input_hygiene(lines, calls).collect()}
    assert got == {1: (False, 1, 1), 3: (True, 0, 1)}
    assert sorted(r["value"] for r in orphan_lines(lines, calls).collect()) == ["orphan", "orphan2", "orphan2"]
