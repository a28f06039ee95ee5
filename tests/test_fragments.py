"""Words found inside longer ones, against a plain search."""

import re

from sentvault.operators import fragments as operator
from sentvault.operators.fragments import fragments


def test_a_row_counts_once_and_is_not_moved_for_each_fragment(spark):
    rows = [(f"f{i % 3}", i * 700, ["abcd xabc", "bcd abcd ABCD", "Ab-cde", None, "xyz", ""][i % 6]) for i in range(60)]
    rows += [("f0", 0, "abcd zzab"), (None, 5, "abcde"), ("f1", None, "abcde")]
    bodies = [("a ab abc b bc c cd",), ("d de xyz q z",), (None,)]
    found = fragments(spark.createDataFrame(bodies, "body string"), spark.createDataFrame(rows, "filename string, linenum bigint, line string"))
    words = {}
    for filename, linenum, line in rows:
        words.setdefault((filename, linenum), set()).update(re.findall(r"\w+", (line or "").lower()))
    stored = set().union(*words.values())
    expected = []
    nulls_first = lambda place: [(x is not None, x) for x in place]
    for fragment in {w for (body,) in bodies for w in (body or "").split()} - stored:
        places = sorted((place for place, held in words.items() if any(fragment in w for w in held)), key=nulls_first)
        if places:
            expected.append((fragment, len(places), *places[0]))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    moved = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning(fragment" in line]
    assert moved and not [line for line in moved if "linenum" in line]


def test_tasks_follow_from_the_fragments_to_be_gathered(spark, monkeypatch):
    monkeypatch.setattr(operator, "TASK_FRAGMENTS", 10)
    rows = spark.createDataFrame([(f"f{i}", 0, "abc abd") for i in range(400)], "filename string, linenum bigint, line string")
    found = fragments(spark.createDataFrame([("a ab b",)], "body string"), rows)
    assert sorted(map(tuple, found.collect())) == [(word, 400, "f0", 0) for word in ("a", "ab", "b")]
    # Both words of each row hold all three fragments.
    tasks = max(400 * 2 * 3 // 10, spark.sparkContext.defaultParallelism)
    plan = re.sub(r"#\d+L?", "", found._jdf.queryExecution().executedPlan().toString())
    assert f"Exchange hashpartitioning(filename, block, {tasks}), REPARTITION_BY_NUM" in plan
