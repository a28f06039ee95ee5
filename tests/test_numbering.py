"""Numbering in reading order against a brute-force model, across all block levels."""

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from sentvault.operators.numbering import number_lines

PIECES = ["a", "b.", "..", ".", "", " c", "d.e", "x..y."]


def _model(lines, per_file):
    """Plain-Python statement of the rule: distinct lines, ordered, cut, numbered."""
    seen = {}
    for call_id, path, start, value in lines:
        seen[(call_id, path, start)] = value
    out = []
    counters = {}
    for (call_id, path, start) in sorted(seen, key=lambda k: (k[0], k[1].encode("utf-8"), k[2])):
        value = seen[(call_id, path, start)]
        doc = (call_id, path) if per_file else call_id
        if value == "":
            sentences = [""]
        else:
            stripped = value.rstrip(".")
            sentences = [] if stripped == "" else stripped.split(".")
        n = counters.get(doc, 0)
        for i, s in enumerate(sentences):
            out.append((call_id, path, start, n + i, s))
        counters[doc] = n + len(sentences)
    return sorted(out)


def _run(spark, lines, per_file):
    df = spark.createDataFrame(
        pd.DataFrame(lines, columns=["call_id", "file_path", "line_start", "value"]),
        "call_id bigint, file_path string, line_start bigint, value string",
    )
    numbered = number_lines(df, per_file=per_file).lines
    rows = numbered.selectExpr("call_id", "file_path", "line_start", "posexplode(sentences) as (pos, s)", "first_sentence")
    return sorted(
        (r.call_id, r.file_path, r.line_start, r.first_sentence + r.pos, r.s) for r in rows.collect()
    )


# Positions spread over several level-1 (2**16) and level-2 (2**32) blocks.
POSITIONS = st.one_of(
    st.integers(0, 300),
    st.integers(0, 2**20),
    st.integers(2**31, 2**33),
    st.integers(2**40, 2**41),
)

LINES = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.sampled_from(["b.txt", "a.txt", "é.txt", "A.txt", "dir/z"]),
        POSITIONS,
        st.sampled_from(PIECES),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None)
@given(lines=LINES, per_file=st.booleans())
def test_numbering_equals_model(spark, lines, per_file):
    # repeated landed rows are copies: same key, same value
    canonical = {}
    for c, p, s, v in lines:
        canonical.setdefault((c, p, s), v)
    rows = [(c, p, s, canonical[(c, p, s)]) for c, p, s, _ in lines]
    rows += rows[: len(rows) // 3]
    assert _run(spark, rows, per_file) == _model(rows, per_file)


def test_numbering_large_call_spanning_many_blocks(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        start = i * rng.choice([1, 7, 5000, 70000])
        rows.append((1, rng.choice(["f1", "f2"]), start + i, rng.choice(PIECES)))
    canonical = {}
    for c, p, s, v in rows:
        canonical.setdefault((c, p, s), v)
    rows = [(c, p, s, canonical[(c, p, s)]) for c, p, s, _ in rows]
    got = _run(spark, rows, False)
    assert got == _model(rows, False)
    assert [r[3] for r in sorted(got, key=lambda r: r[3])] == list(range(len(got)))
