"""Suggested names against comparing every two names."""

import random

from sentvault.operators.similar_names import suggestions
from sentvault.plans.search_jobs import name_suggestions

from tablecheck import data_dir, duck


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _plain(wanted, known):
    out = set()
    for name in {w for w in wanted if w is not None} - known:
        distances = {k: _distance(name.lower(), k.lower()) for k in known}
        least = min(distances.values(), default=9)
        out |= {(name, k, d) for k, d in distances.items() if d == least <= 2}
    return out


def test_suggestions_equal_a_plain_search(spark):
    rng = random.Random(4)
    names = lambda n: ["".join(rng.choice("abÉé/ ") for _ in range(rng.randrange(9))) for _ in range(n)]
    wanted, known = [*names(150), None, "A/Notes.txt", "a/notes.txt ", "./a/notes.txt", "b/note.text"], [*names(60), "a/notes.txt", None]
    frame = lambda rows: spark.createDataFrame([(r,) for r in rows], "name string")
    got = [tuple(r) for r in suggestions(frame(wanted), frame(known)).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(wanted, {k for k in known if k is not None})


def test_suggestions_for_requests(spark):
    for folder in map(data_dir, ("sf0.001", "odd")):
        con = duck(folder)
        column = lambda c, t: {r[0] for r in con.sql(f"SELECT DISTINCT {c} FROM {t}").fetchall()}
        got = {tuple(r) for r in name_suggestions(spark, folder).collect()}
        assert got == _plain(column("name", "lookup_requests"), column("filename", "stored_sentences") - {None})
