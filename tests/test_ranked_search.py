"""Ranked search over several blocks of rows and batches of searches, against a plain search."""

import math

from sentvault.operators import ranked_search


def _plain(searches, rows, k):
    held = {(f, n): line.split() for f, n, line in rows}
    mean = sum(map(len, held.values())) / len(held)
    spread = lambda word: sum(word in words for words in held.values())
    found = []
    for item_id, text in searches:
        scores = []
        for place, words in held.items():
            shared = set(text.split()) & set(words)
            weight = {w: math.log(1 + (len(held) - spread(w) + 0.5) / (spread(w) + 0.5)) for w in shared}
            damped = 1.2 * (0.25 + 0.75 * len(words) / mean)
            if shared:
                scores.append((-round(sum(weight[w] * 2.2 * words.count(w) / (words.count(w) + damped) for w in shared), 6), place))
        found += [(item_id, rank, *place, -score) for rank, (score, place) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_rows_are_scored_in_blocks_without_a_row_for_each_match(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(ranked_search, "SEARCHES_PER_BATCH", 4)
    rows = [(f"f{i % 3}", i, " ".join(["the", f"a{i % 7}", f"b{i % 11}", *["the"] * (i % 4), *["c"] * (i % 5)])) for i in range(100)]
    searches = [(i, f"the a{i % 7} b{i} c") for i in range(12)] + [(12, "none")]
    best = ranked_search.ranked_rows(
        spark.createDataFrame(searches, "item_id bigint, text string"), spark.createDataFrame(rows, "filename string, linenum bigint, line string"), k=5
    )
    # Matches of rows and searches are neither joined nor moved: only the best of each block leave it.
    assert "Join" not in best._jdf.queryExecution().executedPlan().toString()
    got = sorted((r["item_id"], r["rank"], r["filename"], r["linenum"], r["score"]) for r in best.collect())
    expected = _plain(searches, rows, 5)
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert all(abs(g[4] - e[4]) < 2e-6 for g, e in zip(got, expected))
