"""Moved sentences against a search through all subsets."""

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from sentvault.operators.version_order import compared, kept_in_order, sentence_moves


@given(st.permutations(range(7)))
@settings(max_examples=300, deadline=None)
def test_kept_set_is_the_largest_and_first(places):
    for n in range(len(places), 0, -1):
        sets = [c for c in combinations(range(len(places)), n) if all(places[a] < places[b] for a, b in zip(c, c[1:]))]
        if sets:
            assert kept_in_order(list(places)) == set(min(sets))
            break


def test_moves_of_small_texts(spark):
    moved = lambda a, b: [(line, m) for *_, line, m in compared(a.split("."), b.split("."))]
    assert moved("a.b.c", "c.a.b") == [("c", True), ("a", False), ("b", False)]
    assert moved("a.b", "b.a") == [("b", False), ("a", True)]
    assert moved("a.b", "x.a.b") == [("a", False), ("b", False)]
    assert moved("a.a.b", "a.b.b") == [] and kept_in_order([]) == set()
    pairs = spark.createDataFrame([(1, ["a", "b"], ["b", "a"]), (2, [], ["a"])], "text_id long, before array<string>, after array<string>")
    assert [tuple(r) for r in sentence_moves(pairs).collect()] == [(1, 0, 1, "b", False), (1, 1, 0, "a", True)]
