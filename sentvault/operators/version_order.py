"""Which sentences of a text were moved between two versions, and which kept their order.

Compared are sentences whose text occurs exactly once in either version.  The largest
set of them that stands in the same order in both versions counts as kept, all others
as moved.  It is a longest increasing subsequence, found in the time that sorting takes.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOVES_SCHEMA = "text_id bigint, linenum bigint, old_linenum bigint, line string, moved boolean"


def kept_in_order(places: list[int]) -> set[int]:
    """Indexes of the longest increasing subsequence of distinct ``places``; of several, the one whose indexes are smallest."""
    # lengths[i]: the longest such sequence that begins at i.  starts[k]: minus the largest place that begins one of k + 1.
    lengths, starts = [0] * len(places), []
    for i in range(len(places) - 1, -1, -1):
        k = bisect_left(starts, -places[i])
        starts[k : k + 1] = [-places[i]]
        lengths[i] = k + 1
    kept, wanted, last = set(), len(starts), -1
    for i, place in enumerate(places):
        if lengths[i] == wanted and place > last:
            kept.add(i)
            wanted, last = wanted - 1, place
    return kept


def compared(before: list[str], after: list[str]) -> list[tuple[int, int, str, bool]]:
    """(number after, number before, sentence, moved) of every sentence that occurs once in both."""
    once = lambda lines: {line: i for i, line in enumerate(lines) if counts[line] == 1}
    counts = Counter(before)
    old = once(before)
    counts = Counter(after)
    anchors = [(i, old[line], line) for line, i in once(after).items() if line in old]
    kept = kept_in_order([j for _, j, _ in anchors])
    return [(i, j, line, n not in kept) for n, (i, j, line) in enumerate(anchors)]


def _moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_id, before, after in zip(*(batch.column(c) for c in ("text_id", "before", "after"))):
            found = compared(before.as_py(), after.as_py())
            if found:
                numbers, old, lines, moved = zip(*found)
                ids = pa.array([text_id.as_py()] * len(found), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(numbers, pa.int64()), pa.array(old, pa.int64()), pa.array(lines, pa.string()), pa.array(moved)],
                    names=["text_id", "linenum", "old_linenum", "line", "moved"],
                )


def sentence_moves(pairs: DataFrame) -> DataFrame:
    """``text_id, linenum, old_linenum, line, moved`` for pairs of sentence arrays ``before`` and ``after``."""
    return pairs.select("text_id", "before", "after").mapInArrow(_moves, MOVES_SCHEMA)
