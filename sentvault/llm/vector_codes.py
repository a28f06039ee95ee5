"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

A vector is cut into equal consecutive parts, and every part position has a codebook
of its own.  The squared distance of two parts is at least the squared gap of their
component sums over the number of components.  Entries are sorted by sum and searched
in small blocks outward from the part's own sum; a side ends where that bound strictly
exceeds the best distance.  A block is compared at once by a matrix product of whole
numbers, which is exact.

Entries move to the floored mean of their parts for a number of rounds.  Each round is
one pass over the vectors that passes on counts and sums by entry only.

Defined results for odd input: vectors that are null, of another length or with
components that are null or not finite are left out; of entries equally near, the
first counts; rows with a null id get a code but never start an entry; rows that
repeat an id each count; fewer vectors than entries give smaller codebooks; an empty
table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sentvault.llm.common import stored
from sentvault.llm.whole_vectors import group_sums, large_batches, moved, unpacked, whole_vectors

#: Entries that are compared at once.
BLOCK = 16


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; of several, the first."""
    size = parts.shape[1]
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Products of doubles are much faster, and exact while all sums stay below 2**53.
    kind = np.float64 if 4 * size * largest**2 < 1 << 53 else np.int64
    order = np.argsort(entries.sum(1), kind="stable")
    blocks = [np.sort(order[a : a + BLOCK]) for a in range(0, len(order), BLOCK)]
    sums = [entries[b].sum(1) for b in blocks]
    low, high = np.array([s.min() for s in sums]), np.array([s.max() for s in sums])
    columns = [(entries[b].T.astype(kind), (entries[b] ** 2).sum(1).astype(kind)) for b in blocks]
    own_sum, values = parts.sum(1), parts.astype(kind)
    # Best of |entry|^2 - 2 part * entry; the part's own square is the same for all entries.
    squares = (values**2).sum(1)
    best, label = np.full(len(parts), np.iinfo(np.int64).max, kind), np.full(len(parts), len(entries))
    home = np.minimum(np.searchsorted(high, own_sum), len(blocks) - 1)
    by_home = np.argsort(home, kind="stable")
    ends = np.searchsorted(home[by_home], np.arange(len(blocks) + 1))

    def compare(rows: np.ndarray, block: int) -> None:
        entry, square = columns[block]
        distance = square - 2 * (values[rows] @ entry)
        at = distance.argmin(1)
        distance, at = distance[np.arange(len(rows)), at] + squares[rows], blocks[block][at]
        better = (distance < best[rows]) | ((distance == best[rows]) & (at < label[rows]))
        best[rows[better]], label[rows[better]] = distance[better], at[better]

    for start in range(len(blocks)):
        up = down = by_home[ends[start] : ends[start + 1]]
        if not len(up):
            continue
        compare(up, start)
        for step in range(1, len(blocks)):
            if start + step < len(blocks):
                up = up[(low[start + step] - own_sum[up]).astype(np.float64) ** 2 <= size * best[up].astype(np.float64)]
                if len(up):
                    compare(up, start + step)
            if start - step >= 0:
                down = down[(own_sum[down] - high[start - step]).astype(np.float64) ** 2 <= size * best[down].astype(np.float64)]
                if len(down):
                    compare(down, start - step)
            if not len(up) and not len(down):
                break
    return label, best.astype(np.int64)


def _by_part(vectors: np.ndarray, parts: int) -> np.ndarray:
    """[part, vector, component within the part]"""
    return np.ascontiguousarray(vectors.reshape(len(vectors), parts, vectors.shape[1] // parts).swapaxes(0, 1))


def _encode(books: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in large_batches(batches):
            found = [nearest(x, book) for x, book in zip(_by_part(unpacked(table["vector"], books.shape[0] * books.shape[2]), len(books)), books)]
            codes = np.stack([label for label, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [table["vec_id"].combine_chunks(), table["label"].combine_chunks(), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(sum(d for _, d in found))],
                names=["vec_id", "label", "code", "error"],
            )

    return encode


def encode_vectors(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, dimensions: int = 64) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code and squared error of each vector; the codebooks [part, entry, component]).

    A code holds one byte for each part, so a codebook has 256 entries at most.
    The entries start as the parts of the vectors with the smallest ids.
    """
    if entries > 256 or dimensions % parts:
        raise ValueError("a codebook has 256 entries at most, and parts are of equal size")
    vectors = stored(whole_vectors(rows, dimensions, {"vec_id": "long", "label": "long"}), "code-vectors")
    first = vectors.filter("vec_id is not null").orderBy("vec_id", "vector").limit(entries).collect()
    books = _by_part(np.array([np.frombuffer(r["vector"], "<i4") for r in first], np.int64).reshape(-1, dimensions), parts)

    def sums(books: np.ndarray):
        return lambda x: np.stack([group_sums(nearest(part, book)[0], part, len(book)) for part, book in zip(_by_part(x, parts), books)])

    for _ in range(rounds if first else 0):
        books = moved(vectors, books, sums(books))
    found = vectors if first else vectors.limit(0)
    return found.mapInArrow(_encode(books), "vec_id long, label long, code binary, error long"), books
