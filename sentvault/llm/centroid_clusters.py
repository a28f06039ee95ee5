"""Clusters of vectors around centroids, by equal-average equal-variance search.

The squared distance of two vectors is at least the squared gap of their component
sums over the number of components, plus the squared gap of their deviations (the
lengths of what remains when every component is lessened by the mean).  Centroids
are sorted by sum.  The search for a vector's nearest one starts at the vector's own
sum and goes outward on both sides; a side ends where the gap of the sums alone
exceeds the best distance, and centroids whose deviation differs too much are passed
over.  What is left is compared exactly, in whole numbers.

Centroids move to the floored mean of their vectors for a number of rounds.  Each
round is one pass over the vectors that passes on counts and sums by centroid only.

Defined results for odd input: vectors that are null, of another length or with
components that are null or not finite are left out; of centroids equally near, the
first counts; rows with a null id are assigned but never start a centroid; rows that
repeat an id each count; fewer vectors than centroids give fewer centroids; an empty
table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentvault.llm.common import stored
from sentvault.llm.whole_vectors import group_sums, large_batches, moved, unpacked, whole_vectors


def _deviations(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - vectors.mean(1, keepdims=True)) ** 2).sum(1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; of several, the first."""
    n, k = len(vectors), len(centroids)
    order = np.argsort(centroids.sum(1), kind="stable")
    by_sum, sums, spreads = centroids[order], centroids.sum(1)[order], _deviations(centroids)[order]
    own_sum, own_spread = vectors.sum(1), _deviations(vectors)
    # Deviations are rounded numbers: the slack keeps centroids that only rounding would reject.
    slack = 1 + 1e-9 * own_spread**2
    best, label = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
    above = np.searchsorted(sums, own_sum)
    open_sides = {1: np.arange(n), -1: np.arange(n)}
    for step in range(k):
        for side, first in ((1, above), (-1, above - 1)):
            rows = open_sides[side]
            at = first[rows] + side * step
            rows, at = rows[(at >= 0) & (at < k)], at[(at >= 0) & (at < k)]
            gap = (own_sum[rows] - sums[at]).astype(np.float64) ** 2 / vectors.shape[1]
            near = gap <= best[rows] + slack[rows]
            open_sides[side], at, gap = rows[near], at[near], gap[near]
            rows = open_sides[side]
            near = gap + (own_spread[rows] - spreads[at]) ** 2 <= best[rows] + slack[rows]
            rows, at = rows[near], at[near]
            distance = ((vectors[rows] - by_sum[at]) ** 2).sum(1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < label[rows]))
            best[rows[better]], label[rows[better]] = distance[better], order[at[better]]
    return label, best


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in large_batches(batches):
            label, distance = nearest(unpacked(table["vector"], centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays(
                [table["vec_id"].combine_chunks(), pa.array(label.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    return assign


def cluster_vectors(rows: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster and squared distance of each vector; the centroids as whole numbers).

    The centroids start as the vectors whose ids have the smallest SHA-256 after ``seed`` and a colon.
    """
    vectors = stored(whole_vectors(rows, dimensions, {"vec_id": "long"}), "cluster-vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.filter("vec_id is not null").orderBy(digest, "vector").limit(clusters).collect()
    centroids = np.array([np.frombuffer(r["vector"], "<i4") for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        centroids = moved(vectors, centroids, lambda x, c=centroids: group_sums(nearest(x, c)[0], x, len(c)))
    found = vectors if first else vectors.limit(0)
    return found.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), centroids
