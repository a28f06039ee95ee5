"""Vectors as whole numbers, so that sums, means and distances are exact on any cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Larger numbers are taken as this one, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Vectors that are compared at once in a task's memory.
ROWS = 1 << 15


def _whole(dimensions: int, kept: list[str]):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            full = np.flatnonzero(lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dimensions)
            values = lists.take(pa.array(full)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
            finite = np.isfinite(values).all(1)
            numbers = np.clip(np.floor(values[finite] * SCALE), -LARGEST, LARGEST).astype("<i4")
            rows = pa.array(full[finite])
            ends = np.arange(len(rows) + 1, dtype=np.int32) * (4 * dimensions)
            packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(numbers.tobytes())])
            yield pa.RecordBatch.from_arrays([*[batch.column(c).take(rows) for c in kept], packed], names=[*kept, "vector"])

    return convert


def whole_vectors(rows: DataFrame, dimensions: int, kept: dict[str, str]) -> DataFrame:
    """The columns ``kept`` (names and types) and ``vector``: floor(SCALE * x) of each component x as 32-bit numbers.

    Rows whose ``embedding`` is null, has another number of components or holds one
    that is null or not finite are left out.
    """
    columns = [F.col(c).cast(t).alias(c) for c, t in kept.items()]
    schema = ", ".join(f"{c} {t}" for c, t in kept.items())
    return rows.select(*columns, "embedding").mapInArrow(_whole(dimensions, list(kept)), f"{schema}, vector binary")


def unpacked(packed: pa.Array, dimensions: int) -> np.ndarray:
    """One row of 64-bit numbers for each vector of a ``vector`` column."""
    return np.frombuffer(b"".join(packed.to_pylist()), "<i4").reshape(-1, dimensions).astype(np.int64)


def large_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, about ROWS at a time."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= ROWS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def group_sums(labels: np.ndarray, vectors: np.ndarray, groups: int) -> np.ndarray:
    """For each group its number of vectors, then their sum."""
    out = np.zeros((groups, vectors.shape[1] + 1), np.int64)
    out[:, 0] = np.bincount(labels, minlength=groups)
    used = np.flatnonzero(out[:, 0])
    if len(used):
        firsts = np.cumsum(out[used, 0]) - out[used, 0]
        out[used, 1:] = np.add.reduceat(vectors[np.argsort(labels, kind="stable")], firsts)
    return out


def moved(vectors: DataFrame, entries: np.ndarray, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``entries`` [.., component], each replaced by the floored mean of the vectors that ``sums`` assigns to it.

    ``sums`` gives, for an array of vectors, the count and sum of those assigned to
    each entry.  A task passes on one such array, whatever its number of vectors;
    entries without vectors stay.
    """
    dimensions = entries.size // entries.shape[-2]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for table in large_batches(batches):
            total = total + sums(unpacked(table["vector"], dimensions))
        if np.ndim(total):
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], names=["place", "total"])

    total = np.zeros((*entries.shape[:-1], entries.shape[-1] + 1), object)
    flat = total.reshape(-1)
    for r in vectors.select("vector").mapInArrow(partial, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        flat[r["place"]] = r["total"]
    counts = total[..., :1]
    return np.where(counts > 0, total[..., 1:] // np.maximum(counts, 1), entries).astype(np.int64)
