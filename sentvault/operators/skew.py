"""Joins that attach one row per key to a big table whose keys may be hot.

A plain equi-join on the key sends every row of a hot key (one call holding
a tenth of all lines, one document holding a tenth of the store) to one
task.  Here the big table's rows are grouped into blocks by a column that
bounds how many rows share a block (a position shifted right, for example).
The small table is first joined onto the distinct (key, block) pairs of the
big table, which is small, and the result is joined back on (key, block), so
a hot key is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_per_key(big: DataFrame, small: DataFrame, keys: list[str], block: Column, how: str = "inner") -> DataFrame:
    """``big`` joined with ``small`` (one or few rows per key) on ``keys``, spread by ``block``.

    ``how`` is ``inner`` (rows of ``big`` without a match are dropped) or
    ``left`` (they are kept with nulls).
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    blocked = big.withColumn("_blk", block)
    pairs = blocked.select(*keys, "_blk").distinct().join(small, keys, how)
    return blocked.join(pairs, [*keys, "_blk"]).drop("_blk")


def keep_keys(big: DataFrame, keys_df: DataFrame, keys: list[str], block: Column) -> DataFrame:
    """Rows of ``big`` whose ``keys`` appear in ``keys_df`` (a semi-join), spread by ``block``."""
    wanted = keys_df.select(*keys).distinct()
    return join_per_key(big, wanted, keys, block)


def key_totals(rows: DataFrame, key: str, block: str, *totals: Column) -> DataFrame:
    """``totals`` of every ``key``, once for each ``block`` in which the key stands.

    Joined back to ``rows`` on both columns, they tell each row about the others of its
    key, and ``rows`` is read once for the totals and once for the join.  The blocks of a
    key are gathered in one row, so there should be few hundred of them at most.
    """
    per_key = rows.groupBy(key).agg(F.collect_set(block).alias("_blocks"), *totals)
    return per_key.withColumn(block, F.explode("_blocks")).drop("_blocks")
