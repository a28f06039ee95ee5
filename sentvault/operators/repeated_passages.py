"""Passages of several sentences that stand in more than one place, each at its full length.

First, passages of 1, 2, 4, 8, ... rows are named by a hash, each built from two of half
its length, and only those found in several places are kept.  Then the repeat of every row where one may start is
measured from the longest such length down: rows that share all they have matched so far
are a group, and those that also share the next piece move on together.  Whoever moves on
leaves one row behind, as a partner for rows whose repeat ends within that piece.  So no
pairs of equal passages are formed, and the steps grow with the logarithm of the longest repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentvault.operators.skew import keep_keys, key_totals
from sentvault.session import fresh_dir


def _name(*parts: Column | str) -> Column:
    """A 128-bit hash, so that different passages practically never share a name."""
    return F.struct(F.xxhash64(F.lit(0), *parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def _block() -> Column:
    """Spreads a passage that very many places hold."""
    return F.pmod(F.xxhash64("filename", "linenum"), F.lit(256))


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written to a table of the shared folder and read back: compressed, unlike a checkpoint."""
    path = fresh_dir(df.sparkSession, "repeated-passages")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _in_several_places(passages: DataFrame) -> DataFrame:
    passages = _kept(passages).withColumn("block", _block())
    several = key_totals(passages, "passage", "block", F.count(F.lit(1)).alias("n")).where("n > 1")
    return _kept(passages.join(several, ["passage", "block"], "left_semi").select("filename", "linenum", "passage"))


def _repeated_by_length(rows: DataFrame) -> list[DataFrame]:
    """For passages of 1, 2, 4, ... rows: ``filename, linenum, passage`` of those found in several places."""
    lines = rows.where("line is not null").select("filename", "linenum", _name("line").alias("passage"))
    levels = [_in_several_places(lines)]
    while not levels[-1].isEmpty():
        half, length = levels[-1], 2 ** (len(levels) - 1)
        rest = half.select("filename", (F.col("linenum") - length).alias("linenum"), F.col("passage").alias("rest"))
        whole = half.join(rest, ["filename", "linenum"]).select("filename", "linenum", _name("passage", "rest").alias("passage"))
        levels.append(_in_several_places(whole))
    return levels[:-1]


def _possible_starts(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` without those that follow the same line everywhere.

    A repeat that starts at such a pair always goes on from the row before it.
    """
    before = lines.select("filename", (F.col("linenum") + 1).alias("linenum"), F.col("passage").alias("before"))
    groups = pairs.join(before, ["filename", "linenum"], "left").groupBy("passage").agg(
        F.count(F.lit(1)).alias("n"), F.count("before").alias("n_before"), F.min("before").alias("least"), F.max("before").alias("most")
    )
    return keep_keys(pairs, groups.where("n_before < n or least != most"), ["passage"], _block())


def _match_next(open_rows: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """One step: rows of a group that also share the next ``length`` rows move on to a group of their own."""
    at = pieces.select("filename", F.col("linenum").alias("at"), "passage")
    asked = open_rows.withColumn("at", F.col("linenum") + F.col("n_sentences")).join(at, ["filename", "at"], "left")
    # A row without a repeated piece there stays by itself.
    alone = _name("group", "filename", "linenum")
    asked = _kept(asked.withColumn("next", F.when(F.col("passage").isNull(), alone).otherwise(_name("group", "passage"))).drop("at", "passage"))
    asked = asked.withColumn("block", _block())
    place = F.struct("filename", "linenum")
    totals = F.count(F.lit(1)).alias("n"), F.max("is_open").alias("any_open"), F.min(place).alias("first"), F.max(place).alias("last")
    shared = key_totals(asked, "next", "block", *totals)
    met = asked.join(shared.where("n > 1"), ["next", "block"], "left")
    moves, is_first = F.col("n").isNotNull() & F.col("any_open"), place == F.col("first")
    moved = F.struct(
        F.col("next").alias("group"), (F.col("n_sentences") + length).alias("n_sentences"), "is_open", F.when(is_first, F.col("last")).otherwise(F.col("first")).alias("other")
    )
    stayed = F.struct("group", "n_sentences", (F.col("is_open") & F.col("n").isNull()).alias("is_open"), "other")
    after = F.array_compact(F.array(F.when(moves, moved), F.when(F.col("n").isNull() | is_first, stayed)))
    return _kept(met.select("filename", "linenum", F.inline(after)))


def repeated_passages(rows: DataFrame) -> DataFrame:
    """``filename, linenum, n_sentences, other_filename, other_linenum`` for rows at which a repeated passage starts.

    A passage is two or more rows of one document with numbers in a row and no null
    line.  ``n_sentences`` is the longest that also starts at another row, which is
    named.  Rows inside a passage that the row before them repeats just as far are left
    out.  ``rows`` holds each (filename, linenum) once; an empty table gives no rows.
    """
    levels = _repeated_by_length(rows)
    start = _possible_starts(*levels[:2]) if len(levels) > 1 else rows.limit(0)
    other = F.lit(None).cast("struct<filename: string, linenum: bigint>")
    found = start.select(
        "filename", "linenum", _name(F.lit("")).alias("group"), F.lit(0).cast("bigint").alias("n_sentences"), F.lit(True).alias("is_open"), other.alias("other")
    )
    for k in reversed(range(len(levels))):
        found = _match_next(found, levels[k], 2**k)
    # Of rows whose repeats end at the same place, the first one's contains the others.
    end = (F.col("linenum") + F.col("n_sentences")).alias("end")
    first = found.where("is_open").groupBy("filename", end).agg(F.min(F.struct("linenum", "n_sentences", "other")).alias("r"))
    return first.select(
        "filename", "r.linenum", "r.n_sentences", F.col("r.other.filename").alias("other_filename"), F.col("r.other.linenum").alias("other_linenum")
    )
