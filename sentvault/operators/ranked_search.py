"""The most relevant rows for each of many searches, scored by how rare and how dense the searched words are.

Rows are dealt into blocks, and each block meets every batch of searches once.  There
all its rows are scored, and only the best few for each search leave it.  So a row is
moved once for a batch of searches, however many of them share a word with it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentvault.operators.word_index import words_in
from sentvault.session import cut_lineage

#: How fast repeats of a word stop counting, and how much a row's length matters.
SATURATION, LENGTH_SHARE = 1.2, 0.75
ROWS_PER_BLOCK = 2**15
SEARCHES_PER_BATCH = 1024
BEST_SCHEMA = "item_id bigint, filename string, linenum bigint, line string, score double"


def _best_of_block(rows: pd.DataFrame, asked: pd.DataFrame, mean_words: float, k: int) -> pd.DataFrame:
    """The ``k`` best of ``rows`` for each search of ``asked`` (``item_id, word, weight``).

    Words are given by their hashes, sorted inside each row.
    """
    if rows.empty or asked.empty:
        return pd.DataFrame({"item_id": [], "filename": [], "linenum": [], "line": [], "score": []})
    rows = rows.sort_values(["filename", "linenum"])
    n_words = rows["words"].map(len).to_numpy()
    word, row = np.concatenate(rows["words"].to_numpy()), np.repeat(np.arange(len(rows)), n_words)
    # Equal words of a row stand together: the distance to the next word is their number.
    first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (row[1:] != row[:-1])])
    times, word, row = np.diff(np.r_[first, len(word)]), word[first], row[first]
    known, place = np.unique(asked["word"].to_numpy(), return_inverse=True)
    at = np.minimum(np.searchsorted(known, word), len(known) - 1)
    is_asked = known[at] == word
    times, at, row = times[is_asked], at[is_asked], row[is_asked]
    gain = (SATURATION + 1) * times / (times + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * n_words[row] / mean_words))
    best = []
    for item_id, own in asked.assign(place=place).groupby("item_id"):
        weight = np.bincount(own["place"], own["weight"], len(known))
        total = np.bincount(row, gain * weight[at], len(rows))
        score = np.where(total > 0, np.round(total, 6), -1.0)
        bar = np.partition(score, -k)[-k] if len(score) > k else 0.0
        found = np.flatnonzero(score >= max(bar, 0.0))
        found = found[np.argsort(-score[found], kind="stable")[:k]]
        best.append(rows.iloc[found][["filename", "linenum", "line"]].assign(item_id=item_id, score=score[found]))
    return pd.concat(best)[["item_id", "filename", "linenum", "line", "score"]]


def _weighted_words(searches: DataFrame, rows: DataFrame, n_rows: int) -> DataFrame:
    """``item_id, word, weight``: the words of each search that any row holds; the fewer rows hold one, the more it weighs."""
    asked = searches.select("item_id", F.explode(F.array_distinct(words_in(F.col("text")))).alias("word")).where("item_id is not null")
    spread = rows.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weight = F.log(1 + (F.lit(n_rows) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    return asked.join(spread, "word").select("item_id", "word", weight.alias("weight"))


def ranked_rows(searches: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, filename, linenum, line, score``: the ``k`` best rows for each search, best first.

    ``searches`` has ``item_id`` and ``text``.  Of equal scores the smaller filename,
    then the smaller number counts; rows that share no word with a search are not listed.
    ``rows`` is read three times: for its size, for how many rows hold a word, and for the scores.
    """
    rows = rows.select("filename", "linenum", "line", words_in(F.col("line")).alias("words")).where(F.size("words") > 0)
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("mean")).first()
    words = cut_lineage(_weighted_words(searches, rows, size["n"]))
    n_blocks = size["n"] // ROWS_PER_BLOCK + 1
    n_batches = words.select("item_id").distinct().count() // SEARCHES_PER_BATCH + 1
    blocks = rows.select(
        "filename",
        "linenum",
        "line",
        F.array_sort(F.transform("words", lambda w: F.xxhash64(w))).alias("words"),
        F.pmod(F.xxhash64("filename", "linenum"), F.lit(n_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(n_batches - 1))).alias("batch"),
    )
    asked = words.select(
        "item_id",
        F.xxhash64("word").alias("word"),
        "weight",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint"))).alias("block"),
        F.pmod(F.xxhash64("item_id"), F.lit(n_batches)).cast("int").alias("batch"),
    )
    mean = float(size["mean"] or 1.0)

    def best_of_block(some_rows: pd.DataFrame, some_searches: pd.DataFrame) -> pd.DataFrame:
        return _best_of_block(some_rows, some_searches, mean, k)

    best = blocks.groupBy("block", "batch").cogroup(asked.groupBy("block", "batch")).applyInPandas(best_of_block, BEST_SCHEMA)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "filename", "linenum")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "filename", "linenum", "line", "score")
