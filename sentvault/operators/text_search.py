"""Search of stored sentences by what they say: quotations of given phrases, and the words that set a document apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentvault.operators.skew import join_per_key
from sentvault.operators.word_index import word_entries, words_in
from sentvault.session import cut_lineage

#: Words in a row by which a phrase is looked up; shorter phrases are not searched.
SEED_WORDS = 4


def _seeds(words: str) -> Column:
    """``at, seed``: a hash of every SEED_WORDS words in a row."""
    places = F.sequence(F.lit(0), F.size(words) - SEED_WORDS)
    return F.posexplode(F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SEED_WORDS)]))).alias("at", "seed")


def quotations(phrases: DataFrame, rows: DataFrame) -> DataFrame:
    """Every stored row that holds all words of a phrase in a row, whatever their case and the punctuation.

    ``phrases`` has a column ``line``; its other columns come back with
    ``filename``, ``linenum`` and ``word_pos`` (words before the first such place).

    Equal phrases are searched once.  Each is looked up by those of its seeds that
    fewest stored rows hold, so common beginnings do not multiply the candidates,
    and the candidates are then compared word by word.
    """
    kept = [c for c in phrases.columns if c != "line"]
    asked = cut_lineage(
        phrases.select(*kept, words_in(F.col("line")).alias("words")).where(F.size("words") >= SEED_WORDS).withColumn("phrase", F.array_join("words", " "))
    )
    stored = rows.select("filename", "linenum", words_in(F.col("line")).alias("words")).where(F.size("words") >= SEED_WORDS)
    own = asked.select("phrase", "words").dropDuplicates(["phrase"]).select("phrase", F.size("words").alias("n_words"), _seeds("words"))
    places = stored.select("filename", "linenum", _seeds("words"))
    # A phrase one of whose seeds no stored row holds is quoted nowhere.
    counts = places.groupBy("seed").agg(F.count(F.lit(1)).alias("n_places"))
    rarest = own.join(counts, "seed").groupBy("phrase", "n_words").agg(
        F.count(F.lit(1)).alias("n_found"), F.min_by(F.struct("seed", F.col("at").alias("offset")), F.struct("n_places", "at")).alias("best")
    )
    rarest = cut_lineage(rarest.where(F.col("n_found") == F.col("n_words") - SEED_WORDS + 1).select("phrase", "n_words", "best.*"))
    candidates = places.join(rarest, "seed").select("phrase", "n_words", "filename", "linenum", (F.col("at") - F.col("offset")).alias("start"))
    is_there = F.array_join(F.slice("words", F.col("start") + 1, F.col("n_words")), " ") == F.col("phrase")
    found = (
        candidates.where("start >= 0")
        .join(stored, ["filename", "linenum"])
        .where(is_there)
        .groupBy("phrase", "filename", "linenum")
        .agg(F.min("start").cast("bigint").alias("word_pos"))
    )
    return asked.select(*kept, "phrase").join(found, "phrase").drop("phrase")


def keywords(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each document with the largest score: how often it holds the word, times ln(documents / documents with the word).

    Words that all documents hold are left out; of equal scores the smaller word counts.
    """
    per_file = cut_lineage(word_entries(rows).groupBy("filename", "word").agg(F.sum("n_times").alias("n_times")))
    n_documents = per_file.select("filename").distinct().count()
    spread = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") < n_documents)
    # A word that very many documents hold is spread over blocks of documents.
    known = join_per_key(per_file, spread, ["word"], F.pmod(F.xxhash64("filename"), F.lit(256)))
    score = F.round(F.col("n_times") * F.log(F.lit(float(n_documents)) / F.col("n_files")), 6)
    best = Window.partitionBy("filename").orderBy(F.desc("score"), "word")
    ranked = known.withColumn("score", score).withColumn("rank", F.row_number().over(best).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("filename", "rank", "word", "n_times", "n_files", "score")
