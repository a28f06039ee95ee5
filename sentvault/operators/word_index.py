"""A word index over stored sentences: which rows hold a word, and how often.

A word is a longest run of Unicode letters, marks and numbers, lower-cased after
it is cut out.  The index is a Parquet table in folders by word hash, its files
sorted by word, so finding one word reads one folder and there only the row groups
that may hold it.  A word that very many rows hold is spread over several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{N}]+"
INDEX_SCHEMA = "word string, filename string, linenum bigint, n_times bigint, part int"
PARTS = 64


def _part(word: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(parts)).cast("int")


def words_in(line: Column) -> Column:
    """The words of a line in their order, lower-cased; null for a null line."""
    return F.transform(F.regexp_extract_all(line, F.lit(WORD), F.lit(0)), F.lower)


def word_entries(rows: DataFrame) -> DataFrame:
    """``word, filename, linenum, n_times``: one row per word of each row; rows without words give none.

    Words are counted inside their row: sorted, equal ones stand together, and
    the distance from one word's first place to the next word's is its count.
    """
    sorted_words = rows.select("filename", "linenum", F.array_sort(words_in(F.col("line"))).alias("_w")).where(F.size("_w") > 0)
    is_first = lambda i: (i == 0) | (F.get("_w", i) != F.get("_w", i - 1))
    firsts = sorted_words.withColumn("_at", F.filter(F.sequence(F.lit(0), F.size("_w") - 1), is_first))
    nexts = F.concat(F.slice("_at", F.lit(2), F.size("_at")), F.array(F.size("_w")))
    counted = F.zip_with("_at", nexts, lambda i, j: F.struct(F.get("_w", i).alias("word"), (j - i).cast("bigint").alias("n_times")))
    return firsts.select("filename", "linenum", F.explode(counted).alias("_e")).select("_e.word", "filename", "linenum", "_e.n_times")


def write_index(rows: DataFrame, path: str, parts: int = PARTS) -> None:
    """Index the words of ``rows`` into a new folder ``path``."""
    entries = word_entries(rows).withColumn("part", _part(F.col("word"), parts))
    order = ["part", "word", "filename", "linenum"]
    entries.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("part").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path).drop("part")


def find_word(spark: SparkSession, path: str, word: str, parts: int = PARTS) -> DataFrame:
    """The index rows of one word, in any case; ``parts`` is what the index was written with."""
    wanted = F.lower(F.lit(word))
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)
    return index.where((F.col("part") == _part(wanted, parts)) & (F.col("word") == wanted)).drop("part")
