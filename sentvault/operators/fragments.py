"""Words found only inside longer stored words.

Stored words are indexed by every one, two and three characters in a row.  A fragment is
looked up by the part of it that fewest stored words hold, and the words found are then
compared in full.  Only the list of distinct words is searched; rows come in at the end.
A row's fragments are gathered as one list before they are counted, so what is shuffled
grows with the rows, not with the fragments that each of them holds.  The gathered lists
are far larger than the rows that are read for them, so the number of tasks follows from
the fragments to be gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentvault.operators.skew import join_per_key
from sentvault.operators.word_index import words_in
from sentvault.session import cut_lineage, fresh_dir

#: A word that very many rows hold is joined in as many parts.
WORD_PARTS = 16
#: Rows of a document are gathered in blocks of 1,024 numbers.
BLOCK_BITS = 10
#: A task gathers about so many fragments, counted for each word of a row.
TASK_FRAGMENTS = 1 << 20


def _parts(word: Column, size: int) -> Column:
    """All runs of ``size`` characters of a word, overlapping ones too."""
    return F.regexp_extract_all(word, F.lit("(?=(" + "." * size + "))"), F.lit(1))


def fragments(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``fragment, n_rows, first_filename, first_linenum``: words of ``texts`` that rows hold only inside longer words.

    ``texts`` has a column ``body``.  A word that is itself a word of any row is no
    fragment.  ``n_rows`` counts the rows that hold the fragment, and the first of
    them by filename and number is named.  Null texts and lines have no words.
    """
    words = F.array_distinct(words_in(F.col("line"))).alias("words")
    in_rows = cut_lineage(rows.select("filename", "linenum", words).where(F.size("words") > 0))
    stored = cut_lineage(in_rows.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_rows")))
    asked = texts.select(F.explode(words_in(F.col("body"))).alias("word")).distinct()
    asked = cut_lineage(asked.join(stored, "word", "left_anti").withColumnRenamed("word", "fragment"))
    size = F.length("fragment")
    own = F.when(size < 3, F.array("fragment")).otherwise(_parts(F.col("fragment"), 3))
    wanted = asked.select("fragment", F.explode(F.array_distinct(own)).alias("part"))
    held = stored.select("word", "n_rows", F.explode(F.array_distinct(F.concat(*[_parts(F.col("word"), n) for n in (1, 2, 3)]))).alias("part"))
    held = cut_lineage(held.join(wanted.select("part").distinct(), "part", "left_semi"))
    counts = held.groupBy("part").agg(F.count(F.lit(1)).alias("n_words"))
    rarest = wanted.join(counts, "part").groupBy("fragment").agg(F.min_by("part", F.struct("n_words", "part")).alias("part"))
    inside = join_per_key(held, rarest, ["part"], F.pmod(F.xxhash64("word"), F.lit(256))).where(F.contains("word", "fragment"))
    by_word = inside.groupBy("word", "n_rows").agg(F.collect_set("fragment").alias("fragments"))
    held_by_rows = _fragments_of_rows(in_rows, by_word)
    found = held_by_rows.select(F.explode("fragments").alias("fragment"), "filename", "block", "linenum")
    # Counted by block of a document first: numbers are summed up without sorting every row of every fragment.
    in_blocks = found.groupBy("fragment", "filename", "block").agg(F.count(F.lit(1)).alias("n_rows"), F.min("linenum").alias("linenum"))
    first = F.min(F.struct("filename", "linenum"))
    return in_blocks.groupBy("fragment").agg(F.sum("n_rows").alias("n_rows"), first.alias("first")).select(
        "fragment", "n_rows", F.col("first.filename").alias("first_filename"), F.col("first.linenum").alias("first_linenum")
    )


def _fragments_of_rows(in_rows: DataFrame, by_word: DataFrame) -> DataFrame:
    """``filename, block, linenum, fragments``: each fragment once for a row, however many of its words hold it.

    ``by_word`` has the ``fragments`` of a ``word`` and the ``n_rows`` that hold the word.
    """
    # Written as a table, so that its size is known: a small one is joined where the rows are.
    path = fresh_dir(in_rows.sparkSession, "fragments-by-word")
    by_word.write.parquet(path)
    by_word = in_rows.sparkSession.read.schema(by_word.schema).parquet(path)
    n_gathered = by_word.agg(F.sum(F.col("n_rows") * F.size("fragments")).alias("n")).first()["n"] or 0
    tasks = max(-(-n_gathered // TASK_FRAGMENTS), in_rows.sparkSession.sparkContext.defaultParallelism)
    by_word = by_word.select("word", "fragments").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(WORD_PARTS - 1))))
    part = F.pmod(F.xxhash64("filename", "linenum"), F.lit(WORD_PARTS)).cast("int").alias("part")
    row = ["filename", "block", "linenum"]
    placed = in_rows.withColumn("block", F.shiftright("linenum", BLOCK_BITS)).repartition(tasks, "filename", "block")
    entries = placed.select(*row, F.explode("words").alias("word"), part)
    met = entries.join(by_word, ["word", "part"]).groupBy(*row).agg(F.collect_list("fragments").alias("lists"))
    return met.select(*row, F.array_distinct(F.flatten("lists")).alias("fragments"))
