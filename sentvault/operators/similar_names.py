"""Nearest known names for unknown ones, up to two characters inserted, deleted or replaced.

Two names that near become equal when up to two characters are left out of each.  So
names meet by hashes of all their shortened forms, and only names that share one are
compared.  The forms grow with the square of a name's length, not with the number of names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def shortened(name: Column) -> Column:
    """Hashes of ``name`` and of all its forms with one or two characters left out."""
    part = lambda a, b: F.substr(name, a + 1, F.greatest(b - a, F.lit(0)))
    size = F.length(name)
    # Leaving out the place behind the end leaves the name as it is.
    places = F.sequence(F.lit(0), size)
    pairs = F.transform(places, lambda i: F.transform(
        F.sequence(i, size), lambda j: F.xxhash64(F.concat(part(F.lit(0), i), part(i + 1, j), part(F.greatest(i, j) + 1, size)))))
    return F.array_distinct(F.flatten(pairs))


def suggestions(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """``name, suggestion, distance``: the names of ``known`` nearest to each of ``wanted`` that is not among them.

    Both have one column ``name``.  Case does not count; all names at the smallest
    distance are given, none beyond MOST_EDITS.
    """
    known = known.where("name is not null").distinct()
    unknown = wanted.where("name is not null").distinct().join(known, "name", "left_anti")
    with_id = lambda df, low, id: df.withColumn(id, F.xxhash64(low))
    asked = with_id(unknown.select("name", F.lower("name").alias("low")), "low", "asked_id")
    stored = with_id(known.select(F.col("name").alias("suggestion"), F.lower("name").alias("stored_low")), "stored_low", "stored_id")
    # Names are small and their forms many, so names are dealt out by number: by their size they would go to few tasks.
    n_tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forms = lambda df, low, id: df.select(low, id).distinct().repartition(n_tasks, id).select(id, F.explode(shortened(F.col(low))).alias("form"))
    # The forms are hundreds of times the names, which Spark's size estimates do not see, so they must not be broadcast.
    met = forms(asked, "low", "asked_id").join(forms(stored, "stored_low", "stored_id").hint("merge"), "form").select("asked_id", "stored_id").distinct()
    near = met.join(asked, "asked_id").join(stored, "stored_id")
    near = near.withColumn("distance", F.levenshtein("low", "stored_low").cast("bigint")).where(F.col("distance") <= MOST_EDITS)
    nearest = near.groupBy("name").agg(F.min("distance").alias("distance"))
    return near.join(nearest, ["name", "distance"]).select("name", "suggestion", "distance")
