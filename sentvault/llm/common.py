"""What several operators of this package share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentvault.session import fresh_dir

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it back.

    Cuts the lineage: a later loss of an executor repeats none of the work
    before this point, and several readers do not compute ``df`` twice.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value, body):
    """``body(value)`` with ``value`` computed once, for use inside one row's expression."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_or_empty(name: str = "text"):
    return F.coalesce(F.col(name).cast("string"), F.lit(""))
