"""The four store commands as functions: ingest a path, fetch a row, a range or a file.

They work on a :class:`~sentvault.sources.store.SentenceStore` and read only
the bucket that holds the asked filename.  Only :func:`fetch_row` returns a
Python value (one rendered string); the others return DataFrames, so the
caller decides whether to collect, count, show or write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sentvault.operators import lookup
from sentvault.sources.store import SentenceStore
from sentvault.sources.text_files import ingest_files


def ingest(store: SentenceStore, path: str, per_file: bool = False, name: str | None = None) -> int:
    """Cut the text files at ``path`` into sentences, upsert them, return the sentence count.

    The document is named by ``path`` exactly as given (or ``name``); a folder
    or glob is one document unless ``per_file``.
    """
    return ingest_files(store, path, per_file=per_file, name=name)


def fetch_row(store: SentenceStore, filename: str, linenum: int) -> str | None:
    """The rendered row ``filename linenum line``, or None when it is not stored."""
    hit = lookup.first_match(store.scan(filename), filename, linenum).first()
    return None if hit is None else hit["rendered"]


def fetch_range(store: SentenceStore, filename: str, start: int, stop: int) -> DataFrame:
    """Rows of ``filename`` with start <= linenum <= stop, keyed by their rendering, in order."""
    return lookup.between(store.scan(filename), filename, start, stop)


def fetch_file(store: SentenceStore, filename: str) -> DataFrame:
    """Every row of ``filename`` in linenum order."""
    return lookup.file_rows(store.scan(filename), filename)
