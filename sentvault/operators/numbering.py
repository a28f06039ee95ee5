"""Gapless numbering in reading order without putting a whole document in one task.

A document's lines are ordered by (file path, position in file).  Numbering its
sentences needs, for every line, the number of sentences on all earlier lines:
a running sum.  A window over the whole document would run in one task, and
one document may hold a large share of all input, so the sum is built in
levels whose groups have a proven size bound:

1. lines, grouped by (document, file, position >> 16): at most 65,536 lines per
   group because positions are unique within a file;
2. those groups' totals, grouped by (document, file, position >> 32): at most
   65,536 rows each;
3. their totals per (document, file), at most one row per 2**32 positions;
4. file totals per document, one row per file, ordered by path.

Each level is a running sum over a table at least 65,536 times smaller than
the level below it (for dense positions), and the offsets are joined back down
on the block keys.  The block totals come from per-line sentence counts taken
in the scan (repeated rows are copies), so that pass shuffles keys and counts
only; the small block table is materialised once and feeds the upper levels.
The line text itself is shuffled once, by its level-1 block, and that
partitioning serves de-duplication, the line-level window and the join with
the offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentvault.session import cut_lineage

BLOCK_BITS = 16


def _exclusive_sums(df: DataFrame, part: list[str], order: list[str], weights: dict[str, str]) -> DataFrame:
    """Add, per weight, the sum of that weight over the earlier rows of the group."""
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    for out, weight in weights.items():
        df = df.withColumn(out, F.coalesce(F.sum(weight).over(w), F.lit(0)).cast("bigint"))
    return df


@dataclass
class Numbered:
    """Result of :func:`number_lines`."""

    lines: DataFrame
    """Distinct lines with ``sentences`` (array), ``n_sentences``, ``first_sentence``
    (number of the line's first sentence in its document) and ``line_no``."""

    files: DataFrame
    """One row per (call_id, file_path): ``n_lines``, ``n_sentences``,
    ``file_first_sentence`` and ``file_first_line`` within the document."""


def number_lines(
    lines: DataFrame,
    per_file: bool = False,
    calls: DataFrame | None = None,
    sentences_of=None,
    with_sentences: bool = True,
) -> Numbered:
    """Number the distinct lines of every call and their sentences in reading order.

    ``lines`` has ``call_id, file_path, line_start, value``; identical repeated
    rows are read once.  A call is one document whose files are read in binary
    path order (``per_file=False``), or each (call, file) is its own document
    numbered from 0 (``per_file=True``).  ``sentences_of`` maps the value column
    to an array of sentences (default: the period cut).

    ``calls``, when given, is one row per call_id with extra columns to attach
    (name, time); lines of calls missing from it are dropped.  It is joined to
    the small block-offset table, not to the lines, so a call holding a large
    share of all lines causes no skewed join.  With ``with_sentences=False``
    only line positions are computed and no line is cut.
    """
    if not with_sentences:
        # line positions only: every line counts as holding no sentences
        def sentences_of(_value):
            return F.array().cast("array<string>")

    elif sentences_of is None:
        from sentvault.functions.text import split_sentences as sentences_of

    doc = ["call_id", "file_path"] if per_file else ["call_id"]
    fk = ["call_id", "file_path"]
    b1, b2 = "_b1", "_b2"

    keyed = lines.select("call_id", "file_path", "line_start", "value").withColumn(
        b1, F.shiftright("line_start", BLOCK_BITS)
    )

    # Level 2: blocks of 2**16 positions, ordered within blocks of 2**32.  The
    # block table is small and feeds three levels, so it is materialised once.
    per_line = keyed.select(*fk, b1, "line_start", F.size(sentences_of(F.col("value"))).alias("_k"))
    blocks = cut_lineage(
        per_line.dropDuplicates(fk + [b1, "line_start"])
        .groupBy(*fk, b1)
        .agg(F.sum("_k").cast("bigint").alias("_ts"), F.count(F.lit(1)).alias("_tl"))
        .withColumn(b2, F.shiftright(b1, BLOCK_BITS))
    )
    blocks = _exclusive_sums(blocks, fk + [b2], [b1], {"_o1s": "_ts", "_o1l": "_tl"})

    # Level 3: blocks of 2**32 positions, ordered within their file.
    supers = blocks.groupBy(*fk, b2).agg(F.sum("_ts").alias("_ts2"), F.sum("_tl").alias("_tl2"))
    supers = _exclusive_sums(supers, fk, [b2], {"_o2s": "_ts2", "_o2l": "_tl2"})

    # Level 4: files, ordered by path within their call.
    files = supers.groupBy(*fk).agg(
        F.sum("_ts2").cast("bigint").alias("n_sentences"), F.sum("_tl2").cast("bigint").alias("n_lines")
    )
    if per_file:
        files = files.withColumn("file_first_sentence", F.lit(0).cast("bigint")).withColumn(
            "file_first_line", F.lit(0).cast("bigint")
        )
    else:
        files = _exclusive_sums(
            files, doc, ["file_path"], {"file_first_sentence": "n_sentences", "file_first_line": "n_lines"}
        )

    offsets = (
        blocks.select(*fk, b1, b2, "_o1s", "_o1l")
        .join(supers.select(*fk, b2, "_o2s", "_o2l"), fk + [b2])
        .join(files.select(*fk, "file_first_sentence", "file_first_line"), fk)
        .select(
            *fk,
            b1,
            (F.col("_o1s") + F.col("_o2s") + F.col("file_first_sentence")).alias("_off_s"),
            (F.col("_o1l") + F.col("_o2l") + F.col("file_first_line")).alias("_off_l"),
        )
    )
    if calls is not None:
        offsets = offsets.join(calls, "call_id")
        extra = [c for c in calls.columns if c != "call_id"]
    else:
        extra = []
    d = (
        keyed.repartition(*fk, b1)
        .dropDuplicates(fk + [b1, "line_start"])
        .withColumn("sentences", sentences_of(F.col("value")))
        .withColumn("n_sentences", F.size("sentences").cast("bigint"))
        .withColumn("_one", F.lit(1).cast("bigint"))
    )
    d = _exclusive_sums(d, fk + [b1], ["line_start"], {"_loc_s": "n_sentences", "_loc_l": "_one"})
    numbered = d.join(offsets, fk + [b1]).select(
        *extra,
        "call_id",
        "file_path",
        "line_start",
        "value",
        "sentences",
        "n_sentences",
        (F.col("_off_s") + F.col("_loc_s")).alias("first_sentence"),
        (F.col("_off_l") + F.col("_loc_l")).alias("line_no"),
    )
    return Numbered(lines=numbered, files=files)


def explode_sentences(numbered_lines: DataFrame, *keep: str) -> DataFrame:
    """One row per sentence: ``linenum`` = the line's first number + position."""
    return numbered_lines.select(
        *keep,
        F.posexplode("sentences").alias("_pos", "line"),
        "first_sentence",
    ).select(*keep, (F.col("first_sentence") + F.col("_pos")).alias("linenum"), "line")
