"""Reports over the store and the landed input: statistics, integrity and hygiene.

All reports are aggregations with partial (map-side) combining.  Top-k
reports use Spark's ordered limit, which keeps k rows per partition before a
final merge.  Per-document reports that need order (first rows, rebuilt
text) work in two steps over blocks of line numbers, so no task has to hold
a whole document's rows in one window or list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentvault.operators.ingest import LINE_KEY, distinct_calls, line_block
from sentvault.operators.skew import join_per_key

TEXT_BLOCK_BITS = 12


def document_stats(rows: DataFrame) -> DataFrame:
    """Per filename: rows, number range, numbers missing inside it, empty and null lines, characters."""
    line = F.col("line")
    return rows.groupBy("filename").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("linenum").alias("min_linenum"),
        F.max("linenum").alias("max_linenum"),
        F.sum(F.when(line == "", 1).otherwise(0)).cast("bigint").alias("n_empty"),
        F.sum(F.when(line.isNull(), 1).otherwise(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.length(line)), F.lit(0)).cast("bigint").alias("n_chars"),
    ).select(
        "filename",
        "n_rows",
        "min_linenum",
        "max_linenum",
        (F.col("max_linenum") - F.col("min_linenum") + 1 - F.col("n_rows")).alias("n_missing"),
        "n_empty",
        "n_null",
        "n_chars",
    )


def integrity_violations(rows: DataFrame) -> DataFrame:
    """Documents whose numbering does not run 0..n-1 or whose lines are null or hold a period."""
    ln, line = F.col("linenum"), F.col("line")
    per_doc = rows.groupBy("filename").agg(
        F.min(ln).alias("_min"),
        F.max(ln).alias("_max"),
        F.sum(F.when(ln >= 0, 1).otherwise(0)).cast("bigint").alias("_nonneg"),
        F.sum(F.when(ln < 0, 1).otherwise(0)).cast("bigint").alias("n_negative"),
        F.sum(F.when(line.isNull(), 1).otherwise(0)).cast("bigint").alias("n_null_lines"),
        F.sum(F.when(line.contains("."), 1).otherwise(0)).cast("bigint").alias("n_period_lines"),
    )
    n_missing = F.when(F.col("_max") >= 0, F.col("_max") + 1 - F.col("_nonneg")).otherwise(F.lit(0)).cast("bigint")
    out = per_doc.select(
        "filename",
        (F.col("_min") == 0).alias("starts_at_zero"),
        n_missing.alias("n_missing"),
        "n_negative",
        "n_null_lines",
        "n_period_lines",
    )
    return out.where(
        ~F.col("starts_at_zero")
        | (F.col("n_missing") > 0)
        | (F.col("n_negative") > 0)
        | (F.col("n_null_lines") > 0)
        | (F.col("n_period_lines") > 0)
    )


def clean_name(name) -> F.Column:
    """Light cleaning of a document name, for finding look-alike names.

    Trim Unicode white space at both ends, drop leading ``./`` repeatedly,
    collapse runs of ``/`` to one, then lower-case.
    """
    trimmed = F.regexp_replace(name, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    no_dot = F.regexp_replace(trimmed, r"^(\./)+", "")
    return F.lower(F.regexp_replace(no_dot, "/+", "/"))


def alias_names(stored: DataFrame, calls: DataFrame) -> DataFrame:
    """Distinct names (stored or ingested) that share a cleaned form with another name."""
    s = stored.select(F.col("filename").alias("name")).distinct().withColumn("_s", F.lit(True))
    c = calls.select(F.col("name_arg").alias("name")).distinct().withColumn("_c", F.lit(True))
    names = s.join(c, "name", "full").select(
        "name",
        F.when(F.col("_s") & F.col("_c"), "both").when(F.col("_s"), "store").otherwise("call").alias("source"),
        clean_name(F.col("name")).alias("cleaned"),
    )
    variants = (
        names.groupBy("cleaned").agg(F.count(F.lit(1)).cast("bigint").alias("n_variants")).where("n_variants >= 2")
    )
    return names.join(variants, "cleaned").select("cleaned", "name", "source", "n_variants")


def longest_sentences(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` longest non-null lines in code points, ties by filename then linenum."""
    ranked = (
        rows.where(F.col("line").isNotNull())
        .select("filename", "linenum", F.length("line").cast("bigint").alias("n_chars"))
        .orderBy(F.desc("n_chars"), "filename", "linenum")
        .limit(k)
    )
    w = Window.orderBy(F.desc("n_chars"), "filename", "linenum")
    return ranked.select(F.row_number().over(w).cast("bigint").alias("rank"), "filename", "linenum", "n_chars")


def frequent_lines(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null line texts with rows and distinct files."""
    counted = (
        rows.where(F.col("line").isNotNull())
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("filename").alias("n_files"))
        .orderBy(F.desc("n_rows"), "line")
        .limit(k)
    )
    w = Window.orderBy(F.desc("n_rows"), "line")
    return counted.select(F.row_number().over(w).cast("bigint").alias("rank"), "line", "n_rows", "n_files")


def length_stats(rows: DataFrame) -> DataFrame:
    """Per filename with a non-null line: count, shortest, longest and mean length."""
    n = F.length("line")
    return (
        rows.where(F.col("line").isNotNull())
        .groupBy("filename")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min(n).cast("bigint").alias("min_chars"),
            F.max(n).cast("bigint").alias("max_chars"),
            F.avg(n).cast("double").alias("mean_chars"),
        )
    )


def rebuild_text(rows: DataFrame) -> DataFrame:
    """Each document's lines joined with '.' in linenum order (null as empty).

    Lines are first joined within blocks of 4,096 numbers, then the block
    texts are joined in block order, so the last step handles one row per
    block rather than one per line.
    """
    blk = F.shiftright("linenum", TEXT_BLOCK_BITS)
    parts = rows.groupBy("filename", blk.alias("_blk")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.struct("linenum", F.coalesce("line", F.lit("")).alias("l")))).alias("_a"),
    ).select("filename", "_blk", "_n", F.array_join(F.transform("_a", lambda x: x["l"]), ".").alias("_t"))
    return parts.groupBy("filename").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.array_sort(F.collect_list(F.struct("_blk", "_t"))).alias("_a"),
    ).select("filename", "n_rows", F.array_join(F.transform("_a", lambda x: x["_t"]), ".").alias("text"))


def replacement_char_files(lines: DataFrame) -> DataFrame:
    """Per (call, file) with a line holding U+FFFD: distinct lines and lines holding it."""
    # copies are identical, so the flag is computed before de-duplication and the text is not shuffled
    flagged = lines.select(*LINE_KEY, F.col("value").contains("\ufffd").alias("_bad")).dropDuplicates(LINE_KEY)
    per_file = flagged.groupBy("call_id", "file_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.when(F.col("_bad"), 1).otherwise(0)).cast("bigint").alias("n_bad_lines")
    )
    return per_file.where(F.col("n_bad_lines") > 0)


def orphan_lines(lines: DataFrame, calls: DataFrame) -> DataFrame:
    """Landed lines whose call is not known.

    The known calls are attached per (file, 2**16-position) block of lines, so
    a call holding many lines does not meet all of them in one task.
    """
    known = calls.select("call_id").distinct().withColumn("_known", F.lit(True))
    return join_per_key(lines, known, ["call_id"], line_block(), "left").where(F.col("_known").isNull()).drop("_known")


def input_hygiene(lines: DataFrame, calls: DataFrame) -> DataFrame:
    """Per call id with a problem: orphan lines, repeated call rows, repeated line rows."""
    extra_lines = (
        lines.groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("call_id")
        .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("extra_line_rows"))
    )
    call_rows = calls.groupBy("call_id").agg((F.count(F.lit(1)) - 1).cast("bigint").alias("extra_call_rows"))
    both = extra_lines.join(call_rows, "call_id", "full")
    out = both.select(
        "call_id",
        (F.col("extra_call_rows").isNull()).alias("orphan"),
        F.coalesce("extra_call_rows", F.lit(0)).cast("bigint").alias("extra_call_rows"),
        F.coalesce("extra_line_rows", F.lit(0)).cast("bigint").alias("extra_line_rows"),
    )
    return out.where(F.col("orphan") | (F.col("extra_call_rows") > 0) | (F.col("extra_line_rows") > 0))


def _hour(ts: str) -> F.Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(3_600_000_000)).cast("bigint")


def _with_places(c: DataFrame) -> DataFrame:
    """``c`` with ``place``, the number of calls up to and with ``called``'s first, and ``n_bits``, enough for all places.

    Equal times share a place.  Calls are ranked within about an hour each; only
    the hours themselves are added up in one window.
    """
    timed = c.where("called is not null and landed is not null").withColumn("called_hour", F.shiftright("called", 32))
    by_hour = Window.orderBy("called_hour")
    hours = timed.groupBy("called_hour").agg(F.count(F.lit(1)).alias("n")).select(
        "called_hour",
        F.coalesce(F.sum("n").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n_before"),
        F.length(F.bin(F.sum("n").over(by_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))).alias("n_bits"),
    )
    within = F.rank().over(Window.partitionBy("called_hour").orderBy("called"))
    return timed.withColumn("within", within).join(hours, "called_hour").select(
        "call_id", "landed", (F.col("n_before") + F.col("within")).alias("place"), "n_bits"
    )


def _landed_before(c: DataFrame) -> DataFrame:
    """Per call_id with any: n, the calls with a greater ``called`` and a smaller ``landed``.

    Calls are placed by their call time, and two places first differ at one highest
    bit.  So for each bit the calls are grouped by the bits above it, and each call
    with a 0 there counts those with a 1 that landed before it.  These are running
    sums over landing time: within about a second, over the seconds of about an hour,
    and over hours, so that no window holds all calls of a group.

    The rows for each bit are many times the calls, which Spark's size estimates do
    not see; the merge hints keep it from sending them to every task by way of the driver.
    """
    bit = F.explode(F.sequence(F.lit(0), F.col("n_bits") - 1)).alias("bit")
    points = _with_places(c).select("call_id", "place", "landed", F.shiftright("landed", 20).alias("second"), bit).select(
        "call_id",
        "landed",
        "second",
        "bit",
        F.call_function("shiftright", F.col("place"), F.col("bit") + 1).alias("above"),
        F.call_function("shiftright", F.col("place"), F.col("bit")).bitwiseAND(F.lit(1).cast("bigint")).alias("later"),
    )
    group = ["bit", "above"]

    def before(amount: str, keys: list[str], order: str) -> F.Column:
        earlier = Window.partitionBy(*group, *keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(amount).over(earlier), F.lit(0))

    seconds = points.groupBy(*group, "second").agg(F.sum("later").alias("later")).withColumn("hour", F.shiftright("second", 12))
    hours = seconds.groupBy(*group, "hour").agg(F.sum("later").alias("later")).select(*group, "hour", before("later", [], "hour").alias("in_hours"))
    seconds = seconds.withColumn("in_seconds", before("later", ["hour"], "second")).join(hours.hint("merge"), [*group, "hour"])
    counted = (
        points.withColumn("within", before("later", ["second"], "landed"))
        .where("later = 0")
        .join(seconds.select(*group, "second", "in_seconds", "in_hours").hint("merge"), [*group, "second"])
    )
    return counted.groupBy("call_id").agg(F.sum(F.col("within") + F.col("in_seconds") + F.col("in_hours")).alias("n")).where("n > 0")


def overtaken_calls(calls: DataFrame) -> DataFrame:
    """Calls C overtaken by some D: D.called_at > C.called_at and D.landed_at < C.landed_at.

    Counted exactly without forming pairs, see :func:`_landed_before`.

    ``same_name`` asks whether the earliest landing among the name's calls
    issued after C is before C's landing: a running minimum inside C's
    (name, called hour) group, and one over the name's per-hour minima.
    """
    c = distinct_calls(calls).select("call_id", "name_arg", "called_at", "landed_at", _hour("called_at").alias("ch"))
    overtaking = _landed_before(
        c.select("call_id", F.unix_micros("called_at").alias("called"), F.unix_micros("landed_at").alias("landed"))
    )
    # earliest landing among the name's calls issued later: within the same
    # called hour exactly, and over later hours from per-hour minima
    later_in_hour = (
        Window.partitionBy("name_arg", "ch").orderBy(F.unix_micros("called_at")).rangeBetween(1, Window.unboundedFollowing)
    )
    hours = c.groupBy("name_arg", "ch").agg(F.min("landed_at").alias("_hour_min"))
    later_hours = Window.partitionBy("name_arg").orderBy("ch").rowsBetween(1, Window.unboundedFollowing)
    hours = hours.select("name_arg", "ch", F.min("_hour_min").over(later_hours).alias("_later_hours"))
    first_after = F.least(F.col("_in_hour"), F.col("_later_hours"))
    named = (
        c.withColumn("_in_hour", F.min("landed_at").over(later_in_hour))
        .join(hours.hint("merge"), ["name_arg", "ch"])
        .select("call_id", F.coalesce(first_after < F.col("landed_at"), F.lit(False)).alias("same_name"))
    )
    return (
        c.join(overtaking.hint("merge"), "call_id")
        .join(named.hint("merge"), "call_id", "left")
        .select("call_id", "name_arg", "called_at", "landed_at", F.col("n").cast("bigint").alias("n_overtaking"), "same_name")
    )
