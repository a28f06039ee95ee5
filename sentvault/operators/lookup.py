"""Lookups against a sentence table: single lookups and whole batches of requests.

Single lookups (one name, one number or range) are filters on the scan; the
store adds its bucket pruning and Parquet pushes the filters into the scan.

A batch of requests is a join.  Names are matched exactly (case, spaces,
``./`` and slashes count).  Point requests are an equi-join on the full key.
Range and whole-file requests are range joins: each request is clipped to its
document's stored number range and matched with the stored buckets of 1,024
numbers it covers, which are equi-joined to the rows on (filename, bucket), with
the exact bounds applied after the join.  A request therefore meets only the
rows of the buckets it covers, never every row of its document.  Covered buckets
are found through ranges of a power of two of them, so a request costs as much as
the rows stored between its bounds, however far apart these are.  Requests that
cover the same range are gathered in groups.  A group meets each of its buckets once,
as one row with both lists, and answers are formed only after that.  So what is
shuffled does not grow with the answers, and many requests for one large document
spread over its buckets times their groups instead of a handful of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentvault.functions.text import parse_long, render
from sentvault.operators.skew import join_per_key
from sentvault.session import cut_lineage

RANGE_BUCKET_BITS = 10
REQUESTS_PER_GROUP = 1024
REQUEST_BLOCK_BITS = 10
NODE_PART_BITS = 8
#: Answers that one task forms, about.  Those of a large document then come from few enough of its rows
#: for a columnar file to hold the text of each row once.
ANSWERS_PER_TASK = 1 << 23
#: Requests whose answers stand together for each row; short lists repeat often enough to compress well.
REQUESTS_PER_RUN = 128
#: A range of 2**_level buckets of a document, the _node-th from number 0.
NODE = ["filename", "_level", "_node"]
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def _request_block() -> Column:
    """Requests are grouped in blocks of 1,024 ids when joined to per-name
    tables, so a name asked for by many requests spreads over many tasks."""
    return F.shiftright(F.col("request_id"), REQUEST_BLOCK_BITS)


def _long(v: int) -> Column:
    return F.lit(v).cast("bigint")


# -- single lookups -------------------------------------------------------------


def file_rows(rows: DataFrame, filename: str) -> DataFrame:
    """All rows of one file, by ascending linenum."""
    return rows.where(F.col("filename") == F.lit(filename)).orderBy("linenum")


def point(rows: DataFrame, filename: str, linenum: int) -> DataFrame:
    """The row at (filename, linenum), rendered; zero or one row."""
    return (
        rows.where((F.col("filename") == F.lit(filename)) & (F.col("linenum") == _long(linenum)))
        .select("filename", "linenum", "line", render().alias("rendered"))
    )


def between(rows: DataFrame, filename: str, start: int, stop: int) -> DataFrame:
    """Rows of one file with start <= linenum <= stop, keyed by their rendered form."""
    return (
        rows.where(
            (F.col("filename") == F.lit(filename))
            & (F.col("linenum") >= _long(start))
            & (F.col("linenum") <= _long(stop))
        )
        .select(render().alias("row_key"), "filename", "linenum", "line")
        .orderBy("linenum")
    )


def first_match(rows: DataFrame, filename: str, linenum: int) -> DataFrame:
    """The point lookup's hit as one rendered string, or no row.  The key is unique."""
    return point(rows, filename, linenum).select("rendered").limit(1)


def key_by_rendered(rows: DataFrame) -> DataFrame:
    """Every row with its rendered form as a key, not grouped."""
    return rows.select(render().alias("row_key"), "filename", "linenum", "line")


# -- request batches ------------------------------------------------------------


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse raw command-line requests.

    ``kind`` is point (command ``2``, needs arg1), range (``3``, needs arg1
    and arg2) or file (``4``).  ``reason`` is the first failed check:
    ``bad_command``, ``no_name`` or ``bad_number``; ``valid`` when there is
    none.  ``start``/``stop`` are the parsed bounds (a point's stop is its
    start).  Keeps ``name`` and ``asked_at`` for the lookups that follow.
    """
    cmd = F.col("command")
    kind = (
        F.when(cmd == "2", "point").when(cmd == "3", "range").when(cmd == "4", "file")
    )
    a1, a2 = parse_long(F.col("arg1")), parse_long(F.col("arg2"))
    parsed = requests.select(
        "request_id", "name", "asked_at", kind.alias("kind"), a1.alias("_a1"), a2.alias("_a2")
    )
    k = F.col("kind")
    reason = (
        F.when(k.isNull(), "bad_command")
        .when(F.col("name").isNull(), "no_name")
        .when((k == "point") & F.col("_a1").isNull(), "bad_number")
        .when((k == "range") & (F.col("_a1").isNull() | F.col("_a2").isNull()), "bad_number")
    )
    valid = F.col("reason").isNull()
    return parsed.withColumn("reason", reason).select(
        "request_id",
        "kind",
        F.when(valid & k.isin("point", "range"), F.col("_a1")).alias("start"),
        F.when(valid & (k == "range"), F.col("_a2")).when(valid & (k == "point"), F.col("_a1")).alias("stop"),
        valid.alias("valid"),
        "reason",
        "name",
        "asked_at",
    )


def stored_buckets(rows: DataFrame) -> DataFrame:
    """Per bucket of 1,024 numbers that ``rows`` holds: its smallest and largest linenum and its row count.

    Read from the rows once and kept, as all planning of a batch of lookups starts from it.
    """
    buckets = rows.groupBy("filename", _bucket("linenum").alias("_bk"))
    return cut_lineage(buckets.agg(F.min("linenum").alias("min_linenum"), F.max("linenum").alias("max_linenum"), F.count(F.lit(1)).alias("_n")))


def _extents(buckets: DataFrame) -> DataFrame:
    """Per stored filename: smallest and largest linenum and row count."""
    return buckets.groupBy("filename").agg(
        F.min("min_linenum").alias("min_linenum"), F.max("max_linenum").alias("max_linenum"), F.sum("_n").alias("n_rows")
    )


def _point_answers(valid: DataFrame, rows: DataFrame) -> DataFrame:
    reqs = valid.where(F.col("kind") == "point").select(
        "request_id", F.col("name").alias("filename"), F.col("start").alias("linenum")
    )
    return reqs.join(rows, ["filename", "linenum"]).select("request_id", "filename", "linenum", "line")


def _intervals(valid: DataFrame) -> DataFrame:
    """Range and whole-file requests as ``request_id, filename, lo, hi``."""
    return valid.where(F.col("kind").isin("range", "file")).select(
        "request_id",
        F.col("name").alias("filename"),
        F.when(F.col("kind") == "file", _long(LONG_MIN)).otherwise(F.col("start")).alias("lo"),
        F.when(F.col("kind") == "file", _long(LONG_MAX)).otherwise(F.col("stop")).alias("hi"),
    )


def _bucket(number: str) -> Column:
    return F.shiftright(number, RANGE_BUCKET_BITS)


def _clipped(reqs: DataFrame, extents: DataFrame) -> DataFrame:
    """``reqs`` cut to the numbers stored of their documents; those outside are dropped."""
    return (
        join_per_key(
            reqs.where(F.col("lo") <= F.col("hi")), extents.select("filename", "min_linenum", "max_linenum"), ["filename"], _request_block()
        )
        .select(
            "request_id",
            "filename",
            F.greatest("lo", "min_linenum").alias("lo"),
            F.least("hi", "max_linenum").alias("hi"),
        )
        .where(F.col("lo") <= F.col("hi"))
    )


def _largest_level(n_buckets: Column) -> Column:
    """The largest k with 2**k <= ``n_buckets``."""
    return F.length(F.bin(n_buckets)) - 1


def _nodes(buckets: DataFrame, extents: DataFrame) -> DataFrame:
    """``buckets`` (filename, _bk, ...) once for each power-of-two range that holds them, up to their document's size."""
    levels = extents.select("filename", _largest_level(_bucket("max_linenum") - _bucket("min_linenum") + 1).alias("_levels"))
    return (
        join_per_key(buckets, levels, ["filename"], F.shiftright("_bk", 10))
        .withColumn("_level", F.explode(F.sequence(F.lit(0), F.col("_levels"))))
        .withColumn("_node", F.call_function("shiftright", F.col("_bk"), F.col("_level")))
        .drop("_levels")
    )


def _covering(reqs: DataFrame, first: Column, last: Column) -> DataFrame:
    """``reqs`` once for each of the fewest power-of-two ranges that make up the buckets ``first`` to ``last``."""

    def at_level(level: Column) -> Column:
        # Whole ranges of this level lie from begin up to end; an odd one at either side has no larger range inside.
        begin = F.negative(F.call_function("shiftright", F.negative(first), level))
        end = F.call_function("shiftright", last + 1, level)
        odd = lambda x: (begin < end) & (x.bitwiseAND(F.lit(1).cast("bigint")) == 1)
        node = lambda n: F.struct(level.alias("level"), n.alias("node"))
        return F.array(F.when(odd(begin), node(begin)), F.when(odd(end), node(end - 1)))

    levels = F.sequence(F.lit(0), _largest_level(F.greatest(last - first + 1, _long(1))))
    ranges = F.filter(F.flatten(F.transform(levels, at_level)), lambda r: r.isNotNull())
    return reqs.withColumn("_r", F.explode(ranges)).select(
        "request_id", "filename", "lo", "hi", F.col("_r.level").alias("_level"), F.col("_r.node").alias("_node")
    )


def passages(reqs: DataFrame, rows: DataFrame, buckets: DataFrame | None = None, in_order: bool = False) -> DataFrame:
    """Rows of ``filename`` from ``lo`` to ``hi``, both included, for each of ``reqs`` (with a ``request_id``).

    A request with a null name or bound, or with ``lo`` above ``hi``, matches nothing.
    ``buckets`` are the :func:`stored_buckets` of ``rows``, where they are known already.
    The rows are read twice at most: for their buckets, and for the answers.
    With ``in_order`` the rows of a request come by ascending linenum; between them
    there may be rows of other requests.
    """
    return formed_answers(_met_passages(reqs, rows, buckets, in_order))


def _met_passages(reqs: DataFrame, rows: DataFrame, buckets: DataFrame | None, in_order: bool) -> DataFrame:
    """``filename, _asked, _rows``: some rows of a document, and requests that each ask for some of them."""
    if buckets is None:
        buckets = stored_buckets(rows)
    extents = _extents(buckets)
    clipped = _clipped(reqs, extents)
    # A range of many buckets is dealt over parts, so that no task holds all buckets of a large document.
    parts = F.call_function("shiftleft", F.lit(1), F.least(F.greatest(F.col("_level") - 10, F.lit(0)), F.lit(NODE_PART_BITS)))
    first_bk, last_bk = _bucket("min_linenum"), _bucket("max_linenum")
    sizes = extents.select("filename", first_bk.alias("_first_bk"), (last_bk - first_bk + 1).alias("_n_bk"))
    placed = join_per_key(buckets.select("filename", "_bk"), sizes, ["filename"], F.shiftright("_bk", 10))
    nodes = _nodes(placed, extents).withColumn("_part", F.pmod(F.xxhash64("_bk"), parts).cast("int"))
    pieces = cut_lineage(_covering(clipped, _bucket("lo"), _bucket("hi")).withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))))
    node = [*NODE, "_part"]
    counts = pieces.groupBy(*node).agg(F.ceil(F.count(F.lit(1)) / F.lit(REQUESTS_PER_GROUP)).alias("_n_groups"))
    counts = counts.join(pieces.groupBy("filename").agg(F.count(F.lit(1)).alias("_n_asked")), "filename")
    group = F.pmod(F.xxhash64("request_id", "lo", "hi"), F.col("_n_groups")).alias("_group")
    groups = join_per_key(pieces, counts, node, _request_block()).groupBy(*node, group).agg(
        F.min("lo").alias("_first"),
        F.max("hi").alias("_last"),
        F.max("_n_asked").alias("_n_asked"),
        F.collect_list(F.struct("request_id", "lo", "hi")).alias("_asked"),
    )
    wanted = cut_lineage(join_per_key(groups, nodes, node, F.col("_group")))
    stored = rows.groupBy("filename", _bucket("linenum").alias("_bk")).agg(
        F.array_sort(F.collect_list(F.struct("linenum", "line"))).alias("_rows")
    )
    asked_rows = F.filter("_rows", lambda r: r["linenum"].between(F.col("_first"), F.col("_last")))
    met = join_per_key(wanted, stored, ["filename", "_bk"], F.col("_group")).withColumn("_rows", asked_rows)
    # Few small rows make very many answers, so they are dealt out by number: by their size they would go to few tasks.
    key, n_tasks = ["filename", "_bk", "_level", "_node", "_group"], _answering_tasks(wanted)
    # The rows that most requests ask for come first in a task: a columnar file stops listing the different
    # texts once they are many, and then writes the text again for each answer.
    often_first = [F.desc("_n_asked"), "filename", "_bk"]
    if in_order:
        # Each document's buckets are laid out from 0 to 1, so that a large one spreads over all tasks.  A request
        # is in one group of each bucket, and the shift by less than one bucket keeps its buckets in order.
        shift = F.pmod(F.xxhash64(*key), F.lit(1024)) / F.lit(1024)
        met = met.withColumn("_place", (F.col("_bk") - F.col("_first_bk") + shift) / F.col("_n_bk"))
        met = met.repartitionByRange(n_tasks, "_place", "_bk")
    else:
        met = met.repartition(n_tasks, *key)
    return met.sortWithinPartitions(*often_first).select("filename", "_asked", "_rows")


def _answering_tasks(wanted: DataFrame) -> int:
    """How many tasks form the answers of ``wanted``, by the most that these can be."""
    # numbers may lie further apart than a long can say
    in_bucket = F.least(F.col("_last").cast("double") - F.col("_first") + 1, F.lit(float(1 << RANGE_BUCKET_BITS)))
    most = wanted.agg(F.sum(F.size("_asked") * in_bucket)).first()[0] or 0
    return max(int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(most / ANSWERS_PER_TASK) + 1)


def formed_answers(met: DataFrame) -> DataFrame:
    """``request_id, filename, linenum, line``: each answer of :func:`grouped_answers` as a row of its own."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("_asked"), F.lit(1)), F.lit(REQUESTS_PER_RUN))
    runs = F.transform(starts, lambda at: F.slice("_asked", at, F.lit(REQUESTS_PER_RUN)))
    return (
        met.select("filename", "_rows", F.explode(runs).alias("_asked"))
        .select("filename", "_asked", F.inline("_rows"))
        .select("filename", "linenum", "line", F.inline("_asked"))
        .where(F.col("linenum").between(F.col("lo"), F.col("hi")))
        .select("request_id", "filename", "linenum", "line")
    )


def answer_requests(valid: DataFrame, rows: DataFrame, buckets: DataFrame | None = None, kind: str | None = None) -> DataFrame:
    """One row per (valid request, matching row): ``request_id, filename, linenum, line``.

    With ``kind`` (point, range or file) only requests of that kind are answered,
    and the rows of each come by ascending linenum.
    """
    valid = valid.where("valid")
    if kind == "point":
        return _point_answers(valid, rows)
    if kind:
        return passages(_intervals(valid.where(F.col("kind") == kind)), rows, buckets, in_order=True)
    return _point_answers(valid, rows).unionByName(passages(_intervals(valid), rows, buckets))


def grouped_answers(valid: DataFrame, rows: DataFrame, buckets: DataFrame | None = None) -> DataFrame:
    """The answers of :func:`answer_requests` before they are formed: ``filename, _asked, _rows``.

    Rows that many requests ask for stand there once for a whole group of requests, so
    this is what to store.  :func:`formed_answers` makes one row of each answer.
    """
    valid, number = valid.where("valid"), F.col("linenum")
    points = _point_answers(valid, rows).select(
        "filename",
        F.array(F.struct("request_id", number.alias("lo"), number.alias("hi"))).alias("_asked"),
        F.array(F.struct("linenum", "line")).alias("_rows"),
    )
    return points.unionByName(_met_passages(_intervals(valid), rows, buckets, in_order=False))


def with_rendered(answers: DataFrame) -> DataFrame:
    return answers.select("request_id", "filename", "linenum", "line", render().alias("rendered"))


def answer_counts(valid: DataFrame, rows: DataFrame, buckets: DataFrame | None = None) -> DataFrame:
    """Per valid request: how many rows it returns, zero included.

    No answers are formed.  Whole-file requests take their document's count.
    Ranges add up the counts of the buckets inside them and look at single
    numbers only in the first and the last one; a point is a range of one number.
    """
    valid = cut_lineage(valid.where("valid"))
    if buckets is None:
        buckets = stored_buckets(rows)
    extents = _extents(buckets)
    ranges = valid.where(F.col("kind").isin("point", "range"))
    ranges = cut_lineage(
        _clipped(ranges.select("request_id", F.col("name").alias("filename"), F.col("start").alias("lo"), F.col("stop").alias("hi")), extents)
    )
    numbers = rows.groupBy("filename", _bucket("linenum").alias("_bk")).agg(F.collect_list("linenum").alias("_numbers"))
    ends = ranges.withColumn("_bk", F.explode(F.array_distinct(F.array(_bucket("lo"), _bucket("hi")))))
    inside = F.filter("_numbers", lambda x: x.between(F.col("lo"), F.col("hi")))
    at_ends = join_per_key(ends, numbers, ["filename", "_bk"], _request_block()).select("request_id", F.size(inside).alias("_n"))
    totals = _nodes(buckets.select("filename", "_bk", "_n"), extents).groupBy(*NODE).agg(F.sum("_n").alias("_n"))
    between_ends = _covering(ranges, _bucket("lo") + 1, _bucket("hi") - 1)
    whole = join_per_key(between_ends, totals, NODE, _request_block()).select("request_id", "_n")
    counted = at_ends.union(whole).groupBy("request_id").agg(F.sum("_n").alias("_n"))
    files = join_per_key(
        valid.where(F.col("kind") == "file"),
        extents.select(F.col("filename").alias("name"), F.col("n_rows").alias("_f")),
        ["name"],
        _request_block(),
        "left",
    ).select("request_id", "_f")
    return (
        valid.select("request_id", "kind")
        .join(counted, "request_id", "left")
        .join(files, "request_id", "left")
        .select("request_id", "kind", F.coalesce("_n", "_f", F.lit(0)).cast("bigint").alias("n_rows"))
    )


def misses(valid: DataFrame, rows: DataFrame) -> DataFrame:
    """Valid requests with no answer and why: unknown_name, inverted or out_of_range."""
    valid, buckets = cut_lineage(valid.where("valid")), stored_buckets(rows)
    counts = answer_counts(valid, rows, buckets).where(F.col("n_rows") == 0).select("request_id")
    names = buckets.select(F.col("filename").alias("name")).distinct().withColumn("_known", F.lit(True))
    reason = (
        F.when(F.col("_known").isNull(), "unknown_name")
        .when((F.col("kind") == "range") & (F.col("start") > F.col("stop")), "inverted")
        .otherwise("out_of_range")
    )
    unanswered = cut_lineage(valid.join(counts, "request_id"))
    return join_per_key(unanswered, names, ["name"], _request_block(), "left").select(
        "request_id", "kind", "name", reason.alias("reason")
    )


def context_windows(valid: DataFrame, rows: DataFrame, before: int = 2, after: int = 2) -> DataFrame:
    """For each valid point request n: stored rows n-before .. n+after, with their offset."""
    reqs = valid.where(F.col("valid") & (F.col("kind") == "point")).select(
        "request_id",
        F.col("name").alias("filename"),
        "start",
        F.explode(F.sequence(_long(-before), _long(after))).alias("offset"),
    )
    wanted = reqs.select(
        "request_id", "filename", "offset", F.try_add(F.col("start"), F.col("offset")).alias("linenum")
    ).where(F.col("linenum").isNotNull())
    return wanted.join(rows, ["filename", "linenum"]).select("request_id", "offset", "linenum", "line")
