"""Text files as input: read physical lines with their file and reading order.

Small files are read whole, and a line's position is its number in the file.
For large ones ``spark.read.text`` splits files into blocks read by different tasks and
ends lines at LF, CR LF or CR.  To number sentences in reading order each
line needs a position that grows through its file.  Within one block the
scan emits lines in file order, and ``monotonically_increasing_id`` counts
them consecutively inside a task, so a line's index in its block is its id
minus the smallest id of that block.  Its position is then
``2 * block_start + index``: a block of n bytes holds at most n + 1 line
starts, so positions of a block stay below those of the next one.

The output has the same shape as landed file lines (``file_path,
line_start, value``), so the same numbering and ingest code serves both.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentvault.functions.text import split_lines
from sentvault.operators.ingest import call_sentences
from sentvault.session import HadoopFS, compressed_suffixes, cut_lineage
from sentvault.sources.store import SentenceStore


#: A comma between paths, not one inside the braces of a glob.
_COMMA = re.compile(r",(?![^{}]*\})")

#: A name pattern without alternatives, so that it holds for one level of folders only.
_NAMES = re.compile(r"[^][{}\\]*[*?][^][{}\\]*")
#: Files up to this size are read whole, which takes far less time a file than Spark's line reader.
SMALL_FILE_BYTES = 4 << 20
#: Bytes of small files that one task cuts, about.
TASK_BYTES = 64 << 20


def read_lines(spark: SparkSession, paths: str | list[str], recursive: bool = False) -> DataFrame:
    """Physical lines of text files: ``file_path`` (decoded), ``line_start``, ``value``.

    ``paths`` may name files, folders or globs, several in one string with commas between them.  Invalid UTF-8 is replaced
    by U+FFFD, as a Java line reader would.  The files are opened once, here: numbering goes over the lines
    several times, and opening many small files takes longer than all else.
    """
    listed = paths if isinstance(paths, list) else _COMMA.split(paths)
    if len(listed) == 1:
        lines = _lines_of_path(spark, listed[0], recursive)
    else:  # a file named by several of the paths is read as often, which only the line reader keeps apart
        lines = _lines_of_blocks(spark.read.option("recursiveFileLookup", str(recursive).lower()).text(listed))
    decoded = F.url_decode(F.regexp_replace(F.regexp_replace("_uri", "^file:(//)?", ""), "\\+", "%2B"))
    return cut_lineage(lines.select(decoded.alias("file_path"), "line_start", "value"))


def _lines_of_path(spark: SparkSession, path: str, recursive: bool) -> DataFrame:
    """``_uri, line_start, value`` of the files that one path names.

    Large and compressed files go through Spark's line reader, all others are read whole and cut.
    """
    options = {"recursiveFileLookup": str(recursive).lower()}
    places, names = ([path], {}) if recursive else _folders_and_names(spark, path)
    files = spark.read.format("binaryFile").options(**options, **names).load(places)
    size = F.col("_metadata.file_size")
    is_small = size <= SMALL_FILE_BYTES
    for suffix in compressed_suffixes(spark):
        is_small &= ~F.col("_metadata.file_name").endswith(suffix)
    n_files, n_small, n_bytes = files.agg(F.count(F.lit(1)), F.count_if(is_small), F.sum(F.when(is_small, size))).first()
    parts = []
    if n_small:
        n_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // TASK_BYTES)
        parts.append(_lines_of_whole_files(files.where(is_small)).coalesce(n_tasks))
    if n_small < n_files or not n_files:  # without any file, the line reader says what is wrong with the path
        parts.append(_lines_of_blocks(spark.read.options(**options).text(path).where(~is_small)))
    return reduce(DataFrame.union, parts)


def _folders_and_names(spark: SparkSession, path: str) -> tuple[list[str], dict[str, str]]:
    """``path`` as folders and a filter for the names in them, where it is a pattern of file names.

    Spark lists a folder at once, but looks up each file that a pattern matches.  Where
    the folders hold filled folders themselves, the pattern stays as it is.
    """
    parent, _, name = path.rpartition("/")
    fs = HadoopFS(spark, path)
    if not (parent and _NAMES.fullmatch(name)) or fs.any_match(f"{parent}/*/*"):
        return [path], {}
    folders = [re.sub(r"([][{}*?\\])", r"\\\1", folder) for folder in fs.folders(parent)]
    return (folders, {"pathGlobFilter": name}) if folders else ([path], {})


def _lines_of_whole_files(files: DataFrame) -> DataFrame:
    """``_uri, line_start, value`` of files read whole; a byte order mark at the start is dropped, as line readers do."""
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "\\A\ufeff", "")
    return files.select(F.col("_metadata.file_path").alias("_uri"), F.posexplode(split_lines(text)).alias("line_start", "value")).select(
        "_uri", F.col("line_start").cast("bigint").alias("line_start"), "value"
    )


def _lines_of_blocks(raw: DataFrame) -> DataFrame:
    """``_uri, line_start, value`` of files that Spark's line reader reads in blocks."""
    raw = raw.select(
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_id"),
        F.make_valid_utf8("value").alias("value"),
    )
    # the block's first id, by a window over the block (bounded by the block size)
    first = F.min("_id").over(Window.partitionBy("_uri", "_blk"))
    return raw.select("_uri", (F.col("_blk") * 2 + (F.col("_id") - first)).alias("line_start"), "value")


def _lines_in_listed_order(spark: SparkSession, paths: str) -> DataFrame:
    """``read_lines`` with each path's place in the list before its files' paths, so that they sort by it."""
    parts = []
    for place, path in enumerate(_COMMA.split(paths)):
        placed = F.concat(F.lit(f"{place:06d} "), "file_path")
        parts.append(read_lines(spark, path).withColumn("file_path", placed))
    return reduce(DataFrame.union, parts)


def file_sentences(spark: SparkSession, path: str, per_file: bool = False, name: str | None = None) -> DataFrame:
    """Sentences of the files under ``path``, as one ingest call would cut them.

    By default the whole argument is one document named by ``path`` exactly
    as given (or by ``name``), its files read in path order and numbered
    straight through, the paths of a comma-separated list in the order listed; with ``per_file`` every file is its own document named
    by its path.
    """
    lines = _lines_in_listed_order(spark, path) if not per_file else read_lines(spark, path)
    lines = lines.withColumn("call_id", F.lit(0).cast("bigint"))
    call = spark.createDataFrame([(0, path if name is None else name)], "call_id bigint, name_arg string").withColumn(
        "called_at", F.current_timestamp()
    )
    return call_sentences(call, lines, per_file=per_file).select("filename", "linenum", "line")


def ingest_files(store: SentenceStore, path: str, per_file: bool = False, name: str | None = None) -> int:
    """Cut the files under ``path`` into sentences, upsert them, return how many there were."""
    rows = cut_lineage(file_sentences(store.spark, path, per_file, name))
    store.upsert(rows)
    return rows.count()
