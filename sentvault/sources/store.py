"""The sentence store: a bucketed Parquet table keyed by (filename, linenum).

Layout::

    <root>/_manifest/v00000001.json      one file per committed version
    <root>/data/gen=<g>/bucket=<b>/*.parquet

Rows go to ``bucket = pmod(xxhash64(filename), buckets)``, and inside a bucket
the files are sorted by (filename, linenum).  A lookup of one filename computes
its bucket on the driver, lists only that bucket's folder, and Parquet min/max
statistics on the sorted files skip the row groups of other names.  The bucket
count is saved in every manifest, because a reader using another count would
silently miss rows.

Unless the caller sets it, the bucket count follows from the size of the first
rows written, so that a bucket of a large store stays small: an upsert rewrites the
buckets it touches.  The number of tasks that write follows from the size of each
write.

Every write produces a new generation folder for the buckets it touches and
then commits a new manifest naming, for each bucket, the generation to read
(and, for merge-on-read upserts, the newer delta generations to merge in).
The manifest is created under a temporary name and renamed into place, so a
reader sees either the previous version or the new one, never a mix, and an
upsert rewrites only the buckets its rows fall into.  Old generations are left
in place for readers that started before the commit.  One writer at a time:
a second writer committing the same version number fails instead of losing
rows.

Rows may carry a version, the (``v_at``, ``v_id``) of the ingest call that
wrote them.  A versioned upsert keeps, per key, the row with the greatest
version, which makes applying calls commutative and idempotent: calls can be
applied in any landing order, or twice, with the same result as applying them
once in event-time order.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentvault.session import HadoopFS, cut_lineage
from sentvault.sources.tables import SENTENCE_SCHEMA

KEY = ["filename", "linenum"]
STORED_SCHEMA = T.StructType(
    SENTENCE_SCHEMA.fields
    + [T.StructField("v_at", T.TimestampType()), T.StructField("v_id", T.LongType())]
)
#: Fewest and most buckets of a store whose caller sets no number.
FEWEST_BUCKETS, MOST_BUCKETS = 16, 1 << 15
#: Input bytes that one bucket and one writing task should hold.
BUCKET_BYTES, TASK_BYTES = 4 << 30, 256 << 20
#: Bytes taken for a row of an input that has no files.
ROW_BYTES = 100
#: Slices that a bucket is cut into at least, and how many numbers of a document stay together (2 to this power).
SLICES = 64
SLICE_BLOCK_BITS = 16


def bucket_of(filename: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(filename), F.lit(buckets)).cast("int")


def version_order(v_at: Column, v_id: Column) -> Column:
    """Sortable version of a row: unversioned rows (never written by a call) are lowest."""
    return F.struct(
        F.coalesce(v_at, F.lit("0001-01-01 00:00:00").cast("timestamp")).alias("at"),
        F.coalesce(v_id, F.lit(-(2**63)).cast("bigint")).alias("id"),
    )


def keep_latest(rows: DataFrame, priority: Column | None = None) -> DataFrame:
    """One row per key: the row with the greatest version (then ``priority``).

    The version stands before the line, so the greatest struct is the latest row and
    no second copy of the version is shuffled.  Nulls, as in unversioned rows, are lowest.
    """
    ranks = ["v_at", "v_id"] + ([] if priority is None else [priority.alias("_priority")])
    best = F.max(F.struct(*ranks, "line")).alias("best")
    return rows.groupBy(*KEY).agg(best).select(*KEY, "best.line", "best.v_at", "best.v_id")


class SentenceStore:
    """A sentence table at ``root`` with scan, write, upsert and compaction.

    ``buckets`` counts for a new store only; without it the first rows decide.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = HadoopFS(spark, self.root)
        manifest = self._latest_manifest()
        self.buckets = manifest["buckets"] if manifest else buckets or FEWEST_BUCKETS
        self._is_sized = bool(manifest or buckets)

    # -- manifest -----------------------------------------------------------------

    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifest"

    def _latest_manifest(self) -> dict | None:
        names = [n for n in self._fs.list_names(self._manifest_dir()) if n.endswith(".json") and n.startswith("v")]
        if not names:
            return None
        return json.loads(self._fs.read_text(f"{self._manifest_dir()}/{max(names)}"))

    def version(self) -> int:
        m = self._latest_manifest()
        return m["version"] if m else 0

    def _commit(self, generations: dict[int, int], base: dict | None, deltas: dict[int, list[int]] | None = None) -> None:
        version = (base["version"] if base else 0) + 1
        manifest = {
            "format": 1,
            "version": version,
            "buckets": self.buckets,
            "bucket_expr": "pmod(xxhash64(filename), buckets)",
            "generations": {str(b): g for b, g in sorted(generations.items())},
            "deltas": {str(b): d for b, d in sorted((deltas or {}).items()) if d},
        }
        self._fs.mkdirs(self._manifest_dir())
        self._fs.write_text_atomic(f"{self._manifest_dir()}/v{version:08d}.json", json.dumps(manifest))

    def exists(self) -> bool:
        return self._latest_manifest() is not None

    # -- reading ------------------------------------------------------------------

    @staticmethod
    def _deltas(manifest: dict | None) -> dict[int, list[int]]:
        return {int(b): list(d) for b, d in (manifest or {}).get("deltas", {}).items()}

    def _read_buckets(self, manifest: dict | None, only: set[int] | None = None) -> DataFrame:
        """Rows of the chosen buckets: the base generation merged with any deltas.

        Deltas are newer generations holding only the rows of later versioned
        upserts; per key the greatest version wins and, on an equal version,
        the newer generation.
        """
        gens = {int(b): g for b, g in (manifest or {}).get("generations", {}).items()}
        deltas = self._deltas(manifest)
        wanted = [b for b in sorted(set(gens) | set(deltas)) if only is None or b in only]
        clean = [f"{self.root}/data/gen={gens[b]}/bucket={b}" for b in wanted if b in gens and not deltas.get(b)]
        mixed = [
            f"{self.root}/data/gen={g}/bucket={b}"
            for b in wanted
            if deltas.get(b)
            for g in ([gens[b]] if b in gens else []) + deltas[b]
        ]
        parts = []
        if clean:
            parts.append(self._read_paths(clean).select(*STORED_SCHEMA.fieldNames()))
        if mixed:
            # only buckets with deltas pay for the merge
            parts.append(keep_latest(self._read_paths(mixed), F.col("gen")).select(*STORED_SCHEMA.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def _read_paths(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).option("basePath", f"{self.root}/data").parquet(*paths)

    def scan(self, filename: str | None = None, with_versions: bool = False) -> DataFrame:
        """The stored rows; with ``filename``, only that name's bucket is read."""
        manifest = self._latest_manifest()
        if filename is None:
            df = self._read_buckets(manifest)
        else:
            b = self.bucket_of_name(filename)
            df = self._read_buckets(manifest, {b}).where(F.col("filename") == F.lit(filename))
        cols = STORED_SCHEMA.fieldNames() if with_versions else SENTENCE_SCHEMA.fieldNames()
        return df.select(*cols)

    def scan_names(self, names: DataFrame, column: str = "name") -> DataFrame:
        """Rows of the buckets that hold any name in ``names[column]``.

        The set of bucket ids (at most ``buckets`` values) is computed by Spark
        and brought to the driver; only those buckets' folders are read.  The
        caller still matches names exactly, usually by joining on them.
        """
        wanted = self.buckets_of(names, column)
        return self._read_buckets(self._latest_manifest(), wanted).select(*SENTENCE_SCHEMA.fieldNames())

    def buckets_of(self, names: DataFrame, column: str = "name") -> set[int]:
        """The buckets that may hold a row of any name in ``names[column]``; a null name has none."""
        given = names.where(F.col(column).isNotNull())
        return {r["b"] for r in given.select(bucket_of(F.col(column), self.buckets).alias("b")).distinct().collect()}

    def bucket_of_name(self, filename: str) -> int:
        """The bucket of one name, computed by the same Spark expression as the writer."""
        row = self.spark.range(1).select(bucket_of(F.lit(filename), self.buckets).alias("b")).first()
        return int(row["b"])

    # -- writing ------------------------------------------------------------------

    @staticmethod
    def _with_versions(df: DataFrame) -> DataFrame:
        for c, t in (("v_at", "timestamp"), ("v_id", "bigint")):
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast(t))
        return df.select(*STORED_SCHEMA.fieldNames())

    def _input_bytes(self, rows: DataFrame) -> int:
        files = rows.inputFiles()
        return HadoopFS(self.spark, files[0]).total_size(files) if files else ROW_BYTES * rows.count()

    def _set_buckets(self, rows: DataFrame) -> None:
        """Choose the bucket count of a new store: a power of two, by the size of its first rows."""
        if not self._is_sized:
            wanted = max(1, self._input_bytes(rows) // BUCKET_BYTES)
            self.buckets = min(max(1 << (wanted - 1).bit_length(), FEWEST_BUCKETS), MOST_BUCKETS)
            self._is_sized = True

    def _write_generation(self, rows: DataFrame, gen: int) -> list[int]:
        out = f"{self.root}/data/gen={gen}"
        tasks = -(-self._input_bytes(rows) // TASK_BYTES)
        slices = max(SLICES, 4 * tasks // self.buckets)
        # One shuffle: a bucket is cut into slices of whole blocks of numbers, so a
        # small document stays in one file and a large one spreads over tasks.
        slice_ = F.pmod(F.xxhash64("filename", F.shiftright("linenum", SLICE_BLOCK_BITS)), F.lit(slices))
        # The session's own number of partitions stands for small writes, which Spark may then join.
        number = [tasks] if tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")) else []
        laid_out = (
            rows.withColumn("bucket", bucket_of(F.col("filename"), self.buckets))
            .repartition(*number, "bucket", slice_)
            .sortWithinPartitions("bucket", "filename", "linenum")
        )
        laid_out.write.mode("errorifexists").partitionBy("bucket").parquet(out)
        return [
            int(n.split("=", 1)[1]) for n in self._fs.list_names(out) if n.startswith("bucket=")
        ]

    def _next_generation(self, manifest: dict | None) -> int:
        gens = [int(g) for g in (manifest or {}).get("generations", {}).values()]
        taken = [int(n.split("=", 1)[1]) for n in self._fs.list_names(f"{self.root}/data") if n.startswith("gen=")]
        return max(gens + taken + [0]) + 1

    def write(self, rows: DataFrame) -> "SentenceStore":
        """Replace the whole table with ``rows`` (one new generation, one commit)."""
        base = self._latest_manifest()
        self._set_buckets(rows)
        gen = self._next_generation(base)
        written = self._write_generation(self._with_versions(rows), gen)
        self._commit({b: gen for b in written}, base)
        return self

    def upsert(
        self, rows: DataFrame, versioned: bool = False, merge_on_read: bool = False, max_deltas: int = 8
    ) -> "SentenceStore":
        """Merge ``rows`` into the table, rewriting only the buckets they touch.

        Unversioned: a new row replaces the stored row with the same key and
        counts as written now, so a replay of older calls does not undo it.  A key
        given twice is an error.
        Versioned: per key the row with the greatest (v_at, v_id) wins; on an
        equal version the new row wins.  Rows of other keys always stay, so a
        shorter re-ingest leaves an older tail in place.

        With ``merge_on_read`` (versioned only) the rows are written as a delta
        of the touched buckets instead of rewriting them, so the cost of a small
        upsert does not grow with the store; readers merge the deltas, and a
        bucket that collects more than ``max_deltas`` of them is compacted.
        """
        base = self._latest_manifest()
        new = self._with_versions(rows)
        if not versioned:
            new = new.withColumn("v_at", F.coalesce("v_at", F.current_timestamp()))
        self._set_buckets(new)
        if merge_on_read and versioned and new.inputFiles():
            # Written in one pass, so they need not be kept before.
            return self._append_delta(base, new, max_deltas)
        # The new rows feed several passes, which must see the same rows and times.
        new = cut_lineage(new)
        twice = None if versioned else new.groupBy(*KEY).count().filter("count > 1").head()
        if twice:
            raise ValueError(f"{twice['filename']!r} has row {twice['linenum']} more than once")
        if merge_on_read and versioned:
            return self._append_delta(base, new, max_deltas)
        return self._merge(base, new, versioned)

    def _touched(self, new: DataFrame) -> list[int]:
        return sorted(
            r["b"] for r in new.select(bucket_of(F.col("filename"), self.buckets).alias("b")).distinct().collect()
        )

    def _append_delta(self, base: dict | None, new: DataFrame, max_deltas: int) -> "SentenceStore":
        gen = self._next_generation(base)
        touched = self._write_generation(new, gen)
        if not touched:
            return self
        gens = {int(b): g for b, g in (base or {}).get("generations", {}).items()}
        deltas = self._deltas(base)
        for b in touched:
            deltas.setdefault(b, []).append(gen)
        self._commit(gens, base, deltas)
        crowded = {b for b, d in deltas.items() if len(d) > max_deltas}
        if crowded:
            self._compact_buckets(crowded)
        return self

    def _compact_buckets(self, buckets: set[int]) -> None:
        """Fold the deltas of ``buckets`` into a new base generation for them."""
        base = self._latest_manifest()
        merged = self._read_buckets(base, buckets)
        gen = self._next_generation(base)
        written = set(self._write_generation(merged, gen))
        gens = {int(b): g for b, g in (base or {}).get("generations", {}).items()}
        gens.update({b: gen for b in written})
        deltas = {b: d for b, d in self._deltas(base).items() if b not in buckets}
        self._commit(gens, base, deltas)

    def _merge(self, base: dict | None, new: DataFrame, versioned: bool) -> "SentenceStore":
        touched = self._touched(new)
        if not touched:
            return self
        old = self._read_buckets(base, set(touched))
        if versioned:
            merged = keep_latest(
                old.withColumn("_p", F.lit(0)).unionByName(new.withColumn("_p", F.lit(1))),
                F.col("_p"),
            )
        else:
            merged = old.join(new.select(*KEY), KEY, "left_anti").unionByName(new)
        gen = self._next_generation(base)
        self._write_generation(merged, gen)
        gens = {int(b): g for b, g in (base or {}).get("generations", {}).items()}
        gens.update({b: gen for b in touched})
        deltas = {b: d for b, d in self._deltas(base).items() if b not in touched}
        self._commit(gens, base, deltas)
        return self

    def compact(self) -> "SentenceStore":
        """Rewrite every bucket into one sorted generation without changing a row."""
        base = self._latest_manifest()
        current = self._read_buckets(base)
        gen = self._next_generation(base)
        written = self._write_generation(current, gen)
        self._commit({b: gen for b in written}, base)
        return self
