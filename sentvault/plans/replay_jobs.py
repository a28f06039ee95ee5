"""Jobs that replay ingest calls onto the store and report what the replay did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentvault.operators import replay as rp
from sentvault.operators.ingest import distinct_calls
from sentvault.session import HadoopFS, cut_lineage, fresh_dir
from sentvault.sources import tables
from sentvault.sources.store import KEY, SentenceStore


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        tables.ingest_calls(spark, tables_dir),
        tables.file_lines(spark, tables_dir),
        tables.stored_sentences(spark, tables_dir),
    )


def replay_ingest_calls(spark: SparkSession, tables_dir: str, store_root: str | None = None, buckets: int | None = None) -> DataFrame:
    """Apply every ingest call in event-time order onto the stored table; the final store.

    The replay is written as a new store table and read back, so the result
    is computed once and survives executor loss.
    """
    calls, lines, stored = _inputs(spark, tables_dir)
    store = SentenceStore(spark, store_root or fresh_dir(spark, "replay-store"), buckets)
    store.write(rp.replay(stored, rp.call_writes(calls, lines)))
    return store.scan()


def sentence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every write of every call to every key, marking the writes that changed it."""
    calls, lines, stored = _inputs(spark, tables_dir)
    return rp.history(stored, rp.call_writes(calls, lines)).select(
        *KEY, "call_id", "called_at", "line", "changed"
    )


def call_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest call: sentences added, changed and left unchanged."""
    calls, lines, stored = _inputs(spark, tables_dir)
    return rp.call_effects(calls, lines, stored)


def upsert_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the replay adds or changes, with old and new text."""
    calls, lines, stored = _inputs(spark, tables_dir)
    return rp.upsert_diff(stored, rp.replay(stored, rp.call_writes(calls, lines)))


def stale_tail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the replayed store that outlive the last, shorter ingest of their document."""
    calls, lines, stored = _inputs(spark, tables_dir)
    writes = rp.call_writes(calls, lines)
    return rp.stale_tails(calls, writes, rp.replay(stored, writes))


def document_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest history of each document name."""
    calls, lines, _ = _inputs(spark, tables_dir)
    return rp.document_versions(calls, lines)


# -- incremental ingest ------------------------------------------------------------


class IncrementalIngest:
    """Apply landed ingest calls to a store in successive runs.

    Each run takes the calls not applied yet, writes their sentences into the
    store as a versioned upsert (the call's (called_at, call_id) wins over
    older versions only), commits the store, and records the applied call ids
    in a progress table.  A run adds its own rows to the store and rewrites no others.  A late call therefore never overrides a key written
    by a later-issued call of an earlier run, a repeated run finds nothing to
    do, and a run resumed after a crash re-applies at most calls whose upsert
    is idempotent.
    """

    def __init__(self, spark: SparkSession, store: SentenceStore, progress_dir: str):
        self.spark = spark
        self.store = store
        self.progress_dir = progress_dir.rstrip("/")
        self._fs = HadoopFS(spark, self.progress_dir)

    def applied(self) -> DataFrame:
        if not any(n.startswith("run=") for n in self._fs.list_names(self.progress_dir)):
            return self.spark.createDataFrame([], "call_id bigint")
        return self.spark.read.parquet(self.progress_dir).select("call_id")

    def run(self, calls: DataFrame, lines: DataFrame) -> int:
        """Apply the calls of ``calls`` not applied before; return how many were applied."""
        todo = cut_lineage(distinct_calls(calls).join(self.applied(), "call_id", "left_anti"))
        n = todo.count()
        if n == 0:
            return 0
        # Numbering leaves out the lines of other calls.
        self.store.upsert(rp.call_writes(todo, lines), versioned=True, merge_on_read=True)
        # A run of calls without lines leaves the store's version as it was, so runs have numbers of their own.
        run_id = sum(name.startswith("run=") for name in self._fs.list_names(self.progress_dir)) + 1
        todo.select("call_id", F.lit(self.store.version()).alias("store_version")).write.mode("errorifexists").parquet(
            f"{self.progress_dir}/run={run_id:08d}"
        )
        return n


def incremental_ingest(
    spark: SparkSession, tables_dir: str, cut_time=None, work_root: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Two runs split at landing time ``cut_time`` (default: median landing time).

    The store after both runs equals a full replay in event-time order.
    """
    calls, lines, stored = _inputs(spark, tables_dir)
    if cut_time is None:
        cut_time = distinct_calls(calls).agg(F.percentile_approx("landed_at", 0.5).alias("t")).first()["t"]
    root = work_root or fresh_dir(spark, "incremental")
    store = SentenceStore(spark, f"{root}/store", buckets)
    store.write(stored)
    job = IncrementalIngest(spark, store, f"{root}/progress")
    landed = F.col("landed_at") <= F.lit(cut_time)
    job.run(calls.where(landed), lines)
    job.run(calls, lines)
    return store.scan()
