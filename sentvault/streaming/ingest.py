"""Streaming ingest: landed calls, landed lines and text versions into the store.

Calls and their lines arrive as two streams, in any order and possibly spread
over several micro-batches.  Every batch keeps what landed (so lines that
arrive before their call are not lost) and numbers the lines of the calls it
touched: from the batch alone when a call's lines arrive with it or extend it
in reading order, or from all of the call's landed lines when they arrived
before the call row or out of order (see :class:`CallTracker`).  The sentences
are upserted with the call's version (called_at, call_id) as a delta of the
touched buckets, so a batch writes only its own rows; because the store
keeps the greatest version per key, a call landing late still loses to
later-issued calls and wins over earlier ones, and a replayed batch changes
nothing.  Lines whose call never arrives are kept but never applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentvault.operators.ingest import distinct_calls, line_sizes, lines_of
from sentvault.operators.replay import call_writes
from sentvault.plans.ingest_jobs import version_writes
from sentvault.session import cut_lineage
from sentvault.sources.store import SentenceStore
from sentvault.sources.tables import FILE_LINES_SCHEMA, INGEST_CALLS_SCHEMA, TEXT_VERSIONS_SCHEMA
from sentvault.streaming.common import BatchTable, Snapshots, stream_source

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("call_id", T.LongType()),
        T.StructField("name_arg", T.StringType()),
        T.StructField("called_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_start", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def landed_stream(spark: SparkSession, calls_source: str, lines_source: str, max_files: int | None = None) -> DataFrame:
    """Calls and lines as one stream of tagged rows."""
    calls = stream_source(spark, calls_source, INGEST_CALLS_SCHEMA, max_files).select(
        F.lit("call").alias("kind"),
        "call_id",
        "name_arg",
        "called_at",
        "landed_at",
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("bigint").alias("line_start"),
        F.lit(None).cast("string").alias("value"),
    )
    lines = stream_source(spark, lines_source, FILE_LINES_SCHEMA, max_files).select(
        F.lit("line").alias("kind"),
        "call_id",
        F.lit(None).cast("string").alias("name_arg"),
        F.lit(None).cast("timestamp").alias("called_at"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        "file_path",
        "line_start",
        "value",
    )
    return calls.unionByName(lines)


class LandedInput:
    """Landed calls and lines, kept as one folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.calls = BatchTable(spark, f"{root}/calls", INGEST_CALLS_SCHEMA)
        self.lines = BatchTable(spark, f"{root}/lines", FILE_LINES_SCHEMA)

    def land(self, batch: DataFrame, batch_id: int) -> None:
        self.calls.write(
            batch.where(F.col("kind") == "call").withColumn("host", F.lit(None).cast("string")), batch_id
        )
        self.lines.write(batch.where(F.col("kind") == "line"), batch_id)


_KEY_TYPE = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("line_start", T.LongType())])
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("applied", T.BooleanType()),
        T.StructField("called_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("n_sentences", T.LongType()),
        T.StructField("last_key", _KEY_TYPE),
    ]
)


class CallTracker:
    """Numbers each micro-batch's lines, re-reading landed input only when it must.

    A progress table keeps, per call seen so far, whether it has been applied
    (its call row is known), its line and sentence counts and the reading
    position of its last line.  For each call a batch touches:

    * ``fresh``: nothing of it landed before, so the batch's own lines are
      the whole input and are numbered from 0;
    * ``append``: it was applied and every new line comes after its last one,
      so the new lines are numbered from its sentence count;
    * ``recompute``: its lines landed before its call row, or new lines fall
      between old ones (or repeat them): all its landed lines are read again;
    * ``pending``: no call row yet; its lines wait in the landing table.

    In the usual flow, where a call's lines land with or after it and in
    reading order, no batch re-reads earlier input.
    """

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.spark = spark
        self.landed = LandedInput(spark, f"{root}/landed")
        self.progress = Snapshots(spark, f"{root}/progress", PROGRESS_SCHEMA)

    def step(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Land ``batch`` and return the sentence writes it causes (versioned by call)."""
        self.landed.land(batch, batch_id)
        b_calls = distinct_calls(self.landed.calls.read_batch(batch_id))
        b_lines = self.landed.lines.read_batch(batch_id)
        prior = self.progress.latest(before=batch_id)
        ids = b_calls.select("call_id").unionByName(b_lines.select("call_id")).distinct()
        known = distinct_calls(self.landed.calls.read(batch_id).join(ids, "call_id", "left_semi")).select(
            "call_id", "name_arg", "called_at", "landed_at"
        )
        key = F.struct("file_path", "line_start")
        stats = line_sizes(b_lines).groupBy("call_id").agg(
            F.min(key).alias("first_key"),
            F.max(key).alias("batch_last"),
            F.count(F.lit(1)).alias("b_lines"),
            F.sum("n_sentences").cast("bigint").alias("b_sent"),
        )
        before = prior.select(
            "call_id",
            F.col("applied").alias("p_applied"),
            F.col("n_lines").alias("p_lines"),
            F.col("n_sentences").alias("p_sent"),
            F.col("last_key").alias("p_last"),
        )
        mode = (
            F.when(F.col("name_arg").isNull(), "pending")
            .when(F.col("p_applied").isNull(), "fresh")
            .when(~F.col("p_applied"), "recompute")
            .when(F.col("first_key").isNull(), "none")
            .when(F.col("p_last").isNull() | (F.col("first_key") > F.col("p_last")), "append")
            .otherwise("recompute")
        )
        plan = cut_lineage(
            ids.join(stats, "call_id", "left")
            .join(before, "call_id", "left")
            .join(known, "call_id", "left")
            .withColumn("mode", mode)
        )

        # fresh and append calls: number this batch's lines, shifted by what was there;
        # numbering leaves out the lines of other calls, and moves each text once
        quick = plan.where(F.col("mode").isin("fresh", "append"))
        writes = call_writes(quick.withColumn("n_before", F.coalesce("p_sent", F.lit(0))), b_lines)
        updated = quick.select(
            "call_id",
            F.lit(True).alias("applied"),
            "called_at",
            "landed_at",
            (F.coalesce("p_lines", F.lit(0)) + F.coalesce("b_lines", F.lit(0))).alias("n_lines"),
            (F.coalesce("p_sent", F.lit(0)) + F.coalesce("b_sent", F.lit(0))).alias("n_sentences"),
            F.coalesce("batch_last", "p_last").alias("last_key"),
        ).unionByName(
            plan.where(F.col("mode") == "pending").select(
                "call_id",
                F.lit(False).alias("applied"),
                F.lit(None).cast("timestamp").alias("called_at"),
                F.lit(None).cast("timestamp").alias("landed_at"),
                F.lit(None).cast("bigint").alias("n_lines"),
                F.lit(None).cast("bigint").alias("n_sentences"),
                F.lit(None).cast(_KEY_TYPE).alias("last_key"),
            )
        )

        # recompute calls: read all of their landed lines again
        redo = plan.where(F.col("mode") == "recompute")
        if redo.limit(1).count() > 0:
            redo_lines = lines_of(self.landed.lines.read(batch_id), redo)
            writes = writes.unionByName(call_writes(redo.select("call_id", "name_arg", "called_at", "landed_at"), redo_lines))
            totals = line_sizes(redo_lines).groupBy("call_id").agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.sum("n_sentences").cast("bigint").alias("n_sentences"),
                F.max(key).alias("last_key"),
            )
            updated = updated.unionByName(
                redo.select("call_id", "called_at", "landed_at")
                .join(totals, "call_id", "left")
                .select(
                    "call_id",
                    F.lit(True).alias("applied"),
                    "called_at",
                    "landed_at",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("n_sentences", F.lit(0)).cast("bigint").alias("n_sentences"),
                    "last_key",
                )
            )

        kept = prior.join(updated.select("call_id"), "call_id", "left_anti")
        self.progress.write(kept.unionByName(updated), batch_id)
        return writes


class StreamingCallIngest:
    """Keeps a store equal to the event-time replay of all landed calls."""

    def __init__(self, spark: SparkSession, store: SentenceStore, state_root: str):
        self.spark = spark
        self.store = store
        self.tracker = CallTracker(spark, state_root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # each batch adds a delta to the buckets it touches instead of rewriting them
        self.store.upsert(self.tracker.step(batch, batch_id), versioned=True, merge_on_read=True)

    def start(self, calls_source: str, lines_source: str, checkpoint: str, max_files: int | None = None, **trigger):
        trigger = trigger or {"availableNow": True}
        return (
            landed_stream(self.spark, calls_source, lines_source, max_files)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


class StreamingVersionIngest:
    """Keeps a store equal to applying all saved text versions in save order."""

    def __init__(self, spark: SparkSession, store: SentenceStore):
        self.spark = spark
        self.store = store

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store.upsert(version_writes(batch), versioned=True, merge_on_read=True)

    def start(self, source: str, checkpoint: str, max_files: int | None = None, **trigger):
        trigger = trigger or {"availableNow": True}
        return (
            stream_source(self.spark, source, TEXT_VERSIONS_SCHEMA, max_files)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


HOURLY_INGEST_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("n_calls", T.LongType()),
        T.StructField("n_sentences", T.LongType()),
        T.StructField("n_late", T.LongType()),
    ]
)


def hourly_ingest_table(per_call: DataFrame) -> DataFrame:
    """Calls, sentences and late calls (landed over an hour after being called) per hour."""
    late = F.col("landed_at") > F.col("called_at") + F.expr("INTERVAL 1 HOUR")
    hour_start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("called_at")) / 3600) * 3600)
    return per_call.groupBy(hour_start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum("n_sentences").cast("bigint").alias("n_sentences"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("n_late"),
    )


class StreamingHourlyIngest:
    """Hourly ingest volume kept up to date as calls and lines land.

    The call tracker keeps each applied call's sentence count; after every
    batch the hourly table is re-aggregated from that per-call progress and
    written as a snapshot keyed by the batch id.
    """

    def __init__(self, spark: SparkSession, state_root: str):
        root = state_root.rstrip("/")
        self.spark = spark
        self.tracker = CallTracker(spark, f"{root}/calls")
        self.hourly = Snapshots(spark, f"{root}/hourly", HOURLY_INGEST_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.tracker.step(batch, batch_id)
        applied = self.tracker.progress.latest().where("applied")
        self.hourly.write(hourly_ingest_table(applied), batch_id)

    def start(self, calls_source: str, lines_source: str, checkpoint: str, max_files: int | None = None, **trigger):
        trigger = trigger or {"availableNow": True}
        return (
            landed_stream(self.spark, calls_source, lines_source, max_files)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
