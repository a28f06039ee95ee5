"""Streaming reports on ingest calls: bursts of activity by machine, and answers that came before a call's lines.

Spark keeps all state by key in the query's checkpoint, so a batch's work follows
from its own rows, and a restarted query goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentvault.operators import lookup
from sentvault.sources.tables import INGEST_CALLS_SCHEMA, LOOKUP_REQUESTS_SCHEMA
from sentvault.streaming.common import BatchTable, Snapshots, stream_source

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("n_calls", T.LongType()),
        T.StructField("n_names", T.LongType()),
        T.StructField("last_landed_at", T.TimestampType()),
    ]
)
MISSED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("call_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("called_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def ingest_sessions(calls: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Calls of one host of which each follows the one before within ``gap``, that long included.

    Ids and names are collected inside a session, so repeated rows count once.
    """
    return (
        calls.groupBy("host", F.session_window("called_at", gap))
        .agg(
            F.min("called_at").alias("started_at"),
            F.max("called_at").alias("ended_at"),
            F.size(F.collect_set("call_id")).cast("bigint").alias("n_calls"),
            F.size(F.collect_set("name_arg")).cast("bigint").alias("n_names"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .select(*SESSION_SCHEMA.fieldNames())
    )


def missed_calls(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Every valid request with each call on its document that had been issued but had not landed when it was asked.

    Both sides also meet by the hour of asking, so a name asked for very often is spread over time.
    """
    checked = lookup.validate_requests(requests).where("valid")
    asked = checked.select("request_id", "name", "asked_at", F.date_trunc("hour", "asked_at").alias("hour"))
    hours = F.sequence(F.date_trunc("hour", "called_at"), F.date_trunc("hour", "landed_at"), F.expr("interval 1 hour"))
    pending = calls.where("called_at < landed_at").dropDuplicates(["call_id"])
    pending = pending.select("call_id", F.col("name_arg").alias("name"), "called_at", "landed_at", F.explode(hours).alias("hour"))
    met = asked.join(pending, ["name", "hour"]).where("called_at <= asked_at and asked_at < landed_at")
    return met.select(*MISSED_SCHEMA.fieldNames())


class StreamingSessions:
    """Bursts of ingest calls by machine, kept up to date however late a call lands."""

    def __init__(self, spark: SparkSession, out_root: str):
        self.spark = spark
        self.snapshots = Snapshots(spark, out_root, SESSION_SCHEMA)

    def start(self, source: str, checkpoint: str, max_files: int | None = None, **trigger):
        sessions = ingest_sessions(stream_source(self.spark, source, INGEST_CALLS_SCHEMA, max_files))
        return (
            sessions.writeStream.outputMode("complete")
            .foreachBatch(lambda df, batch_id: self.snapshots.write(df, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


class StreamingMissedCalls:
    """Requests answered while an ingest of their document was on its way; both sides wait for each other."""

    def __init__(self, spark: SparkSession, out_root: str):
        self.spark = spark
        self.missed = BatchTable(spark, out_root, MISSED_SCHEMA)

    def start(self, requests: str, calls: str, checkpoint: str, max_files: int | None = None, **trigger):
        found = missed_calls(
            stream_source(self.spark, requests, LOOKUP_REQUESTS_SCHEMA, max_files), stream_source(self.spark, calls, INGEST_CALLS_SCHEMA, max_files)
        )
        return (
            found.writeStream.outputMode("append")
            .foreachBatch(lambda df, batch_id: self.missed.write(df, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
