"""Structured Streaming over the product event feed.

Both jobs read the feed with its declared schema (no inference) and keep their progress
in a checkpoint folder, so a stopped job resumes where it left off without losing or
repeating events. Repeated deliveries of an ``event_id`` are dropped with streaming
de-duplication whose state is bounded by a watermark on arrival time. Event times don't
move it, so one event with a wrong clock can't make later ones look too old.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import PRODUCT_EVENTS
from ..sources.raw import path_exists

LATENESS = "11 days"  # how long after its first arrival an event id is still recognised


def read_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event feed as a stream of Parquet files with the declared schema.

    ``source`` is a folder that receives feed files, or one file: then its folder is
    watched for files of that name only.
    """
    reader = spark.readStream.schema(PRODUCT_EVENTS.typed_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def _dedup_by_id(events: DataFrame, lateness: str) -> DataFrame:
    """Drop repeated deliveries of an ``event_id`` that arrive within ``lateness`` of the first."""
    marked = events.withColumn("_arrived", F.current_timestamp())
    return marked.withWatermark("_arrived", lateness).dropDuplicatesWithinWatermark(["event_id"]).drop("_arrived")


def _valid(events: DataFrame):
    ok = F.col("account_id").isNotNull() & F.col("event_ts").isNotNull()
    return events.filter(ok), events.filter(~ok)


def ingest_event_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    lateness: str = LATENESS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append each valid event once to ``table_dir``; rows missing account or time go to ``quarantine_dir``.

    Runs until the currently available input is consumed (``availableNow``); call again
    to pick up new files. The file sinks commit through their own logs, so a restart
    from ``checkpoint_dir`` neither loses nor repeats rows.
    """
    events = read_event_stream(spark, source, max_files_per_trigger)
    good, bad = _valid(events)
    once = _dedup_by_id(good, lateness)
    q1 = (
        once.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "events"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        bad.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q1.awaitTermination()
    q2.awaitTermination()


def read_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested event table (one row per valid event id), empty before the first event."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], PRODUCT_EVENTS.typed_schema).select(*PRODUCT_EVENTS.columns)
    return spark.read.schema(PRODUCT_EVENTS.typed_schema).parquet(table_dir).select(*PRODUCT_EVENTS.columns)


def _refresh_days(spark: SparkSession, events_dir: str, daily_dir: str):
    """foreachBatch body: store the batch's new events, then recompute only the months they touch.

    Both stores are partitioned by month, so a batch rewrites a handful of partitions
    however many days it touches.
    """

    def run(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.select(
            "event_id", "account_id", F.to_date("event_ts").alias("day")
        ).withColumn("month", F.trunc("day", "month"))
        # Writing under the epoch number makes a retried batch replace its own earlier attempt.
        folder = os.path.join(events_dir, f"epoch={epoch_id}")
        batch.write.mode("overwrite").partitionBy("month").parquet(folder)
        schema = "event_id bigint, account_id string, day date, month date, epoch bigint"
        # The months come from the names of the folders just written; as values they prune the store.
        months = [r["month"] for r in spark.read.schema(schema).parquet(folder).select("month").distinct().collect()]
        if not months:
            return
        stored = spark.read.schema(schema).option("basePath", events_dir).parquet(events_dir)
        fresh = (
            stored.where(F.col("month").isin(months))
            .groupBy("month", "day")
            .agg(F.count_distinct("event_id").alias("events"), F.count_distinct("account_id").alias("active_accounts"))
        )
        (
            fresh.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(daily_dir)
        )

    return run


def daily_activity_stream(
    spark: SparkSession,
    source: str,
    work_dir: str,
    lateness: str = LATENESS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep per-day event and active-account counts current as (late) events arrive.

    Events are de-duplicated by id in streaming state; each micro-batch stores its new
    events and recomputes just the days it touched, so late events count toward their
    own day and a restarted job does not count anything twice.
    """
    events = read_event_stream(spark, source, max_files_per_trigger).filter(F.col("event_ts").isNotNull())
    once = _dedup_by_id(events, lateness)
    q = (
        once.writeStream.foreachBatch(_refresh_days(spark, os.path.join(work_dir, "events"), os.path.join(work_dir, "daily")))
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_daily_activity(spark: SparkSession, work_dir: str) -> DataFrame:
    """The maintained daily table: day, events, active_accounts; empty before the first event."""
    folder = os.path.join(work_dir, "daily")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "day date, events bigint, active_accounts bigint")
    daily = spark.read.parquet(folder)
    return daily.select(F.col("day").cast("date").alias("day"), "events", "active_accounts")
