"""Per-play summary of tracking read as a stream, updated when late rows arrive.

The summary is a streaming aggregate by play. Its state holds the distinct frames and
players of a play, which are few hundred numbers however often rows are repeated, and
stays for the life of the query, so a late row changes its play's summary however late
it comes. A long-lived feed should keep the state on disk
(``spark.sql.streaming.stateStore.providerClass`` set to Spark's RocksDB provider).

Every micro-batch emits the new summary of the plays it touched. The sink writes those
updates under the batch id, which a replayed batch rewrites; the current table is the
latest update per play.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotbreak.operators.display import END_EVENTS
from slotbreak.streaming.ingest import tracking_stream

PLAY = ["gameId", "playId"]
SUMMARY_COLUMNS = [*PLAY, "n_frames", "snap_frame", "end_frame", "end_event", "n_entities", "first_time", "last_time"]


def play_summary(rows: DataFrame) -> DataFrame:
    """One row per play of ``rows``, a table or a stream; the ball, without an id, counts as one entity."""
    ends = F.when(F.col("event").isin(list(END_EVENTS)) & F.col("frameId").isNotNull(), F.struct("frameId", "event"))
    return rows.groupBy(*PLAY).agg(
        F.collect_set("frameId").alias("frames"), F.collect_set("nflId").alias("players"),
        F.max(F.col("nflId").isNull().cast("int")).alias("ball"),
        F.min(F.when(F.col("frameType") == "SNAP", F.col("frameId"))).alias("snap_frame"), F.min(ends).alias("end"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
    ).select(*PLAY, F.size("frames").cast("bigint").alias("n_frames"), "snap_frame", F.col("end.frameId").alias("end_frame"),
             F.col("end.event").alias("end_event"), (F.size("players") + F.col("ball")).cast("bigint").alias("n_entities"),
             "first_time", "last_time")


def start_play_summary(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch={batch_id}"))

    updates = play_summary(tracking_stream(spark, source_dir, files_per_trigger))
    writer = updates.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir).outputMode("update")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_play_summary(spark: SparkSession, log_dir: str) -> DataFrame:
    """The latest summary of each play."""
    updates = spark.read.parquet(log_dir)
    latest = F.max_by(F.struct(*SUMMARY_COLUMNS[2:]), "batch").alias("latest")
    return updates.groupBy(*PLAY).agg(latest).select(*PLAY, "latest.*")
