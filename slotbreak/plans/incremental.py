"""Incremental maintenance of the week-partitioned feature table.

``build_by_week`` processes weeks in ascending order.  A week's rows are written with
dynamic partition overwrite (so a rerun replaces any partial output of that week)
and only then is the week recorded as finished.  A restarted run skips finished
weeks and redoes the unfinished one; readers only see finished weeks.

``merge_delivery`` replaces the stored rows of every play present in a delivery by
the delivery's rows, inserts new plays and keeps all other rows.  Only the week
partitions that hold delivered plays are rewritten, also those that lose all their
rows; rerunning the same merge gives the same table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotbreak.session import list_names, path_exists

PLAY = ["gameId", "playId"]


def _marker(table_dir: str, week: int) -> str:
    return os.path.join(table_dir, "_finished", f"week={week}")


def finished_weeks(spark: SparkSession, table_dir: str) -> set[int]:
    root = os.path.join(table_dir, "_finished")
    return {int(d.split("=", 1)[1]) for d in list_names(spark, root)
            if d.startswith("week=") and path_exists(spark, os.path.join(root, d, "_SUCCESS"))}


def write_weeks(df: DataFrame, table_dir: str) -> None:
    """Overwrite exactly the week partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week").parquet(os.path.join(table_dir, "data")))


def build_by_week(spark: SparkSession, weeks: list[int], features_of_week: Callable[[int], DataFrame],
                  table_dir: str, stop_after: int | None = None) -> None:
    """Build the table week by week, skipping weeks already finished.

    ``stop_after`` ends the run after that many weeks (used to pause a long backfill).
    """
    done = finished_weeks(spark, table_dir)
    processed = 0
    for w in sorted(weeks):
        if w in done:
            continue
        if stop_after is not None and processed >= stop_after:
            return
        write_weeks(features_of_week(w).withColumn("week", F.lit(w).cast("int")), table_dir)
        spark.createDataFrame([(w,)], "week int").write.mode("overwrite").parquet(_marker(table_dir, w))
        processed += 1


def read_finished(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of finished weeks only."""
    weeks = sorted(finished_weeks(spark, table_dir))
    data = spark.read.parquet(os.path.join(table_dir, "data"))
    return data.where(F.col("week").isin(weeks)).withColumn("week", F.col("week").cast("int"))


def merge_delivery(spark: SparkSession, table_dir: str, delivery: DataFrame, plays: DataFrame | None = None) -> None:
    """Replace stored rows of delivered plays by the delivery's rows, rewriting only touched weeks.

    ``plays`` (gameId, playId) names all delivered plays, also those that yield no rows any
    more; by default they are the plays of ``delivery``.
    """
    data_dir = os.path.join(table_dir, "data")
    # A table without any week yet has no files to take a schema from.
    reader = spark.read if any(n.startswith("week=") for n in list_names(spark, data_dir)) else spark.read.schema(delivery.schema)
    current = reader.parquet(data_dir).withColumn("week", F.col("week").cast("int"))
    plays = (delivery if plays is None else plays).select(*PLAY).distinct()
    touched = (delivery.select("week").union(current.join(plays, PLAY, "left_semi").select("week"))
               .distinct()).checkpoint()
    kept = (current.join(touched, "week", "left_semi").join(plays, PLAY, "left_anti"))
    merged = kept.unionByName(delivery.select(*current.columns)).checkpoint()
    write_weeks(merged, table_dir)
    # A dynamic overwrite leaves weeks without new rows as they are.
    for (week,) in touched.join(merged, "week", "left_anti").collect():
        merged.limit(0).drop("week").write.mode("overwrite").parquet(os.path.join(data_dir, f"week={week}"))
