"""Stored intermediate tables shared by the modelling jobs.

The feature table is written once per data folder (partitioned by week) below the
shared checkpoint folder and read back; later jobs read the stored table instead of
recomputing the feature build, which also cuts their lineage.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from slotbreak.session import content_version, new_work_folder

_stored: dict[tuple, object] = {}
_lock = threading.RLock()


def stored(spark: SparkSession, name: str, folder: str, build, partition_by: str | None = None) -> DataFrame:
    """Write ``build()`` once per (session, name, content of the folder) and return the stored table."""
    key = (spark.sparkContext.applicationId, name, folder, content_version(spark, folder))
    with _lock:
        if key not in _stored:
            path = new_work_folder(spark, name)
            table = build()
            writer = table.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(partition_by)
            writer.parquet(path)
            _stored[key] = path, table.schema
    path, schema = _stored[key]
    return spark.read.schema(schema).parquet(path)


def remember(spark: SparkSession, name: str, folder: str, compute):
    """Compute a small Python value once per (session, name, content of the folder)."""
    key = (spark.sparkContext.applicationId, name, folder, content_version(spark, folder))
    with _lock:
        if key not in _stored:
            _stored[key] = compute()
        return _stored[key]
