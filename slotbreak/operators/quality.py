"""Tracking data quality: grain checks and a clean table with a quarantine.

The report shuffles tracking once, by entity (gameId, playId, nflId).  Every later
step groups by the entity or by a superset of its columns (the full row, the frame
key), which that partitioning already satisfies, so no second exchange of tracking
rows is planned; play-level checks run on the small per-entity summary.  The clean table
exchanges a hash of each row, and whole rows only where there are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotbreak.operators.motion import ENTITY, FRAME_KEY
from slotbreak.schemas import TRACKING, TRACKING_MEASURES
from slotbreak.session import new_work_folder

DIRECTIONS = ("left", "right")
FRAME_TYPES = ("BEFORE_SNAP", "SNAP", "AFTER_SNAP")
CHECKS = ("repeated_row", "null_play_direction", "nan_measure", "play_without_ball",
          "play_without_ball_snap", "play_without_snap_frame", "frame_gap")


def _any_nan(cols) -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    return out


def tracking_quality_report(tracking: DataFrame) -> DataFrame:
    """One row per check with the number of offending rows, plays or entities.

    Tracking is read once and exchanged once, by entity.  Equal rows are first
    collapsed with their multiplicity (grouping by every column reuses the entity
    partitioning), then one per-entity aggregate yields every row-level count, and
    the play-level checks run on the small per-entity table.
    """
    cols = [f.name for f in TRACKING.fields]
    by_entity = tracking.select(*cols).repartition(*ENTITY)
    distinct_rows = by_entity.groupBy(*cols).agg(F.count("*").alias("_copies"))
    copies = F.col("_copies")
    entities = distinct_rows.groupBy(*ENTITY).agg(
        F.sum(copies - 1).alias("repeated_row"),
        F.sum(F.when(F.col("playDirection").isNull(), copies).otherwise(0)).alias("null_play_direction"),
        F.sum(F.when(_any_nan(TRACKING_MEASURES), copies).otherwise(0)).alias("nan_measure"),
        F.count_distinct("frameId").alias("n_frames"), F.min("frameId").alias("lo"),
        F.max("frameId").alias("hi"),
        F.bool_or(F.col("event") == "ball_snap").alias("has_ball_snap"),
        F.bool_or(F.col("frameType") == "SNAP").alias("has_snap_frame"))
    row_checks = ["repeated_row", "null_play_direction", "nan_measure", "frame_gap"]
    entities = entities.withColumn("frame_gap", (F.col("n_frames") != F.col("hi") - F.col("lo") + 1).cast("long"))
    plays = (entities.groupBy("gameId", "playId")
             .agg(*[F.sum(c).alias(c) for c in row_checks],
                  F.bool_or(F.col("nflId").isNull()).alias("ball"),
                  F.bool_or("has_ball_snap").alias("snap_event"),
                  F.bool_or("has_snap_frame").alias("snap_frame"))
             .agg(*[F.sum(c).alias(c) for c in row_checks],
                  F.count_if(~F.col("ball")).alias("play_without_ball"),
                  F.count_if(~F.coalesce(F.col("snap_event"), F.lit(False))).alias("play_without_ball_snap"),
                  F.count_if(~F.coalesce(F.col("snap_frame"), F.lit(False))).alias("play_without_snap_frame")))
    return _as_checks(plays)


def _as_checks(one_row: DataFrame) -> DataFrame:
    """Turn a one-row table of counts into (check, n) rows."""
    cols = one_row.columns
    stack = ", ".join(f"'{c}', CAST(coalesce({c}, 0) AS BIGINT)" for c in cols)
    return one_row.selectExpr(f"stack({len(cols)}, {stack}) AS (check, n)")


def quarantine_reason(df: DataFrame) -> F.Column:
    """Why a tracking row cannot be used, or NULL when it can."""
    d, ft, x, y = F.col("playDirection"), F.col("frameType"), F.col("x"), F.col("y")
    return (F.when(d.isNull() | ~d.isin(*DIRECTIONS), F.lit("bad_play_direction"))
            .when(ft.isNull() | ~ft.isin(*FRAME_TYPES), F.lit("bad_frame_type"))
            .when(x.isNull() | F.isnan(x) | y.isNull() | F.isnan(y), F.lit("missing_position")))


def _distinct_with_reason(tracking: DataFrame) -> DataFrame:
    cols = [f.name for f in TRACKING.fields]
    # Rows with one frame key are copies of one another, equal in every column.
    return tracking.select(*cols).distinct().withColumn("reason", quarantine_reason(tracking))


#: Row hashes that are sent to every executor at most: about 150 MB.
MOST_SENT = 3_000_000


def without_copies(rows: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """The distinct ``rows``; if few have copies, only those are exchanged and the others stay where they are.

    A first pass exchanges a hash of each row and stores the hashes that occur again.
    """
    row_hash = F.xxhash64(*rows.columns)
    path = new_work_folder(rows.sparkSession, "repeated-rows")
    rows.select(row_hash.alias("_hash")).repartition("_hash").groupBy("_hash").count().where("count > 1").select("_hash").write.parquet(path)
    repeated = rows.sparkSession.read.schema("_hash long").parquet(path)
    if repeated.count() > most_sent:
        return rows.distinct()
    hashed, repeated = rows.withColumn("_hash", row_hash), F.broadcast(repeated)
    once, again = (hashed.join(repeated, "_hash", how).select(*rows.columns) for how in ("left_anti", "left_semi"))
    return once.union(again.distinct())


def _cleaned_angles(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in ("o", "dir")})


def split_clean_quarantine(tracking: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct tracking rows split into (clean, quarantine), as lazy plans.

    Each frame key appears once across both outputs.  Clean rows keep their values,
    with NaN orientation or direction turned into NULL.  Quarantined rows keep their
    stored values and carry ``reason``.
    """
    cols = [f.name for f in TRACKING.fields]
    distinct = _distinct_with_reason(tracking)
    clean = _cleaned_angles(distinct.where(F.col("reason").isNull())).select(*cols)
    return clean, distinct.where(F.col("reason").isNotNull())


STATUS = "status"


def write_clean_and_quarantine(tracking: DataFrame, out_dir: str) -> None:
    """Write the clean rows and the quarantine in one pass, as two partitions of ``out_dir``.

    The de-duplicated rows are computed once and written once, partitioned by
    ``status`` ('clean' or 'quarantine'); :func:`read_clean` and
    :func:`read_quarantine` read one partition each.  ``out_dir`` must not exist yet.  Clean rows have NaN
    orientation or direction as NULL; quarantined rows keep their stored values.
    """
    distinct = without_copies(tracking.select(*[f.name for f in TRACKING.fields])).withColumn("reason", quarantine_reason(tracking))
    is_clean = F.col("reason").isNull()
    out = distinct.withColumns({
        "o": F.when(is_clean, F.nanvl(F.col("o"), F.lit(None).cast("double"))).otherwise(F.col("o")),
        "dir": F.when(is_clean, F.nanvl(F.col("dir"), F.lit(None).cast("double"))).otherwise(F.col("dir")),
        STATUS: F.when(is_clean, F.lit("clean")).otherwise(F.lit("quarantine")),
    })
    out.write.mode("errorifexists").partitionBy(STATUS).parquet(out_dir)


def _read_status(spark, out_dir: str, status: str) -> DataFrame:
    schema = T.StructType(list(TRACKING.fields) + [T.StructField("reason", T.StringType()),
                                                   T.StructField(STATUS, T.StringType())])
    # Partition pruning reads only the wanted folder; a missing folder gives no rows.
    return spark.read.schema(schema).parquet(out_dir).where(F.col(STATUS) == status)


def read_clean(spark, out_dir: str) -> DataFrame:
    return _read_status(spark, out_dir, "clean").select(*[f.name for f in TRACKING.fields])


def read_quarantine(spark, out_dir: str) -> DataFrame:
    return _read_status(spark, out_dir, "quarantine").select(*[f.name for f in TRACKING.fields], "reason")
