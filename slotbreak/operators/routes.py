"""Route labels of slot receivers from their post-snap movement.

Only the tracking rows of slot entities are needed, so tracking is restricted to
them by a join on the entity key before any window runs; whole entities are kept,
so the lags are unchanged.  After one exchange on the entity key the de-duplication,
the lag window, the snap-frame window and the per-slot aggregate all reuse that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotbreak.functions import field
from slotbreak.operators.motion import ENTITY, FRAME_KEY, add_lags, normalize_direction

DIRECTIONS = ("inside", "outside", "both", "vert")


def slot_entities(slots_full: DataFrame) -> DataFrame:
    """One row per slot entity with its line of scrimmage and time in the tackle box."""
    return slots_full.groupBy(*ENTITY).agg(
        F.max("yl").alias("yl"), F.max("timeInTackleBox").alias("timeInTackleBox"))


def frame_turns_full(tracking: DataFrame, slots_full: DataFrame) -> DataFrame:
    """Post-snap frames of each slot inside its tackle-box window with angle and turn label."""
    ents = slot_entities(slots_full)
    rows = (tracking.select(*FRAME_KEY, "displayName", "frameType", "playDirection", "x", "y", "s")
            .join(ents, ENTITY, "inner")
            .repartition(*ENTITY)
            .dropDuplicates(FRAME_KEY))
    rows = normalize_direction(rows)
    rows = add_lags(rows)
    snap = F.max(F.when(F.col("frameType") == "SNAP", F.col("frameId"))).over(Window.partitionBy(*ENTITY))
    rows = rows.withColumn("window_end", snap + field.window_frames(F.col("timeInTackleBox")))
    rows = rows.where((F.col("frameType") == "AFTER_SNAP") & (F.col("frameId") < F.col("window_end")))
    ang = field.displacement_degrees(F.col("x"), F.col("y"), F.col("lag_x"), F.col("lag_y"))
    return rows.withColumn("ang_deg", ang).withColumn(
        "turn", field.turn_label(F.col("ang_deg"), F.col("x"), F.col("lag_x"), F.col("lag_s")))


def frame_turns(tracking: DataFrame, slots_full: DataFrame) -> DataFrame:
    return frame_turns_full(tracking, slots_full).select(*ENTITY, "frameId", "ang_deg", "turn")


def label_routes(turns: DataFrame) -> DataFrame:
    """Per slot: direction_break from its turns and the depth of the first turn that way.

    both: some inside and some outside frame; inside / outside: only that lateral turn;
    vert: neither.  start_break_play = y - yl on the earliest frame turning in the route's
    direction (break_frame), NULL for both and vert.
    """
    t = F.col("turn")
    agg = turns.groupBy(*ENTITY).agg(
        F.bool_or(t == "inside").alias("_in"),
        F.bool_or(t == "outside").alias("_out"),
        F.min_by(F.col("y"), F.when(t == "inside", F.col("frameId"))).alias("_y_in"),
        F.min_by(F.col("y"), F.when(t == "outside", F.col("frameId"))).alias("_y_out"),
        F.min(F.when(t == "inside", F.col("frameId"))).alias("_f_in"),
        F.min(F.when(t == "outside", F.col("frameId"))).alias("_f_out"),
        F.max("yl").alias("_yl"),
    )
    direction = (F.when(F.col("_in") & F.col("_out"), "both").when(F.col("_in"), "inside")
                 .when(F.col("_out"), "outside").otherwise("vert"))
    depth = (F.when(F.col("direction_break") == "inside", F.col("_y_in") - F.col("_yl"))
             .when(F.col("direction_break") == "outside", F.col("_y_out") - F.col("_yl")))
    frame = F.when(F.col("start_break_play").isNotNull(), F.when(F.col("direction_break") == "inside", F.col("_f_in")).otherwise(F.col("_f_out")))
    return (agg.withColumn("direction_break", direction)
            .withColumn("start_break_play", depth)
            .withColumn("break_frame", frame)
            .select(*ENTITY, "direction_break", "start_break_play", "break_frame"))


def route_direction(labels: DataFrame) -> DataFrame:
    return labels.select(*ENTITY, "direction_break")


def break_depth(labels: DataFrame) -> DataFrame:
    return labels.select(*ENTITY, "direction_break", "start_break_play")
