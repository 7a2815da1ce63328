"""Direction normalisation, half-second lags and snap timing per entity.

An entity is (gameId, playId, nflId); the ball has a NULL nflId and forms one entity
per play (Spark's window and group keys treat NULL as one value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotbreak.functions import field

ENTITY = ["gameId", "playId", "nflId"]
FRAME_KEY = ENTITY + ["frameId"]

NORMALIZED_COLUMNS = ["gameId", "playId", "nflId", "frameId", "frameType", "club",
                      "playDirection", "event", "x", "y", "s", "o", "dir"]


def normalize_direction(tracking: DataFrame) -> DataFrame:
    """Rotate each play so the offence moves up the field (x lateral, y downfield).

    Both new coordinates come from the raw pair; orientation and direction turn by 180
    degrees on plays going left (when those columns are present).  An unknown
    playDirection gives NULL positions and angles.
    """
    d = F.col("playDirection")
    cols = {
        "x": field.normalized_x(F.col("x"), F.col("y"), d),
        "y": field.normalized_y(F.col("x"), F.col("y"), d),
    }
    for angle in ("o", "dir"):
        if angle in tracking.columns:
            cols[angle] = field.normalized_angle(F.col(angle), d)
    return tracking.withColumns(cols)


def entity_window() -> Window:
    return Window.partitionBy(*ENTITY).orderBy("frameId")


def add_lags(df: DataFrame, rows: int = field.HALF_SECOND_ROWS) -> DataFrame:
    """x, y and s of the same entity ``rows`` rows earlier (by frameId), NULL for the first rows.

    The offset counts rows, so a missing frame shifts it.  All three lags share one window.
    """
    w = entity_window()
    return df.withColumns({
        "lag_x": F.lag("x", rows).over(w),
        "lag_y": F.lag("y", rows).over(w),
        "lag_s": F.lag("s", rows).over(w),
    })


def half_second_lags(tracking: DataFrame) -> DataFrame:
    """Every tracking row with the normalised position and speed half a second earlier."""
    norm = normalize_direction(tracking.select("gameId", "playId", "nflId", "frameId", "playDirection", "x", "y", "s"))
    return add_lags(norm).select("gameId", "playId", "nflId", "frameId", "x", "y", "s", "lag_x", "lag_y", "lag_s")


def snap_frames(tracking: DataFrame, plays: DataFrame) -> DataFrame:
    """Per entity with a SNAP row: the last SNAP frame and the end of the tackle-box window.

    ``window_end = snap_frame + ceil(timeInTackleBox * 10)``; frames used for movement are
    AFTER_SNAP frames before it.  NULL when the play or its time in the box is unknown.
    """
    snaps = (tracking.where(F.col("frameType") == "SNAP")
             .groupBy(*ENTITY).agg(F.max("frameId").alias("snap_frame")))
    box = plays.select("gameId", "playId", "timeInTackleBox")
    return (snaps.join(box, ["gameId", "playId"], "left")
            .select(*ENTITY, "snap_frame",
                    (F.col("snap_frame") + field.window_frames(F.col("timeInTackleBox"))).alias("window_end")))
