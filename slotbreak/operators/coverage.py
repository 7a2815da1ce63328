"""Alignment of the man defender assigned to each slot receiver at the snap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.functions import field
from slotbreak.functions.semantics import ifelse
from slotbreak.operators.motion import FRAME_KEY, normalize_direction
from slotbreak.operators.roles import distinct_roles

MAN = "MAN"
MATCHUP = "pff_primaryDefensiveCoverageMatchupNflId"
COVERAGE_COLUMNS = ["gameId", "playId", "nflId", "defender_nflId", "cb_x", "cb_y", "cb_align_x", "cb_align_y"]


def alignment(cb_x: F.Column, cb_y: F.Column, x: F.Column, y: F.Column) -> list[F.Column]:
    """Where a defender stands from a receiver: cb_align_x to the outside and cb_align_y downfield."""
    return [ifelse(cb_x > field.OUTSIDE_CENTRE, cb_x - x, x - cb_x).alias("cb_align_x"), (cb_y - y).alias("cb_align_y")]


def man_defender_positions(tracking: DataFrame, player_play: DataFrame, slots: DataFrame) -> DataFrame:
    """Per (play, covered receiver) of a slot: the MAN defender with the smallest nflId and
    its normalised position on a SNAP frame (earliest SNAP frame if there are several)."""
    defenders = (distinct_roles(player_play)
                 .where((F.col("pff_defensiveCoverageAssignment") == MAN) & F.col(MATCHUP).isNotNull())
                 .select("gameId", "playId", F.col("nflId").alias("defender_nflId"), F.col(MATCHUP).alias("covered")))
    targets = slots.select("gameId", "playId", F.col("nflId").alias("covered")).distinct()
    defenders = defenders.join(targets, ["gameId", "playId", "covered"], "left_semi")
    # Repeated tracking rows need no de-duplication here: the choice below is a minimum,
    # which copies do not change.  The few defender rows are joined first.
    snap = normalize_direction(tracking.where(F.col("frameType") == "SNAP")
                               .select(*FRAME_KEY, "playDirection", "x", "y"))
    placed = defenders.join(
        snap.select("gameId", "playId", F.col("nflId").alias("defender_nflId"), "frameId",
                    F.col("x").alias("cb_x"), F.col("y").alias("cb_y")),
        ["gameId", "playId", "defender_nflId"], "inner")
    first = F.min_by(F.struct("defender_nflId", "cb_x", "cb_y"), F.struct("defender_nflId", "frameId"))
    return (placed.groupBy("gameId", "playId", "covered").agg(first.alias("d"))
            .select("gameId", "playId", "covered", "d.defender_nflId", "d.cb_x", "d.cb_y"))


def coverage_alignment(slots: DataFrame, defenders: DataFrame,
                       carry=("club", "x", "y", "dist_football", "dist_outside")) -> DataFrame:
    """Every slot row with its defender's alignment; NULL defender columns when none is assigned.

    ``carry`` names slot columns kept beside the coverage columns.
    """
    s = slots.alias("s")
    d = defenders.alias("d")
    joined = s.join(d, (F.col("s.gameId") == F.col("d.gameId")) & (F.col("s.playId") == F.col("d.playId"))
                    & (F.col("s.nflId") == F.col("d.covered")), "left")
    return joined.select(
        F.col("s.gameId").alias("gameId"), F.col("s.playId").alias("playId"), F.col("s.nflId").alias("nflId"),
        F.col("d.defender_nflId").alias("defender_nflId"), F.col("d.cb_x").alias("cb_x"), F.col("d.cb_y").alias("cb_y"),
        *alignment(F.col("d.cb_x"), F.col("d.cb_y"), F.col("s.x"), F.col("s.y")),
        *[F.col(f"s.{c}").alias(c) for c in carry],
    )
