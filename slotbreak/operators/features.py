"""The slot feature table: one labelled row per slot receiver and in-scope play.

:class:`SlotFeatureBuild` wires the operators together once so that every query
derived from the build (slots, turns, labels, coverage, model tables) shares the
same lazy sub-plans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.operators import coverage, routes, scope, slots
from slotbreak.operators.motion import ENTITY

FEATURE_COLUMNS = [
    "gameId", "playId", "nflId", "week", "direction_break", "start_break_play", "club", "yardsToGo",
    "absoluteYardlineNumber", "offenseFormation", "receiverAlignment", "dist_football", "dist_outside",
    "cb_align_x", "cb_align_y",
]
PREDICTORS = ["club", "yardsToGo", "absoluteYardlineNumber", "offenseFormation", "receiverAlignment",
              "dist_football", "dist_outside", "cb_align_x", "cb_align_y"]
NOMINAL = ["club", "offenseFormation", "receiverAlignment"]
NUMERIC = ["yardsToGo", "absoluteYardlineNumber", "dist_football", "dist_outside", "cb_align_x", "cb_align_y"]
TRAIN_WEEKS = (1, 7)
TEST_WEEKS = (8, 9)


@dataclass
class SlotFeatureBuild:
    """Lazy plans of the feature build over one set of source DataFrames.

    ``tracking`` should have NaN measures as NULL (see ``Tables.tracking_measures``).
    """

    tracking: DataFrame
    plays: DataFrame
    player_play: DataFrame
    charting: DataFrame
    pbp: DataFrame
    games: DataFrame
    coverages: tuple[str, ...] = ("Man",)

    @cached_property
    def scope(self) -> DataFrame:
        return scope.play_scope(self.plays, self.charting, self.pbp, coverages=self.coverages)

    @cached_property
    def slots_full(self) -> DataFrame:
        return slots.detect_slots_full(self.tracking, self.scope, self.player_play)

    @cached_property
    def turns_full(self) -> DataFrame:
        return routes.frame_turns_full(self.tracking, self.slots_full)

    @cached_property
    def labels(self) -> DataFrame:
        return routes.label_routes(self.turns_full)

    @cached_property
    def defenders(self) -> DataFrame:
        return coverage.man_defender_positions(self.tracking, self.player_play, self.slots_full)

    @cached_property
    def coverage(self) -> DataFrame:
        return coverage.coverage_alignment(
            self.slots_full, self.defenders,
            carry=("club", "x", "y", "dist_football", "dist_outside", "frameId", "displayName"))

    @cached_property
    def features(self) -> DataFrame:
        """Labelled slot rows with play context, coverage and the game week."""
        return self.features_full.select(*FEATURE_COLUMNS)

    @cached_property
    def features_full(self) -> DataFrame:
        """:attr:`features` plus the snap frame and name of each receiver row."""
        return self.snap_features.join(self.labels, ENTITY, "inner").select(*FEATURE_COLUMNS, "frameId", "displayName")

    @cached_property
    def snap_features(self) -> DataFrame:
        """What is known of every slot row at the snap, whether or not its route has a label."""
        ctx = self.scope.select("gameId", "playId", "yardsToGo", "absoluteYardlineNumber",
                                "offenseFormation", "receiverAlignment")
        weeks = self.games.select("gameId", "week").dropDuplicates(["gameId"])
        return self.coverage.join(ctx, ["gameId", "playId"], "inner").join(weeks, ["gameId"], "left")


def with_period(features: DataFrame) -> DataFrame:
    """Mark weeks 1-7 as 'train' and weeks 8-9 as 'test' (other weeks NULL)."""
    w = F.col("week")
    period = (F.when(w.between(*TRAIN_WEEKS), "train").when(w.between(*TEST_WEEKS), "test"))
    return features.withColumn("period", period)


def features_direction(features: DataFrame) -> DataFrame:
    return with_period(features).select(
        "gameId", "playId", "nflId", "period", "direction_break", *PREDICTORS)


def features_depth(features: DataFrame) -> DataFrame:
    return (with_period(features).where(F.col("start_break_play").isNotNull())
            .select("gameId", "playId", "nflId", "period", "start_break_play", *PREDICTORS))
