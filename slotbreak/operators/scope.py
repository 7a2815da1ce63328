"""Play scope: which plays the study covers, and the id bridge it needs.

Charting data carries a season game code and play number; the native tables use a
numeric gameId.  Play-by-play rows hold both ids and serve as the bridge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.functions.semantics import drop_prefix, drop_strict

CHARTING_KEY = ["nflverse_game_id", "nflverse_play_id"]

# Columns of plays that describe the run game or the outcome and are never used.
UNUSED_PLAY_COLUMNS = [
    "qbKneel", "qbSneak", "rushLocationType",
    "preSnapHomeScore", "preSnapVisitorScore", "playNullifiedByPenalty",
    "preSnapHomeTeamWinProbability", "preSnapVisitorTeamWinProbability", "timeToSack",
    "passTippedAtLine", "unblockedPressure", "penaltyYards", "yardsGained",
    "homeTeamWinProbabilityAdded", "visitorTeamWinProbilityAdded", "expectedPointsAdded",
    "expectedPoints", "pff_runPassOption",
]
RUN_CONCEPT_PREFIX = "pff_runConcept"

SCOPE_COLUMNS = [
    "gameId", "playId", "possessionTeam", "absoluteYardlineNumber", "yardsToGo", "quarter",
    "offenseFormation", "receiverAlignment", "timeInTackleBox", "playDescription",
]


def whole_number(text_col) -> F.Column:
    """Text read as a whole number, NULL when it is not one (surrounding spaces ignored)."""
    t = F.trim(text_col)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def charting_id_bridge(charting: DataFrame, pbp: DataFrame, season: int | None = None) -> DataFrame:
    """Each distinct charted play with the native gameId found through play-by-play.

    Repeated charting rows are copies of one another by key, so they are removed by
    key.  The join is a left join: unmatched plays keep a NULL gameId.  ``season``
    restricts play-by-play to one season (the filter reaches the scan).
    """
    chart = charting.dropDuplicates(CHARTING_KEY)
    if season is not None:
        pbp = pbp.where(F.col("season") == F.lit(int(season)))
    bridge = pbp.select(
        F.col("game_id").alias("_game_code"), F.col("play_id").alias("_play_no"),
        whole_number(F.col("old_game_id")).alias("gameId"))
    joined = chart.join(
        bridge,
        (chart["nflverse_game_id"] == bridge["_game_code"]) & (chart["nflverse_play_id"] == bridge["_play_no"]),
        "left")
    return joined.select(
        "nflverse_game_id", "nflverse_play_id", "ftn_play_id", "gameId", "is_screen_pass",
        "is_trick_play", "is_motion", "is_qb_out_of_pocket", "starting_hash", "qb_location")


def charting_pass(bridged: DataFrame) -> DataFrame:
    """Per native play, whether every matching charting row is neither a screen nor a trick play."""
    ok = F.coalesce(~F.col("is_screen_pass") & ~F.col("is_trick_play"), F.lit(False))
    return (bridged.where(F.col("gameId").isNotNull())
            .groupBy("gameId", F.col("nflverse_play_id").alias("playId"))
            .agg(F.bool_and(ok).alias("charting_ok")))


def play_scope(plays: DataFrame, charting: DataFrame, pbp: DataFrame, season: int | None = None,
               coverages: tuple[str, ...] = ("Man",)) -> DataFrame:
    """Dropbacks against man coverage (or the given ``coverages``) that are not screens, trick plays or spikes.

    A NULL in any of the flags, or a play without charting, is out of scope.
    """
    flags = charting_pass(charting_id_bridge(charting, pbp, season)).where("charting_ok")
    base = plays.where(
        (F.col("isDropback") == F.lit(True)) & F.col("pff_manZone").isin(*coverages)
        & (F.col("qbSpike") == F.lit(False)))
    return base.join(flags, ["gameId", "playId"], "left_semi").select(*SCOPE_COLUMNS)


def plays_column_cleanup(plays: DataFrame) -> DataFrame:
    """Plays without the run-game and outcome columns; fails if a named column is absent."""
    return drop_prefix(drop_strict(plays, UNUSED_PLAY_COLUMNS), RUN_CONCEPT_PREFIX)
