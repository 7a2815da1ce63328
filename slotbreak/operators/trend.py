"""League trend behind the study's introduction, derived from the tables.

Per season and week (or per season): the share of plays with zone
coverage, and the share of dropbacks that have at least one slot receiver at the snap (slot rule of
:mod:`slotbreak.operators.slots`, applied to every dropback rather than only to
plays in the study's scope).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.operators import slots


def coverage_and_slot_trend(tracking: DataFrame, plays: DataFrame, player_play: DataFrame,
                            games: DataFrame, by=("season", "week")) -> DataFrame:
    """One row per ``by`` group (columns of games: season, week)."""
    by = list(by)
    weeks = games.select("gameId", "season", "week").dropDuplicates(["gameId"])
    p = plays.join(weeks, "gameId", "left")
    zone = p.groupBy(*by).agg(
        F.count("*").alias("n_plays"),
        F.avg(F.when(F.col("pff_manZone").isNotNull(), (F.col("pff_manZone") == "Zone").cast("double"))).alias("zone_rate"))
    dropbacks = p.where(F.col("isDropback") == F.lit(True)).select(
        "gameId", "playId", "possessionTeam", "absoluteYardlineNumber", "timeInTackleBox", "season", "week")
    with_slot = slots.detect_slots_full(tracking, dropbacks.drop("season", "week"), player_play).select(
        "gameId", "playId").distinct().withColumn("_slot", F.lit(1.0))
    slot = (dropbacks.join(with_slot, ["gameId", "playId"], "left")
            .groupBy(*by).agg(F.count("*").alias("n_dropbacks"),
                                           F.avg(F.coalesce(F.col("_slot"), F.lit(0.0))).alias("slot_rate")))
    return zone.join(slot, by, "left").select(*by, "n_plays", "zone_rate", "n_dropbacks", "slot_rate")
