"""Season summaries of the slot feature table.

Both summaries read the stored feature rows (one per slot receiver and play) and
aggregate them by a handful of low-cardinality keys, so Spark combines partial
aggregates on the map side and the shuffled data is a few rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def route_mix_by_formation(features: DataFrame) -> DataFrame:
    """Per offensive formation and receiver alignment: how often slots break each way.

    share is the group's routes of that direction over all its routes; mean_break_depth
    averages the depth of the first break (NULL for 'both' and 'vert' routes).
    """
    keys = ["offenseFormation", "receiverAlignment"]
    counts = features.groupBy(*keys, "direction_break").agg(
        F.count("*").alias("n_routes"),
        F.avg("start_break_play").alias("mean_break_depth"),
        F.avg("dist_football").alias("mean_dist_football"))
    # One row per formation, alignment and direction: a small table, so the window is bounded.
    total = F.sum("n_routes").over(Window.partitionBy(*keys))
    return counts.select(*keys, "direction_break", "n_routes", (F.col("n_routes") / total).alias("share"),
                         "mean_break_depth", "mean_dist_football")


def defender_leverage_by_route(features: DataFrame) -> DataFrame:
    """Per route direction: how the assigned man defender lines up against the slot.

    outside_leverage_share is the share of slots with a defender whose defender stands
    outside them (cb_align_x > 0); cushion is the mean downfield gap cb_align_y.
    """
    has_def = F.col("cb_align_x").isNotNull()
    return features.groupBy("direction_break").agg(
        F.count("*").alias("n_routes"),
        F.count_if(has_def).alias("n_with_defender"),
        F.avg(F.when(has_def, (F.col("cb_align_x") > 0).cast("double"))).alias("outside_leverage_share"),
        F.avg("cb_align_x").alias("mean_cb_align_x"),
        F.avg("cb_align_y").alias("mean_cushion"))


def play_route_summary(plays: DataFrame, slots: DataFrame, depths: DataFrame, games: DataFrame) -> DataFrame:
    """Per play (gameId, playId, possessionTeam): its slot receivers by route direction, and their mean break depth.

    ``slots`` may hold several snap rows of a receiver, who counts once; ``depths`` has a row per labelled
    receiver. Plays without slot receivers have counts of 0 and no depth.
    """
    receiver = ["gameId", "playId", "nflId"]
    label = F.col("direction_break")
    counts = (slots.select(*receiver).distinct().join(depths.select(*receiver, "direction_break", "start_break_play"), receiver, "left")
              .groupBy("gameId", "playId").agg(
                  F.count("*").alias("n_slots"), *[F.count_if(label == d).alias(f"n_{d}") for d in ("inside", "outside", "both", "vert")],
                  F.avg("start_break_play").alias("mean_break_depth")))
    weeks = games.select("gameId", F.col("week").cast("int").alias("week")).dropDuplicates(["gameId"])
    number = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_slots", "n_inside", "n_outside", "n_both", "n_vert")]
    return (plays.join(weeks, "gameId", "left").join(counts, ["gameId", "playId"], "left")
            .select("gameId", "playId", "week", "possessionTeam", *number, "mean_break_depth"))


def break_depth_by_down(depths: DataFrame, plays: DataFrame) -> DataFrame:
    """Number, mean and median depth of the breaks by down, distance to go and route direction."""
    situation = plays.select("gameId", "playId", "down", "yardsToGo").dropDuplicates(["gameId", "playId"])
    return (depths.where(F.col("start_break_play").isNotNull()).join(situation, ["gameId", "playId"])
            .groupBy("down", "yardsToGo", "direction_break").agg(
                F.count("*").alias("n_routes"), F.avg("start_break_play").alias("mean_depth"), F.median("start_break_play").alias("median_depth")))
