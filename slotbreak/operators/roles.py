"""Per-player roles of a play (route run, coverage assignment)."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROLE_KEY = ["gameId", "playId", "nflId"]
ROLE_COLUMNS = ["wasRunningRoute", "routeRan", "pff_defensiveCoverageAssignment",
                "pff_primaryDefensiveCoverageMatchupNflId"]


def distinct_roles(player_play: DataFrame) -> DataFrame:
    """player_play with repeated rows removed; repeats share their key, so the key decides."""
    return player_play.dropDuplicates(ROLE_KEY)


def tracking_with_roles(tracking: DataFrame, player_play: DataFrame) -> DataFrame:
    """Every tracking row with its player's role; the ball (NULL nflId) keeps NULL roles."""
    roles = distinct_roles(player_play).select(*ROLE_KEY, *ROLE_COLUMNS)
    return (tracking.select("gameId", "playId", "nflId", "frameId", "club", "x", "y")
            .join(roles, ROLE_KEY, "left")
            .select("gameId", "playId", "nflId", "frameId", "club", "x", "y", *ROLE_COLUMNS))
