"""Declared schemas of the source tables.

Every reader in :mod:`slotbreak.sources` applies these instead of inferring types,
so that a missing or retyped column fails the job instead of turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
# Frame times are wall-clock values without a time zone.
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRACKING = _struct(
    ("gameId", L), ("playId", L), ("nflId", L), ("displayName", S), ("frameId", I),
    ("frameType", S), ("time", TS), ("jerseyNumber", I), ("club", S), ("playDirection", S),
    ("x", D), ("y", D), ("s", D), ("a", D), ("dis", D), ("o", D), ("dir", D), ("event", S),
)

PLAYS = _struct(
    ("gameId", L), ("playId", L), ("playDescription", S), ("quarter", I), ("down", I),
    ("yardsToGo", I), ("possessionTeam", S), ("defensiveTeam", S), ("yardlineSide", S),
    ("yardlineNumber", I), ("gameClock", S), ("preSnapHomeScore", I), ("preSnapVisitorScore", I),
    ("playNullifiedByPenalty", S), ("absoluteYardlineNumber", I),
    ("preSnapHomeTeamWinProbability", D), ("preSnapVisitorTeamWinProbability", D),
    ("expectedPoints", D), ("offenseFormation", S), ("receiverAlignment", S),
    ("playClockAtSnap", I), ("passResult", S), ("passLength", I), ("playAction", B),
    ("dropbackType", S), ("timeToThrow", D), ("timeInTackleBox", D), ("timeToSack", D),
    ("passTippedAtLine", B), ("unblockedPressure", B), ("qbSpike", B), ("qbKneel", I),
    ("qbSneak", B), ("rushLocationType", S), ("penaltyYards", I), ("prePenaltyYardsGained", I),
    ("yardsGained", I), ("homeTeamWinProbabilityAdded", D), ("visitorTeamWinProbilityAdded", D),
    ("expectedPointsAdded", D), ("isDropback", B), ("pff_runConcept", S),
    ("pff_runPassOption", I), ("pff_passCoverage", S), ("pff_manZone", S),
)

PLAYER_PLAY = _struct(
    ("gameId", L), ("playId", L), ("nflId", L), ("teamAbbr", S), ("inMotionAtBallSnap", B),
    ("shiftSinceLineset", B), ("motionSinceLineset", B), ("wasRunningRoute", B), ("routeRan", S),
    ("pff_defensiveCoverageAssignment", S), ("pff_primaryDefensiveCoverageMatchupNflId", L),
    ("pff_secondaryDefensiveCoverageMatchupNflId", L), ("penaltyNames", S),
    ("blockedPlayerNFLId3", D),
)

CHARTING = _struct(
    ("nflverse_game_id", S), ("nflverse_play_id", L), ("ftn_play_id", L), ("starting_hash", S),
    ("qb_location", S), ("n_offense_backfield", I), ("n_defense_box", I), ("is_no_huddle", B),
    ("is_motion", B), ("is_play_action", B), ("is_screen_pass", B), ("is_rpo", B),
    ("is_trick_play", B), ("is_qb_out_of_pocket", B), ("is_interception_worthy", B),
    ("is_throw_away", B), ("read_thrown", S), ("is_catchable_ball", B), ("is_contested_ball", B),
    ("is_created_reception", B), ("is_drop", B), ("is_qb_sneak", B), ("n_blitzers", I),
    ("n_pass_rushers", I), ("date_pulled", S),
)

PBP = _struct(
    ("play_id", L), ("game_id", S), ("old_game_id", S), ("season", I), ("week", I),
    ("posteam", S), ("defteam", S), ("play_type", S), ("down", I), ("ydstogo", I),
    ("desc", S), ("epa", D),
)

GAMES = _struct(
    ("gameId", L), ("season", I), ("week", I), ("gameDate", S), ("gameTimeEastern", S),
    ("homeTeamAbbr", S), ("visitorTeamAbbr", S), ("homeFinalScore", I), ("visitorFinalScore", I),
)

PLAYERS = _struct(
    ("nflId", L), ("height", S), ("weight", I), ("birthDate", S), ("collegeName", S),
    ("position", S), ("displayName", S),
)

SEASON_PLAYS = _struct(
    ("gameId", L), ("playId", L), ("season", I), ("week", I), ("possessionTeam", S), ("defensiveTeam", S),
    ("playDirection", S), ("absoluteYardlineNumber", I), ("down", I), ("yardsToGo", I), ("offenseFormation", S),
    ("receiverAlignment", S), ("isDropback", B), ("pff_manZone", S), ("qbSpike", B), ("is_screen_pass", B),
    ("is_trick_play", B),
)

SEASON_SNAPS = _struct(
    ("gameId", L), ("playId", L), ("nflId", L), ("club", S), ("x", D), ("y", D), ("wasRunningRoute", B),
    ("defender_x", D), ("defender_y", D), ("direction_break", S), ("start_break_play", D),
)

SCHEMAS: dict[str, T.StructType] = {
    "tracking": TRACKING,
    "plays": PLAYS,
    "player_play": PLAYER_PLAY,
    "charting": CHARTING,
    "pbp": PBP,
    "games": GAMES,
    "players": PLAYERS,
    "season_plays": SEASON_PLAYS,
    "season_snaps": SEASON_SNAPS,
}

TRACKING_MEASURES = ("x", "y", "s", "a", "dis", "o", "dir")
