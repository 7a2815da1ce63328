"""Jobs of the feature build, one per published table.

Each job reads the source tables it needs from ``folder`` with declared schemas and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotbreak.operators import coverage, features, motion, roles, route_summary, routes, scope, separation, slots, study_reports, trend
from slotbreak.operators.features import SlotFeatureBuild
from slotbreak.sources.tables import Tables


def feature_build(spark: SparkSession, folder: str) -> SlotFeatureBuild:
    """The lazy feature-build plans over the tables of ``folder`` (NaN measures read as NULL)."""
    t = Tables(spark, folder)
    return SlotFeatureBuild(t.tracking_measures, t.plays, t.player_play, t.charting, t.pbp, t.games)


def week_feature_build(spark: SparkSession, folder: str, weeks) -> SlotFeatureBuild:
    """The feature build restricted to the games of ``weeks`` (for week-by-week runs and merges).

    The games of the weeks are a short list (a few dozen per week), so the restriction
    is a literal ``IN`` filter that reaches the Parquet scans of tracking and plays.
    """
    t = Tables(spark, folder)
    games = [int(r[0]) for r in t.games.where(F.col("week").isin([int(w) for w in weeks]))
             .select("gameId").distinct().collect()]
    keep = F.col("gameId").isin(games)
    return SlotFeatureBuild(t.tracking_measures.where(keep), t.plays.where(keep), t.player_play.where(keep),
                            t.charting, t.pbp, t.games)


def charting_with_game_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct charted play with the native gameId found through play-by-play."""
    t = Tables(spark, folder)
    return scope.charting_id_bridge(t.charting, t.pbp)


def plays_in_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Dropbacks against man coverage that are not screens, trick plays or spikes."""
    t = Tables(spark, folder)
    return scope.play_scope(t.plays, t.charting, t.pbp)


def plays_without_unused_columns(spark: SparkSession, folder: str) -> DataFrame:
    """plays without its run-game and outcome columns; fails if a named column is absent."""
    return scope.plays_column_cleanup(Tables(spark, folder).plays)


def tracking_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Every tracking row with its player's route and coverage role (NULL roles for the ball)."""
    t = Tables(spark, folder)
    return roles.tracking_with_roles(t.tracking, t.player_play)


def normalized_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Every tracking row turned so the offence moves up; stored values (NaN included) pass through."""
    t = Tables(spark, folder)
    return motion.normalize_direction(t.tracking).select(*motion.NORMALIZED_COLUMNS)


def lagged_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Every tracking row with the normalised position and speed of its entity five rows earlier."""
    return motion.half_second_lags(Tables(spark, folder).tracking)


def entity_snap_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity with a SNAP row: the snap frame and the end of the tackle-box window."""
    t = Tables(spark, folder)
    return motion.snap_frames(t.tracking, t.plays)


def formation_extent_at_snap(spark: SparkSession, folder: str) -> DataFrame:
    """Per in-scope play: lateral extent of offence and ball, and the ball's position, at the snap event."""
    b = feature_build(spark, folder)
    return slots.snap_formation_extent(b.tracking, b.scope)


def slot_receivers(spark: SparkSession, folder: str) -> DataFrame:
    """Slot receivers of each in-scope play, one row per slot and snap-event frame."""
    return feature_build(spark, folder).slots_full.select(*slots.SLOT_COLUMNS)


def slot_frame_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Post-snap frames of every slot inside its tackle-box window, labelled inside, outside or vert."""
    b = feature_build(spark, folder)
    return b.turns_full.select(*motion.ENTITY, "frameId", "ang_deg", "turn")


def slot_route_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Route direction of every slot: inside, outside, both or vert."""
    return routes.route_direction(feature_build(spark, folder).labels)


def slot_break_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Route direction and depth of the first break in that direction of every slot."""
    return routes.break_depth(feature_build(spark, folder).labels)


def slot_coverage_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the man defender assigned to each slot at the snap (NULL when none)."""
    return feature_build(spark, folder).coverage.select(*coverage.COVERAGE_COLUMNS)


def slot_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The slot feature rows: labels, play context, coverage features and week."""
    return feature_build(spark, folder).features


def direction_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with their direction label, weeks 1-7 marked 'train' and 8-9 'test'."""
    return features.features_direction(feature_build(spark, folder).features)


def depth_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows that have a break depth, with their period."""
    return features.features_depth(feature_build(spark, folder).features)


def league_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per season and week: zone-coverage rate of all plays and slot rate of all dropbacks."""
    t = Tables(spark, folder)
    return trend.coverage_and_slot_trend(t.tracking_measures, t.plays, t.player_play, t.games)


def play_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Per in-scope play: slot receivers by route direction and their mean break depth."""
    b, t = feature_build(spark, folder), Tables(spark, folder)
    plays = t.plays.select("gameId", "playId", "possessionTeam").dropDuplicates(["gameId", "playId"])
    in_scope = plays.join(b.scope.select("gameId", "playId"), ["gameId", "playId"], "left_semi")
    return route_summary.play_route_summary(in_scope, b.slots_full, routes.break_depth(b.labels), t.games)


def depth_by_down(spark: SparkSession, folder: str) -> DataFrame:
    """Break depth of inside and outside slot routes by down and distance to go."""
    return route_summary.break_depth_by_down(routes.break_depth(feature_build(spark, folder).labels), Tables(spark, folder).plays)


def routes_against_coverages(spark: SparkSession, folder: str) -> DataFrame:
    """Share and mean depth of each route direction against man and against zone coverage."""
    t = Tables(spark, folder)
    b = SlotFeatureBuild(t.tracking_measures, t.plays, t.player_play, t.charting, t.pbp, t.games, coverages=("Man", "Zone"))
    return study_reports.routes_by_coverage(routes.break_depth(b.labels), t.plays)


def charted_routes_compared(spark: SparkSession, folder: str) -> DataFrame:
    """Route directions derived from tracking beside the routes charted by hand."""
    return study_reports.charted_route_agreement(routes.break_depth(feature_build(spark, folder).labels), Tables(spark, folder).player_play)


def plays_left_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Number of plays that each rule of the study leaves and removes."""
    b, t = feature_build(spark, folder), Tables(spark, folder)
    slot_rows = b.coverage.select(*motion.ENTITY, "cb_align_x").join(b.labels, motion.ENTITY, "left")
    return study_reports.scope_attrition(t.plays, scope.charting_id_bridge(t.charting, t.pbp), slot_rows)


def opponent_report(spark: SparkSession, folder: str) -> DataFrame:
    """Before each game: the routes of the opponent's slot receivers in earlier weeks."""
    t = Tables(spark, folder)
    return study_reports.opponent_slot_report(routes.break_depth(feature_build(spark, folder).labels), t.plays, t.games, t.players)


def break_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Text to show over each slot receiver on every frame of the route."""
    b = feature_build(spark, folder)
    return study_reports.break_overlay_text(b.turns_full, b.labels)


def separation_from_defender(spark: SparkSession, folder: str) -> DataFrame:
    """Yards between each slot receiver and the man defender at the snap, the break and the throw."""
    b = feature_build(spark, folder)
    return separation.slot_separation(b.tracking, b.coverage, b.labels)
