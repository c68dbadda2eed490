"""Stint, lineup, player and game statistics.

The stint statistics attach every action of a game to the stints whose
action range holds it (a range join keyed by game) and sum scoring per
stint.  Roll-ups are plain grouped aggregates, which Spark runs as partial
aggregation before the shuffle, so a heavily used lineup or player costs no
more than a rarely used one.

Ratings follow the dashboard's definitions: ``r2`` is exact rounding half
away from zero to two places and a zero denominator gives NULL.  Per-stint
ratings are only reported when the stint had possessions and at least one
possession per 24 seconds on court; roll-ups use ratios of summed totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import cents, round2_ratio
from courtline.operators.lineups import STINT_COLUMNS
from courtline.operators.temporal import range_join

# A stint's own ratings need at least one possession per this many seconds.
SECONDS_PER_POSSESSION_GATE = 24

PLAYER_SLOTS = [f"player{i}_id" for i in range(1, 6)]


def stint_events(stints: DataFrame, actions: DataFrame, bounds: str = "closed") -> DataFrame:
    """Every (stint, action) pair of one game with ``start_num <= action_id <= end_num``.

    ``bounds='half_open'`` uses ``start_num < action_id <= end_num`` except for
    each team's first stint, which keeps ``action_id = start_num``; then an
    action on a shared edge counts once per team.  ``side`` is ``offense``
    when the action's team is the stint's team, else ``defense`` (neutral and
    NULL teams included).  Keeps all stint columns and the action's
    ``teamId``, ``actionType``, ``shotValue``, ``shotResult``.
    """
    if bounds not in ("closed", "half_open"):
        raise ValueError("bounds must be 'closed' or 'half_open'")
    pts = actions.select("game_id", "action_id", "teamId", "actionType", "shotValue", "shotResult")
    low = True if bounds == "closed" else "opens_team"
    joined = range_join(stints, pts, ["game_id"], "start_num", "end_num", "action_id", low_inclusive=low)
    side = F.when(F.col("teamId") == F.col("team_id"), F.lit("offense")).otherwise(F.lit("defense"))
    return joined.withColumn("side", side)


def _scoring_aggs() -> list:
    off = F.col("side") == "offense"
    made = F.col("shotResult") == "Made"
    shot = F.col("actionType").isin("Made Shot", "Missed Shot")
    return [
        F.coalesce(F.sum(F.when(off & made, F.col("shotValue"))), F.lit(0)).cast("long").alias("points_scored"),
        F.coalesce(F.sum(F.when(~off & made, F.col("shotValue"))), F.lit(0)).cast("long").alias("points_allowed"),
        F.count_if(off & shot).alias("possessions"),
        F.count_if(off).alias("offensive_events"),
        F.count_if(~off).alias("defensive_events"),
    ]


def stint_scoring(events: DataFrame) -> DataFrame:
    """Per stint: points for and against, own shot attempts and action counts per side."""
    return events.groupBy("stint_id").agg(*_scoring_aggs())


def lineup_stint_stats(events: DataFrame) -> DataFrame:
    """One row per stint with at least one action: points, plus/minus, rates and gated ratings.

    ``events`` is :func:`stint_events` output; grouping on the stint's own
    columns (all functions of ``stint_id``) avoids joining the scores back.
    """
    keys = ["stint_id", "game_id", "team_id", "lineup_hash", *PLAYER_SLOTS, "duration_secs"]
    g = events.groupBy(*keys).agg(*_scoring_aggs())
    s, a, f, d = (F.col(c) for c in ("points_scored", "points_allowed", "possessions", "duration_secs"))
    gate = (f > 0) & (f * SECONDS_PER_POSSESSION_GATE >= d)
    return g.select(
        *keys[:-1],
        "duration_secs",
        "points_scored",
        "points_allowed",
        (s - a).alias("plus_minus"),
        "possessions",
        round2_ratio(s * 60, d).alias("points_per_minute"),
        round2_ratio(a * 60, d).alias("points_allowed_per_minute"),
        F.when(gate, round2_ratio(s * 100, f)).alias("offensive_rating"),
        F.when(gate, round2_ratio(a * 100, f)).alias("defensive_rating"),
        F.when(gate, round2_ratio((s - a) * 100, f)).alias("net_rating"),
    )


def _rollup_columns(prefix: str = "total_") -> tuple[list, list]:
    """Aggregates shared by lineup and player roll-ups, and their final expressions."""
    aggs = [
        F.count_distinct("game_id").alias("games_played"),
        F.count("*").alias("_n"),
        F.sum("duration_secs").cast("long").alias("_d"),
        F.sum("points_scored").cast("long").alias("_s"),
        F.sum("points_allowed").cast("long").alias("_a"),
        F.sum("possessions").cast("long").alias("_f"),
    ]
    return aggs, []


def lineup_aggregated_stats(stint_stats: DataFrame) -> DataFrame:
    """One row per lineup and team; ratings from summed totals, gated stints included."""
    aggs, _ = _rollup_columns()
    g = stint_stats.groupBy("lineup_hash", "team_id", *PLAYER_SLOTS).agg(*aggs)
    n, d, s, a, f = (F.col(c) for c in ("_n", "_d", "_s", "_a", "_f"))
    return g.select(
        "lineup_hash",
        "team_id",
        *PLAYER_SLOTS,
        "games_played",
        n.alias("total_stints"),
        d.alias("total_seconds"),
        round2_ratio(d, F.lit(60)).alias("total_minutes"),
        s.alias("total_points_scored"),
        a.alias("total_points_allowed"),
        (s - a).alias("total_plus_minus"),
        round2_ratio(s, n).alias("avg_points_per_stint"),
        round2_ratio(a, n).alias("avg_points_allowed_per_stint"),
        round2_ratio(s - a, n).alias("avg_plus_minus_per_stint"),
        round2_ratio(s * 100, f).alias("avg_offensive_rating"),
        round2_ratio(a * 100, f).alias("avg_defensive_rating"),
        round2_ratio((s - a) * 100, f).alias("avg_net_rating"),
        round2_ratio(s * 60, d).alias("overall_points_per_minute"),
        round2_ratio(a * 60, d).alias("overall_points_allowed_per_minute"),
    )


def unpivot_players(stint_stats: DataFrame) -> DataFrame:
    """One row per stint and on-court player (``player_id``), from the five slot columns."""
    return stint_stats.select(
        "*", F.explode(F.array(*[F.col(c) for c in PLAYER_SLOTS])).alias("player_id")
    ).drop(*PLAYER_SLOTS)


def player_impact_stats(stint_stats: DataFrame, players: DataFrame) -> DataFrame:
    """One row per player and team with on-court totals, ratings and plus/minus per 48 minutes.

    Aggregates first and joins the (smaller) result to ``players``
    (``normalize_players`` shape); players missing there drop out.
    """
    aggs, _ = _rollup_columns()
    g = unpivot_players(stint_stats).groupBy("player_id", "team_id").agg(*aggs)
    g = g.join(players.select("player_id", "player_name", "position"), "player_id")
    n, d, s, a, f = (F.col(c) for c in ("_n", "_d", "_s", "_a", "_f"))
    return g.select(
        "player_id",
        "player_name",
        "position",
        "team_id",
        "games_played",
        n.alias("stints_played"),
        d.alias("total_seconds"),
        round2_ratio(d, F.lit(60)).alias("total_minutes"),
        s.alias("on_court_points_scored"),
        a.alias("on_court_points_allowed"),
        (s - a).alias("on_court_plus_minus"),
        round2_ratio(s - a, n).alias("avg_plus_minus_per_stint"),
        round2_ratio(s * 100, f).alias("avg_offensive_rating"),
        round2_ratio(a * 100, f).alias("avg_defensive_rating"),
        round2_ratio((s - a) * 100, f).alias("avg_net_rating"),
        round2_ratio((s - a) * 2880, d).alias("plus_minus_per_48min"),
    )


def game_result(team_id, home_id, away_id, home_score, away_score):
    """'W' or 'L' for a team in a game, NULL when it is neither side; ties are 'L'."""
    own_home = team_id == home_id
    own_away = team_id == away_id
    return (
        F.when(own_home, F.when(home_score > away_score, "W").otherwise("L"))
        .when(own_away, F.when(away_score > home_score, "W").otherwise("L"))
    )


def game_lineup_summary(stint_stats: DataFrame, games: DataFrame) -> DataFrame:
    """One row per game, team and lineup with the final score, the result and the lineup's totals.

    ``minutes_played_in_game`` holds seconds, as the dashboard defines it.
    The mean net rating is exact over the stints' already rounded ratings.
    """
    g = stint_stats.groupBy("game_id", "team_id", "lineup_hash").agg(
        F.sum("duration_secs").cast("long").alias("minutes_played_in_game"),
        F.sum("points_scored").cast("long").alias("points_scored_in_game"),
        F.sum("points_allowed").cast("long").alias("points_allowed_in_game"),
        F.sum("plus_minus").cast("long").alias("plus_minus_in_game"),
        F.sum(cents(F.col("net_rating"))).alias("_nc"),
        F.count("net_rating").alias("_nn"),
    )
    j = g.join(games, "game_id")
    return j.select(
        "game_id",
        "home_team_id",
        "away_team_id",
        "home_score",
        "away_score",
        "team_id",
        "lineup_hash",
        game_result(
            F.col("team_id"), F.col("home_team_id"), F.col("away_team_id"), F.col("home_score"), F.col("away_score")
        ).alias("game_result"),
        "minutes_played_in_game",
        "points_scored_in_game",
        "points_allowed_in_game",
        "plus_minus_in_game",
        round2_ratio(F.col("_nc"), F.col("_nn") * 100).alias("avg_net_rating_in_game"),
    )


def net_rating_of_totals(scored: str = "points_scored", allowed: str = "points_allowed", poss: str = "possessions"):
    """r2(100 * (sum scored - sum allowed) / sum possessions) as an aggregate column."""
    return round2_ratio((F.sum(scored) - F.sum(allowed)) * 100, F.sum(poss))


__all__ = [
    "STINT_COLUMNS",
    "stint_events",
    "stint_scoring",
    "lineup_stint_stats",
    "lineup_aggregated_stats",
    "player_impact_stats",
    "game_lineup_summary",
    "unpivot_players",
    "net_rating_of_totals",
]
