"""Reports on who plays well together, who finishes plays, who closes games, and whether scores add up."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import game_id_int, lineup_key, round2_ratio
from courtline.operators.stats import PLAYER_SLOTS, net_rating_of_totals, unpivot_players
from courtline.plans.reports import game_seasons

FREE_THROW_PLAYS = 0.44  # plays that one free throw stands for


def player_combinations(stint_stats: DataFrame, sizes: tuple[int, ...] = (2, 3, 4)) -> DataFrame:
    """Results of every group of teammates while on court together, for groups of the given sizes.

    Stints are summed per lineup and game first, so that each lineup is split
    into its groups once a game however often it came on.
    """
    names = ("duration_secs", "plus_minus", "points_scored", "points_allowed", "possessions")
    per_game = stint_stats.groupBy("team_id", "game_id", *PLAYER_SLOTS).agg(*(F.sum(c).alias(c) for c in names))
    groups = [
        F.struct(lineup_key(F.array(*group)).alias("combination"), F.lit(size).alias("n_players"))
        for size in sizes
        for group in combinations(PLAYER_SLOTS, size)
    ]
    split = per_game.select("team_id", "game_id", *names, F.explode(F.array(*groups)).alias("g"))
    return split.groupBy("team_id", "g.combination", "g.n_players").agg(
        F.count_distinct("game_id").alias("games_played"),
        F.sum("duration_secs").cast("long").alias("total_seconds"),
        F.sum("plus_minus").cast("long").alias("total_plus_minus"),
        net_rating_of_totals().alias("net_rating"),
    )


def _play_counts() -> list:
    """Shots, free throws and turnovers as whole numbers, so that their sums are exact."""
    kind = F.col("actionType")
    return [
        F.count_if(kind.isin("Made Shot", "Missed Shot", "Turnover")).alias("whole"),
        F.count_if(kind == "Free Throw").alias("free_throws"),
    ]


def player_usage_rate(stints: DataFrame, actions: DataFrame, schedule: DataFrame) -> DataFrame:
    """Share of the team's plays that a player finishes while on court, per team and season.

    A play ends with a shot, a turnover or free throws.  The player's share
    of the team's plays is scaled by the share of the time on court.  Games
    without a scheduled season are left out.
    """
    actions = actions.where(F.col("actionType").isin("Made Shot", "Missed Shot", "Turnover", "Free Throw"))
    by_player = actions.groupBy("game_id", F.col("teamId").alias("team_id"), F.col("personId").alias("player_id")).agg(*_play_counts())
    by_team = actions.groupBy("game_id", F.col("teamId").alias("team_id")).agg(*_play_counts())
    seconds = F.sum("duration_secs").alias("seconds")
    team_games = stints.groupBy("game_id", "team_id").agg(seconds).join(by_team, ["game_id", "team_id"], "left")
    team_games = team_games.select("game_id", "team_id", *(F.col(c).alias(f"team_{c}") for c in ("seconds", "whole", "free_throws")))
    player_games = unpivot_players(stints).groupBy("game_id", "team_id", "player_id").agg(seconds)
    player_games = player_games.join(by_player, ["game_id", "team_id", "player_id"], "left").join(team_games, ["game_id", "team_id"])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    plays = lambda side: total(f"{side}whole") + total(f"{side}free_throws") * FREE_THROW_PLAYS
    sums = player_games.join(game_seasons(schedule), "game_id").groupBy("player_id", "team_id", "season").agg(
        plays("").cast("double").alias("player_plays"),
        plays("team_").cast("double").alias("team_plays"),
        F.sum("seconds").cast("long").alias("player_seconds"),
        F.sum("team_seconds").cast("long").alias("team_seconds"),
    )
    below = F.col("player_seconds") * F.col("team_plays")
    return sums.withColumn("usage_pct", F.when(below != 0, 100 * F.col("player_plays") * F.col("team_seconds") / below))


def clutch_actions(actions: DataFrame, game_teams: DataFrame, seconds: int = 300, margin: int = 5) -> DataFrame:
    """Late actions (``game_id``, ``team_id``, ``action_id``) before which the team was within ``margin`` points.

    ``game_teams`` lists the teams of each game.  Late means at most
    ``seconds`` before the end of the fourth period or of an overtime.
    """
    value = F.when((F.col("shotResult") == "Made") & (F.col("teamId") != 0), F.col("shotValue"))
    signed = F.when(F.col("teamId") == F.col("team_id"), value).otherwise(-value)
    each = actions.join(game_teams, "game_id").select(
        "game_id", "team_id", "action_id", "period", "seconds_left_in_quarter", signed.alias("swing")
    )
    each = each.withColumn("lead", F.expr("sum(swing) over (partition by game_id, team_id order by action_id rows between unbounded preceding and 1 preceding)"))
    late = (F.col("period") >= 4) & (F.col("seconds_left_in_quarter") <= seconds)
    return each.where(late & (F.abs(F.coalesce("lead", F.lit(0))) <= margin)).select("game_id", "team_id", "action_id")


def clutch_lineups(events: DataFrame, clutch: DataFrame) -> DataFrame:
    """What each lineup did in the clutch.

    ``events`` are stint events with half-open bounds, so that an action
    counts for one lineup of a team; ``clutch`` is :func:`clutch_actions`.
    """
    own, made = F.col("side") == "offense", F.col("shotResult") == "Made"
    points = lambda side: F.coalesce(F.sum(F.when(side & made, F.col("shotValue"))), F.lit(0)).cast("long")
    sums = events.join(clutch, ["game_id", "team_id", "action_id"], "left_semi").groupBy("lineup_hash", "team_id").agg(
        F.count_distinct("game_id").alias("games"),
        F.count("*").alias("clutch_actions"),
        points(own).alias("points_scored"),
        points(~own).alias("points_allowed"),
        F.count_if(own & F.col("actionType").isin("Made Shot", "Missed Shot")).alias("possessions"),
    )
    difference = F.col("points_scored") - F.col("points_allowed")
    return sums.select(
        "lineup_hash", "team_id", "games", "clutch_actions", "points_scored", "points_allowed",
        difference.alias("plus_minus"), "possessions", round2_ratio(difference * 100, F.col("possessions")).alias("net_rating"),
    )


def score_reconciliation(team_box: DataFrame, actions: DataFrame, stint_stats: DataFrame) -> DataFrame:
    """Official final scores beside the points of the play-by-play and of the lineups, for every box row.

    Points on a shared stint edge count in both stints, so lineup points may
    exceed those of the play-by-play.
    """
    box = team_box.groupBy(game_id_int(F.col("gameId")).alias("game_id"), "ordinal").agg(F.max(F.struct("teamId", "points")).alias("b"))
    box = box.select("game_id", "ordinal", F.col("b.teamId").alias("team_id"), F.col("b.points").alias("box_points"))
    made = F.when(F.col("shotResult") == "Made", F.col("shotValue"))
    scored = actions.groupBy("game_id", F.col("teamId").alias("team_id")).agg(F.coalesce(F.sum(made), F.lit(0)).alias("scored"))
    landed = scored.select("game_id", F.lit(True).alias("landed")).distinct()
    stints = stint_stats.groupBy("game_id", "team_id").agg(F.sum("points_scored").alias("stint_points"))
    joined = box.join(landed, "game_id", "left").join(scored, ["game_id", "team_id"], "left").join(stints, ["game_id", "team_id"], "left")
    joined = joined.withColumn("event_points", F.when(F.col("landed"), F.coalesce("scored", F.lit(0))))
    return joined.select(
        "game_id", "ordinal", "team_id", "box_points", "event_points", "stint_points",
        (F.col("event_points") - F.col("box_points")).alias("event_gap"),
        (F.col("stint_points") - F.col("box_points")).alias("stint_gap"),
    )
