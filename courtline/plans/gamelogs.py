"""Game logs: player box scores, possessions with the lineups on court, and each team's rotation by the minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import game_id_int, is_real_player
from courtline.operators.normalize import latest_actions
from courtline.operators.stats import PLAYER_SLOTS, unpivot_players
from courtline.operators.substitutions import action_kind
from courtline.operators.temporal import range_join
from courtline.plans.reports import game_seasons

MINUTE_DS = 600  # a minute of game time in tenths of a second
BALL_ACTIONS = ("Made Shot", "Missed Shot", "Free Throw", "Turnover")


def seconds_on_court(rotations: DataFrame) -> DataFrame:
    """Game time that each player's spells for a team cover; overlaps and repeats count once.

    Spells without an end cover nothing, but their players still get a row.
    """
    keys = [game_id_int(F.col("GAME_ID")).alias("game_id"), F.col("TEAM_ID").alias("team_id"), F.col("PERSON_ID").alias("player_id")]
    spells = rotations.select(*keys, F.col("IN_TIME_REAL").alias("start"), F.col("OUT_TIME_REAL").alias("end")).distinct()
    before = Window.partitionBy("game_id", "team_id", "player_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.max("end").over(before))
    covered = spells.withColumn("covered", F.greatest(fresh, F.lit(0.0)))
    return covered.groupBy("game_id", "team_id", "player_id").agg((F.coalesce(F.sum("covered"), F.lit(0.0)) / 10).alias("seconds"))


def player_box_scores(playbyplay: DataFrame, rotations: DataFrame) -> DataFrame:
    """Box score line of every player who acted or was on court, per game and team, rejected games included.

    Steals and blocks come from the descriptions of untyped actions.  The
    descriptions are classified before the latest versions are picked, so
    that only the short result is shuffled.
    """
    kinds = playbyplay.withColumn("kind", F.when(F.col("actionType") == "", action_kind(F.col("description"))))
    actions = latest_actions(kinds, ["teamId", "personId", "actionType", "shotValue", "shotResult", "kind"])
    action, made, three = F.col("actionType"), F.col("shotResult") == "Made", F.col("shotValue") == 3
    basket, shot = action == "Made Shot", action.isin("Made Shot", "Missed Shot")
    counts = {
        "fgm": basket,
        "fga": shot,
        "fg3m": basket & three,
        "fg3a": shot & three,
        "ftm": (action == "Free Throw") & made,
        "fta": action == "Free Throw",
        "rebounds": action == "Rebound",
        "steals": F.col("kind") == "steal",
        "blocks": F.col("kind") == "block",
        "turnovers": action == "Turnover",
        "fouls": action == "Foul",
    }
    lines = actions.groupBy("game_id", F.col("teamId").alias("team_id"), F.col("personId").alias("player_id")).agg(
        F.sum(F.when(made, F.col("shotValue"))).alias("points"), *(F.count_if(test).alias(name) for name, test in counts.items())
    )
    both = lines.join(seconds_on_court(rotations), ["game_id", "team_id", "player_id"], "full_outer")
    return both.where(is_real_player(F.col("player_id")) & (F.col("team_id") != 0)).select(
        "game_id", "team_id", "player_id", F.coalesce("seconds", F.lit(0.0)).alias("seconds"),
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ["points", *counts]),
    )


def possessions(actions: DataFrame) -> DataFrame:
    """Runs of one team's shots, free throws and turnovers within a period, numbered through the game.

    Other actions, rebounds included, neither end nor extend a possession.
    """
    ball = actions.where(F.col("actionType").isin(*BALL_ACTIONS) & (F.col("teamId") != 0))
    order = Window.partitionBy("game_id", "period").orderBy("action_id")
    opens = F.coalesce(F.lag("teamId").over(order) != F.col("teamId"), F.lit(True)).cast("int")
    runs = ball.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
    made = F.when(F.col("shotResult") == "Made", F.col("shotValue"))
    found = runs.groupBy("game_id", "period", "run", F.col("teamId").alias("team_id")).agg(
        F.min("action_id").alias("first_action_id"),
        F.max("action_id").alias("last_action_id"),
        F.coalesce(F.sum(made), F.lit(0)).cast("long").alias("points"),
    )
    number = F.row_number().over(Window.partitionBy("game_id").orderBy("first_action_id"))
    return found.select("game_id", number.alias("possession_no"), "period", "team_id", "first_action_id", "last_action_id", "points")


def possession_log(actions: DataFrame, stints: DataFrame) -> DataFrame:
    """Every possession of the games that have stints, with the lineups on court at its first action.

    ``stints`` needs ``opens_team``: ranges are half-open, so that an action
    on a shared edge belongs to the stint that it ends.
    """
    log = possessions(actions.join(stints.select("game_id").distinct(), "game_id", "left_semi"))
    starts = log.select("game_id", "possession_no", F.col("team_id").alias("ball"), "first_action_id")
    ranges = stints.select("game_id", "team_id", "stint_id", "lineup_hash", "start_num", "end_num", "opens_team")
    on_court = range_join(ranges, starts, ["game_id"], "start_num", "end_num", "first_action_id", low_inclusive="opens_team")
    own = F.col("team_id") == F.col("ball")
    first = lambda side: F.min(F.when(side, F.struct("stint_id", "lineup_hash")))["lineup_hash"]
    lineups = on_court.groupBy("game_id", "possession_no").agg(first(own).alias("offense_lineup"), first(~own).alias("defense_lineup"))
    return log.join(lineups, ["game_id", "possession_no"], "left")


def rotation_chart(stints: DataFrame, schedule: DataFrame) -> DataFrame:
    """How long and how often each player was on court in every minute of the game, per team and season.

    Overtime counts on from minute 49.  Games without a scheduled season are
    left out.  ``on_court_pct`` is the share of all the team's time in that
    minute, games that the player missed included.
    """
    start, end, minute = F.col("start_ds"), F.col("end_ds"), F.col("minute")
    minutes = F.sequence(F.floor(start / MINUTE_DS).cast("int") + 1, F.ceil(end / MINUTE_DS).cast("int"))
    pieces = stints.where(start < end).select("game_id", "team_id", *PLAYER_SLOTS, "start_ds", "end_ds", F.explode(minutes).alias("minute"))
    overlap = F.least(end, minute * MINUTE_DS) - F.greatest(start, (minute - 1) * MINUTE_DS)
    per_game = unpivot_players(pieces.withColumn("ds", overlap)).groupBy("game_id", "team_id", "player_id", "minute").agg(F.sum("ds").alias("ds"))
    sums = per_game.join(game_seasons(schedule), "game_id").groupBy("team_id", "season", "player_id", "minute").agg(
        F.sum("ds").alias("ds"), F.count("*").alias("games")
    )
    # Five players share every instant, so the team's time is a fifth of theirs.
    team_ds = F.sum("ds").over(Window.partitionBy("team_id", "season", "minute")) / 5
    return sums.select(
        "team_id", "season", "player_id", "minute", (F.col("ds") / 10).alias("seconds"), "games", (100 * F.col("ds") / team_ds).alias("on_court_pct")
    )
