"""Data-quality audits.  Each returns findings as a DataFrame and changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.stats import PLAYER_SLOTS


def stint_player_ids(stints: DataFrame) -> DataFrame:
    """Distinct non-NULL ids across the five player columns."""
    ids = stints.select(F.explode(F.array(*[F.col(c) for c in PLAYER_SLOTS])).alias("player_id"))
    return ids.where(F.col("player_id").isNotNull()).distinct()


def missing_players(stints: DataFrame, players: DataFrame) -> DataFrame:
    """Ids used in stints but absent from the players table, ascending."""
    return stint_player_ids(stints).join(players.select("player_id"), "player_id", "left_anti").orderBy("player_id")


def orphan_lineup_count(lineup_stats: DataFrame, players: DataFrame) -> DataFrame:
    """Number of lineups (key and team) with at least one unknown player."""
    u = lineup_stats.select("lineup_hash", "team_id", F.explode(F.array(*[F.col(c) for c in PLAYER_SLOTS])).alias("player_id"))
    orphans = u.join(players.select("player_id"), "player_id", "left_anti")
    return orphans.agg(F.count_distinct("lineup_hash", "team_id").alias("orphan_lineups"))


def shared_lineups(stints: DataFrame) -> DataFrame:
    """Lineup keys credited to more than one team in the same game."""
    g = stints.groupBy("game_id", "lineup_hash").agg(
        F.count_distinct("team_id").alias("n_teams"), F.sort_array(F.collect_set("team_id")).alias("teams")
    )
    return g.where(F.col("n_teams") > 1)


def lineup_ownership(stints: DataFrame) -> DataFrame:
    """Stints and distinct teams per lineup key."""
    g = stints.groupBy("lineup_hash").agg(F.count("*").alias("n_stints"), F.count_distinct("team_id").alias("n_teams"))
    return g.withColumn("shared", F.col("n_teams") > 1)


def opponent_lineup_overlap(stints: DataFrame) -> DataFrame:
    """Lineup keys appearing for both teams of one game (should be empty)."""
    return shared_lineups(stints).select("game_id", "lineup_hash")


def rating_coverage(stint_stats: DataFrame) -> DataFrame:
    """Stints with possessions whose ratings are NULL (gated) versus valid."""
    s = stint_stats.where(F.col("possessions") > 0)
    return s.agg(
        F.count("*").alias("stints_with_possessions"),
        F.count("net_rating").alias("rated_stints"),
        F.count_if(F.col("net_rating").isNull()).alias("null_ratings"),
    )


def feed_profile(playbyplay: DataFrame, rotations: DataFrame) -> DataFrame:
    """Landed rows per action type and rotation rows per team, repeats included."""
    a = playbyplay.groupBy(F.col("actionType").alias("value")).agg(F.count("*").alias("n_rows"))
    r = rotations.groupBy(F.col("TEAM_ID").cast("string").alias("value")).agg(F.count("*").alias("n_rows"))
    return a.select(F.lit("events").alias("feed"), "value", "n_rows").unionByName(
        r.select(F.lit("rotations").alias("feed"), "value", "n_rows")
    )
