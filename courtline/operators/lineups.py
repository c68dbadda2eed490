"""Lineups from rotation spells: timeline segments, edge snapping and stints.

A rotation row is one player's unbroken spell on court, in tenths of a
second (``ds``) of game time.  Rather than replaying substitutions, the
timeline cuts each team's game at every distinct in and out time and asks who
covers each piece, so simultaneous substitutions and overtime need no special
case.  Everything is keyed by game, so one game never spreads over tasks and
the cost of every step is linear in the number of games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import ds_to_secs, game_id_int, lineup_key
from courtline.operators.temporal import interval_segments, nearest_match


def rotation_spells(rotations: DataFrame) -> DataFrame:
    """Distinct spells with integer ``ds`` times: game_id, team_id, player_id, in_ds, out_ds."""
    return rotations.select(
        game_id_int(F.col("GAME_ID")).alias("game_id"),
        F.col("TEAM_ID").alias("team_id"),
        F.col("PERSON_ID").alias("player_id"),
        F.round("IN_TIME_REAL").cast("int").alias("in_ds"),
        F.round("OUT_TIME_REAL").cast("int").alias("out_ds"),
    ).distinct()


def keyed_spells(spells: DataFrame) -> DataFrame:
    """One spell per (game_id, team_id, player_id, in_ds): the longest.

    A shorter spell sharing the key can only be a zero-length one whose single
    edge is the kept spell's in-time, so the timeline cut from the result is
    the same.
    """
    return spells.groupBy("game_id", "team_id", "player_id", "in_ds").agg(F.max("out_ds").alias("out_ds"))


def lineup_timeline(rotations: DataFrame) -> DataFrame:
    """Consecutive segments of each team's game with the players on court in each.

    Only teams whose spells all have an out-time are cut.  ``players`` holds
    ascending ids and may have any size (a gap, four or six on court);
    neighbouring segments with the same players stay separate.
    """
    return timeline_from_spells(rotation_spells(rotations))


def timeline_from_spells(spells: DataFrame) -> DataFrame:
    """:func:`lineup_timeline` from distinct spells (game_id, team_id, player_id, in_ds, out_ds)."""
    complete = (
        spells.groupBy("game_id", "team_id")
        .agg(F.count_if(F.col("out_ds").isNull()).alias("_open"))
        .where(F.col("_open") == 0)
        .select("game_id", "team_id")
    )
    closed = spells.join(complete, ["game_id", "team_id"], "left_semi")
    seg = interval_segments(
        closed,
        keys=["game_id", "team_id"],
        start="in_ds",
        end="out_ds",
        member="player_id",
        seg_start="start_ds",
        seg_end="end_ds",
        members="players",
    )
    return seg.select(
        "game_id", "team_id", "start_ds", "end_ds", "players", F.size("players").alias("n_players")
    )


def snap_boundaries(timeline: DataFrame, timed_actions: DataFrame) -> DataFrame:
    """Each segment edge matched to the action nearest in game time, either team, either direction.

    ``timed_actions`` needs game_id, action_id and elapsed_ds; actions with a
    NULL elapsed_ds are ignored.  Equal distances go to the lower action_id.
    """
    edges = timeline.select(
        "game_id", "team_id", F.explode(F.array("start_ds", "end_ds")).alias("edge_ds")
    ).distinct()
    cands = timed_actions.where(F.col("elapsed_ds").isNotNull()).select("game_id", "elapsed_ds", "action_id")
    return nearest_match(
        edges,
        cands,
        partition_keys=["game_id"],
        probe_time="edge_ds",
        cand_time="elapsed_ds",
        cand_id="action_id",
        match_id="action_id",
        distance="distance_ds",
    ).select("game_id", "team_id", "edge_ds", "action_id", "distance_ds")


def build_stints(timeline: DataFrame, snaps: DataFrame, loadable_games: DataFrame) -> DataFrame:
    """Stint rows of the loadable games, plus ``opens_team`` (the team's first stint of the game).

    ``loadable_games`` holds the game_id of every game whose feeds pass all
    checks.  Every segment of such a game has exactly five players.
    """
    seg = timeline.join(loadable_games.select("game_id"), "game_id", "left_semi").where(F.col("n_players") == 5)
    s = snaps.select("game_id", "team_id", F.col("edge_ds").alias("start_ds"), F.col("action_id").alias("start_num"))
    e = snaps.select("game_id", "team_id", F.col("edge_ds").alias("end_ds"), F.col("action_id").alias("end_num"))
    seg = seg.join(s, ["game_id", "team_id", "start_ds"], "left").join(e, ["game_id", "team_id", "end_ds"], "left")
    in_game = Window.partitionBy("game_id").orderBy("team_id", "start_ds")
    in_team = Window.partitionBy("game_id", "team_id").orderBy("start_ds")
    ps = F.col("players")
    return seg.select(
        (F.col("game_id").cast("long") * 100000 + F.row_number().over(in_game)).alias("stint_id"),
        "game_id",
        "team_id",
        "start_ds",
        "end_ds",
        "start_num",
        "end_num",
        ds_to_secs(F.col("end_ds") - F.col("start_ds")).alias("duration_secs"),
        *[F.get(ps, i).alias(f"player{i + 1}_id") for i in range(5)],
        lineup_key(ps).alias("lineup_hash"),
        (F.row_number().over(in_team) == 1).alias("opens_team"),
    )


STINT_COLUMNS = [
    "stint_id",
    "game_id",
    "team_id",
    "start_ds",
    "end_ds",
    "start_num",
    "end_num",
    "duration_secs",
    "player1_id",
    "player2_id",
    "player3_id",
    "player4_id",
    "player5_id",
    "lineup_hash",
]


def pair_substitutions(rotations: DataFrame) -> DataFrame:
    """Pair each entering player with a teammate leaving at the same instant.

    At each time after the team's first in-time, entering and leaving ids
    are each sorted ascending and paired by position; an unmatched player
    gets NULL on the other side.  Zero-length spells are ignored.
    """
    spells = rotation_spells(rotations).where(
        F.col("out_ds").isNull() | (F.col("out_ds") != F.col("in_ds"))
    )
    first_in = spells.groupBy("game_id", "team_id").agg(F.min("in_ds").alias("_first"))
    entering = spells.select("game_id", "team_id", F.col("in_ds").alias("time_ds"), "player_id")
    leaving = spells.where(F.col("out_ds").isNotNull()).select(
        "game_id", "team_id", F.col("out_ds").alias("time_ds"), "player_id"
    )
    at = Window.partitionBy("game_id", "team_id", "time_ds").orderBy("player_id")

    def ranked(df: DataFrame, name: str) -> DataFrame:
        df = df.distinct().join(first_in, ["game_id", "team_id"]).where(F.col("time_ds") > F.col("_first"))
        return df.select(
            "game_id", "team_id", "time_ds", F.row_number().over(at).alias("_pos"), F.col("player_id").alias(name)
        )

    pairs = ranked(entering, "in_player_id").join(
        ranked(leaving, "out_player_id"), ["game_id", "team_id", "time_ds", "_pos"], "full_outer"
    )
    return pairs.select("game_id", "team_id", "time_ds", "in_player_id", "out_player_id")


def rotation_starters(rotations: DataFrame) -> DataFrame:
    """Players on court from a team's first in-time on: game_id, team_id, from_rotations (ascending ids)."""
    first = Window.partitionBy("game_id", "team_id")
    return (
        rotation_spells(rotations)
        .withColumn("_first", F.min("in_ds").over(first))
        .where(F.col("in_ds") == F.col("_first"))
        .groupBy("game_id", "team_id")
        .agg(F.sort_array(F.collect_set("player_id")).alias("from_rotations"))
    )


def game_starters(rotations: DataFrame, player_box: DataFrame) -> DataFrame:
    """Opening five per game and team from rotations and from box positions, and whether they agree."""
    from_rot = rotation_starters(rotations)
    from_box = player_box.groupBy(
        game_id_int(F.col("gameId")).alias("game_id"), F.col("teamId").alias("team_id")
    ).agg(F.sort_array(F.collect_set(F.when(F.trim(F.col("position")) != "", F.col("personId")))).alias("from_box"))
    both = from_rot.join(from_box, ["game_id", "team_id"], "full_outer")
    empty = F.array().cast("array<bigint>")
    r = F.coalesce(F.col("from_rotations"), empty)
    b = F.coalesce(F.col("from_box"), empty)
    return both.select(
        "game_id",
        "team_id",
        r.alias("from_rotations"),
        b.alias("from_box"),
        ((r == b) & (F.size(r) == 5)).alias("agree"),
    )
