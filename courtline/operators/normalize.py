"""Normalisation of the landed feeds into the stored, typed shapes.

The play-by-play feed is delivered more than once (repeats, whole games
resent, corrected shots landing days later), so every consumer starts from
:func:`latest_actions`: one row per ``(game_id, action_id)``, the version
with the greatest ``landedAt``.  The rows of a game are brought together
first and compared there: few rows are copies, so looking for them before the
shuffle would only sort every input partition in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import (
    blank_to_null,
    clock_seconds,
    ds_from_seconds,
    game_id_int,
    is_bad_clock,
    is_real_player,
    seconds_into_game,
    seconds_left_in_game,
    zero_to_null,
)
from courtline.session import partitions_for

# Columns the stint statistics need from the play-by-play.
SCORING_COLUMNS = ("period", "clock", "teamId", "personId", "actionType", "shotValue", "shotResult")
# Columns of the play-by-play that are stored.
EVENT_COLUMNS = (*SCORING_COLUMNS, "playerNameI", "description", "subType")


def partitioned_by_game(rows: DataFrame, partitions: int) -> DataFrame:
    """``rows`` hash-partitioned by ``game_id``.

    An explicit count keeps adaptive execution from coalescing several inputs
    differently, which would break their co-partitioning.  Take it from
    :func:`partitions_for` and the number of actions, the most numerous input.
    """
    return rows.repartition(partitions, "game_id")


def latest_actions(
    playbyplay: DataFrame, columns: Sequence[str] | None = None, together: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """One row per action, its latest landed version.

    Returns ``game_id`` (int), ``action_id`` and the requested feed
    ``columns`` (all feed columns by default) plus ``landedAt`` and
    ``bad_clock_seen``: whether any version of the action had a malformed
    clock.  Only the requested columns are read from the files.

    The result is partitioned by ``game_id``, in ``partitions`` partitions or,
    by default, as many as the number of rows asks for.  ``together`` names
    columns that follow from the game and by which the rows are partitioned
    already: then they are not shuffled again.
    """
    if columns is None:
        columns = [c for c in playbyplay.columns if c not in ("gameId", "actionId", "landedAt")]
    columns = [c for c in columns if c not in ("gameId", "actionId", "landedAt")]
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("landedAt"))
    needed = dict.fromkeys([*together, *columns, "clock", "landedAt"])
    rows = playbyplay.select(game_id_int(F.col("gameId")).alias("game_id"), F.col("actionId").alias("action_id"), *needed)
    if not together:
        rows = partitioned_by_game(rows, partitions or partitions_for(rows.sparkSession, playbyplay.count()))
    return (
        rows.groupBy(*together, "game_id", "action_id")
        .agg(
            latest.alias("_v"),
            F.max("landedAt").alias("landedAt"),
            F.max(is_bad_clock(F.col("clock"))).alias("bad_clock_seen"),
        )
        .select(*together, "game_id", "action_id", "_v.*", "landedAt", "bad_clock_seen")
    )


def with_game_clock(actions: DataFrame) -> DataFrame:
    """Add seconds left in the quarter and in the game, seconds into the game and ``elapsed_ds``.

    Periods 1-4 last 720 s and overtimes 300 s.  A malformed clock gives
    NULL in all four columns.
    """
    c = clock_seconds(F.col("clock"))
    p = F.col("period")
    return (
        actions.withColumn("seconds_left_in_quarter", c)
        .withColumn("seconds_left_in_game", seconds_left_in_game(p, c))
        .withColumn("seconds_into_game", seconds_into_game(p, c))
        .withColumn("elapsed_ds", ds_from_seconds(F.col("seconds_into_game")))
    )


def game_clock(playbyplay: DataFrame) -> DataFrame:
    """Seconds left in the period, left in the game and into the game for every action."""
    actions = with_game_clock(latest_actions(playbyplay, ["period", "clock"]))
    return actions.select(
        "game_id",
        "action_id",
        "period",
        "seconds_left_in_quarter",
        "seconds_left_in_game",
        "seconds_into_game",
        "elapsed_ds",
    )


def normalize_events(playbyplay: DataFrame) -> DataFrame:
    """The stored event schema: one row per action, latest version, ids 0 as NULL."""
    return stored_events(playbyplay).drop("elapsed_ds")


def stored_events(playbyplay: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Rows of the stored play_by_play table: :func:`normalize_events` plus ``elapsed_ds``.

    ``together`` is as for :func:`latest_actions`; the rows keep these columns.
    """
    return event_rows(latest_actions(playbyplay, EVENT_COLUMNS, together), together)


def event_rows(latest: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Rows of the stored play_by_play table from the latest version of every action, and the columns ``together``."""
    return with_game_clock(latest).select(
        (F.col("game_id").cast("long") * 100000 + F.col("action_id")).alias("event_id"),
        "game_id",
        "action_id",
        "period",
        "clock",
        "seconds_left_in_game",
        "seconds_into_game",
        zero_to_null(F.col("personId")).alias("player_id"),
        F.col("playerNameI").alias("player_name"),
        zero_to_null(F.col("teamId")).alias("team_id"),
        "description",
        F.col("actionType").alias("action_type"),
        F.col("subType").alias("action_subtype"),
        F.col("shotValue").alias("shot_value"),
        F.col("shotResult").alias("shot_result"),
        "elapsed_ds",
        *together,
    )


def normalize_players(player_profiles: DataFrame) -> DataFrame:
    """The stored player schema from profiles: latest fetch per player, blanks as NULL.

    ``player_name`` is the slug, or the display name when the slug is blank.
    ``weight`` is an integer, NULL when blank or not a whole number.
    """
    latest = F.max_by(
        F.struct("PLAYER_SLUG", "DISPLAY_FIRST_LAST", "POSITION", "HEIGHT", "WEIGHT"), F.col("fetched_at")
    )
    p = player_profiles.groupBy(F.col("PERSON_ID").alias("player_id")).agg(latest.alias("_p")).select(
        "player_id", "_p.*"
    )
    weight = F.trim(F.col("WEIGHT"))
    return p.select(
        "player_id",
        F.coalesce(blank_to_null(F.col("PLAYER_SLUG")), F.col("DISPLAY_FIRST_LAST")).alias("player_name"),
        F.col("POSITION").alias("position"),
        blank_to_null(F.col("HEIGHT")).alias("height"),
        F.when(weight.rlike(r"^[+-]?\d+$"), weight.try_cast("int")).alias("weight"),
    )


def normalize_teams(teams: DataFrame) -> DataFrame:
    """The stored team schema."""
    return teams.select(
        F.col("id").alias("team_id"), F.col("full_name").alias("team_name"), F.col("abbreviation")
    ).dropDuplicates(["team_id"])


def games_from_box(team_box: DataFrame) -> DataFrame:
    """One home/away row per game from its two team box rows (ordinal 0 is home)."""
    box = team_box.select(game_id_int(F.col("gameId")).alias("game_id"), "ordinal", "teamId", "points")
    home = F.when(F.col("ordinal") == 0, F.struct("teamId", "points"))
    away = F.when(F.col("ordinal") == 1, F.struct("teamId", "points"))
    return (
        box.groupBy("game_id")
        .agg(F.min(home).alias("_h"), F.min(away).alias("_a"))
        .where(F.col("_h").isNotNull() & F.col("_a").isNotNull())
        .select(
            "game_id",
            F.col("_h.teamId").alias("home_team_id"),
            F.col("_a.teamId").alias("away_team_id"),
            F.col("_h.points").alias("home_score"),
            F.col("_a.points").alias("away_score"),
        )
    )


def game_teams(playbyplay: DataFrame) -> DataFrame:
    """Non-neutral teams seen in each game's actions; games with fewer than two flagged."""
    team = F.col("teamId")
    g = playbyplay.groupBy(game_id_int(F.col("gameId")).alias("game_id")).agg(
        F.sort_array(F.collect_set(F.when(team != 0, team))).alias("teams")
    )
    return g.select(
        "game_id", "teams", F.size("teams").alias("n_teams"), (F.size("teams") < 2).alias("incomplete")
    )


def real_player_ids(playbyplay: DataFrame) -> DataFrame:
    """Distinct ids of real players acting in the play-by-play."""
    return (
        playbyplay.where(is_real_player(F.col("personId")))
        .select(F.col("personId").alias("player_id"))
        .distinct()
    )
