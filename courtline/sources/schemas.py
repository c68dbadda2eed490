"""Explicit schemas of the landed feeds and of the stored tables.

Feeds are read with these schemas rather than inferred ones, so a feed that
drifts fails loudly at the reader instead of silently changing types deep in
a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---- landed feeds -------------------------------------------------------

TEAMS_FEED = _struct(("id", LongType()), ("full_name", StringType()), ("abbreviation", StringType()))

SCHEDULE_FEED = _struct(
    ("GAME_ID", StringType()),
    ("TEAM_ID", LongType()),
    ("MATCHUP", StringType()),
    ("season", StringType()),
    ("game_date", DateType()),
)

PLAYBYPLAY_FEED = _struct(
    ("gameId", StringType()),
    ("actionId", IntegerType()),
    ("period", IntegerType()),
    ("clock", StringType()),
    ("teamId", LongType()),
    ("teamTricode", StringType()),
    ("personId", LongType()),
    ("playerName", StringType()),
    ("playerNameI", StringType()),
    ("description", StringType()),
    ("actionType", StringType()),
    ("subType", StringType()),
    ("shotValue", IntegerType()),
    ("shotResult", StringType()),
    ("timeActual", TimestampType()),
    ("landedAt", TimestampType()),
)

ROTATIONS_FEED = _struct(
    ("GAME_ID", StringType()),
    ("TEAM_ID", LongType()),
    ("PERSON_ID", LongType()),
    ("IN_TIME_REAL", DoubleType()),
    ("OUT_TIME_REAL", DoubleType()),
    ("landedAt", TimestampType()),
)

TEAM_BOX_FEED = _struct(
    ("gameId", StringType()), ("ordinal", IntegerType()), ("teamId", LongType()), ("points", IntegerType())
)

PLAYER_BOX_FEED = _struct(
    ("gameId", StringType()),
    ("teamId", LongType()),
    ("teamTricode", StringType()),
    ("personId", LongType()),
    ("position", StringType()),
)

PLAYER_PROFILES_FEED = _struct(
    ("PERSON_ID", LongType()),
    ("PLAYER_SLUG", StringType()),
    ("DISPLAY_FIRST_LAST", StringType()),
    ("POSITION", StringType()),
    ("HEIGHT", StringType()),
    ("WEIGHT", StringType()),
    ("fetched_at", TimestampType()),
)

ROSTERS_FEED = _struct(
    ("team_id", LongType()),
    ("season", StringType()),
    ("PLAYER", StringType()),
    ("PLAYER_ID", LongType()),
    ("POSITION", StringType()),
)

ACTIVE_PLAYERS_FEED = _struct(
    ("id", LongType()), ("first_name", StringType()), ("last_name", StringType()), ("full_name", StringType())
)

FEED_SCHEMAS = {
    "teams": TEAMS_FEED,
    "schedule": SCHEDULE_FEED,
    "playbyplay": PLAYBYPLAY_FEED,
    "rotations": ROTATIONS_FEED,
    "team_box": TEAM_BOX_FEED,
    "player_box": PLAYER_BOX_FEED,
    "player_profiles": PLAYER_PROFILES_FEED,
    "rosters": ROSTERS_FEED,
    "active_players": ACTIVE_PLAYERS_FEED,
}

# ---- stored tables ------------------------------------------------------

TEAMS_TABLE = _struct(("team_id", LongType()), ("team_name", StringType()), ("abbreviation", StringType()))

PLAYERS_TABLE = _struct(
    ("player_id", LongType()),
    ("player_name", StringType()),
    ("position", StringType()),
    ("height", StringType()),
    ("weight", IntegerType()),
)

GAMES_TABLE = _struct(
    ("game_id", IntegerType()),
    ("home_team_id", LongType()),
    ("away_team_id", LongType()),
    ("home_score", IntegerType()),
    ("away_score", IntegerType()),
)

PLAY_BY_PLAY_TABLE = _struct(
    ("event_id", LongType()),
    ("game_id", IntegerType()),
    ("action_id", IntegerType()),
    ("period", IntegerType()),
    ("clock", StringType()),
    ("seconds_left_in_game", DoubleType()),
    ("seconds_into_game", DoubleType()),
    ("player_id", LongType()),
    ("player_name", StringType()),
    ("team_id", LongType()),
    ("description", StringType()),
    ("action_type", StringType()),
    ("action_subtype", StringType()),
    ("shot_value", IntegerType()),
    ("shot_result", StringType()),
    ("elapsed_ds", IntegerType()),
)

ROTATIONS_TABLE = _struct(
    ("game_id", IntegerType()),
    ("team_id", LongType()),
    ("player_id", LongType()),
    ("in_ds", IntegerType()),
    ("out_ds", IntegerType()),
)

LINEUP_STINTS_TABLE = _struct(
    ("stint_id", LongType()),
    ("game_id", IntegerType()),
    ("team_id", LongType()),
    ("start_ds", IntegerType()),
    ("end_ds", IntegerType()),
    ("start_num", IntegerType()),
    ("end_num", IntegerType()),
    ("duration_secs", IntegerType()),
    ("player1_id", LongType()),
    ("player2_id", LongType()),
    ("player3_id", LongType()),
    ("player4_id", LongType()),
    ("player5_id", LongType()),
    ("lineup_hash", StringType()),
)

# Both keep when the newest rows that a load has taken in had landed, so that the next one knows what is new.
INGESTED_GAMES_TABLE = _struct(
    ("game_id", IntegerType()),
    ("ingested_at", TimestampType()),
    ("events_at", TimestampType()),
    ("rotations_at", TimestampType()),
)

REJECTS_TABLE = _struct(
    ("game_id", IntegerType()),
    ("reason", StringType()),
    ("rejected_at", TimestampType()),
    ("events_at", TimestampType()),
    ("rotations_at", TimestampType()),
)

EVENTS_TABLE = _struct(
    ("game_id", IntegerType()),
    ("action_id", IntegerType()),
    ("shot_value", IntegerType()),
    ("shot_result", StringType()),
    ("description", StringType()),
    ("landed_at", TimestampType()),
)

STORED_SCHEMAS = {
    "teams": TEAMS_TABLE,
    "players": PLAYERS_TABLE,
    "games": GAMES_TABLE,
    "play_by_play": PLAY_BY_PLAY_TABLE,
    "rotations": ROTATIONS_TABLE,
    "lineup_stints": LINEUP_STINTS_TABLE,
    "ingested_games": INGESTED_GAMES_TABLE,
    "rejects": REJECTS_TABLE,
    "events": EVENTS_TABLE,
}

# Natural key of each stored table; appends skip keys already stored.
NATURAL_KEYS = {
    "teams": ["team_id"],
    "players": ["player_id"],
    "games": ["game_id"],
    "play_by_play": ["game_id", "action_id"],
    "rotations": ["game_id", "team_id", "player_id", "in_ds"],
    "lineup_stints": ["game_id", "team_id", "start_ds"],
    "ingested_games": ["game_id"],
    "rejects": ["game_id", "reason"],
    "events": ["game_id", "action_id"],
}

PLAYER_IDS = ArrayType(LongType())
