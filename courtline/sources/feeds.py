"""Readers for landed feed files.

The feeds are landed as files (Parquet by default; JSON Lines or headered CSV
also work) under one folder, one dataset per feed name.  Every read uses the
explicit schema from :mod:`courtline.sources.schemas`, so Spark only scans the
columns a plan needs and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.sources.schemas import FEED_SCHEMAS


@dataclass(frozen=True)
class LandedFeeds:
    """The landed feeds under ``root``.

    ``fmt`` is ``parquet``, ``json`` or ``csv``; a feed ``name`` lives at
    ``{root}/{name}.{fmt}`` (a file or a folder of part files).
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        schema = FEED_SCHEMAS[name]
        reader = self.spark.read.schema(schema)
        if self.fmt == "parquet":
            return reader.parquet(self.path(name))
        if self.fmt == "json":
            return reader.option("mode", "PERMISSIVE").json(self.path(name))
        if self.fmt == "csv":
            return reader.option("header", "true").option("encoding", "UTF-8").csv(self.path(name))
        raise ValueError(f"unknown feed format {self.fmt!r}")

    def for_games(self, games: DataFrame | None = None, game_id: str | None = None) -> "GameFeeds":
        """These feeds restricted to some games (a DataFrame of int ``game_id``) or to one game id text."""
        return GameFeeds(self, games, game_id)

    def teams(self) -> DataFrame:
        return self.read("teams")

    def schedule(self) -> DataFrame:
        return self.read("schedule")

    def playbyplay(self) -> DataFrame:
        return self.read("playbyplay")

    def rotations(self) -> DataFrame:
        return self.read("rotations")

    def team_box(self) -> DataFrame:
        return self.read("team_box")

    def player_box(self) -> DataFrame:
        return self.read("player_box")

    def player_profiles(self) -> DataFrame:
        return self.read("player_profiles")

    def rosters(self) -> DataFrame:
        return self.read("rosters")

    def active_players(self) -> DataFrame:
        return self.read("active_players")


# Column holding the 10-digit game id text in each game-keyed feed.
GAME_ID_COLUMNS = {
    "schedule": "GAME_ID",
    "playbyplay": "gameId",
    "rotations": "GAME_ID",
    "team_box": "gameId",
    "player_box": "gameId",
}


class GameFeeds(LandedFeeds):
    """Landed feeds of selected games only.

    One game id becomes a literal filter, which reaches the Parquet scan (row
    groups of other games are skipped); a set of games becomes a left-semi
    join on the game id text, which Spark broadcasts when the set is small.
    Feeds not keyed by game are read whole.
    """

    def __init__(self, base: LandedFeeds, games: DataFrame | None, game_id: str | None):
        super().__init__(base.spark, base.root, base.fmt)
        object.__setattr__(self, "base", base)
        object.__setattr__(self, "games", games)
        object.__setattr__(self, "game_id", game_id)

    def read(self, name: str) -> DataFrame:
        df = self.base.read(name)
        col = GAME_ID_COLUMNS.get(name)
        if col is None:
            return df
        if self.game_id is not None:
            df = df.where(F.col(col) == F.lit(self.game_id))
        if self.games is not None:
            ids = self.games.select(F.lpad(F.col("game_id").cast("string"), 10, "0").alias("_gid")).distinct()
            df = df.join(ids, F.col(col) == F.col("_gid"), "left_semi")
        return df


class OverlayFeeds(LandedFeeds):
    """Landed feeds where some feeds come from given DataFrames (rows landed by a stream, say)."""

    def __init__(self, base: LandedFeeds, overrides: dict[str, DataFrame]):
        super().__init__(base.spark, base.root, base.fmt)
        object.__setattr__(self, "base", base)
        object.__setattr__(self, "overrides", dict(overrides))

    def read(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return self.base.read(name)
