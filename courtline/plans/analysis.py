"""One analysis over a folder of landed feeds.

:class:`LineupAnalysis` wires the operators into the standard plan and keeps
every intermediate DataFrame it builds, so that a report using several views
shares one logical plan (and Spark reuses the identical exchanges).  Nothing
here executes a job: every attribute is a lazy DataFrame.

Core plan, per game::

    playbyplay --latest version--> actions --clock--> timed actions ----+
    rotations --segments--> timeline --snap edges to nearest action-----+--> stints
    checks (clock, rotations, fives, box) --> loadable games -----------+
    stints x actions (range join on game) --> stint stats --> roll-ups
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import lineups, normalize, stats, substitutions, validation
from courtline.session import checkpoint_root, partitions_for, static_planning
from courtline.sources.feeds import LandedFeeds


def settle(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared checkpoint folder, keeping its partitioning.

    For inputs and intermediates with several consumers: without a shuffle in
    between there is no exchange for Spark to reuse, so each consumer would
    otherwise recompute them.  What is partitioned by game stays so, and every
    later per-game join, window and aggregate runs inside its partition.  A
    lost executor costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with static_planning(spark):
        return df.checkpoint(eager=True)


class LineupAnalysis:
    """Lazy DataFrames of the lineup analysis over one set of landed feeds.

    The analysis sets ``spark.sql.requireAllClusterKeysForCoPartition`` to
    false on its session, so that joins keyed by the game and more (game and
    team, say) accept inputs that are already partitioned by the game alone.
    """

    def __init__(self, feeds: LandedFeeds, bounds: str = "closed"):
        self.feeds = feeds
        self.bounds = bounds
        feeds.spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")

    @classmethod
    def of_folder(cls, spark: SparkSession, root: str, fmt: str = "parquet", bounds: str = "closed"):
        return cls(LandedFeeds(spark, root, fmt), bounds)

    @property
    def spark(self) -> SparkSession:
        return self.feeds.spark

    # ---- feeds ---------------------------------------------------------
    @cached_property
    def playbyplay(self) -> DataFrame:
        return self.feeds.playbyplay()

    @cached_property
    def rotations(self) -> DataFrame:
        return self.feeds.rotations()

    @cached_property
    def team_box(self) -> DataFrame:
        return self.feeds.team_box()

    @cached_property
    def player_profiles(self) -> DataFrame:
        return self.feeds.player_profiles()

    @cached_property
    def schedule(self) -> DataFrame:
        return self.feeds.schedule()

    @cached_property
    def teams(self) -> DataFrame:
        return self.feeds.teams()

    # ---- normalised ----------------------------------------------------
    @cached_property
    def partitions(self) -> int:
        """In how many partitions everything keyed by game is kept."""
        return partitions_for(self.spark, self.playbyplay.count())

    @cached_property
    def latest_actions(self) -> DataFrame:
        """Latest version of every action with at least the columns scoring and timing need, partitioned by game."""
        return normalize.latest_actions(self.playbyplay, normalize.SCORING_COLUMNS, partitions=self.partitions)

    @cached_property
    def scoring_actions(self) -> DataFrame:
        """Latest version of every action with the columns scoring and timing need, partitioned by game."""
        needed = self.latest_actions.select("game_id", "action_id", *normalize.SCORING_COLUMNS, "landedAt", "bad_clock_seen")
        return settle(normalize.with_game_clock(needed))

    @cached_property
    def substitution_actions(self) -> DataFrame:
        """Latest version of every action with the columns the substitution path reads, partitioned by game."""
        return settle(substitutions.substitution_actions(self.playbyplay, self.partitions))

    @cached_property
    def spells(self) -> DataFrame:
        """Distinct rotation spells in tenths of a second, partitioned by game (cheap, so not checkpointed)."""
        return normalize.partitioned_by_game(lineups.rotation_spells(self.rotations), self.partitions)

    @cached_property
    def players(self) -> DataFrame:
        return normalize.normalize_players(self.player_profiles)

    @cached_property
    def games(self) -> DataFrame:
        return normalize.games_from_box(self.team_box)

    # ---- lineups -------------------------------------------------------
    @cached_property
    def timeline(self) -> DataFrame:
        return settle(lineups.timeline_from_spells(self.spells))

    @cached_property
    def checks(self) -> DataFrame:
        return validation.game_checks(self.scoring_actions, self.spells, self.timeline, self.team_box)

    @cached_property
    def rejects(self) -> DataFrame:
        return validation.game_rejects(self.checks)

    @cached_property
    def loadable_games(self) -> DataFrame:
        return validation.loadable_games(self.checks)

    @cached_property
    def snaps(self) -> DataFrame:
        return settle(lineups.snap_boundaries(self.timeline, self.scoring_actions))

    @cached_property
    def stints_full(self) -> DataFrame:
        """Stints with the internal ``opens_team`` flag."""
        return settle(lineups.build_stints(self.timeline, self.snaps, self.loadable_games))

    @cached_property
    def stints(self) -> DataFrame:
        return self.stints_full.select(*lineups.STINT_COLUMNS)

    # ---- statistics ----------------------------------------------------
    def stint_events(self, bounds: str | None = None) -> DataFrame:
        return stats.stint_events(self.stints_full, self.scoring_actions, bounds or self.bounds)

    @cached_property
    def stint_stats(self) -> DataFrame:
        return stats.lineup_stint_stats(self.stint_events())

    @cached_property
    def lineup_stats(self) -> DataFrame:
        return stats.lineup_aggregated_stats(self.stint_stats)

    @cached_property
    def player_stats(self) -> DataFrame:
        return stats.player_impact_stats(self.stint_stats, self.players)

    @cached_property
    def game_lineups(self) -> DataFrame:
        return stats.game_lineup_summary(self.stint_stats, self.games)
