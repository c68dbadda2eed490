"""Validation of a game's feeds before it may be loaded.

Each check is a per-game aggregate; the checks are joined on ``game_id``
(each side already hash-partitioned by it) and unpivoted into one row per
failed check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import game_id_int

REASONS = ("bad_clock", "incomplete", "missing_box", "missing_team", "not_five")


def game_checks(actions: DataFrame, spells: DataFrame, timeline: DataFrame, team_box: DataFrame) -> DataFrame:
    """One row per played game with a boolean column per check (true = failed).

    ``actions`` is :func:`latest_actions` output (with ``bad_clock_seen``),
    ``spells`` is :func:`rotation_spells` output and ``timeline`` is
    :func:`lineup_timeline` output; when all three are partitioned by
    ``game_id`` the per-game checks need no further shuffle.
    """
    played = actions.groupBy("game_id").agg(F.max("bad_clock_seen").alias("bad_clock"))
    rot = spells.groupBy("game_id").agg(
        F.count_distinct("team_id").alias("_teams"),
        F.max(F.col("out_ds").isNull()).alias("_open"),
    )
    five = timeline.groupBy("game_id").agg(F.max(F.col("n_players") != 5).alias("_bad_count"))
    box = team_box.groupBy(game_id_int(F.col("gameId")).alias("game_id")).agg(
        F.max(F.col("ordinal") == 0).alias("_home"), F.max(F.col("ordinal") == 1).alias("_away")
    )
    g = played.join(rot, "game_id", "left").join(five, "game_id", "left").join(box, "game_id", "left")
    incomplete = F.coalesce(F.col("_open"), F.lit(False))
    return g.select(
        "game_id",
        "bad_clock",
        incomplete.alias("incomplete"),
        (~F.coalesce(F.col("_home"), F.lit(False)) | ~F.coalesce(F.col("_away"), F.lit(False))).alias("missing_box"),
        (F.coalesce(F.col("_teams"), F.lit(0)) < 2).alias("missing_team"),
        (~incomplete & F.coalesce(F.col("_bad_count"), F.lit(False))).alias("not_five"),
    )


def game_rejects(checks: DataFrame) -> DataFrame:
    """One row per played game and failed check, with the check's name as ``reason``."""
    failed = F.filter(
        F.array(*[F.when(F.col(r), F.lit(r)) for r in REASONS]), lambda x: x.isNotNull()
    )
    return checks.select("game_id", F.explode(failed).alias("reason"))


def loadable_games(checks: DataFrame) -> DataFrame:
    """game_id of every played game that passes all checks."""
    ok = ~F.greatest(*[F.col(r) for r in REASONS])
    return checks.where(ok).select("game_id")
