"""Loading games from the landed feeds into the stored tables.

A run takes a set of target games, validates them and writes the loadable
ones.  Every write is an append of keys not stored yet, and
``ingested_games`` is written last, so a run stopped at any point is
resumed by running it again: games not yet recorded are processed again and
replace what the stopped run left of them, so corrections that landed in
between count.  Rejected and pending games
are not recorded, so the next run retries them.

The per-game statuses are decided once and written to the shared
checkpoint folder, so the many writes of a run neither recompute nor
re-decide them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.columns import game_id_int, is_real_player
from courtline.operators import lineups, normalize
from courtline.plans.analysis import LineupAnalysis
from courtline.session import checkpoint_root, partitions_for, settle_table
from courtline.sources.feeds import LandedFeeds
from courtline.sources.schemas import NATURAL_KEYS
from courtline.sources.store import TableStore, near_games

STATUSES = ("skipped", "pending", "rejected", "loaded")


def game_statuses(targets: DataFrame, done: DataFrame, analysis: LineupAnalysis) -> DataFrame:
    """Status and first reject reason of every target game (``game_id`` int).

    'skipped' when ``done`` lists it, else 'pending' without play-by-play,
    else 'rejected' (with the alphabetically first failed check), else 'loaded'.
    """
    played = analysis.scoring_actions.select("game_id").distinct().withColumn("_played", F.lit(True))
    first = analysis.rejects.groupBy("game_id").agg(F.min("reason").alias("_reason"))
    flagged = done.select("game_id").distinct().withColumn("_done", F.lit(True))
    g = targets.select("game_id").distinct().join(flagged, "game_id", "left")
    g = g.join(played, "game_id", "left").join(first, "game_id", "left")
    status = (
        F.when(F.col("_done"), "skipped")
        .when(F.col("_played").isNull(), "pending")
        .when(F.col("_reason").isNotNull(), "rejected")
        .otherwise("loaded")
    )
    return g.select(
        F.col("game_id").cast("int").alias("game_id"),
        status.alias("status"),
        F.when(status == "rejected", F.col("_reason")).alias("reason"),
    )


def newest_landings(feeds: LandedFeeds) -> DataFrame:
    """When the newest play-by-play and rotation rows of each game landed: ``game_id``, ``events_at``, ``rotations_at``."""
    events = feeds.playbyplay().groupBy(game_id_int(F.col("gameId")).alias("game_id")).agg(F.max("landedAt").alias("events_at"))
    rotations = feeds.rotations().groupBy(game_id_int(F.col("GAME_ID")).alias("game_id")).agg(F.max("landedAt").alias("rotations_at"))
    return events.join(rotations, "game_id", "left")


def latest_events(a: LineupAnalysis) -> DataFrame:
    """Latest version of every action with all stored columns, settled in the order of the stored partitions.

    The analysis takes its actions from there too.
    """
    columns = normalize.EVENT_COLUMNS
    n_rows = a.playbyplay.count()
    a.partitions = partitions_for(a.spark, n_rows)
    rows = near_games(a.playbyplay.select("gameId", "actionId", "landedAt", *columns), F.col("gameId"), n_rows)
    latest = settle_table(normalize.latest_actions(rows, columns, together=["_near"]))
    needed = latest.select("game_id", "action_id", *normalize.SCORING_COLUMNS, "landedAt", "bad_clock_seen")
    a.latest_actions = normalize.partitioned_by_game(needed, a.partitions)
    return latest


def write_games(store: TableStore, table: str, rows: DataFrame, games: DataFrame, in_place: bool = False) -> None:
    """Write ``rows`` in place of everything that the table has of ``games``, after a stopped run for example.

    ``in_place`` says that ``rows`` come from :func:`latest_events`, one for each key.
    """
    if store.read(table, games).isEmpty():
        if in_place:
            store.add(table, rows)
        else:
            store.append_new(table, rows)
    else:
        store.replace_games(table, rows if in_place else rows.dropDuplicates(NATURAL_KEYS[table]), games, in_place)


def ingest_games(
    feeds: LandedFeeds, store: TableStore, targets: DataFrame, one_game: str | None = None, analysis: LineupAnalysis | None = None
) -> DataFrame:
    """Load the target games not loaded yet; returns each target's status.

    ``one_game`` (10-digit text) narrows the feed scans to that game by a
    literal filter; otherwise the feeds are semi-joined with the targets.
    ``analysis`` is a new one over at least the targets, for callers that go
    on with it: then the load and they share every step, and the feeds are
    not narrowed.
    """
    spark = feeds.spark
    checkpoint_root(spark)
    done = store.read("ingested_games").select("game_id")
    # Settled, the lists of games have a known size: Spark sends them to the events instead of shuffling these.
    todo = settle_table(targets.select("game_id").distinct().join(done, "game_id", "left_anti"))
    a = analysis or LineupAnalysis(feeds.for_games(game_id=one_game) if one_game else feeds.for_games(games=todo))
    latest = latest_events(a)
    statuses = settle_table(game_statuses(targets, done, a))
    loaded = statuses.where(F.col("status") == "loaded").select("game_id")
    rejected = statuses.where(F.col("status") == "rejected").select("game_id")
    now = F.current_timestamp()
    landings = settle_table(newest_landings(a.feeds))

    store.append_new("rejects", a.rejects.join(rejected, "game_id", "left_semi").join(landings, "game_id").withColumn("rejected_at", now))
    store.append_new("teams", normalize.normalize_teams(feeds.teams()))
    write_games(store, "games", a.games.join(loaded, "game_id", "left_semi"), todo)
    events = normalize.event_rows(latest).join(loaded, "game_id", "left_semi")
    write_games(store, "play_by_play", events, todo, in_place=True)
    spells = lineups.keyed_spells(lineups.rotation_spells(a.rotations))
    write_games(store, "rotations", spells.join(loaded, "game_id", "left_semi"), todo)
    write_games(store, "lineup_stints", a.stints.join(loaded, "game_id", "left_semi"), todo)
    actors = (
        store.read("play_by_play", loaded)
        .where(is_real_player(F.col("player_id")))
        .select("player_id")
        .distinct()
    )
    store.append_new("players", a.players.join(actors, "player_id", "left_semi"))
    store.append_new("ingested_games", loaded.join(landings, "game_id").withColumn("ingested_at", now))
    return statuses


def season_games(schedule: DataFrame, seasons: str | Sequence[str] | None = None) -> DataFrame:
    """Distinct int ``game_id`` of the scheduled games of some seasons (all when None)."""
    if isinstance(seasons, str):
        seasons = [seasons]
    s = schedule if seasons is None else schedule.where(F.col("season").isin(list(seasons)))
    return s.select(game_id_int(F.col("GAME_ID")).alias("game_id")).where(F.col("game_id").isNotNull()).distinct()


def ingest_season(
    spark: SparkSession, feeds_root: str, store_root: str, seasons: str | Sequence[str] | None = None
) -> DataFrame:
    """Load all pending games of the given seasons (all seasons when None); per-game statuses."""
    feeds = LandedFeeds(spark, feeds_root)
    store = TableStore(spark, store_root)
    return ingest_games(feeds, store, season_games(feeds.schedule(), seasons))


def ingest_game(spark: SparkSession, feeds_root: str, store_root: str, game_id: str) -> DataFrame:
    """Load one game by its 10-digit id text, skipping it if already loaded; one status row."""
    feeds = LandedFeeds(spark, feeds_root)
    store = TableStore(spark, store_root)
    target = spark.range(1).select(F.lit(int(game_id)).cast("int").alias("game_id"))
    return ingest_games(feeds, store, target, one_game=game_id)


def pending_games(schedule: DataFrame, playbyplay: DataFrame, loaded: DataFrame) -> DataFrame:
    """Scheduled games not in ``loaded`` (int ``game_id``), with their season and whether events landed."""
    sched = schedule.groupBy(game_id_int(F.col("GAME_ID")).alias("game_id")).agg(F.min("season").alias("season"))
    has = playbyplay.select(game_id_int(F.col("gameId")).alias("game_id")).distinct().withColumn("_e", F.lit(True))
    return (
        sched.where(F.col("game_id").isNotNull())
        .join(loaded.select("game_id"), "game_id", "left_anti")
        .join(has, "game_id", "left")
        .select("game_id", "season", F.coalesce(F.col("_e"), F.lit(False)).alias("has_events"))
    )
