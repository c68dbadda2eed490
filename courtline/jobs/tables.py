"""Jobs over the stored tables: analytic views, stint rebuilds, backfills, checks and exports.

All of them read the stored tables through :class:`TableStore`, so they see
exactly the committed rows, and every write goes through the store's
append-only folders (a rerun after a stop is safe).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.columns import is_team_id
from courtline.operators import lineups, normalize, stats
from courtline.plans import quality, reports
from courtline.session import partitions_for, settle_table
from courtline.sources.feeds import LandedFeeds
from courtline.sources.store import TableStore

VIEW_NAMES = ("lineup_stint_stats", "lineup_aggregated_stats", "player_impact_stats", "game_lineup_summary")


def stored_actions(store: TableStore) -> DataFrame:
    """Stored events in the column names the stint statistics use."""
    return store.read("play_by_play").select(
        "game_id",
        "action_id",
        F.col("team_id").alias("teamId"),
        F.col("action_type").alias("actionType"),
        F.col("shot_value").alias("shotValue"),
        F.col("shot_result").alias("shotResult"),
    )


def stored_stint_stats(store: TableStore) -> DataFrame:
    """Stint statistics computed from the stored tables, with as many partitions as the stored events ask for."""
    actions = stored_actions(store)
    partitions = partitions_for(store.spark, actions.count())
    stints, actions = (normalize.partitioned_by_game(rows, partitions) for rows in (store.read("lineup_stints"), actions))
    return stats.lineup_stint_stats(stats.stint_events(stints, actions))


def analytic_views(store: TableStore) -> dict[str, DataFrame]:
    """The four analytic views computed from the stored tables; the events are read once for all of them."""
    stint_stats = settle_table(stored_stint_stats(store))
    return {
        "lineup_stint_stats": stint_stats,
        "lineup_aggregated_stats": stats.lineup_aggregated_stats(stint_stats),
        "player_impact_stats": stats.player_impact_stats(stint_stats, store.read("players")),
        "game_lineup_summary": stats.game_lineup_summary(stint_stats, store.read("games")),
    }


def register_views(spark: SparkSession, store: TableStore) -> DataFrame:
    """Register (or replace) the four views as session views; one row per view with its SQL row count."""
    counts = []
    for name, df in analytic_views(store).items():
        df.createOrReplaceTempView(name)
        counts.append((name, spark.sql(f"SELECT COUNT(*) AS n FROM {name}").first().n))
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def rebuild_stints(store: TableStore, game_ids: DataFrame | None = None) -> DataFrame:
    """Regenerate the stored stints of loaded games (all, or those in ``game_ids``) from stored rows.

    The new stints replace every stored stint of the selected games; other
    games' stints are untouched.  Returns the new stints of the selection.
    """
    selected = store.read("ingested_games").select("game_id").distinct()
    if game_ids is not None:
        selected = selected.join(game_ids.select("game_id"), "game_id", "left_semi")
    selected = selected.checkpoint()
    spells = store.read("rotations", selected)
    events = store.read("play_by_play", selected).select("game_id", "action_id", "elapsed_ds")
    partitions = partitions_for(store.spark, events.count())
    timeline = normalize.partitioned_by_game(lineups.timeline_from_spells(spells), partitions)
    acts = normalize.partitioned_by_game(events, partitions)
    snaps = lineups.snap_boundaries(timeline, acts)
    new = lineups.build_stints(timeline, snaps, selected).select(*lineups.STINT_COLUMNS).checkpoint()
    store.replace_games("lineup_stints", new, selected)
    return store.read("lineup_stints", selected).select(*lineups.STINT_COLUMNS)


def backfill_players(store: TableStore, feeds: LandedFeeds) -> DataFrame:
    """Append profiles of players used in stints but absent from ``players``; returns the added rows."""
    missing = quality.missing_players(store.read("lineup_stints"), store.read("players"))
    profiles = normalize.normalize_players(feeds.player_profiles())
    return store.append_new("players", profiles.join(missing, "player_id", "left_semi")).rows


def append_tables(store: TableStore, batches: dict[str, DataFrame]) -> DataFrame:
    """Append each batch to its table, new keys only; rows added and skipped per table.

    Of rotation spells with one key the longest is kept: the others have no length.
    """
    rows = []
    for table, batch in batches.items():
        out = store.append_new(table, batch, prefer="out_ds" if table == "rotations" else None)
        rows.append((table, out.added, out.skipped))
    return store.spark.createDataFrame(rows, "table_name string, rows_added bigint, rows_skipped bigint")


# What each stored table's columns hold, for the key checks: the column, the kind of id and the check's name.
# The first column of a table is its primary key; the others refer to the primary key of that kind.
KEY_CHECKS = {
    "teams": [("team_id", "team", "pk_teams")],
    "players": [("player_id", "player", "pk_players")],
    "games": [("game_id", "game", "pk_games"), ("home_team_id", "team", "fk_games_home"), ("away_team_id", "team", "fk_games_away")],
    "play_by_play": [
        ("event_id", "event", "pk_play_by_play"),
        ("game_id", "game", "fk_events_game"),
        ("player_id", "player", "fk_events_player"),
        ("team_id", "team", "fk_events_team"),
    ],
    "lineup_stints": [("stint_id", "stint", "pk_lineup_stints"), ("game_id", "game", "fk_stints_game")],
}


def constraint_violations(store: TableStore) -> DataFrame:
    """Every stored key value breaking a primary or foreign key, as (table, constraint, value text).

    Each table is scanned once: its keys and references come out as tagged
    values, and one grouping by value shows which have no primary key and
    which have several.  Events may name a team in place of a player.  Each
    check is one bit, so that sets of checks are numbers, which Spark groups
    without sorting.
    """
    bits = {name: 1 << i for i, name in enumerate(name for checks in KEY_CHECKS.values() for _, _, name in checks)}
    tagged, named = [], []
    for table, checks in KEY_CHECKS.items():
        tags = [F.struct(F.lit(kind).alias("kind"), F.col(c).cast("long").alias("value"), F.lit(bits[name]).alias("check")) for c, kind, name in checks]
        tagged.append(store.read(table).select(F.explode(F.array(*tags)).alias("tag")).select("tag.*"))
        named += [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), F.lit(bits[name]).alias("bit")) for _, _, name in checks]
    values = reduce(DataFrame.unionByName, tagged)
    is_key = F.col("check").isin([bit for name, bit in bits.items() if name.startswith("pk_")])
    refers = ~is_key & F.col("value").isNotNull() & ~((F.col("kind") == "player") & is_team_id(F.col("value")))
    found = values.groupBy("kind", "value").agg(
        F.count_if(is_key).alias("keys"), F.bit_or(F.when(is_key, F.col("check"))).alias("own"), F.bit_or(F.when(refers, F.col("check"))).alias("references")
    )
    broken = F.when(F.col("keys") == 0, F.col("references")).when(F.col("keys") > 1, F.col("own"))
    failed = found.select("value", broken.alias("broken")).where("broken != 0")
    checks = F.explode(F.filter(F.array(*named), lambda c: F.col("broken").bitwiseAND(c["bit"]) != 0))
    return failed.select(checks.alias("check"), F.col("value").cast("string").alias("key_value")).select("check.table_name", "check.constraint_name", "key_value")


def stored_row_counts(store: TableStore) -> DataFrame:
    """Row count of every stored table and analytic view."""
    objects = {t: store.read(t) for t in ("teams", "players", "games", "play_by_play", "lineup_stints")}
    objects.update(analytic_views(store))
    rows = [(name, df.count()) for name, df in objects.items()]
    return store.spark.createDataFrame(rows, "object_name string, n_rows bigint")


def write_report_tables(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each DataFrame as the whole new content of the table of that name; row counts."""
    rows = []
    for name, df in tables.items():
        store.register(name, df.schema)
        rows.append((name, store.replace(name, df)))
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_reports(store: TableStore, stint_stats: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Bring the report tables up to date after some games changed; row counts.

    ``stint_stats`` holds the new stint statistics of ``games`` and replaces
    theirs; the lineup, player and game reports and the rankings are summed
    from the stored statistics of all games and named by ``players``.  No
    other game's events are read, except to fill a store that has no report tables yet.
    """
    name = "lineup_stint_stats"
    store.register(name, stint_stats.schema, key=["stint_id"])
    if not store.exists(name):
        store.replace(name, stored_stint_stats(store))
    store.replace_games(name, stint_stats, games)
    current = store.read(name)
    lineup_stats = settle_table(stats.lineup_aggregated_stats(current))
    player_stats = settle_table(stats.player_impact_stats(current, players))
    rolled_up = {
        "lineup_aggregated_stats": lineup_stats,
        "player_impact_stats": player_stats,
        "game_lineup_summary": stats.game_lineup_summary(current, store.read("games")),
        "top_lineups_net_rating": reports.top_lineups_net_rating(lineup_stats),
        "top_lineups_plus_minus": reports.top_lineups_plus_minus(lineup_stats),
        "player_ranking_per48": reports.player_ranking_per48(player_stats),
    }
    return write_report_tables(store, rolled_up)


def merge_event_batches(store: TableStore, playbyplay: DataFrame, n_batches: int = 4) -> DataFrame:
    """Merge the play-by-play into the stored ``events`` as ``n_batches`` landed batches in time order.

    The batch edges are approximate quantiles of ``landedAt`` (one small row
    reaches the driver).  Each batch is an upsert keeping the latest landed
    version per action, so the result does not depend on the batching.
    """
    rows = playbyplay.select(
        F.expr("try_cast(gameId as int)").alias("game_id"),
        F.col("actionId").alias("action_id"),
        F.col("shotValue").alias("shot_value"),
        F.col("shotResult").alias("shot_result"),
        "description",
        F.col("landedAt").alias("landed_at"),
    ).withColumn("_t", F.unix_micros("landed_at"))
    qs = [i / n_batches for i in range(1, n_batches)]
    edges = rows.agg(F.percentile_approx("_t", qs, 10000).alias("q")).first().q or []
    bounds = [None, *edges, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_t") > lo)
        if hi is not None:
            cond = cond & (F.col("_t") <= hi)
        store.upsert_latest("events", rows.where(cond).drop("_t"), "landed_at")
    return store.read("events")


def loaded_keys(store: TableStore) -> DataFrame:
    """Distinct stored ids as ``kind`` (game, player or team) and ``id``; game ids are padded to 10 digits as in the feeds."""
    game = F.lpad(F.col("game_id").cast("string"), 10, "0")
    kinds = (("game", "play_by_play", game), ("player", "players", F.col("player_id")), ("team", "teams", F.col("team_id")))
    found = [store.read(table).select(F.lit(kind).alias("kind"), key.cast("string").alias("id")) for kind, table, key in kinds]
    return found[0].unionByName(found[1]).unionByName(found[2]).where(F.col("id").isNotNull()).distinct()


def games_loaded(store: TableStore, game_ids: DataFrame) -> DataFrame:
    """For each distinct game id in the text column ``game_id`` whether its events are stored, and how many."""
    asked = game_ids.select(F.col("game_id").try_cast("int").alias("game_id")).dropna().distinct()
    stored = store.read("play_by_play").groupBy("game_id").agg(F.count("*").alias("n_events"))
    n = F.coalesce("n_events", F.lit(0).cast("long"))
    return asked.join(stored, "game_id", "left").select("game_id", (n > 0).alias("loaded"), n.alias("n_events"))
