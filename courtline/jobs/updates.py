"""The daily update: take in what has landed since the last load, new games and late corrections alike.

Only games with newly landed rows are looked at, and of these only the ones
whose rows really differ from the stored ones are written again.  The stored
events of a game are written after its other tables and reports, and the
record of the load last of all.  A run that was stopped therefore finds the
same differences when it runs again, and repeats what it had begun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import game_id_int, is_real_player
from courtline.jobs.ingest import latest_events, newest_landings, season_games, write_games
from courtline.jobs.tables import refresh_reports
from courtline.operators import lineups, normalize
from courtline.plans.analysis import LineupAnalysis
from courtline.session import checkpoint_root, settle_table
from courtline.sources.feeds import LandedFeeds
from courtline.sources.store import TableStore


def due_games(feeds: LandedFeeds, store: TableStore) -> DataFrame:
    """Scheduled games with rows that no load has taken in: ``game_id``, ``events_at``, ``rotations_at``, ``stored``, ``new_rotations``.

    These are games whose play-by-play or rotations landed after what their
    last load or rejection saw, and games that were rejected for want of a
    box score that has arrived since.
    """
    seen = ["game_id", "events_at", "rotations_at"]
    stored = store.read("ingested_games").select(*seen, F.lit(True).alias("stored"))
    rejected = store.read("rejects").groupBy("game_id").agg(F.max("events_at").alias("events_at"), F.max("rotations_at").alias("rotations_at"), F.bool_or(F.col("reason") == "missing_box").alias("no_box"))
    known = stored.unionByName(rejected.join(stored, "game_id", "left_anti"), allowMissingColumns=True)
    known = known.withColumnsRenamed({"events_at": "seen_events", "rotations_at": "seen_rotations"})
    boxed = normalize.games_from_box(feeds.team_box()).where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    landed = newest_landings(feeds).join(season_games(feeds.schedule()), "game_id", "left_semi")
    both = landed.join(known, "game_id", "left").join(boxed.select("game_id", F.lit(True).alias("boxed")), "game_id", "left")

    def newer(now: str, before: str):
        return F.coalesce(F.col(now) > F.col(before), F.col(now).isNotNull())

    new_rotations = newer("rotations_at", "seen_rotations")
    due = newer("events_at", "seen_events") | new_rotations | F.coalesce(F.col("no_box") & F.col("boxed"), F.lit(False))
    return both.where(due).select(*seen, F.coalesce("stored", F.lit(False)).alias("stored"), new_rotations.alias("new_rotations"))


def changed_actions(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Per game the number of ``new`` events that ``stored`` lacks or has with another value in any column (NULL equals NULL)."""
    key = ["game_id", "action_id"]
    rest = [c for c in new.columns if c not in key]
    before = stored.select(*key, F.struct(*rest).alias("before"))
    same = F.struct(*rest).eqNullSafe(F.col("before"))
    return new.join(before, key, "left").where(~same).groupBy("game_id").agg(F.count("*").alias("changed_actions"))


def daily_update(feeds: LandedFeeds, store: TableStore) -> DataFrame:
    """Bring the stored tables and reports up to date with everything landed.

    Returns one row per game that had new rows: ``game_id``, ``status`` and
    ``changed_actions``, the number of its events that are new or differ from
    the stored ones.  The status is 'rejected' if the game fails a check
    (with its new rows), else 'updated' if it was stored before, else
    'added'.  A rejected game keeps no rows in the stored tables; its reasons
    are in ``rejects``, and it is tried again once more of it lands.

    Afterwards the tables equal those of one load of everything into an empty
    store.  Running again changes nothing; after a stop it finishes the work.
    """
    checkpoint_root(feeds.spark)
    due = settle_table(due_games(feeds, store))
    subset = feeds.for_games(games=due)
    a = LineupAnalysis(subset)
    latest = latest_events(a)
    rejects = settle_table(a.rejects)
    loadable = due.join(rejects, "game_id", "left_anti")
    events = normalize.event_rows(latest).join(loadable, "game_id", "left_semi")
    changes = changed_actions(events, store.read("play_by_play", due))
    verdict = F.when(F.col("rejected"), "rejected").when(F.col("stored"), "updated").otherwise("added")
    judged = due.join(rejects.select("game_id", F.lit(True).alias("rejected")).distinct(), "game_id", "left").join(changes, "game_id", "left")
    judged = settle_table(judged.withColumns({"status": verdict, "changed_actions": F.coalesce("changed_actions", F.lit(0).cast("long"))}))

    # Games that were only delivered again stay as they are.
    differs = F.col("new_rotations") | (F.col("changed_actions") > 0) | (F.col("status") == "added")
    changed = judged.where((F.col("status") != "rejected") & differs).select("game_id")
    touched = settle_table(changed.unionByName(judged.where("status = 'rejected' and stored").select("game_id")))

    def of_changed(rows: DataFrame) -> DataFrame:
        return rows.join(changed, "game_id", "left_semi")

    if not touched.isEmpty():
        store.append_new("teams", normalize.normalize_teams(feeds.teams()))
        stints = of_changed(a.stints)
        actors = of_changed(events).where(is_real_player(F.col("player_id"))).select("player_id")
        store.append_new("players", a.players.join(actors.distinct(), "player_id", "left_semi"))
        write_games(store, "games", of_changed(a.games), touched)
        write_games(store, "rotations", of_changed(lineups.keyed_spells(lineups.rotation_spells(a.rotations))), touched)
        write_games(store, "lineup_stints", stints, touched)
        refresh_reports(store, of_changed(a.stint_stats), touched, a.players)
        write_games(store, "play_by_play", of_changed(events), touched, True)
    if not due.isEmpty():
        now = F.current_timestamp()
        seen = due.select("game_id", "events_at", "rotations_at")
        store.replace_games("rejects", rejects.join(seen, "game_id").withColumn("rejected_at", now), due)
        store.replace_games("ingested_games", seen.join(loadable, "game_id", "left_semi").withColumn("ingested_at", now), due)
    return judged.select("game_id", "status", "changed_actions")
