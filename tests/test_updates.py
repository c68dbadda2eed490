"""The daily update: same end state as one full load, also after a stop; nothing to do a second time."""

import re

import pytest
from pyspark.sql import functions as F

from courtline.jobs import ingest, updates
from courtline.plans import catalog
from courtline.sources.feeds import LandedFeeds, OverlayFeeds
from courtline.sources.store import TableStore

from conftest import sorted_rows

STORED = ("games", "play_by_play", "rotations", "lineup_stints", "players", "ingested_games", "rejects")


def same_tables(store, full):
    for table in STORED:
        want = full.read(table).drop("ingested_at", "rejected_at")
        got = store.read(table).select(*want.columns)
        assert sorted_rows(got.collect(), want.columns) == sorted_rows(want.collect(), want.columns), table


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    return LandedFeeds(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def earlier(feeds):
    """Made up: half of the games have not landed yet, and of the others some made shots still miss their value."""
    events = feeds.playbyplay()
    known = events.where(F.crc32(F.col("gameId").cast("binary")) % 2 == 0)
    wrong = F.when((F.col("actionType") == "Made Shot") & (F.col("actionId") % 5 == 0), F.lit(None)).otherwise(F.col("shotValue"))
    before = known.withColumn("shotValue", wrong.cast("int")).withColumn("landedAt", (F.col("landedAt") - F.expr("interval 1 year")).cast(events.schema["landedAt"].dataType))
    return OverlayFeeds(feeds, {"playbyplay": before})


@pytest.fixture(scope="module")
def full(spark, feeds, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("full")))
    ingest.ingest_games(feeds, store, ingest.season_games(feeds.schedule()))
    return store


def test_update_stopped_midway_ends_like_a_full_load(spark, data_dir, feeds, earlier, full, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    ingest.ingest_games(earlier, store, ingest.season_games(feeds.schedule()))
    stored = {r.game_id for r in store.read("ingested_games").collect()}

    write = updates.write_games

    def stop_at_events(store, table, *rest):
        if table == "play_by_play":
            raise InterruptedError
        write(store, table, *rest)

    monkeypatch.setattr(updates, "write_games", stop_at_events)
    with pytest.raises(InterruptedError):
        updates.daily_update(feeds, store)
    monkeypatch.undo()

    done = {r.game_id: r for r in updates.daily_update(feeds, store).collect()}
    loaded = {r.game_id for r in full.read("ingested_games").collect()}
    assert {g for g, r in done.items() if r.status == "updated"} == stored & loaded and stored & loaded
    assert {g for g, r in done.items() if r.status == "added"} == loaded - stored and loaded - stored
    shots = feeds.playbyplay().where("actionType = 'Made Shot' and actionId % 5 = 0 and shotValue is not null")
    corrected = {int(r.gameId): r.n for r in shots.groupBy("gameId").agg(F.count_distinct("actionId").alias("n")).collect()}
    assert all(done[g].changed_actions == corrected.get(g, 0) for g in stored & loaded)
    same_tables(store, full)
    store.register("lineup_aggregated_stats", catalog.lineup_aggregated_stats(spark, f"{data_dir}/sf0.001").schema)
    report, want = store.read("lineup_aggregated_stats"), catalog.lineup_aggregated_stats(spark, f"{data_dir}/sf0.001")
    assert sorted_rows(report.collect(), want.columns) == sorted_rows(want.collect(), want.columns)

    folders = store._folders("play_by_play")
    assert updates.daily_update(feeds, store).count() == 0 and store._folders("play_by_play") == folders


def test_a_stored_game_that_fails_a_check_later_is_taken_out(spark, feeds, full, tmp_path):
    store = TableStore(spark, str(tmp_path))
    ingest.ingest_games(feeds, store, ingest.season_games(feeds.schedule()))
    game = min(r.game_id for r in store.read("ingested_games").collect())
    events = feeds.playbyplay()
    # Made up: one action lands again with a broken clock, and later once more in order.
    bad = events.where(F.col("gameId").cast("int") == game).limit(1).withColumn("clock", F.lit("PT-1M00.00S"))
    bad = bad.withColumn("landedAt", F.lit("2090-01-01").cast(events.schema["landedAt"].dataType))
    result = updates.daily_update(OverlayFeeds(feeds, {"playbyplay": events.unionByName(bad)}), store).collect()
    assert [tuple(r) for r in result] == [(game, "rejected", 0)]
    for table in ("games", "play_by_play", "rotations", "lineup_stints", "ingested_games"):
        assert store.read(table).where(F.col("game_id") == game).count() == 0
        assert store.read(table).count() == full.read(table).where(F.col("game_id") != game).count()
    assert {r.reason for r in store.read("rejects").where(F.col("game_id") == game).collect()} == {"bad_clock"}


def test_reading_one_game_scans_its_partition_only(full):
    game = full.read("ingested_games").select("game_id").limit(1)
    plan = full.read("play_by_play", game)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*_games", plan)
