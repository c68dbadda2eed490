"""The table store and the jobs on it: reruns, partial writes, upserts, rebuilds and exports."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from courtline import session
from courtline.jobs import exports, ingest, tables
from courtline.operators import normalize, substitutions
from courtline.plans import catalog
from courtline.plans.analysis import LineupAnalysis
from courtline.session import static_planning
from courtline.sources.feeds import LandedFeeds, OverlayFeeds
from courtline.sources.store import TableStore, game_partition, near_games

from conftest import sorted_rows


def test_append_skips_stored_and_repeated_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    batch = spark.createDataFrame(
        [(1, "a", "A"), (1, "a", "A"), (2, "b", "B"), (None, "n", "N")], "team_id bigint, team_name string, abbreviation string"
    )
    first = store.append_new("teams", batch)
    assert (first.added, first.skipped) == (3, 1)
    again = store.append_new("teams", batch.union(spark.createDataFrame([(3, "c", "C")], batch.schema)))
    assert (again.added, again.skipped) == (1, 4)
    assert sorted(r.team_id or 0 for r in store.read("teams").collect()) == [0, 1, 2, 3]


def test_uncommitted_write_is_ignored_and_rerun_completes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.createDataFrame([(i, f"t{i}", "X") for i in range(5)], "team_id bigint, team_name string, abbreviation string")
    # A write stopped before its job commit: a folder without the _SUCCESS marker.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        rows.limit(2).withColumn("_marker", F.lit(False)).write.parquet(f"{tmp_path}/teams/_write=00000001-add-{uuid.uuid4().hex[:12]}")
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert store.read("teams").count() == 0
    out = store.append_new("teams", rows)
    assert out.added == 5 and store.read("teams").count() == 5


def test_upsert_latest_is_order_free_and_idempotent(spark, tmp_path):
    schema = "game_id int, action_id int, shot_value int, shot_result string, description string, landed_at timestamp"
    early = spark.createDataFrame(
        [(1, 1, 2, "Made", "old", datetime(2024, 1, 1)), (1, 2, 3, "Missed", "x", datetime(2024, 1, 1))], schema
    )
    late = spark.createDataFrame(
        [(1, 1, 3, "Made", "corrected", datetime(2024, 1, 3)), (1, 3, 1, "Made", "y", datetime(2024, 1, 2))], schema
    )
    a = TableStore(spark, str(tmp_path / "a"))
    b = TableStore(spark, str(tmp_path / "b"))
    for batch in (early, late, early):
        a.upsert_latest("events", batch, "landed_at")
    for batch in (late, early, late):
        b.upsert_latest("events", batch, "landed_at")
    cols = early.columns
    ra, rb = sorted_rows(a.read("events").collect(), cols), sorted_rows(b.read("events").collect(), cols)
    assert ra == rb
    assert {(r[1], r[4]) for r in ra} == {(1, "corrected"), (2, "x"), (3, "y")}


def test_ingest_rerun_skips_and_single_game_matches(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store = TableStore(spark, str(tmp_path / "s"))
    first = {r.game_id: r.status for r in ingest.ingest_season(spark, root, store.root).collect()}
    counts = {t: store.read(t).count() for t in ("games", "play_by_play", "rotations", "lineup_stints", "players", "teams")}
    second = {r.game_id: r.status for r in ingest.ingest_season(spark, root, store.root).collect()}
    assert {g for g, s in second.items() if s == "skipped"} == {g for g, s in first.items() if s == "loaded"}
    assert counts == {t: store.read(t).count() for t in counts}
    game = min(g for g, s in first.items() if s == "loaded")
    one = TableStore(spark, str(tmp_path / "one"))
    assert ingest.ingest_game(spark, root, one.root, f"{game:010d}").first().status == "loaded"
    assert ingest.ingest_game(spark, root, one.root, f"{game:010d}").first().status == "skipped"
    for t in ("games", "play_by_play", "rotations", "lineup_stints"):
        full = store.read(t).where(F.col("game_id") == game)
        assert sorted_rows(one.read(t).collect(), full.columns) == sorted_rows(full.collect(), full.columns), t


def test_events_are_moved_once_on_their_way_into_the_store(spark, data_dir, tmp_path):
    feeds = LandedFeeds(spark, f"{data_dir}/sf0.001")
    near = near_games(feeds.playbyplay(), F.col("gameId"))
    latest = normalize.latest_actions(near, normalize.EVENT_COLUMNS, together=["_near"])
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    parts = near.groupBy(F.spark_partition_id()).agg(F.count_distinct(game_partition(F.col("gameId"))).alias("n"))
    assert {r.n for r in parts.collect()} == {1}
    want = normalize.latest_actions(feeds.playbyplay(), normalize.EVENT_COLUMNS)
    assert latest.select(*want.columns).exceptAll(want).isEmpty() and latest.count() == want.count()


def test_quality_report_takes_the_latest_versions_once(spark, data_dir, monkeypatch):
    taken, latest = [], normalize.latest_actions
    monkeypatch.setattr(normalize, "latest_actions", lambda *given, **named: (taken.append(1), latest(*given, **named))[1])
    assert catalog.quality_report(spark, f"{data_dir}/sf0.001").count() == 7
    assert len(taken) == 1


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_versions_are_sorted_only_within_their_games(spark, data_dir):
    plan = plan_of(normalize.normalize_events(LandedFeeds(spark, f"{data_dir}/sf0.001").playbyplay()))
    before_shuffle = plan[plan.index("Exchange"):]
    assert plan.count("Exchange") == 1 and "Sort" not in before_shuffle


def test_substitution_texts_are_moved_once(spark, data_dir):
    plan = plan_of(substitutions.substitution_actions(LandedFeeds(spark, f"{data_dir}/sf0.001").playbyplay()).repartition(8, "game_id"))
    assert plan.count("Exchange") == 1


def test_timeline_stays_partitioned_by_game(spark, data_dir):
    a = LineupAnalysis.of_folder(spark, f"{data_dir}/sf0.001")
    with static_planning(spark):
        assert "Exchange" not in plan_of(a.timeline.groupBy("game_id", "team_id").count())


def test_batch_in_stored_order_is_not_shuffled_again(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.createDataFrame([(g, a, "x") for g in (1, 250, None) for a in (1, 2, 2)], "game_id int, action_id int, description string")
    batch, together = store._near("play_by_play", near_games(rows, F.col("game_id")), ["game_id", "action_id"])
    assert plan_of(batch.groupBy(*together, "game_id", "action_id").count()).count("Exchange") == 1
    out = store.append_new("play_by_play", near_games(rows, F.col("game_id")))
    assert (out.added, out.skipped) == (6, 3)
    assert sorted_rows(store.read("play_by_play").select(*rows.columns).collect(), rows.columns) == sorted_rows(rows.distinct().collect(), rows.columns)


def test_games_are_replaced_without_moving_rows_in_stored_order(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    rows = spark.createDataFrame([(g, 1, text) for g, text in ((1, "old"), (2, "old"), (250, "old"))], "game_id int, action_id int, description string")
    store.append_new("play_by_play", rows)
    written, write = [], store._write
    monkeypatch.setattr(store, "_write", lambda table, kind, rows, in_place=False: (written.append((rows, in_place)), write(table, kind, rows, in_place))[1])
    new = near_games(rows.where("game_id = 1").withColumn("description", F.lit("new")), F.col("game_id"))
    store.replace_games("play_by_play", new, rows.where("game_id < 3"), in_place=True)
    assert [in_place for _, in_place in written] == [True]
    assert {(r.game_id, r.description) for r in store.read("play_by_play").collect()} == {(1, "new"), (250, "old")}


def test_resumed_load_takes_corrections(spark, data_dir, tmp_path, monkeypatch):
    feeds = LandedFeeds(spark, f"{data_dir}/sf0.001")
    games = ingest.season_games(feeds.schedule())
    store = TableStore(spark, str(tmp_path / "stopped"))
    append = store.append_new

    def stop_at_rotations(table, *args, **kwargs):
        if table == "rotations":
            raise InterruptedError
        return append(table, *args, **kwargs)

    monkeypatch.setattr(store, "append_new", stop_at_rotations)
    with pytest.raises(InterruptedError):
        ingest.ingest_games(feeds, store, games)
    monkeypatch.undo()
    assert store.read("play_by_play").count() > 0 and store.read("ingested_games").count() == 0

    # Made-up corrections of all made shots, landed after the stop.
    events = feeds.playbyplay()
    later = events.where(F.col("actionType") == "Made Shot").withColumn("description", F.lit("corrected"))
    later = later.withColumn("landedAt", (F.col("landedAt") + F.expr("interval 10 years")).cast(events.schema["landedAt"].dataType))
    feeds = OverlayFeeds(feeds, {"playbyplay": events.unionByName(later)})
    ingest.ingest_games(feeds, store, games)
    fresh = TableStore(spark, str(tmp_path / "fresh"))
    ingest.ingest_games(feeds, fresh, games)
    assert store.read("play_by_play").where("description = 'corrected'").count() > 0
    for table in ("games", "play_by_play", "rotations", "lineup_stints", "players"):
        want = fresh.read(table)
        assert sorted_rows(store.read(table).collect(), want.columns) == sorted_rows(want.collect(), want.columns), table


def test_rebuild_stints_reproduces_and_is_idempotent(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store = TableStore(spark, str(tmp_path))
    ingest.ingest_season(spark, root, store.root)
    want = catalog.lineup_stints(spark, root)
    cols = want.columns
    first = tables.rebuild_stints(store)
    assert sorted_rows(first.collect(), cols) == sorted_rows(want.collect(), cols)
    one = store.read("ingested_games").select("game_id").limit(1)
    tables.rebuild_stints(store, one)
    stored = store.read("lineup_stints")
    assert sorted_rows(stored.collect(), cols) == sorted_rows(want.collect(), cols)
    assert stored.count() == stored.select("stint_id").distinct().count()


def test_csv_roundtrip_keeps_odd_text(spark, tmp_path):
    # Made-up names: non-ASCII letters, a comma inside a name, an empty name, a quote, edge spaces, a NULL.
    rows = spark.createDataFrame(
        [
            ("1-2-3-4-5", 7, 12.5, "Ødegård, Çelik, , Núñez, O'Neal"),
            ("2-3-4-5-6", 7, 0.0, 'say "hi", ok'),
            ("3-4-5-6-7", 8, 1.25, ""),
            ("5-6-7-8-9", 9, 2.5, " Lead, trail, "),
            ("4-5-6-7-8", 8, None, None),
        ],
        exports.TOP_LINEUPS_CSV,
    )
    back = exports.csv_roundtrip(rows, str(tmp_path / "csv"))
    assert sorted_rows(back.collect(), rows.columns) == sorted_rows(rows.collect(), rows.columns)


def test_constraint_violations_finds_built_faults(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append_new("teams", spark.createDataFrame([(10, "A", "AAA"), (11, "B", "BBB")], "team_id bigint, team_name string, abbreviation string"))
    store.append_new("games", spark.createDataFrame([(1, 10, 99, 100, 90)], "game_id int, home_team_id bigint, away_team_id bigint, home_score int, away_score int"))
    ev = spark.createDataFrame(
        [(100001, 1, 1, 5, 11), (200001, 2, 1, None, 10), (100002, 1, 2, 1610612750, 12)],
        "event_id long, game_id int, action_id int, player_id long, team_id long",
    )
    store.append_new("play_by_play", ev)
    got = {(r.table_name, r.constraint_name, r.key_value) for r in tables.constraint_violations(store).collect()}
    assert got == {
        ("games", "fk_games_away", "99"),
        ("play_by_play", "fk_events_game", "2"),
        ("play_by_play", "fk_events_player", "5"),
        ("play_by_play", "fk_events_team", "12"),
    }


def test_partitions_grow_with_the_rows(spark, monkeypatch):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert session.partitions_for(spark, 10) == usual
    monkeypatch.setattr(session, "ROWS_TOGETHER", 10)
    assert session.partitions_for(spark, 10 * usual + 1) == usual + 1
    rows = spark.range(700).select(F.col("id").cast("string").alias("gameId"), F.lit(1).alias("actionId"), F.lit("PT1M0.0S").alias("clock"), F.current_timestamp().alias("landedAt"))
    assert normalize.latest_actions(rows, ["clock"]).select(F.spark_partition_id()).distinct().count() > usual
    assert near_games(rows, F.col("gameId"), 700).rdd.getNumPartitions() == 128
