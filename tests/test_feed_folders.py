"""Feeds that are folders of part files give the same results as single files; stored ids after a load."""

import pytest

from courtline.plans import catalog
from courtline.streaming.live import Landing


@pytest.fixture(scope="module")
def folder_feeds(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feeds"))
    spark.read.parquet(f"{data_dir}/sf0.001/playbyplay.parquet").repartition(3).write.parquet(f"{root}/playbyplay.parquet")
    return root


def test_streams_read_folders_like_files(spark, data_dir, folder_feeds):
    for query in (catalog.stream_event_landing, catalog.live_game_score):
        files, folders = query(spark, f"{data_dir}/sf0.001"), query(spark, folder_feeds)
        assert files.count() == folders.count() > 0
        assert files.select(sorted(files.columns)).exceptAll(folders.select(sorted(files.columns))).isEmpty()


def test_a_missing_feed_is_an_error(spark, folder_feeds):
    with pytest.raises(FileNotFoundError):
        Landing.of_feed(spark, folder_feeds, "rotations.parquet")


def test_stored_ids_agree_with_asked_games(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    keys = {(r.kind, r.id) for r in catalog.loaded_keys(spark, root).collect()}
    asked = catalog.games_loaded(spark, root).collect()
    stored = {f"{r.game_id:010d}" for r in asked if r.loaded}
    assert stored == {i for kind, i in keys if kind == "game"} and stored
    assert all(r.loaded == (r.n_events > 0) for r in asked)
    assert {kind for kind, _ in keys} == {"game", "player", "team"}


def test_one_season_adds_up_to_the_player_over_all_seasons(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    seasons, whole = catalog.player_on_off_by_season(spark, root), catalog.player_on_off(spark, root)
    summed = {(r.player_id, r.team_id): r.on for r in seasons.groupBy("player_id", "team_id").agg({"on_seconds": "sum"}).withColumnRenamed("sum(on_seconds)", "on").collect()}
    assert summed == {(r.player_id, r.team_id): r.on_seconds for r in whole.collect()} and summed
