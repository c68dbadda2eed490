"""Streams over landing folders fed in pieces, stopped and restarted, against the batch results."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from courtline.operators import normalize
from courtline.plans import catalog
from courtline.sources.feeds import LandedFeeds
from courtline.sources.store import TableStore
from courtline.streaming import live

from conftest import sorted_rows


def staged_parts(spark, source, name, folder, parts):
    """The feed's rows written as ``parts`` files in landedAt order; returns their paths."""
    df = LandedFeeds(spark, source).read(name)
    df.repartitionByRange(parts, "landedAt").write.parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def land(files, landing, tag):
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, f"{landing}/{tag}-{i}.parquet")


@pytest.fixture()
def sf(data_dir):
    return f"{data_dir}/sf0.001"


def test_event_landing_survives_restart_and_redelivery(spark, sf, tmp_path):
    parts = staged_parts(spark, sf, "playbyplay", str(tmp_path / "stage"), 3)
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "store"))
    ckpt = str(tmp_path / "ckpt")
    land(parts[:2], landing, "first")
    live.land_events(spark, live.Landing(landing, max_files_per_trigger=1), store, ckpt)
    # The same first file delivered again, then the rest.
    land(parts[:1], landing, "again")
    land(parts[2:], landing, "rest")
    live.land_events(spark, live.Landing(landing, max_files_per_trigger=1), store, ckpt)
    got = store.read("events")
    want = catalog.upsert_event_corrections(spark, sf)
    assert sorted_rows(got.collect(), want.columns) == sorted_rows(want.collect(), want.columns)
    assert got.count() == got.select("game_id", "action_id").distinct().count()


def test_live_scores_match_latest_actions(spark, sf, tmp_path):
    parts = staged_parts(spark, sf, "playbyplay", str(tmp_path / "stage"), 2)
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "store"))
    ckpt = str(tmp_path / "ckpt")
    land(parts[:1], landing, "a")
    live.live_scores(spark, live.Landing(landing), store, ckpt)
    land(parts[1:], landing, "b")
    live.live_scores(spark, live.Landing(landing), store, ckpt)
    latest = normalize.latest_actions(LandedFeeds(spark, sf).playbyplay(), ["teamId", "shotValue", "shotResult"])
    want = live.game_scores(
        latest.select(
            "game_id",
            "action_id",
            F.col("teamId").alias("team_id"),
            F.col("shotValue").alias("shot_value"),
            F.col("shotResult").alias("shot_result"),
        )
    )
    got = store.read("live_scores")
    assert sorted_rows(got.collect(), want.columns) == sorted_rows(want.collect(), want.columns)


def test_live_stint_stats_equal_batch_stats(spark, sf, tmp_path):
    pbp = staged_parts(spark, sf, "playbyplay", str(tmp_path / "stage_p"), 2)
    rot = staged_parts(spark, sf, "rotations", str(tmp_path / "stage_r"), 2)
    lp, lr = str(tmp_path / "land_p"), str(tmp_path / "land_r")
    store = TableStore(spark, str(tmp_path / "store"))
    ckpt = str(tmp_path / "ckpt")
    feeds = LandedFeeds(spark, sf)

    def run():
        live.live_stint_stats(spark, feeds, live.Landing(lp), live.Landing(lr), store, ckpt)

    # Rotations first, then half the play-by-play: games are incomplete in between.
    land(rot, lr, "r")
    land(pbp[:1], lp, "p0")
    run()
    land(pbp[1:], lp, "p1")
    run()
    got = store.read("live_stint_stats")
    want = catalog.lineup_stint_stats(spark, sf).select(*live.LIVE_STINT_STATS.fieldNames())
    assert sorted_rows(got.collect(), want.columns) == sorted_rows(want.collect(), want.columns)
