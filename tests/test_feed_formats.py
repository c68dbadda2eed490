"""Feeds landed as JSON Lines or headered CSV give the same stints as Parquet feeds."""

import pytest

from courtline.plans.analysis import LineupAnalysis
from courtline.sources.feeds import LandedFeeds

from conftest import sorted_rows

FEEDS = ["playbyplay", "rotations", "team_box"]


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_text_feeds_give_the_same_stints(spark, data_dir, tmp_path, fmt):
    source = LandedFeeds(spark, f"{data_dir}/sf0.001")
    for name in FEEDS:
        writer = source.read(name).write
        if fmt == "csv":
            writer = writer.option("header", "true")
        getattr(writer, fmt)(str(tmp_path / f"{name}.{fmt}"))
    want = LineupAnalysis(source).stints
    got = LineupAnalysis.of_folder(spark, str(tmp_path), fmt=fmt).stints
    assert want.count() > 0
    assert sorted_rows(got.collect(), want.columns) == sorted_rows(want.collect(), want.columns)
