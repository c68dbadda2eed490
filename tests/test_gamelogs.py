"""Box scores, possessions and rotation charts, against reference SQL over the same files and on built rows."""

import pytest

from courtline.plans import catalog, gamelogs, gamelogs_sql

from conftest import sorted_rows
from test_core_chain import duck_rows

CASES = {
    "player_box_scores": (catalog.player_box_scores, gamelogs_sql.PLAYER_BOX_SCORES_SQL),
    "possession_log": (catalog.possession_log, gamelogs_sql.POSSESSION_LOG_SQL),
    "rotation_chart": (catalog.rotation_chart, gamelogs_sql.ROTATION_CHART_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    query, sql = CASES[name]
    df = query(spark, f"{data_dir}/{folder}")
    found = sorted_rows(df.collect(), df.columns)
    assert found == duck_rows(f"{data_dir}/{folder}", sql, df.columns)
    assert found or folder == "odd"  # no game of the odd rows can be loaded


def test_overlapping_repeated_and_open_spells_count_once_or_not_at_all(spark):
    spells = [(7, 0.0, 100.0), (7, 0.0, 100.0), (7, 20.0, 50.0), (7, 60.0, 130.0), (7, 200.0, 210.0), (7, 205.0, None), (8, 0.0, None)]
    rows = [("0022400001", 1, player, start, end) for player, start, end in spells]
    rotations = spark.createDataFrame(rows, "GAME_ID string, TEAM_ID long, PERSON_ID long, IN_TIME_REAL double, OUT_TIME_REAL double")
    assert {r.player_id: r.seconds for r in gamelogs.seconds_on_court(rotations).collect()} == {7: 14.0, 8: 0.0}


def test_possessions_end_with_the_period_and_ignore_rebounds(spark):
    rows = [
        (1, 1, 10, "Missed Shot", 2, "Missed"), (2, 1, 20, "Rebound", None, None), (3, 1, 10, "Made Shot", 3, "Made"),
        (4, 1, 20, "Turnover", None, None), (5, 2, 20, "Free Throw", 1, "Made"), (6, 2, 0, "Turnover", None, None),
        (7, 2, None, "Made Shot", 2, "Made"), (8, 2, 20, "Free Throw", None, "Made"),
    ]
    actions = spark.createDataFrame(rows, "action_id int, period int, teamId long, actionType string, shotValue int, shotResult string")
    found = gamelogs.possessions(actions.selectExpr("1 as game_id", "*")).orderBy("possession_no").drop("game_id")
    assert [tuple(r) for r in found.collect()] == [(1, 1, 10, 1, 3, 3), (2, 1, 20, 4, 4, 0), (3, 2, 20, 5, 8, 1)]
