"""Reports on player groups, usage, close finishes and scores, against reference SQL over the same files."""

import pytest

from courtline.plans import catalog, teamwork_sql

from conftest import sorted_rows
from test_core_chain import duck_rows

CASES = {
    "player_combinations": (catalog.player_combinations, teamwork_sql.PLAYER_COMBINATIONS_SQL),
    "player_usage_rate": (catalog.player_usage_rate, teamwork_sql.PLAYER_USAGE_RATE_SQL),
    "clutch_lineups": (catalog.clutch_lineups, teamwork_sql.CLUTCH_LINEUPS_SQL),
    "score_reconciliation": (catalog.score_reconciliation, teamwork_sql.SCORE_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    query, sql = CASES[name]
    df = query(spark, f"{data_dir}/{folder}")
    found = sorted_rows(df.collect(), df.columns)
    assert found == duck_rows(f"{data_dir}/{folder}", sql, df.columns)
    assert found or folder == "odd"  # no game of the odd rows can be loaded
