"""The core lineup chain and its reports against their reference SQL, run by DuckDB over the same files."""

import duckdb
import pytest

from courtline.plans import catalog, lineup_sql

from conftest import sorted_rows

FEEDS = ["playbyplay", "rotations", "team_box", "player_profiles", "teams", "schedule", "player_box", "rosters", "active_players"]

CASES = {
    "game_clock": (catalog.game_clock, lineup_sql.GAME_CLOCK_SQL),
    "games_from_box": (catalog.games_from_box, lineup_sql.GAMES_FROM_BOX_SQL),
    "normalize_players": (catalog.normalize_players, lineup_sql.NORMALIZE_PLAYERS_SQL),
    "lineup_timeline": (catalog.lineup_timeline, lineup_sql.LINEUP_TIMELINE_SQL),
    "snap_boundaries": (catalog.snap_boundaries, lineup_sql.SNAP_BOUNDARIES_SQL),
    "game_rejects": (catalog.game_rejects, lineup_sql.GAME_REJECTS_SQL),
    "lineup_stints": (catalog.lineup_stints, lineup_sql.LINEUP_STINTS_SQL),
    "stint_events": (catalog.stint_events, lineup_sql.STINT_EVENTS_SQL),
    "stint_scoring": (catalog.stint_scoring, lineup_sql.STINT_SCORING_SQL),
    "lineup_stint_stats": (catalog.lineup_stint_stats, lineup_sql.LINEUP_STINT_STATS_SQL),
    "lineup_aggregated_stats": (catalog.lineup_aggregated_stats, lineup_sql.LINEUP_AGGREGATED_STATS_SQL),
    "player_impact_stats": (catalog.player_impact_stats, lineup_sql.PLAYER_IMPACT_STATS_SQL),
    "game_lineup_summary": (catalog.game_lineup_summary, lineup_sql.GAME_LINEUP_SUMMARY_SQL),
    "lineup_totals": (catalog.lineup_totals, lineup_sql.LINEUP_TOTALS_SQL),
    "lineup_rating_means": (catalog.lineup_rating_means, lineup_sql.LINEUP_RATING_MEANS_SQL),
    "net_rating_sign": (catalog.net_rating_sign, lineup_sql.NET_RATING_SIGN_SQL),
    "win_percentage": (catalog.win_percentage, lineup_sql.WIN_PERCENTAGE_SQL),
    "qualified_lineups": (catalog.qualified_lineups, lineup_sql.QUALIFIED_LINEUPS_SQL),
    "player_measures": (catalog.player_measures, lineup_sql.PLAYER_MEASURES_SQL),
    "summary_cards": (catalog.summary_cards, lineup_sql.SUMMARY_CARDS_SQL),
    "win_loss_record": (catalog.win_loss_record, lineup_sql.WIN_LOSS_RECORD_SQL),
    "lineup_win_loss_split": (catalog.lineup_win_loss_split, lineup_sql.LINEUP_WIN_LOSS_SPLIT_SQL),
    "top_lineups_net_rating": (catalog.top_lineups_net_rating, lineup_sql.TOP_LINEUPS_NET_RATING_SQL),
    "top_lineups_plus_minus": (catalog.top_lineups_plus_minus, lineup_sql.TOP_LINEUPS_PLUS_MINUS_SQL),
    "player_ranking_per48": (catalog.player_ranking_per48, lineup_sql.PLAYER_RANKING_PER48_SQL),
    "top_players_net_rating": (catalog.top_players_net_rating, lineup_sql.TOP_PLAYERS_NET_RATING_SQL),
    "normalize_events": (catalog.normalize_events, lineup_sql.NORMALIZE_EVENTS_SQL),
    "game_teams": (catalog.game_teams, lineup_sql.GAME_TEAMS_SQL),
    "real_player_ids": (catalog.real_player_ids, lineup_sql.REAL_PLAYER_IDS_SQL),
    "feed_profile": (catalog.feed_profile, lineup_sql.FEED_PROFILE_SQL),
    "missing_players": (catalog.missing_players, lineup_sql.MISSING_PLAYERS_SQL),
    "orphan_lineup_count": (catalog.orphan_lineup_count, lineup_sql.ORPHAN_LINEUP_COUNT_SQL),
    "shared_lineups": (catalog.shared_lineups, lineup_sql.SHARED_LINEUPS_SQL),
    "lineup_ownership": (catalog.lineup_ownership, lineup_sql.LINEUP_OWNERSHIP_SQL),
    "opponent_lineup_overlap": (catalog.opponent_lineup_overlap, lineup_sql.OPPONENT_LINEUP_OVERLAP_SQL),
    "rating_coverage": (catalog.rating_coverage, lineup_sql.RATING_COVERAGE_SQL),
    "close_game_lineups": (catalog.close_game_lineups, lineup_sql.CLOSE_GAME_LINEUPS_SQL),
    "lineup_by_opponent": (catalog.lineup_by_opponent, lineup_sql.LINEUP_BY_OPPONENT_SQL),
    "season_type_split": (catalog.season_type_split, lineup_sql.SEASON_TYPE_SPLIT_SQL),
    "team_labels": (catalog.team_labels, lineup_sql.TEAM_LABELS_SQL),
    "lineup_names": (catalog.lineup_names, lineup_sql.LINEUP_NAMES_SQL),
    "top_lineups_minutes": (catalog.top_lineups_minutes, lineup_sql.TOP_LINEUPS_MINUTES_SQL),
    "rating_quadrants": (catalog.rating_quadrants, lineup_sql.RATING_QUADRANTS_SQL),
    "player_game_trend": (catalog.player_game_trend, lineup_sql.PLAYER_GAME_TREND_SQL),
    "lineup_recommendation_by_opponent": (catalog.lineup_recommendation_by_opponent, lineup_sql.LINEUP_RECOMMENDATION_BY_OPPONENT_SQL),
    "starters_vs_bench": (catalog.starters_vs_bench, lineup_sql.STARTERS_VS_BENCH_SQL),
    "player_on_off": (catalog.player_on_off, lineup_sql.PLAYER_ON_OFF_SQL),
    "season_lineup_comparison": (catalog.season_lineup_comparison, lineup_sql.SEASON_LINEUP_COMPARISON_SQL),
    "rest_day_splits": (catalog.rest_day_splits, lineup_sql.REST_DAY_SPLITS_SQL),
    "lineup_filter": (catalog.lineup_filter, lineup_sql.LINEUP_FILTER_SQL),
    "game_starters": (catalog.game_starters, lineup_sql.GAME_STARTERS_SQL),
    "pair_substitutions": (catalog.pair_substitutions, lineup_sql.PAIR_SUBSTITUTIONS_SQL),
    "player_true_shooting": (catalog.player_true_shooting, lineup_sql.PLAYER_TRUE_SHOOTING_SQL),
    "parse_substitutions": (catalog.parse_substitutions, lineup_sql.PARSE_SUBSTITUTIONS_SQL),
    "resolve_incoming_ids": (catalog.resolve_incoming_ids, lineup_sql.RESOLVE_INCOMING_IDS_SQL),
    "substitution_name_sets": (catalog.substitution_name_sets, lineup_sql.SUBSTITUTION_NAME_SETS_SQL),
    "period_starters": (catalog.period_starters, lineup_sql.PERIOD_STARTERS_SQL),
    "steals_blocks": (catalog.steals_blocks, lineup_sql.STEALS_BLOCKS_SQL),
    "roster_search": (catalog.roster_search, lineup_sql.ROSTER_SEARCH_SQL),
}


# Jobs and streams that write to a store: checked on the smallest tables only.
JOB_CASES = {
    "upsert_event_corrections": (catalog.upsert_event_corrections, lineup_sql.UPSERT_EVENT_CORRECTIONS_SQL),
    "stream_event_landing": (catalog.stream_event_landing, lineup_sql.STREAM_EVENT_LANDING_SQL),
    "live_game_score": (catalog.live_game_score, lineup_sql.LIVE_GAME_SCORE_SQL),
    "live_stint_stats": (catalog.live_stint_stats, lineup_sql.LIVE_STINT_STATS_SQL),
    "rebuild_stints": (catalog.rebuild_stints, lineup_sql.REBUILD_STINTS_SQL),
    "csv_roundtrip": (catalog.csv_roundtrip, lineup_sql.CSV_ROUNDTRIP_SQL),
    "pending_games": (catalog.pending_games, lineup_sql.PENDING_GAMES_SQL),
    "ingest_season": (catalog.ingest_season, lineup_sql.INGEST_SEASON_SQL),
    "register_views": (catalog.register_views, lineup_sql.REGISTER_VIEWS_SQL),
    "row_counts": (catalog.row_counts, lineup_sql.ROW_COUNTS_SQL),
    "constraint_violations": (catalog.constraint_violations, lineup_sql.CONSTRAINT_VIOLATIONS_SQL),
    "backfill_players": (catalog.backfill_players, lineup_sql.BACKFILL_PLAYERS_SQL),
    "refresh_report_tables": (catalog.refresh_report_tables, lineup_sql.REFRESH_REPORT_TABLES_SQL),
    "append_tables": (catalog.append_tables, lineup_sql.APPEND_TABLES_SQL),
    "quality_report": (catalog.quality_report, lineup_sql.QUALITY_REPORT_SQL),
    "ingest_game": (catalog.ingest_game, lineup_sql.INGEST_GAME_SQL),
}


def duck_rows(folder, sql, columns):
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return sorted_rows([dict(zip(names, r)) for r in res.fetchall()], columns)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    query, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    df = query(spark, root)
    assert sorted_rows(df.collect(), df.columns) == duck_rows(root, sql, df.columns)


def test_stints_tile_each_team_game(spark, data_dir):
    """Stint durations in ds add up to last out-time minus first in-time per team."""
    from pyspark.sql import functions as F

    from courtline.plans.analysis import LineupAnalysis

    a = LineupAnalysis.of_folder(spark, f"{data_dir}/sf0.01")
    per_team = a.stints.groupBy("game_id", "team_id").agg(
        F.sum(F.col("end_ds") - F.col("start_ds")).alias("covered"),
        (F.max("end_ds") - F.min("start_ds")).alias("span"),
        F.count("*").alias("n"),
    )
    assert per_team.where("covered != span").count() == 0
    assert a.stints.where("start_num is null or end_num is null").count() == 0


@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_job_matches_reference_sql(spark, data_dir, name):
    query, sql = JOB_CASES[name]
    root = f"{data_dir}/sf0.001"
    df = query(spark, root)
    assert sorted_rows(df.collect(), df.columns) == duck_rows(root, sql, df.columns)
