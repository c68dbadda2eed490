"""Named analyses over a folder of landed feeds.

Each function takes ``(spark, feeds_root)`` -- a session and the folder
holding the landed feed files -- builds the analysis over *all* games found
there and returns a lazy DataFrame.  These are the entry points a scheduler
or notebook calls; the logic lives in :mod:`courtline.operators` and the
other plan modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.columns import is_real_player
from courtline.operators import lineups, normalize, stats, substitutions, validation
from courtline.plans import gamelogs, impact, models, quality, reports, teamwork
from courtline.jobs import exports, ingest, tables
from courtline.plans.analysis import LineupAnalysis
from courtline.session import scratch_folder, settle_table
from courtline.streaming import live
from courtline.sources.feeds import LandedFeeds
from courtline.sources.store import TableStore, near_games


def _a(spark: SparkSession, root: str) -> LineupAnalysis:
    return LineupAnalysis.of_folder(spark, root)


# ---- normalisation ------------------------------------------------------


def game_clock(spark: SparkSession, root: str) -> DataFrame:
    """Seconds left in the period, left in the game and into the game, per action."""
    return normalize.game_clock(_a(spark, root).playbyplay)


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    """Play-by-play in the stored event schema, latest version per action."""
    return normalize.normalize_events(_a(spark, root).playbyplay)


def normalize_players(spark: SparkSession, root: str) -> DataFrame:
    """Player profiles in the stored player schema."""
    return _a(spark, root).players


def games_from_box(spark: SparkSession, root: str) -> DataFrame:
    """One home/away row per game with final scores."""
    return _a(spark, root).games


def game_teams(spark: SparkSession, root: str) -> DataFrame:
    """Non-neutral teams per game, flagging games with fewer than two."""
    return normalize.game_teams(_a(spark, root).playbyplay)


def real_player_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct real player ids acting in the play-by-play."""
    return normalize.real_player_ids(_a(spark, root).playbyplay)


def game_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Played games whose feeds fail a check, one row per failed check."""
    return _a(spark, root).rejects


# ---- lineups ------------------------------------------------------------


def lineup_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive segments of each team's game with the players on court."""
    return _a(spark, root).timeline


def snap_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Each segment edge matched to the nearest action in game time."""
    return _a(spark, root).snaps


def lineup_stints(spark: SparkSession, root: str) -> DataFrame:
    """Stint rows of every loadable game."""
    return _a(spark, root).stints


def pair_substitutions(spark: SparkSession, root: str) -> DataFrame:
    """Entering players paired with teammates leaving at the same instant."""
    return lineups.pair_substitutions(_a(spark, root).rotations)


def game_starters(spark: SparkSession, root: str) -> DataFrame:
    """Opening five per game and team from rotations and box positions."""
    a = _a(spark, root)
    return lineups.game_starters(a.rotations, a.feeds.player_box())


# ---- stint statistics and views -------------------------------------------


def stint_events(spark: SparkSession, root: str) -> DataFrame:
    """Every action of a game attached to the stints whose range holds it (closed bounds)."""
    return _a(spark, root).stint_events().select("stint_id", "game_id", "team_id", "action_id", "side")


def stint_events_half_open(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`stint_events`, with half-open ranges so shared edges count once per team."""
    return _a(spark, root).stint_events("half_open").select("stint_id", "game_id", "team_id", "action_id", "side")


def stint_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Per stint points for and against, possessions and action counts."""
    return stats.stint_scoring(_a(spark, root).stint_events())


def lineup_stint_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row per stint with scoring, rates and gated ratings."""
    return _a(spark, root).stint_stats


def lineup_aggregated_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row per lineup and team with totals and ratings of totals."""
    return _a(spark, root).lineup_stats


def player_impact_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row per player and team with on-court totals and ratings."""
    return _a(spark, root).player_stats


def game_lineup_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per game, team and lineup with the result and the lineup's totals."""
    return _a(spark, root).game_lineups


# ---- reports ------------------------------------------------------------


def lineup_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.lineup_totals(_a(spark, root).lineup_stats)


def lineup_rating_means(spark: SparkSession, root: str) -> DataFrame:
    return reports.lineup_rating_means(_a(spark, root).lineup_stats)


def net_rating_sign(spark: SparkSession, root: str) -> DataFrame:
    return reports.net_rating_sign(reports.lineup_rating_means(_a(spark, root).lineup_stats))


def win_percentage(spark: SparkSession, root: str) -> DataFrame:
    return reports.win_percentage(_a(spark, root).game_lineups)


def qualified_lineups(spark: SparkSession, root: str) -> DataFrame:
    return reports.qualified_lineups(_a(spark, root).lineup_stats)


def player_measures(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_measures(_a(spark, root).player_stats)


def summary_cards(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return reports.summary_cards(a.lineup_stats, a.stint_stats)


def rating_quadrants(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return reports.rating_quadrants(a.lineup_stats, a.teams)


def win_loss_record(spark: SparkSession, root: str) -> DataFrame:
    return reports.win_loss_record(_a(spark, root).game_lineups)


def lineup_win_loss_split(spark: SparkSession, root: str) -> DataFrame:
    return reports.lineup_win_loss_split(_a(spark, root).game_lineups)


def player_game_trend(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return reports.player_game_trend(a.stint_stats, a.schedule)


def lineup_by_opponent(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return reports.lineup_by_opponent(a.stint_stats, a.games)


def lineup_recommendation_by_opponent(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return reports.lineup_recommendation_by_opponent(reports.lineup_by_opponent(a.stint_stats, a.games))


def starters_vs_bench(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return reports.starters_vs_bench(a.stint_stats, lineups.rotation_starters(a.rotations))


def player_on_off(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_on_off(_a(spark, root).stint_stats)


def player_on_off_by_season(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return reports.player_on_off_by_season(a.stint_stats, a.schedule)


def season_type_split(spark: SparkSession, root: str) -> DataFrame:
    return reports.season_type_split(_a(spark, root).stint_stats)


def season_lineup_comparison(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return reports.season_lineup_comparison(a.stint_stats, a.schedule)


def rest_day_splits(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return reports.rest_day_splits(a.stint_stats, a.schedule)


def approx_lineups_used(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return reports.approx_lineups_used(a.stints, a.schedule)


def lineup_filter(spark: SparkSession, root: str) -> DataFrame:
    """Lineup results of all teams and seasons, without a minimum."""
    a = _a(spark, root)
    return reports.lineup_filter(a.stint_stats, a.schedule)


def close_game_lineups(spark: SparkSession, root: str) -> DataFrame:
    return reports.close_game_lineups(_a(spark, root).game_lineups)


def team_labels(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return reports.team_labels(a.lineup_stats, a.teams)


def lineup_names(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return reports.lineup_names(a.lineup_stats, a.players)


def top_lineups_net_rating(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_lineups_net_rating(_a(spark, root).lineup_stats)


def top_lineups_minutes(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return reports.top_lineups_minutes(a.lineup_stats, a.players)


def top_lineups_plus_minus(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_lineups_plus_minus(_a(spark, root).lineup_stats)


def player_ranking_per48(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_ranking_per48(_a(spark, root).player_stats)


def top_players_net_rating(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_players_net_rating(_a(spark, root).player_stats)


def player_true_shooting(spark: SparkSession, root: str) -> DataFrame:
    """True shooting percentage per player, team and season."""
    a = _a(spark, root)
    acts = normalize.latest_actions(a.playbyplay, ["teamId", "personId", "actionType", "shotValue", "shotResult"])
    acts = acts.where(is_real_player(F.col("personId"))).join(reports.game_seasons(a.schedule), "game_id")
    t = F.col("actionType")
    shot = t.isin("Made Shot", "Missed Shot")
    ft = t == "Free Throw"
    g = acts.where(shot | ft).groupBy(F.col("personId").alias("player_id"), F.col("teamId").alias("team_id"), "season").agg(
        F.coalesce(F.sum(F.when(F.col("shotResult") == "Made", F.col("shotValue"))), F.lit(0)).cast("long").alias("pts"),
        F.count_if(shot).alias("fga"),
        F.count_if(ft).alias("fta"),
    )
    den = (F.col("fga") + F.col("fta") * 0.44) * 2
    return g.withColumn("ts_pct", F.when(den != 0, F.col("pts") / den))


# ---- substitutions --------------------------------------------------------


def parse_substitutions(spark: SparkSession, root: str) -> DataFrame:
    return substitutions.parse_substitutions(_a(spark, root).substitution_actions)


def _resolved(a: LineupAnalysis) -> tuple[DataFrame, DataFrame]:
    subs = substitutions.parse_substitutions(a.substitution_actions)
    res = substitutions.resolve_incoming_ids(subs, a.substitution_actions, a.feeds.rosters(), reports.game_seasons(a.schedule))
    return subs, res


def resolve_incoming_ids(spark: SparkSession, root: str) -> DataFrame:
    return _resolved(_a(spark, root))[1]


def substitution_name_sets(spark: SparkSession, root: str) -> DataFrame:
    return substitutions.substitution_name_sets(substitutions.parse_substitutions(_a(spark, root).substitution_actions))


def period_starters(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return substitutions.period_starters(a.substitution_actions, _resolved(a)[1])


def lineups_from_subs(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    subs, res = _resolved(a)
    starters = substitutions.period_starters(a.substitution_actions, res)
    return substitutions.lineups_from_subs(a.substitution_actions, subs, res, starters)


def roster_search(spark: SparkSession, root: str) -> DataFrame:
    """Active players matching the surname and first initial of every active player."""
    players = LandedFeeds(spark, root).active_players()
    pairs = players.select(F.col("last_name").alias("surname"), F.substring("first_name", 1, 1).alias("initial"))
    return substitutions.roster_search(players, pairs.where(F.col("surname") != ""))


def steals_blocks(spark: SparkSession, root: str) -> DataFrame:
    return substitutions.steals_blocks(_a(spark, root).substitution_actions)


# ---- quality --------------------------------------------------------------


def missing_players(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return quality.missing_players(a.stints, a.players)


def orphan_lineup_count(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return quality.orphan_lineup_count(a.lineup_stats, a.players)


def shared_lineups(spark: SparkSession, root: str) -> DataFrame:
    return quality.shared_lineups(_a(spark, root).stints)


def lineup_ownership(spark: SparkSession, root: str) -> DataFrame:
    return quality.lineup_ownership(_a(spark, root).stints)


def opponent_lineup_overlap(spark: SparkSession, root: str) -> DataFrame:
    return quality.opponent_lineup_overlap(_a(spark, root).stints)


def rating_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.rating_coverage(_a(spark, root).stint_stats)


def feed_profile(spark: SparkSession, root: str) -> DataFrame:
    a = _a(spark, root)
    return quality.feed_profile(a.playbyplay, a.rotations)


# ---- stored tables and jobs -------------------------------------------------
#
# Each of these runs the job against a new store in the shared checkpoint
# folder, so that its result describes the job over the whole feed folder.


def _fresh_store(spark: SparkSession, root: str, ingest_all: bool = True) -> TableStore:
    store = TableStore(spark, scratch_folder(spark, "store"))
    if ingest_all:
        ingest.ingest_season(spark, root, store.root)
    return store


def ingest_season(spark: SparkSession, root: str) -> DataFrame:
    """Statuses of loading every scheduled game of every season into empty storage."""
    return ingest.ingest_season(spark, root, _fresh_store(spark, root, ingest_all=False).root)


def loaded_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the games, players and teams stored after loading all seasons."""
    return tables.loaded_keys(_fresh_store(spark, root))


def games_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Which scheduled games have stored events after loading all seasons."""
    asked = LandedFeeds(spark, root).schedule().select(F.col("GAME_ID").alias("game_id"))
    return tables.games_loaded(_fresh_store(spark, root), asked)


def ingest_game(spark: SparkSession, root: str) -> DataFrame:
    """Status of loading one game (the lowest id with play-by-play) into empty storage."""
    a = _a(spark, root)
    first = a.scoring_actions.agg(F.min("game_id").alias("g")).first().g
    return ingest.ingest_game(spark, root, _fresh_store(spark, root, ingest_all=False).root, f"{first:010d}")


def pending_games(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled games that a load of all seasons would not load."""
    a = _a(spark, root)
    return ingest.pending_games(a.schedule, a.playbyplay, a.loadable_games)


def rebuild_stints(spark: SparkSession, root: str) -> DataFrame:
    """Stints of all loaded games regenerated from the stored events and rotations."""
    return tables.rebuild_stints(_fresh_store(spark, root))


def backfill_players(spark: SparkSession, root: str) -> DataFrame:
    """Players used in stints but not stored after a load, appended from their profiles."""
    return tables.backfill_players(_fresh_store(spark, root), LandedFeeds(spark, root))


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """The four analytic views registered over the stored tables, with their row counts."""
    store = _fresh_store(spark, root)
    tables.backfill_players(store, LandedFeeds(spark, root))
    return tables.register_views(spark, store)


def append_tables(spark: SparkSession, root: str) -> DataFrame:
    """Normalised feed rows appended to empty stored tables by natural key."""
    a = _a(spark, root)
    store = _fresh_store(spark, root, ingest_all=False)
    batches = {
        "play_by_play": normalize.stored_events(near_games(a.playbyplay, F.col("gameId"), a.playbyplay.count()), together=["_near"]),
        "rotations": lineups.rotation_spells(a.rotations),
        "games": a.games,
        "lineup_stints": a.stints,
        "players": a.players,
        "teams": normalize.normalize_teams(a.feeds.teams()),
    }
    return tables.append_tables(store, batches)


def upsert_event_corrections(spark: SparkSession, root: str) -> DataFrame:
    """All play-by-play merged as landed batches: the latest version of every action."""
    store = _fresh_store(spark, root, ingest_all=False)
    return tables.merge_event_batches(store, _a(spark, root).playbyplay)


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The top lineups by minutes, written as CSV and read back."""
    return exports.csv_roundtrip(top_lineups_minutes(spark, root), scratch_folder(spark, "csv"))


def _report_tables(a: LineupAnalysis) -> dict[str, DataFrame]:
    a.stint_stats = settle_table(a.stint_stats)  # all seven are made from it
    return {
        "lineup_stint_stats": a.stint_stats,
        "lineup_aggregated_stats": a.lineup_stats,
        "player_impact_stats": a.player_stats,
        "game_lineup_summary": a.game_lineups,
        "top_lineups_net_rating": reports.top_lineups_net_rating(a.lineup_stats),
        "top_lineups_plus_minus": reports.top_lineups_plus_minus(a.lineup_stats),
        "player_ranking_per48": reports.player_ranking_per48(a.player_stats),
    }


def refresh_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """The views and ranking lists written as report tables, with row counts."""
    store = _fresh_store(spark, root, ingest_all=False)
    return tables.write_report_tables(store, _report_tables(_a(spark, root)))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the stored tables and views after loading all seasons."""
    return tables.stored_row_counts(_fresh_store(spark, root))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key violations in the stored tables after loading all seasons."""
    return tables.constraint_violations(_fresh_store(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Finding counts of every data-quality audit, over the feeds and over what a load of all seasons stores."""
    a = _a(spark, root)
    store = _fresh_store(spark, root, ingest_all=False)
    ingest.ingest_games(a.feeds, store, ingest.season_games(a.schedule), analysis=a)
    counts = {
        "rejected_games": a.rejects.count(),
        "missing_players": quality.missing_players(a.stints, a.players).count(),
        "orphan_lineups": quality.orphan_lineup_count(a.lineup_stats, a.players).first()[0],
        "shared_lineups": quality.shared_lineups(a.stints).count(),
        "opponent_overlap": quality.opponent_lineup_overlap(a.stints).count(),
        "constraint_violations": tables.constraint_violations(store).count(),
        "unrated_stints": quality.rating_coverage(a.stint_stats).first()["null_ratings"],
    }
    rows = [(k, int(v), int(v) == 0) for k, v in counts.items()]
    return spark.createDataFrame(rows, "check_name string, findings bigint, passed boolean")


# ---- streams ----------------------------------------------------------------
#
# The landing folder is the feed folder itself: each stream picks its feed's
# files by name and processes everything landed, then stops.


def _stream_store(spark: SparkSession) -> tuple[TableStore, str]:
    return TableStore(spark, scratch_folder(spark, "store")), scratch_folder(spark, "stream")


def stream_event_landing(spark: SparkSession, root: str) -> DataFrame:
    """The stored events after streaming all landed play-by-play into them."""
    store, ckpt = _stream_store(spark)
    live.land_events(spark, live.Landing.of_feed(spark, root, "playbyplay.parquet"), store, ckpt)
    return store.read("events")


def live_game_score(spark: SparkSession, root: str) -> DataFrame:
    """Running scores after streaming all landed play-by-play."""
    store, ckpt = _stream_store(spark)
    live.live_scores(spark, live.Landing.of_feed(spark, root, "playbyplay.parquet"), store, ckpt)
    return store.read("live_scores")


def live_stint_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-stint statistics kept current while play-by-play and rotations stream in."""
    store, ckpt = _stream_store(spark)
    live.live_stint_stats(
        spark,
        LandedFeeds(spark, root),
        live.Landing.of_feed(spark, root, "playbyplay.parquet"),
        live.Landing.of_feed(spark, root, "rotations.parquet"),
        store,
        ckpt,
    )
    return store.read("live_stint_stats")


# ---- models -----------------------------------------------------------------


def lineup_win_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out team-games with their actual and predicted result from the lineups used."""
    examples = settle_table(models.team_game_examples(_a(spark, root).game_lineups))
    model = models.fit_lineup_win_model(examples.where("training"))
    return models.predict_results(model, examples.where("not training"))


def player_adjusted_plus_minus(spark: SparkSession, root: str) -> DataFrame:
    """Each player's own effect on the score, adjusted for teammates and opponents on court."""
    a = _a(spark, root)
    return impact.player_adjusted_plus_minus(impact.stint_pairs(a.stint_events("half_open"), a.games))


def lineup_win_weights(spark: SparkSession, root: str) -> DataFrame:
    """Lineups ranked by their learned weight in a model of game results."""
    return impact.lineup_win_weights(_a(spark, root).game_lineups)


def untried_lineups(spark: SparkSession, root: str) -> DataFrame:
    """Fives of current teammates who have played in pairs but never all together, with their expected rating."""
    a = _a(spark, root)
    return impact.untried_lineups(a.stint_stats, a.feeds.rosters())


# ---- teamwork -------------------------------------------------------------


def player_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Results of every pair, trio and foursome of teammates while on court together."""
    return teamwork.player_combinations(_a(spark, root).stint_stats)


def player_usage_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of the team's plays that each player finishes while on court, per season."""
    a = _a(spark, root)
    return teamwork.player_usage_rate(a.stints, a.scoring_actions, a.schedule)


def clutch_lineups(spark: SparkSession, root: str) -> DataFrame:
    """Lineup results in the last five minutes while the score is within five points."""
    a = _a(spark, root)
    clutch = teamwork.clutch_actions(a.scoring_actions, a.stints.select("game_id", "team_id").distinct())
    return teamwork.clutch_lineups(a.stint_events("half_open"), clutch)


def score_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Official final scores compared with play-by-play and lineup points."""
    a = _a(spark, root)
    return teamwork.score_reconciliation(a.team_box, a.scoring_actions, a.stint_stats)


# ---- game logs --------------------------------------------------------------


def player_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Time on court, points, shooting and other counts of every player in every game."""
    a = _a(spark, root)
    return gamelogs.player_box_scores(a.playbyplay, a.rotations)


def possession_log(spark: SparkSession, root: str) -> DataFrame:
    """Every possession with the team on the ball, its points and both lineups on court."""
    a = _a(spark, root)
    return gamelogs.possession_log(a.scoring_actions, a.stints_full)


def rotation_chart(spark: SparkSession, root: str) -> DataFrame:
    """How often each player is on court in every minute of the game, per team and season."""
    a = _a(spark, root)
    return gamelogs.rotation_chart(a.stints, a.schedule)
