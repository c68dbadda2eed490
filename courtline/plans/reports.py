"""Dashboard measures, rankings and splits over the analytic views.

Every function takes the views as DataFrames and returns a DataFrame; the
caller chooses filters and groupings, as a dashboard would.  Means marked
"plain" weigh every lineup or player the same, as the dashboard does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import game_id_text, round2_ratio
from courtline.operators.ranking import ranked, top_k
from courtline.operators.stats import PLAYER_SLOTS, lineup_aggregated_stats, net_rating_of_totals, unpivot_players
from courtline.session import settle_table

# ---- measures -------------------------------------------------------------


def lineup_totals(lineup_stats: DataFrame, by: Sequence[str] = ("team_id",)) -> DataFrame:
    """Summed lineup minutes, plus/minus and games (a game counts once per lineup in it)."""
    return lineup_stats.groupBy(*by).agg(
        F.sum("total_minutes").alias("total_minutes"),
        F.sum("total_plus_minus").cast("long").alias("total_plus_minus"),
        F.sum("games_played").cast("long").alias("games_played"),
    )


def lineup_rating_means(lineup_stats: DataFrame, by: Sequence[str] = ("team_id",)) -> DataFrame:
    """Plain means of the lineups' net, offensive and defensive ratings."""
    return lineup_stats.groupBy(*by).agg(
        F.avg("avg_net_rating").alias("avg_net_rating"),
        F.avg("avg_offensive_rating").alias("offensive_rating"),
        F.avg("avg_defensive_rating").alias("defensive_rating"),
    )


def net_rating_sign(rating_means: DataFrame, by: Sequence[str] = ("team_id",)) -> DataFrame:
    """'Positive' when the mean net rating is above zero, else 'Negative' (zero and NULL too)."""
    sign = F.when(F.col("avg_net_rating") > 0, "Positive").otherwise("Negative")
    return rating_means.select(*by, sign.alias("sign"))


def win_percentage(game_lineups: DataFrame, by: Sequence[str] = ("team_id",)) -> DataFrame:
    """Percent of lineup-game rows that belong to wins."""
    return game_lineups.groupBy(*by).agg(
        (F.count_if(F.col("game_result") == "W") * 100.0 / F.count("*")).alias("win_percentage")
    )


def qualified_lineups(lineup_stats: DataFrame, min_minutes: float = 10) -> DataFrame:
    """1 for lineups with at least ``min_minutes`` in total, else 0."""
    q = F.when(F.col("total_minutes") >= min_minutes, 1).otherwise(0).cast("int")
    return lineup_stats.select("lineup_hash", "team_id", q.alias("qualified"))


def player_measures(player_stats: DataFrame, by: Sequence[str] = ("position",)) -> DataFrame:
    """Plain means of plus/minus per 48 and net rating, and summed minutes, per group."""
    return player_stats.groupBy(*by).agg(
        F.avg("plus_minus_per_48min").alias("impact_per_48"),
        F.avg("avg_net_rating").alias("net_rating"),
        F.sum("total_minutes").alias("total_minutes"),
        F.count("*").alias("n_players"),
    )


def summary_cards(lineup_stats: DataFrame, stint_stats: DataFrame) -> DataFrame:
    """One row: lineups used, plain mean lineup net rating and games analysed.

    Both inputs are stacked into one frame and reduced by one global
    aggregate, so no join is needed.
    """
    a = lineup_stats.select(
        F.lit(True).alias("_lineup"), F.col("avg_net_rating").alias("_net"), F.lit(None).cast("int").alias("_game")
    )
    b = stint_stats.select(
        F.lit(False).alias("_lineup"), F.lit(None).cast("double").alias("_net"), F.col("game_id").alias("_game")
    )
    return a.unionByName(b).agg(
        F.count_if("_lineup").alias("lineups_used"),
        F.avg("_net").alias("avg_net_rating"),
        F.count_distinct("_game").alias("games_analysed"),
    )


def rating_quadrants(lineup_stats: DataFrame, teams: DataFrame, line: float = 110.0) -> DataFrame:
    """Offence and defence of each lineup against a league line, with minutes and games.

    ``teams`` is the raw team list (30 rows, fixed), so it is broadcast.
    """
    names = F.broadcast(teams.select(F.col("id").alias("team_id"), F.col("full_name").alias("team_name")).dropDuplicates(["team_id"]))
    o, d = F.col("avg_offensive_rating"), F.col("avg_defensive_rating")
    return lineup_stats.join(names, "team_id", "left").select(
        "lineup_hash",
        "team_id",
        "team_name",
        "total_minutes",
        "games_played",
        "avg_offensive_rating",
        "avg_defensive_rating",
        F.when(o.isNotNull(), F.when(o > line, "strong").otherwise("weak")).alias("offense"),
        F.when(d.isNotNull(), F.when(d < line, "strong").otherwise("weak")).alias("defense"),
    )


def win_loss_record(game_lineups: DataFrame) -> DataFrame:
    """True number of games per team and result."""
    return game_lineups.groupBy("team_id", "game_result").agg(F.count_distinct("game_id").alias("games"))


def lineup_win_loss_split(game_lineups: DataFrame) -> DataFrame:
    """Mean game plus/minus of each lineup in wins and in losses."""
    pm = F.col("plus_minus_in_game")
    r = F.col("game_result")
    return game_lineups.groupBy("lineup_hash", "team_id").agg(
        F.avg(F.when(r == "W", pm)).alias("avg_plus_minus_wins"),
        F.avg(F.when(r == "L", pm)).alias("avg_plus_minus_losses"),
    )


def game_dates(schedule: DataFrame) -> DataFrame:
    """Latest non-NULL scheduled date of each game (postponed games keep an earlier row)."""
    return schedule.groupBy(F.col("GAME_ID").try_cast("int").alias("game_id")).agg(
        F.max("game_date").alias("game_date")
    )


def game_seasons(schedule: DataFrame) -> DataFrame:
    """Season text of each scheduled game."""
    return schedule.groupBy(F.col("GAME_ID").try_cast("int").alias("game_id")).agg(F.max("season").alias("season"))


def player_game_trend(stint_stats: DataFrame, schedule: DataFrame) -> DataFrame:
    """On-court plus/minus and seconds of every player in every game, with the game date."""
    per_game = unpivot_players(stint_stats).groupBy("player_id", "team_id", "game_id").agg(
        F.sum("plus_minus").cast("long").alias("plus_minus"), F.sum("duration_secs").cast("long").alias("seconds")
    )
    return per_game.join(game_dates(schedule), "game_id", "left").select(
        "player_id", "team_id", "game_id", "game_date", "plus_minus", "seconds"
    )


def _split_aggs() -> list:
    return [
        F.count_distinct("game_id").alias("games_played"),
        F.sum("duration_secs").cast("long").alias("total_seconds"),
        F.sum("plus_minus").cast("long").alias("total_plus_minus"),
        net_rating_of_totals().alias("net_rating"),
    ]


def with_opponent(stint_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Stints with ``opponent_team_id``; stints whose team is neither side drop out."""
    g = games.select("game_id", "home_team_id", "away_team_id")
    t = F.col("team_id")
    opp = F.when(t == F.col("home_team_id"), F.col("away_team_id")).when(t == F.col("away_team_id"), F.col("home_team_id"))
    return stint_stats.join(g, "game_id").withColumn("opponent_team_id", opp).where(F.col("opponent_team_id").isNotNull())


def lineup_by_opponent(stint_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Lineup results per opposing team."""
    return with_opponent(stint_stats, games).groupBy("lineup_hash", "team_id", "opponent_team_id").agg(*_split_aggs())


def lineup_recommendation_by_opponent(by_opponent: DataFrame, min_seconds: int = 600) -> DataFrame:
    """Per team and opponent, the lineup with the best net rating (ties: smaller lineup key)."""
    q = by_opponent.where((F.col("total_seconds") >= min_seconds) & F.col("net_rating").isNotNull())
    best = F.min(F.struct((-F.col("net_rating")).alias("neg"), "lineup_hash", "net_rating", "total_seconds"))
    return q.groupBy("team_id", "opponent_team_id").agg(best.alias("_b")).select(
        "team_id", "opponent_team_id", "_b.lineup_hash", "_b.net_rating", "_b.total_seconds"
    )


def starters_vs_bench(stint_stats: DataFrame, starters: DataFrame) -> DataFrame:
    """Opening lineup ('starters') against all other lineups ('bench') per team."""
    s = starters.select("game_id", "team_id", "from_rotations")
    five = F.array(*[F.col(c) for c in PLAYER_SLOTS])
    is_start = (F.size("from_rotations") == 5) & (five == F.col("from_rotations"))
    unit = F.when(F.coalesce(is_start, F.lit(False)), "starters").otherwise("bench")
    j = stint_stats.join(s, ["game_id", "team_id"], "left").withColumn("unit", unit)
    return j.groupBy("team_id", "unit").agg(
        F.count("*").alias("stints"),
        F.sum("duration_secs").cast("long").alias("total_seconds"),
        F.sum("plus_minus").cast("long").alias("total_plus_minus"),
        net_rating_of_totals().alias("net_rating"),
    )


def player_on_off(stint_stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Team net rating with each player on court and off court, over the games the player played.

    ``by`` names further columns of the stints to group by, such as a season
    that each game has one of.  Off-court totals are team-game totals minus
    the player's on-court totals, so each (player, game) row meets one
    team-game row: no stint pairs.
    """
    sums = [
        F.sum("points_scored").cast("long").alias("_s"),
        F.sum("points_allowed").cast("long").alias("_a"),
        F.sum("possessions").cast("long").alias("_f"),
        F.sum("duration_secs").cast("long").alias("_d"),
    ]
    team_game = stint_stats.groupBy("game_id", "team_id", *by).agg(*sums)
    on = unpivot_players(stint_stats).groupBy("player_id", "team_id", "game_id").agg(*sums)
    tg = team_game.select("game_id", "team_id", *by, *[F.col(c).alias(f"_t{c}") for c in ("_s", "_a", "_f", "_d")])
    j = on.join(tg, ["game_id", "team_id"])
    agg = j.groupBy("player_id", "team_id", *by).agg(
        F.count("*").alias("games"),
        F.sum("_s").alias("on_s"),
        F.sum("_a").alias("on_a"),
        F.sum("_f").alias("on_f"),
        F.sum("_d").alias("on_seconds"),
        F.sum(F.col("_t_s") - F.col("_s")).alias("off_s"),
        F.sum(F.col("_t_a") - F.col("_a")).alias("off_a"),
        F.sum(F.col("_t_f") - F.col("_f")).alias("off_f"),
        F.sum(F.col("_t_d") - F.col("_d")).alias("off_seconds"),
    )
    on_net = round2_ratio((F.col("on_s") - F.col("on_a")) * 100, F.col("on_f"))
    off_net = round2_ratio((F.col("off_s") - F.col("off_a")) * 100, F.col("off_f"))
    return agg.select(
        "player_id",
        "team_id",
        *by,
        *(["games"] if by else []),
        F.col("on_seconds").cast("long").alias("on_seconds"),
        F.col("off_seconds").cast("long").alias("off_seconds"),
        on_net.alias("on_net_rating"),
        off_net.alias("off_net_rating"),
        (on_net - off_net).alias("on_off_diff"),
    )


def player_on_off_by_season(stint_stats: DataFrame, schedule: DataFrame) -> DataFrame:
    """On/off net rating per player, team and season, to compare a player's impact over the years."""
    return player_on_off(stint_stats.join(game_seasons(schedule), "game_id"), by=("season",))


SEASON_TYPES = {"1": "preseason", "2": "regular", "4": "playoffs"}


def season_type(game_id) -> object:
    """Game type from the second digit of the 10-digit game id."""
    digit = F.substring(game_id_text(game_id), 2, 1)
    names = F.create_map(*[F.lit(x) for pair in SEASON_TYPES.items() for x in pair])
    return F.coalesce(F.try_element_at(names, digit), F.lit("other"))


def season_type_split(stint_stats: DataFrame) -> DataFrame:
    """Lineup results in preseason, regular season and playoffs."""
    s = stint_stats.withColumn("season_type", season_type(F.col("game_id")))
    return s.groupBy("lineup_hash", "team_id", "season_type").agg(*_split_aggs())


def season_lineup_comparison(stint_stats: DataFrame, schedule: DataFrame) -> DataFrame:
    """Lineup results per schedule season."""
    s = stint_stats.join(game_seasons(schedule), "game_id")
    return s.groupBy("lineup_hash", "team_id", "season").agg(*_split_aggs())


def rest_days(schedule: DataFrame) -> DataFrame:
    """Days of rest before each team's scheduled games: 0 is a back-to-back, NULL first or same day."""
    dates = game_dates(schedule)
    team_games = schedule.select(F.col("GAME_ID").try_cast("int").alias("game_id"), F.col("TEAM_ID").alias("team_id")).distinct()
    tg = team_games.join(dates, "game_id")
    w = Window.partitionBy("team_id").orderBy("game_date", "game_id")
    dated = tg.where(F.col("game_date").isNotNull()).withColumn("_prev", F.lag("game_date").over(w))
    rest = F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("game_date")), F.datediff("game_date", "_prev") - 1)
    return dated.select("team_id", "game_id", rest.alias("rest_days"))


def rest_day_splits(stint_stats: DataFrame, schedule: DataFrame) -> DataFrame:
    """Team results by days of rest before the game."""
    r = F.col("rest_days")
    bucket = F.when(r.isNull(), "none").when(r >= 3, "3+").otherwise(r.cast("string"))
    s = stint_stats.join(rest_days(schedule), ["team_id", "game_id"], "left").withColumn("rest_bucket", bucket)
    return s.groupBy("team_id", "rest_bucket").agg(
        F.count_distinct("game_id").alias("games"),
        F.sum("plus_minus").cast("long").alias("total_plus_minus"),
        net_rating_of_totals().alias("net_rating"),
    )


def approx_lineups_used(stints: DataFrame, schedule: DataFrame) -> DataFrame:
    """Distinct lineups per team and season, estimated by one HyperLogLog sketch per group (about 1% error at any size)."""
    s = stints.join(game_seasons(schedule), "game_id")
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("lineup_hash", 14))
    return s.groupBy("team_id", "season").agg(sketch.cast("double").alias("lineups_estimate"))


def lineup_filter(
    stint_stats: DataFrame,
    schedule: DataFrame,
    team_id: int | None = None,
    season: str | None = None,
    min_minutes: float | None = None,
    min_games: int | None = None,
) -> DataFrame:
    """Lineup results sliced by team, season, minimum minutes and minimum games."""
    s = stint_stats
    if season is not None:
        s = s.join(game_seasons(schedule).where(F.col("season") == season), "game_id", "left_semi")
    agg = lineup_aggregated_stats(s)
    if team_id is not None:
        agg = agg.where(F.col("team_id") == team_id)
    if min_minutes is not None:
        agg = agg.where(F.col("total_minutes") >= min_minutes)
    if min_games is not None:
        agg = agg.where(F.col("games_played") >= min_games)
    return agg.select("lineup_hash", "team_id", "games_played", "total_minutes", "total_plus_minus", "avg_net_rating")


def close_game_lineups(game_lineups: DataFrame, margin: int = 5) -> DataFrame:
    """Lineup-game rows of games decided by at most ``margin`` points."""
    m = F.abs(F.col("home_score") - F.col("away_score"))
    return game_lineups.where(m <= margin).select(
        "game_id", "team_id", "lineup_hash", m.cast("int").alias("final_margin"), "game_result", "plus_minus_in_game"
    )


def team_labels(lineup_stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Lineup results with team names and abbreviations (30 fixed teams, broadcast)."""
    t = F.broadcast(teams.select(F.col("id").alias("team_id"), F.col("full_name").alias("team_name"), "abbreviation").dropDuplicates(["team_id"]))
    return lineup_stats.join(t, "team_id", "left").select(
        "lineup_hash", "team_id", "team_name", "abbreviation", "total_minutes", "avg_net_rating"
    )


def lineup_names(lineup_stats: DataFrame, players: DataFrame) -> DataFrame:
    """Names of the five players of every lineup and a ', '-joined label keeping blanks.

    The five ids are unpivoted, joined once to the players and gathered back
    per lineup, so the players table is joined once rather than five times.
    """
    slots = F.explode(F.arrays_zip(F.sequence(F.lit(1), F.lit(5)).alias("slot"), F.array(*[F.col(c) for c in PLAYER_SLOTS]).alias("pid")))
    u = lineup_stats.select("lineup_hash", "team_id", slots.alias("_z")).select(
        "lineup_hash", "team_id", F.col("_z.slot").alias("slot"), F.col("_z.pid").alias("player_id")
    )
    named = u.join(players.select("player_id", "player_name"), "player_id", "left")
    g = named.groupBy("lineup_hash", "team_id").agg(
        F.sort_array(F.collect_list(F.struct("slot", F.coalesce("player_name", F.lit("")).alias("name")))).alias("_n")
    )
    names = [F.col("_n")[i]["name"].alias(f"player{i + 1}_name") for i in range(5)]
    return g.select(
        "lineup_hash",
        "team_id",
        *names,
        F.array_join(F.transform("_n", lambda x: x["name"]), ", ").alias("lineup_names"),
    )


# ---- rankings -----------------------------------------------------------


def top_lineups_net_rating(lineup_stats: DataFrame, min_minutes: float = 20, n: int = 10) -> DataFrame:
    """Best lineups by net rating among those with at least ``min_minutes``."""
    q = lineup_stats.where(F.col("total_minutes") >= min_minutes)
    order = [F.col("avg_net_rating").desc_nulls_last(), F.col("lineup_hash").asc(), F.col("team_id").asc()]
    return top_k(q, order, n).select(
        F.col("rank").cast("int"), "lineup_hash", "team_id", "total_minutes", "games_played", "avg_net_rating", "total_plus_minus"
    )


def top_lineups_minutes(
    lineup_stats: DataFrame, players: DataFrame, n: int = 15, min_minutes: float | None = None
) -> DataFrame:
    """Most-used lineups by total minutes; only these have their players looked up by name."""
    q = lineup_stats if min_minutes is None else lineup_stats.where(F.col("total_minutes") > min_minutes)
    order = [F.col("total_minutes").desc_nulls_last(), F.col("lineup_hash").asc(), F.col("team_id").asc()]
    top = settle_table(top_k(q.select("lineup_hash", "team_id", "total_minutes", *PLAYER_SLOTS), order, n))
    return top.join(lineup_names(top, players), ["lineup_hash", "team_id"]).select("rank", "lineup_hash", "team_id", "total_minutes", "lineup_names")


def top_lineups_plus_minus(lineup_stats: DataFrame, n: int = 15) -> DataFrame:
    """Lineups with the highest total plus/minus."""
    order = [F.col("total_plus_minus").desc_nulls_last(), F.col("lineup_hash").asc(), F.col("team_id").asc()]
    return top_k(lineup_stats, order, n).select(
        F.col("rank").cast("int"), "lineup_hash", "team_id", "total_plus_minus", "total_minutes"
    )


def player_ranking_per48(player_stats: DataFrame, min_minutes: float = 30) -> DataFrame:
    """Every player with at least ``min_minutes``, ranked by plus/minus per 48 minutes."""
    q = player_stats.where(F.col("total_minutes") >= min_minutes).select(
        "player_id", "player_name", "team_id", "total_minutes", "plus_minus_per_48min"
    )
    order = [F.col("plus_minus_per_48min").desc_nulls_last(), F.col("player_id").asc(), F.col("team_id").asc()]
    return ranked(q, order).select(
        "rank", "player_id", "player_name", "team_id", "total_minutes", "plus_minus_per_48min"
    )


def top_players_net_rating(player_stats: DataFrame, n: int = 10) -> DataFrame:
    """Players with the best on-court net rating."""
    order = [F.col("avg_net_rating").desc_nulls_last(), F.col("player_id").asc(), F.col("team_id").asc()]
    return top_k(player_stats, order, n).select(
        F.col("rank").cast("int"), "player_id", "player_name", "team_id", "avg_net_rating", "total_minutes"
    )
