"""What players and lineups add by themselves, learned from all games at once."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import lineup_key
from courtline.operators.ranking import ranked
from courtline.operators.regression import logistic, ridge
from courtline.operators.stats import PLAYER_SLOTS
from courtline.session import settle_table


def stint_pairs(events: DataFrame, games: DataFrame) -> DataFrame:
    """What happened while the same ten players were on court: one row per home stint and away stint that share actions.

    ``events`` is the half-open stint-event join, ``games`` names the home
    and away team.  Returns both stint ids and fives, the points that home
    and away scored, and ``shots``, half the number of both teams' shots.
    """
    sides = events.join(games.select("game_id", "home_team_id", "away_team_id"), "game_id")
    five = F.array(*PLAYER_SLOTS)
    home = sides.where("team_id = home_team_id").withColumnsRenamed({"stint_id": "home_stint"}).withColumn("home_five", five)
    away = sides.where("team_id = away_team_id").select("game_id", "action_id", F.col("stint_id").alias("away_stint"), five.alias("away_five"))
    both = home.join(away, ["game_id", "action_id"])
    made = F.when(F.col("shotResult") == "Made", F.col("shotValue"))

    def points(team: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("teamId") == F.col(team), made)), F.lit(0))

    shot = F.col("actionType").isin("Made Shot", "Missed Shot") & F.col("teamId").isin(F.col("home_team_id"), F.col("away_team_id"))
    return both.groupBy("home_stint", "away_stint", "home_five", "away_five").agg(
        points("home_team_id").alias("home_points"), points("away_team_id").alias("away_points"), (F.count_if(shot) / 2).alias("shots")
    )


def player_adjusted_plus_minus(pairs: DataFrame, penalty: float = 1000.0) -> DataFrame:
    """Each player's own effect on the score per 100 shots, adjusted for the nine others on court.

    A ridge regression over :func:`stint_pairs`, weighted by shots: home
    players count for the home margin and away players against it, beside one
    home advantage.  The ratings of all players sum to 0.
    """
    shot = settle_table(pairs.where("shots > 0").withColumn("observation", F.struct("home_stint", "away_stint")))
    margin = 100 * (F.col("home_points") - F.col("away_points")) / F.col("shots")
    players = shot.select("observation", "shots", F.explode("home_five").alias("feature"), F.lit(1.0).alias("value")).unionByName(
        shot.select("observation", "shots", F.explode("away_five").alias("feature"), F.lit(-1.0).alias("value"))
    )
    _, ratings = ridge(shot.select("observation", margin.alias("label"), F.col("shots").alias("weight")), players, penalty)
    totals = players.groupBy("feature").agg(F.sum("shots").alias("shot_pairs"))
    return ratings.join(totals, "feature").select(F.col("feature").alias("player_id"), F.col("coefficient").alias("adjusted_rating"), "shot_pairs")


def lineup_win_weights(game_lineups: DataFrame) -> DataFrame:
    """How much each lineup adds to winning: its weight in a logistic model of game results.

    ``game_lineups`` is the game lineup summary.  A team's game is described
    by each lineup's share of the playing time; every lineup of a team has a
    weight of its own, drawn towards 0 by half its square.  So a weight is
    what the lineup's games brought beyond expectation, and a lineup used in
    few games stays near 0.  Without both wins and losses there are no rows.
    """
    known = game_lineups.where(F.col("game_result").isin("W", "L")).withColumn("observation", F.struct("game_id", "team_id"))
    results = known.groupBy("observation").agg((F.first("game_result") == "W").cast("int").alias("label"), F.sum("minutes_played_in_game").alias("total")).where("total > 0")
    used = settle_table(known.join(results, "observation").withColumn("feature", F.struct("lineup_hash", "team_id")))
    share = used.select("observation", "feature", (F.col("minutes_played_in_game") / F.col("total")).alias("value"))
    model = logistic(results.select("observation", "label"), share, penalty=1.0)
    record = used.groupBy("feature").agg(F.count("*").alias("games"), F.sum("label").cast("long").alias("wins"))
    if model is None:
        weighted = record.limit(0).withColumn("weight", F.lit(0.0))
    else:
        weighted = record.join(model[1].withColumnRenamed("coefficient", "weight"), "feature")
    rows = weighted.select("feature.*", "games", "wins", "weight")
    return ranked(rows, [F.desc("weight"), F.col("lineup_hash"), F.col("team_id")]).select("rank", "lineup_hash", "team_id", "games", "wins", "weight")


def _members(players: Column) -> Column:
    """The model's features of five players in ascending order: each player and each pair."""
    names = [F.get(players, i).cast("string") for i in range(5)]
    return F.array(*names, *[F.concat_ws("-", a, b) for a, b in combinations(names, 2)])


def known_pairs(stint_stats: DataFrame) -> DataFrame:
    """Pairs of teammates who were on court together: ``team_id``, ``pair`` (lower id first) and ``seconds``."""
    players = F.array_sort(F.array(*PLAYER_SLOTS))
    pairs = F.explode(F.array(*[F.array(F.get(players, i), F.get(players, j)) for i, j in combinations(range(5), 2)]))
    return stint_stats.select("team_id", pairs.alias("pair"), "duration_secs").groupBy("team_id", "pair").agg(F.sum("duration_secs").cast("long").alias("seconds"))


def possible_fives(pairs: DataFrame, roster: DataFrame) -> DataFrame:
    """Every five of a roster (``team_id``, ``player_id``) of whom any two are a known pair, as ``players`` in ascending order.

    Groups grow by one player at a time, chosen among the teammates that all
    members have in common.
    """
    low = roster.select("team_id", F.col("player_id").alias("low"))
    high = roster.select("team_id", F.col("player_id").alias("high"))
    met = pairs.select("team_id", F.get("pair", 0).alias("low"), F.get("pair", 1).alias("high")).join(low, ["team_id", "low"]).join(high, ["team_id", "high"])
    mates = settle_table(met.groupBy("team_id", "low").agg(F.collect_set("high").alias("mates")))
    groups = mates.select("team_id", F.array("low").alias("players"), F.col("mates").alias("common"))
    for size in range(2, 6):
        grown = groups.select("team_id", "players", "common", F.explode("common").alias("low"))
        if size < 5:
            grown = grown.join(mates, ["team_id", "low"]).withColumn("common", F.array_intersect("common", "mates"))
        groups = grown.select("team_id", F.concat("players", F.array("low")).alias("players"), "common")
    return groups.select("team_id", "players")


def untried_lineups(stint_stats: DataFrame, rosters: DataFrame, penalty: float = 1000.0) -> DataFrame:
    """Rate every five of a team's current players who have all played with each other, but never all together.

    The rating is what a ridge regression of all stints' plus/minus per 100
    possessions expects, with one value per player and one per pair; a pair
    or player that the stints don't show counts 0.  ``rosters`` is the landed
    feed, of which the latest season counts.
    """
    stints = settle_table(stint_stats)
    rated = stints.where("possessions > 0").select(F.col("stint_id").alias("observation"), (100 * F.col("plus_minus") / F.col("possessions")).alias("label"), F.col("possessions").cast("double").alias("weight"), F.array_sort(F.array(*PLAYER_SLOTS)).alias("players"))
    if rated.isEmpty():
        return stints.sparkSession.createDataFrame([], "team_id long, lineup_hash string, predicted_rating double, least_shared_seconds long")
    entries = rated.select("observation", F.explode(_members(F.col("players"))).alias("feature"), F.lit(1.0).alias("value"))
    base, values = ridge(rated.select("observation", "label", "weight"), entries, penalty)

    latest = rosters.agg(F.max("season").alias("season"))
    roster = rosters.join(latest, "season").select("team_id", F.col("PLAYER_ID").alias("player_id")).distinct()
    pairs = settle_table(known_pairs(stints))
    fives = possible_fives(pairs, roster).withColumn("lineup_hash", lineup_key(F.col("players")))
    fives = settle_table(fives.join(stints.select("team_id", "lineup_hash").distinct(), ["team_id", "lineup_hash"], "left_anti"))
    parts = fives.select("team_id", "lineup_hash", F.explode(_members(F.col("players"))).alias("feature"))
    seconds = pairs.select("team_id", F.array_join(F.col("pair").cast("array<string>"), "-").alias("feature"), "seconds")
    found = parts.join(values, "feature", "left").join(seconds, ["team_id", "feature"], "left")
    rating = F.lit(base) + F.sum(F.coalesce("coefficient", F.lit(0.0)))
    return found.groupBy("team_id", "lineup_hash").agg(rating.alias("predicted_rating"), F.min("seconds").alias("least_shared_seconds"))


def report_changes(before: DataFrame, after: DataFrame, lineup_report) -> DataFrame:
    """Which lineups' numbers differ between two states of the stint statistics, and how much corrections did.

    ``lineup_report`` makes the lineup report from stint statistics.  A row is
    'added', 'removed' or 'changed'.  ``corrected_plus_minus`` is the part of
    the change in plus/minus that comes from games already counted before;
    the rest comes from new games.
    """
    key = ["lineup_hash", "team_id"]
    shown = ["games_played", "total_minutes", "total_plus_minus", "avg_net_rating"]
    old, new = (lineup_report(s) for s in (before, after))
    both = old.select(*key, F.struct(*old.columns).alias("old")).join(new.select(*key, F.struct(*new.columns).alias("new")), key, "full")
    differ = both.where(~F.col("old").eqNullSafe(F.col("new")))

    counted = before.select("game_id").distinct()
    moves = before.select(*key, (-F.col("plus_minus")).alias("moved")).unionByName(after.join(counted, "game_id", "left_semi").select(*key, F.col("plus_minus").alias("moved")))
    corrected = moves.groupBy(*key).agg(F.sum("moved").cast("long").alias("corrected_plus_minus"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    columns = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in shown for side in ("old", "new")]
    return differ.join(corrected, key, "left").select(*key, change.alias("change"), *columns, F.coalesce("corrected_plus_minus", F.lit(0).cast("long")).alias("corrected_plus_minus"))
