"""Substitution parsing, name resolution and the replay, on built play-by-play rows."""

from datetime import datetime

from courtline.operators import substitutions as S

# Made-up game: team 10 has players 1..7 (two called "Lee"), team 20 players 21..25.
T0 = datetime(2024, 1, 1)
COLUMNS = (
    "gameId string, actionId int, period int, teamId long, personId long, playerName string,"
    " description string, actionType string, landedAt timestamp, clock string"
)


def rows():
    r = []
    starters = [(1, "Ames"), (2, "Bo"), (3, "Cole"), (4, "Lee"), (5, "Dunn")]
    for i, (pid, name) in enumerate(starters):
        r.append(("0022400001", 10 + i, 1, 10, pid, name, f"{name} jump shot", "Made Shot", T0))
    for i, pid in enumerate(range(21, 26)):
        r.append(("0022400001", 20 + i, 1, 20, pid, f"P{pid}", "rebound", "Rebound", T0))
    r.append(("0022400001", 30, 1, 10, 6, "Lee", "Lee layup", "Made Shot", T0))  # second "Lee", acting later
    r.append(("0022400001", 40, 1, 10, 1, "Ames", "SUB:  Fox   FOR Ames", "Substitution", T0))  # Fox never acts
    r.append(("0022400001", 41, 1, 10, 2, "Bo", "SUB: Lee FOR Bo", "Substitution", T0))  # ambiguous name
    r.append(("0022400001", 42, 1, 10, 3, "Cole", "substitution without the usual text", "Substitution", T0))
    r.append(("0022400001", 43, 1, 10, 5, "Dunn", "SUB: Gray FOR Dunn", "Substitution", T0))
    r.append(("0022400001", 44, 1, 10, 7, "Gray", "Gray steal", "", T0))
    return [x + ("PT11M00.00S",) for x in r]


def test_parse_resolve_and_name_sets(spark):
    acts = S.substitution_actions(spark.createDataFrame(rows(), COLUMNS))
    subs = S.parse_substitutions(acts)
    got = {r.action_id: (r.next_name, r.prev_name, r.prev_id) for r in subs.collect()}
    assert got[40] == ("Fox", "Ames", 1)
    assert got[41] == ("Lee", "Bo", 2)
    assert got[42] == (None, None, 3)
    rosters = spark.createDataFrame(
        [(10, "2024-25", "Jo Fox", 8), (10, "2024-25", "Al Gray", 7)], "team_id long, season string, PLAYER string, PLAYER_ID long"
    )
    seasons = spark.createDataFrame([(22400001, "2024-25")], "game_id int, season string")
    res = {r.action_id: r.next_id for r in S.resolve_incoming_ids(subs, acts, rosters, seasons).collect()}
    # Fox from the roster, "Lee" ambiguous (two players), Gray from the game's own actions.
    assert res == {40: 8, 41: None, 42: None, 43: 7}
    sets = {(r.name, r.name_set) for r in S.substitution_name_sets(subs).collect()}
    assert ("Lee", "in_only") in sets and ("Ames", "out_only") in sets


def test_period_starters_and_replay(spark):
    acts = S.substitution_actions(spark.createDataFrame(rows(), COLUMNS))
    subs = S.parse_substitutions(acts)
    rosters = spark.createDataFrame([(10, "2024-25", "Jo Fox", 8)], "team_id long, season string, PLAYER string, PLAYER_ID long")
    seasons = spark.createDataFrame([(22400001, "2024-25")], "game_id int, season string")
    res = S.resolve_incoming_ids(subs, acts, rosters, seasons)
    starters = {(r.team_id, tuple(r.starters), r.complete) for r in S.period_starters(acts, res).collect()}
    # Player 6 acts before any substitution brings him on, so he counts as a starter too.
    assert (10, (1, 2, 3, 4, 5, 6), False) in starters
    assert (20, (21, 22, 23, 24, 25), True) in starters
    steps = {(r.team_id, r.seq): (tuple(r.players), r.valid) for r in S.lineups_from_subs(acts, subs, res, S.period_starters(acts, res)).collect()}
    assert steps[(20, 0)] == ((21, 22, 23, 24, 25), True)
    assert steps[(10, 1)][0] == (2, 3, 4, 5, 6, 8)
    assert all(not v for (team, _), (_, v) in steps.items() if team == 10)
    kinds = {r.action_id: r.kind for r in S.steals_blocks(acts).collect()}
    assert kinds == {44: "steal"}


def test_replay_agrees_with_rotation_timeline(spark, data_dir):
    """Valid replayed lineups equal the rotation timeline once all changes at a game time are applied."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from courtline.plans import catalog
    from courtline.plans.analysis import LineupAnalysis

    root = f"{data_dir}/sf0.001"
    a = LineupAnalysis.of_folder(spark, root)
    steps = catalog.lineups_from_subs(spark, root)
    timed = a.scoring_actions.select("game_id", F.col("action_id").alias("from_action_id"), "elapsed_ds")
    at_time = Window.partitionBy("game_id", "team_id", "period", "elapsed_ds")
    last = (
        steps.join(timed, ["game_id", "from_action_id"])
        .withColumn("_last", F.max("seq").over(at_time))
        .where((F.col("seq") == F.col("_last")) & F.col("valid") & (F.col("seq") > 0))
    )
    tl = a.timeline.select("game_id", "team_id", "start_ds", "end_ds", F.col("players").alias("rot_players"))
    cover = (
        (last.game_id == tl.game_id)
        & (last.team_id == tl.team_id)
        & (tl.start_ds <= last.elapsed_ds)
        & (last.elapsed_ds < tl.end_ds)
    )
    rows = last.join(tl, cover).select((F.col("players") == F.col("rot_players")).alias("agree")).collect()
    assert len(rows) > 50
    assert all(r.agree for r in rows)
