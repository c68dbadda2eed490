"""The lineup win model on built game rows where some lineups always win."""

from courtline.plans import models


def built_game_lineups(spark, n_games=200):
    # Made-up rows: in every game team 1 plays lineup "w-k" (k = game mod 3) and
    # team 2 plays "l-k"; "w" lineups always win.  One odd row has no result.
    rows = []
    for g in range(n_games):
        k = g % 3
        rows.append((g, 1, f"w-{k}", "W", 33.0, 9))
        rows.append((g, 1, "shared", "W", 15.0, 0))
        rows.append((g, 2, f"l-{k}", "L", 33.0, -9))
        rows.append((g, 2, "shared", "L", 15.0, 0))
    rows.append((n_games, 3, "x", None, 1.0, 0))
    return spark.createDataFrame(
        rows,
        "game_id int, team_id bigint, lineup_hash string, game_result string, minutes_played_in_game double, plus_minus_in_game bigint",
    )


def test_held_out_accuracy(spark):
    examples = models.team_game_examples(built_game_lineups(spark)).cache()
    assert examples.count() == 400
    held = examples.where("not training")
    predictions = models.predict_results(models.fit_lineup_win_model(examples.where("training")), held)
    assert predictions.count() == held.count() > 0
    assert models.held_out_accuracy(predictions) == 1.0


def test_a_game_does_not_describe_itself(spark):
    only = built_game_lineups(spark, n_games=1)
    assert {(r.lineup_strength, r.team_strength) for r in models.team_game_examples(only).collect()} == {(0.0, 0.0)}
