"""A model of game results: does a team win with the lineups that it uses?

Each team-game is described by how its lineups, and the team as a whole, did
in other games.  Only training games count towards these ratings, and never
the game that is described, so a prediction knows nothing of its own result.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["lineup_strength", "team_strength"]


def _rating_elsewhere(keys: list[str], prior_minutes: float) -> Column:
    """Plus/minus per minute over the training games of ``keys`` but this row's game, drawn towards 0 when minutes are few."""
    group, game = Window.partitionBy(*keys), Window.partitionBy(*keys, "game_id")

    def elsewhere(column: str) -> Column:
        learnt = F.when(F.col("training"), F.col(column)).otherwise(0)
        return F.sum(learnt).over(group) - F.sum(learnt).over(game)

    return elsewhere("plus_minus_in_game") / (elsewhere("minutes_played_in_game") + F.lit(prior_minutes))


def team_game_examples(game_lineups: DataFrame, holdout_percent: int = 20, prior_minutes: float = 20.0) -> DataFrame:
    """One row per (game, team) with a known result: ``label`` (1 = win), ``training`` and the features.

    ``game_lineups`` is the game lineup summary.  Games are held out by a hash
    of their id.
    """
    known = game_lineups.where(F.col("game_result").isNotNull())
    g = known.withColumn("training", F.pmod(F.xxhash64("game_id"), F.lit(100)) >= holdout_percent)
    rated = g.withColumn("_lineup", _rating_elsewhere(["team_id", "lineup_hash"], prior_minutes))
    rated = rated.withColumn("_team", _rating_elsewhere(["team_id"], prior_minutes))
    minutes = F.col("minutes_played_in_game")
    return rated.groupBy("game_id", "team_id", "game_result", "training").agg(
        (F.first("game_result") == "W").cast("double").alias("label"),
        F.coalesce(F.try_divide(F.sum(F.col("_lineup") * minutes), F.sum(minutes)), F.lit(0.0)).cast("double").alias("lineup_strength"),
        F.first("_team").cast("double").alias("team_strength"),
    )


def fit_lineup_win_model(train: DataFrame, reg: float = 0.01, iterations: int = 50) -> PipelineModel:
    regression = LogisticRegression(maxIter=iterations, regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(train)


def predict_results(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Per (game, team): actual and predicted result and the predicted win probability."""
    p = model.transform(examples)
    win = F.get(vector_to_array("probability"), 1)
    return p.select(
        "game_id",
        "team_id",
        F.when(F.col("label") == 1.0, "W").otherwise("L").alias("game_result"),
        F.when(F.col("prediction") == 1.0, "W").otherwise("L").alias("predicted_result"),
        win.alias("win_probability"),
    )


def held_out_accuracy(predictions: DataFrame) -> float:
    row = predictions.agg(F.avg((F.col("game_result") == F.col("predicted_result")).cast("double")).alias("a")).first()
    return row.a
