"""Regularised linear models over sparse observations, with one exact coefficient per feature.

Observations come as long tables: one row per observation, and one entry per
feature that it has.  Features may be any values; they are numbered over all
data, not hashed, so no two share a coefficient.  Gradients are summed where
the observations lie.  Only the coefficients, one number per feature, pass
through the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.ranking import ranked
from courtline.session import settle_table

@F.udf(VectorUDT())
def _sparse(size, entries):
    return SparseVector(size, [e[0] for e in entries], [e[1] for e in entries])


def _numbered(entries: DataFrame) -> DataFrame:
    features = ranked(entries.select("feature").distinct(), [F.col("feature")], "place")
    return settle_table(features.select("feature", (F.col("place") - 1).alias("place")))


def _examples(observations: DataFrame, entries: DataFrame, features: DataFrame) -> DataFrame:
    """Observations with their ``entries`` in order of the features' places; entries of one feature are added up."""
    summed = entries.groupBy("observation", "feature").agg(F.sum("value").cast("double").alias("value"))
    entry = F.struct("place", "value")
    vectors = summed.join(features, "feature").groupBy("observation").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return observations.join(vectors, "observation")


def _coefficients(spark: SparkSession, features: DataFrame, values: list[float]) -> DataFrame:
    found = spark.createDataFrame(enumerate(values), "place int, coefficient double")
    return features.join(found, "place").select("feature", "coefficient")


def ridge(observations: DataFrame, entries: DataFrame, penalty: float, most_direct: int = 4096) -> tuple[float, DataFrame]:
    """Intercept c and coefficients b that minimise ``sum(weight * (label - c - x*b)^2) + penalty * sum(b^2)``.

    ``observations`` has ``observation``, ``label`` and ``weight``;
    ``entries`` has ``observation``, ``feature`` and ``value``.  The
    coefficients come as ``feature`` and ``coefficient``.  Observations
    without entries are left out; without any observation there are no
    coefficients.  Up to ``most_direct`` features (4096 at most) the normal
    equations are solved, beyond that the minimum is approached step by step.
    """
    features = _numbered(entries)
    size = features.count()
    direct = size <= most_direct
    examples = _examples(observations, entries, features)
    w, y = F.col("weight"), F.col("label")
    if direct:
        data = settle_table(examples.select(_sparse(F.lit(size), "entries").alias("features"), "label", "weight"))
    else:
        places, values = F.col("entries.place").alias("places"), F.col("entries.value").alias("values")
        # Observations with features in common lie together, so that their sums have few parts.
        near = examples.select(y.cast("double").alias("label"), places, values, w.cast("double").alias("weight")).repartitionByRange(F.get("places", 0))
        data = settle_table(near)
    total, mean = data.agg(F.sum(w), F.sum(w * y) / F.sum(w)).first()
    scatter = data.agg(F.sum(w * (y - F.lit(mean)) ** 2)).first()[0]
    if not scatter:  # equal labels are met by the intercept alone
        return mean or 0.0, features.select("feature", F.lit(0.0).alias("coefficient"))
    if direct:
        # MLlib divides the penalty by the labels' standard deviation.
        model = LinearRegression(weightCol="weight", regParam=penalty / total * (scatter / total) ** 0.5, solver="normal", standardization=False).fit(data)
        return model.intercept, _coefficients(observations.sparkSession, features, model.coefficients.toArray().tolist())

    drawn = np.append(np.full(size, penalty), 0.0)
    bend = drawn + np.append(_squares(data, size, w), total)
    _, target = _sums(data, size, np.zeros(size + 1), lambda _, label, weight: (0.0, weight * (label - mean)))
    found = solve(lambda point: _sums(data, size, point, lambda margin, _, weight: (0.0, weight * margin))[1] + drawn * point, target, bend)
    return mean + float(found[size]), _coefficients(observations.sparkSession, features, found[:size].tolist())


def solve(multiply: Callable[[np.ndarray], np.ndarray], target: np.ndarray, bend: np.ndarray, precision: float = 1e-8, most: int = 1000) -> np.ndarray:
    """The point that ``multiply`` turns into ``target``, by conjugate gradients.

    ``multiply`` applies a symmetric positive definite matrix with the
    diagonal ``bend``.  Each step calls it once.  Ends where what is left of
    the target has fallen to the part ``precision``.
    """
    point, rest = np.zeros(len(target)), target
    step = rest / bend
    left = rest @ step
    enough = left * precision**2
    for _ in range(most):
        if left <= enough:
            return point
        turned = multiply(step)
        part = left / (step @ turned)
        point, rest = point + part * step, rest - part * turned
        left, before = rest @ (rest / bend), left
        step = rest / bend + left / before * step
    raise ArithmeticError(f"no solution found in {most} steps")


def _squares(data: DataFrame, size: int, weight: Column) -> np.ndarray:
    """Sum of the squares of each feature's values, times ``weight``."""
    entry = data.select(weight.alias("weight"), F.explode(F.arrays_zip("places", "values")).alias("e"))
    sums = entry.groupBy("e.places").agg(F.sum(F.col("weight") * F.col("e.values") ** 2).alias("squares")).toArrow()
    squares = np.zeros(size)
    squares[sums["places"].to_numpy()] = sums["squares"].to_numpy()
    return squares


def _sums(data: DataFrame, size: int, point: np.ndarray, judge: Callable) -> tuple[float, np.ndarray]:
    """Sum of all losses at ``point`` (coefficients, then the intercept), and of all errors times each feature's value and times 1.

    ``data`` has ``label``, ``places`` and ``values``; ``judge`` takes the
    predictions, the labels and any further columns, and returns the sum of
    the losses and each observation's error.
    """

    def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope = 0.0, np.zeros(size + 1)
        for batch in batches:
            label, places, values, *more = batch.columns
            row = np.repeat(np.arange(len(label)), places.value_lengths())
            places, values = places.flatten().to_numpy(), values.flatten().to_numpy()
            margin = point[size] + np.bincount(row, values * point[places], len(label))
            lost, off = judge(margin, label.to_numpy(), *[m.to_numpy() for m in more])
            loss += lost
            slope[:size] += np.bincount(places, values * off[row], size)
            slope[size] += off.sum()
        used = np.flatnonzero(slope)
        yield pa.record_batch([pa.array(np.append(used, -1), pa.int32()), pa.array(np.append(slope[used], loss))], names=["place", "amount"])

    sums = data.mapInArrow(of_part, "place int, amount double").groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    place, amount = sums["place"].to_numpy(), sums["amount"].to_numpy()
    slope = np.zeros(size + 1)
    slope[place[place >= 0]] = amount[place >= 0]
    return float(amount[place < 0].sum()), slope


def _log_loss(margin: np.ndarray, label: np.ndarray) -> tuple[float, np.ndarray]:
    return (np.logaddexp(0, margin) - label * margin).sum(), np.exp(-np.logaddexp(0, -margin)) - label


def minimise(function: Callable[[np.ndarray], tuple[float, np.ndarray]], bend: np.ndarray, steepest: float, memory: int = 12, most: int = 500) -> np.ndarray:
    """The minimum of a smooth convex function, which returns its value and gradient, by limited-memory BFGS from 0.

    ``bend`` estimates the second derivative in each direction.  Ends where no
    component of the gradient exceeds ``steepest``.
    """
    point = np.zeros(len(bend))
    value, slope = function(point)
    past: deque = deque(maxlen=memory)
    for _ in range(most):
        if np.abs(slope).max(initial=0) <= steepest:
            return point
        step, parts = -slope, []
        for moved, turned in reversed(past):
            parts.append(moved @ step / (moved @ turned))
            step = step - parts[-1] * turned
        step = step / bend
        for (moved, turned), part in zip(past, reversed(parts), strict=True):
            step = step + (part - turned @ step / (moved @ turned)) * moved
        size = 1.0
        while True:
            new_value, new_slope = function(point + size * step)
            # Near the minimum values differ by less than their rounding; there the slope along the step decides.
            if new_value <= value + 1e-4 * size * (step @ slope) or abs(new_slope @ step) <= 0.9 * abs(slope @ step):
                break
            size /= 2
        if (turned := new_slope - slope) @ step > 0:
            past.append((size * step, turned))
        point, value, slope = point + size * step, new_value, new_slope
    raise ArithmeticError(f"no minimum found in {most} steps")


def logistic(observations: DataFrame, entries: DataFrame, penalty: float) -> tuple[float, DataFrame] | None:
    """Intercept and coefficients that minimise the sum of log losses of ``label`` (0 or 1) plus ``penalty / 2 * sum(b^2)``.

    Tables as for :func:`ridge`, without weights.  No coefficient is further
    than about 1e-7 / ``penalty`` from the minimum.  None if all labels are
    alike: then there is no minimum.
    """
    features = _numbered(entries)
    columns = [F.col("label").cast("double").alias("label"), F.col("entries.place").alias("places"), F.col("entries.value").alias("values")]
    data = settle_table(_examples(observations, entries, features).select(*columns))
    n, kinds = data.agg(F.count("*"), F.count_distinct("label")).first()
    if kinds < 2:
        return None
    size = features.count()
    bend = np.append(penalty + _squares(data, size, F.lit(1.0)) / 4, n / 4)

    def penalised(point: np.ndarray) -> tuple[float, np.ndarray]:
        loss, slope = _sums(data, size, point, _log_loss)
        drawn = np.append(penalty * point[:size], 0.0)
        return loss + drawn @ point / 2, slope + drawn

    found = minimise(penalised, bend, steepest=1e-7)
    return float(found[size]), _coefficients(observations.sparkSession, features, found[:size].tolist())
