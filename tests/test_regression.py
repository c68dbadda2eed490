"""The sparse linear models against exact solves of the same objective on built rows."""

import numpy as np
import pytest

from courtline.operators import regression
from courtline.operators.regression import logistic, ridge

RANDOM = np.random.default_rng(3)


def built(spark, n=300, features=25):
    """Made-up observations with a few features each, some of them rare."""
    x = np.zeros((n, features))
    for i in range(n):
        some = RANDOM.choice(features, 4, replace=False, p=np.arange(1, features + 1) / sum(range(features + 1)))
        x[i, some] = RANDOM.normal(size=4)
    entries = [(int(i), f"f{j}", float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    return x, spark.createDataFrame(entries, "observation int, feature string, value double")


@pytest.mark.parametrize("penalty, most_direct", [(0.5, 4096), (200.0, 4096), (0.5, 0), (200.0, 0)])
def test_ridge_is_the_exact_minimum(spark, penalty, most_direct):
    x, entries = built(spark)
    y, w = 30 * x @ RANDOM.normal(size=x.shape[1]) + 7 + RANDOM.normal(size=len(x)), RANDOM.uniform(0.5, 20, len(x))
    rows = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(y, w))], "observation int, label double, weight double")
    c, b = ridge(rows, entries, penalty, most_direct)
    full = np.column_stack([np.ones(len(x)), x])
    exact = np.linalg.solve(full.T @ (w[:, None] * full) + penalty * np.diag([0] + [1] * x.shape[1]), full.T @ (w * y))
    found = {r.feature: r.coefficient for r in b.collect()}
    assert c == pytest.approx(exact[0], rel=1e-6)
    assert [found.get(f"f{j}", 0.0) for j in range(x.shape[1])] == pytest.approx(exact[1:].tolist(), rel=1e-5, abs=1e-6)


def test_many_features_take_few_steps(spark, monkeypatch):
    """Every step sends one number per feature to the driver."""
    _, entries = built(spark)
    rows = spark.createDataFrame([(i, float(i % 7), 1.0 + i % 3) for i in range(300)], "observation int, label double, weight double")
    steps, sums = [], regression._sums
    monkeypatch.setattr(regression, "_sums", lambda *given: (steps.append(1), sums(*given))[1])
    ridge(rows, entries, 0.5, most_direct=0)
    assert 1 < len(steps) <= 28  # conjugate gradients need no more steps than there are unknowns


def test_logistic_is_the_exact_minimum(spark):
    x, entries = built(spark)
    y = (x @ RANDOM.normal(size=x.shape[1]) + RANDOM.normal(size=len(x)) > 0.3).astype(int)
    rows = spark.createDataFrame([(i, int(a)) for i, a in enumerate(y)], "observation int, label int")
    b0, b = logistic(rows, entries, 1.0)
    found = {r.feature: r.coefficient for r in b.collect()}
    w = np.array([found.get(f"f{j}", 0.0) for j in range(x.shape[1])])
    p = 1 / (1 + np.exp(-(b0 + x @ w)))
    # At the minimum the slope is zero in every direction.
    assert np.abs(w - x.T @ (y - p)).max() < 1e-5 and abs((y - p).sum()) < 1e-5


def test_without_rows_or_with_equal_labels(spark):
    _, entries = built(spark, n=5)
    rows = spark.createDataFrame([(i, 1.0, 2.0) for i in range(5)], "observation int, label double, weight double")
    c, b = ridge(rows, entries, 1.0)
    assert c == 1.0 and {r.coefficient for r in b.collect()} == {0.0}
    assert logistic(rows, entries, 1.0) is None
    assert ridge(rows.limit(0), entries.limit(0), 1.0)[1].count() == 0
    assert logistic(rows.limit(0), entries.limit(0), 1.0) is None
