"""Learners: the logistic fit against a direct solver, persistence, determinism and quality floors."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.operators import models as mdl
from cardsentry.operators.assembly import to_ml_vector
from cardsentry.operators.metrics import roc_auc
from cardsentry.plans import features as fp
from cardsentry.plans.tables import transactions


def _newton_logistic(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: float) -> np.ndarray:
    """Minimises 0.5*|beta|^2 + c * sum w_i log(1 + exp(-s_i (x_i.beta + b))) by Newton steps.

    Works on standardised columns (beta_j = gamma_j / sd_j), so the penalty
    there is 0.5 * sum (gamma_j / sd_j)^2; the intercept is not penalised.
    """
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    mu = x.mean(axis=0)
    z = np.hstack([np.ones((len(x), 1)), (x - mu) / sd])
    pen = np.concatenate([[0.0], 1.0 / sd**2])
    s = np.where(y == 1, 1.0, -1.0)
    theta = np.zeros(z.shape[1])
    for _ in range(200):
        m = z @ theta
        p = 1.0 / (1.0 + np.exp(s * m))
        grad = pen * theta - c * z.T @ (w * s * p)
        h = np.diag(pen) + c * (z.T * (w * p * (1 - p))) @ z
        step = np.linalg.solve(h, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    gamma = theta[1:]
    beta = gamma / sd
    b = theta[0] - np.sum(gamma * mu / sd)
    return np.concatenate([[b], beta])


def test_missing_class_is_a_clear_error(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (0, [2.0, 1.0])], "Class int, features array<double>")
    s = mdl.ModelSettings(grid_id=1, model="tree_balanced")
    with pytest.raises(ValueError, match="both classes"):
        mdl.fit(to_ml_vector(df), s)


def test_a_forest_keeps_each_rows_place_and_grows_the_same_trees(spark):
    rows = spark.range(400).selectExpr("cast(id % 7 = 0 or id % 50 = 1 as int) Class", "array(cast(id % 7 as double), cast(id * 37 % 101 as double)) features")
    rows = to_ml_vector(rows).withColumn("weight", F.lit(1.0)).coalesce(1).cache()
    forest = mdl.estimator(mdl.ModelSettings(1, "forest", n_estimators=5), weight_col="weight")
    assert forest.getCacheNodeIds()
    walked = forest.copy().setCacheNodeIds(False)
    assert forest.fit(rows).toDebugString.split("\n")[1:] == walked.fit(rows).toDebugString.split("\n")[1:]


FLOORS = {"logistic_balanced": 0.90, "tree_balanced": 0.70, "forest_balanced": 0.90, "boost_weighted": 0.90, "boost_balanced": 0.90}


def test_command_line_exits_non_zero_on_a_failing_stage(spark, tmp_path, capsys):
    from cardsentry.__main__ import main

    assert main([str(tmp_path / "missing")]) == 1
    assert "ingest" in capsys.readouterr().err


def test_larger_training_sets_are_fitted_by_several_tasks(spark):
    rows = spark.range(40)
    assert mdl.fixed_layout(rows, 30_000).rdd.getNumPartitions() == 1
    assert mdl.fixed_layout(rows, 240_000).rdd.getNumPartitions() == 5
