"""Account history, correlation, drift, importance and backtests against SQL and plain versions."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from cardsentry.operators import history, importance, profiles
from cardsentry.operators.assembly import to_ml_vector
from cardsentry.operators.models import ModelSettings

NAN, INF = float("nan"), float("inf")


def test_history_of_a_busy_account_with_tied_times(spark):
    rng = np.random.default_rng(2)
    rows = [(int(a), float(t), float(x)) for a, t, x in zip(rng.choice([1, 1, 1, 2], 500), rng.integers(-60, 300, 500), rng.integers(0, 99, 500))] + [(None, 5.0, INF), (None, 7.0, NAN), (None, 9.0, 2.0)]
    found = history.account_history(spark.createDataFrame(rows, "merchant_id long, Time double, Amount double"), look_back=50, slices=5).collect()
    want = []
    for a, t, x in rows:
        prior = [(u, y) for b, u, y in rows if b == a and t - 50 <= u < t]
        earlier = [u for b, u, _ in rows if b == a and u < t]
        want.append((str(a), t, str(x), len(prior), sum(y for _, y in prior if math.isfinite(y)), t - max(earlier) if earlier else None))
    key = lambda r: (r[:3], r[3])
    assert sorted(((str(r.merchant_id), r.Time, str(r.Amount), r.prior_rows, r.prior_amount, r.since_last) for r in found), key=key) == sorted(want, key=key)


def test_correlation_with_gaps_offsets_and_constants(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 5)) + [0, 1e8, 0, 0, 7]
    x[:, 1] += x[:, 0]
    x[:, 3] = 0.1
    x[rng.random((300, 5)) < 0.1] = np.nan
    x[3, 0], x[:299, 4] = np.inf, np.nan
    rows = [[None if i % 2 and v != v else float(v) for v in r] for i, r in enumerate(x)]
    for r in profiles.correlations(spark.createDataFrame(rows, "a double, b double, c double, d double, e double"), list("abcde")).collect():
        i, j = ("abcde".index(c) for c in (r.column_a, r.column_b))
        both = x[np.isfinite(x[:, i]) & np.isfinite(x[:, j])]
        assert i < j and r.rows == len(both)
        if 3 in (i, j) or len(both) < 2:
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(np.corrcoef(both[:, i], both[:, j])[0, 1], abs=1e-7)


def test_shuffling_an_unused_feature_changes_nothing(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 3)).tolist()
    rows = spark.createDataFrame([(i, int(v[1] > 0.3), v) for i, v in enumerate(x)] + [(7, 0, [0.5, 0.1, 2.0])], "txn_id long, Class int, features array<double>")
    model = DecisionTreeClassifier(labelCol="Class", maxDepth=2).fit(to_ml_vector(rows))
    found = {r.feature: r for r in importance.permutation_importance(model, rows, ["a", "b", "c"]).collect()}
    assert [found[f]["rank"] for f in "bac"] == [1, 2, 3]
    assert found["a"].auc_drop == found["c"].auc_drop == 0 and found["b"].auc_drop > 0.2
    dealt = importance.shuffled_features(rows, 3).collect()
    for i in range(3):
        assert sorted(r.shuffled[i] for r in dealt) == sorted(r.features[i] for r in dealt)
        assert sum(r.shuffled[i] == r.features[i] for r in dealt) < 5
