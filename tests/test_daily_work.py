"""Review queues, late labels, calibration and class comparison against SQL and plain versions."""

import random

import pytest
from pyspark.sql import functions as F
from cardsentry.operators.calibration import calibrate
from cardsentry.operators.profiles import compare_classes
from cardsentry.plans import evaluation, quality
from cardsentry.plans.labels import attach_labels
from cardsentry.plans.tables import transactions
from oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("module, job, sql", [
    (quality, "merchant_quality_report", "QUALITY_BY_MERCHANT_SQL")
    ])
def test_equals_sql(spark, request, folder, module, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(module, job)(spark, data_dir), getattr(module, sql), data_dir, places=5)


def test_separation_ignores_offset_and_scale(spark):
    rng = random.Random(1)
    rows = [(int(i < 20), rng.gauss(i < 20, 1)) for i in range(150)] + [(1, None), (0, float("nan")), (1, float("inf"))]
    df = spark.createDataFrame(rows, "Class int, a double").selectExpr("Class", "a", "3 * a + 100 as b", "if(Class = 0, a, null) as c", "cast(null as double) as d")
    found = {r.column_name: r for r in compare_classes(df, list("abcd")).collect()}
    held = {y: [x for c, x in rows if c == y and x is not None and abs(x) < 1e9] for y in (0, 1)}
    share = lambda y, x: sum(v <= x for v in held[y]) / len(held[y])
    assert found["a"].separation == pytest.approx(max(abs(share(0, x) - share(1, x)) for x in held[0] + held[1]))
    assert found["b"].separation == pytest.approx(found["a"].separation)
    assert found["a"].fraud_rows == 20 and found["a"].fraud_median == sorted(held[1])[9]
    assert (found["c"].separation, found["c"].fraud_rows, found["d"].genuine_rows, found["d"].genuine_mean) == (None, 0, 0, None)


def _least_squares(points):
    """The non-decreasing fit at each distinct score: the greatest of the least means of runs that hold it."""
    xs = sorted({x for x, _ in points})
    ys = [[y for v, y in points if v == x] for x in xs]
    mean = lambda a, b: sum(map(sum, ys[a : b + 1])) / sum(map(len, ys[a : b + 1]))
    return xs, [max(min(mean(a, b) for b in range(i, len(xs))) for a in range(i + 1)) for i in range(len(xs))]


def test_calibration_equals_the_least_squares_fit(spark):
    rng = random.Random(4)
    known = [(m, int(rng.random() < p / 12), p / 10) for m in ("a", "b") for p in (rng.randint(1, 9) for _ in range(70))]
    asked = [(m, x / 40) for m in ("a", "b", "new") for x in range(41)]
    found = calibrate(spark.createDataFrame(known, "model string, Class int, prob_one double"), spark.createDataFrame(asked, "model string, prob_one double")).collect()
    assert len(found) == len(asked)
    for r in found:
        if r.model == "new":
            assert r.calibrated is None
            continue
        xs, fit = _least_squares([(p, y) for m, y, p in known if m == r.model])
        x = min(max(r.prob_one, xs[0]), xs[-1])
        i = max(k for k, v in enumerate(xs) if v <= x)
        want = fit[i] if xs[i] == x else fit[i] + (x - xs[i]) / (xs[i + 1] - xs[i]) * (fit[i + 1] - fit[i])
        assert r.calibrated == pytest.approx(want)


def test_calibration_ignores_holdout_labels(spark, small_dir):
    found = evaluation.calibrate_fraud_probability(spark, small_dir)
    assert found.columns == ["txn_id", "model", "prob_one", "calibrated"]
    assert found.count() == evaluation.holdout_scores(spark, small_dir).count() and found.where("calibrated between 0 and 1").count() == found.count()


def test_labels_do_not_depend_on_order_or_repeats(spark, tmp_path):
    stored = [(1, 5.0, "f1"), (1, 5.0, "f2"), (2, 6.0, "f1"), (3, 7.0, "f1")]
    reports = [(1, 0, 10), (1, 1, 20), (1, 1, 20), (1, 2, 30), (2, 1, 5), (2, 0, 5), (2, None, 9), (8, 1, 1)]  # made-up reports
    for k in range(3):
        random.Random(k).shuffle(reports)
        random.Random(k).shuffle(stored)
        found = attach_labels(spark.createDataFrame(stored + stored[:k], "txn_id long, Amount double, src_file string"),
                              spark.createDataFrame(reports + reports[:k], "txn_id long, Class int, reported_at long"), str(tmp_path / "rows"), str(tmp_path / "waiting"))
        assert sorted(map(tuple, found.select("txn_id", F.coalesce("Class", F.lit(-1))).collect())) == [(1, 1), (2, 1), (3, -1)]
        assert {r.txn_id for r in spark.read.parquet(str(tmp_path / "waiting")).collect()} == {8}
