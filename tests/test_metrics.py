import math

import numpy as np
import pytest

from claimwise.functions.metrics import regression_metrics, single_metric
from claimwise.operators.evaluation import error_by_category, split_metrics

# Label and prediction pairs from the PySpark RegressionMetrics docstring.
PAIRS = [(3.0, 2.5), (-0.5, 0.0), (2.0, 2.0), (7.0, 8.0)]


def test_metrics_with_observation_and_prediction_the_right_way_round(spark):
    df = spark.createDataFrame(PAIRS, "label double, prediction double")
    m = regression_metrics(df).first()
    assert m.rows == 4
    assert m.mse == pytest.approx(0.375)
    assert m.rmse == pytest.approx(0.612372, rel=1e-6)
    assert m.mae == pytest.approx(0.5)
    assert m.r2 == pytest.approx(0.948608, rel=1e-6)
    assert m.explained_variance == pytest.approx(8.859375)
    assert single_metric(df, "r2").first().value == pytest.approx(0.948608, rel=1e-6)


def test_constant_label_gives_null_r2(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "label double, prediction double")
    assert regression_metrics(df).first().r2 is None


def test_split_metrics_match_brute_force(spark):
    rng = np.random.default_rng(3)
    y = rng.gamma(2.0, 1000.0, 400)
    p = y + rng.normal(0, 300, 400)
    split = np.where(rng.random(400) < 0.75, "training", "validation")
    rows = [(str(s), float(a), float(b)) for s, a, b in zip(split, y, p)]
    df = spark.createDataFrame(rows, "split string, label double, prediction double")
    got = {r.split: r for r in split_metrics(df, with_all=True).collect()}
    for name, mask in (("training", split == "training"), ("validation", split == "validation"),
                       ("all", np.ones(400, bool))):
        yy, pp = y[mask], p[mask]
        mse = float(np.mean((yy - pp) ** 2))
        assert got[name].rows == mask.sum()
        assert got[name].mse == pytest.approx(mse, rel=1e-9)
        assert got[name].rmse == pytest.approx(math.sqrt(mse), rel=1e-9)
        assert got[name].mae == pytest.approx(float(np.mean(np.abs(yy - pp))), rel=1e-9)
        assert got[name].r2 == pytest.approx(1 - mse / float(np.var(yy)), rel=1e-9)
        assert got[name].explained_variance == pytest.approx(float(np.mean((pp - yy.mean()) ** 2)), rel=1e-9)


def test_error_by_category_rows_add_up(spark):
    rows = [("A", "X", 10.0, 8.0), ("A", "Y", 5.0, 7.0), ("B", "X", 1.0, 1.5), ("B", "X", 2.0, 2.0)]
    df = spark.createDataFrame(rows, "cat1 string, cat2 string, label double, prediction double")
    out = error_by_category(df, ["cat1", "cat2"]).collect()
    for col in ("cat1", "cat2"):
        part = [r for r in out if r.column == col]
        assert sum(r.rows for r in part) == 4
        weighted = sum(r.rows * r.mae for r in part) / 4
        assert weighted == pytest.approx((2 + 2 + 0.5 + 0) / 4)
    a = next(r for r in out if r.column == "cat1" and r.value == "A")
    assert a.mean_residual == pytest.approx(0.0)
    assert a.rmse == pytest.approx(2.0)
