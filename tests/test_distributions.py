"""Drift, calibration and residual reports against plain Python on rows made up for the tests."""

import datetime as dt
import random

import pytest

from claimwise.operators import distributions as dist


def test_prediction_drift_matches_every_step_of_both_distributions(spark):
    draw = random.Random(3)
    training = [float(draw.randint(0, 40)) for _ in range(700)]
    days = {dt.date(2024, 1, 1): [float(draw.randint(0, 40)) for _ in range(90)],
            dt.date(2024, 1, 2): [float(draw.randint(25, 60)) for _ in range(60)], dt.date(2024, 1, 3): [-5.0]}
    delivered = spark.createDataFrame([(d, p) for d, ps in days.items() for p in ps], "export_date date, prediction double")
    known = spark.createDataFrame([(p,) for p in training], "prediction double")
    got = {r.export_date: r for r in dist.prediction_drift(delivered, known).collect()}
    assert set(got) == set(days)
    for day, values in days.items():
        steps = set(values) | set(training)
        distance = max(abs(sum(v <= x for v in values) / len(values) - sum(v <= x for v in training) / 700) for x in steps)
        assert got[day].distance == pytest.approx(distance) and got[day].rows == len(values)
        n, m = 700, len(values)
        assert got[day].drifted == (distance > 1.36 * ((n + m) / (n * m)) ** 0.5)


def test_calibration_keeps_equal_predictions_in_one_tenth(spark):
    rows = [(float(p), float(p) + 1) for p in [1, 2, 2, 2, 2, 3, 4, 5, 6, 7, 8, 9, 9, 9, 0]]
    got = dist.calibration_by_tenth(spark.createDataFrame(rows, "prediction double, label double")).collect()
    expected = {}
    for p, y in rows:
        below = sum(q <= p for q, _ in rows)
        expected.setdefault(-(-10 * below // len(rows)), []).append((p, y))
    assert {r.tenth: r.rows for r in got} == {k: len(v) for k, v in expected.items()}
    for r in got:
        part = expected[r.tenth]
        assert r.mean_prediction == pytest.approx(sum(p for p, _ in part) / len(part))
        assert r.mean_loss == pytest.approx(sum(y for _, y in part) / len(part))


def test_category_drift_lists_values_of_either_side(spark):
    day = dt.date(2024, 1, 1)
    delivered = spark.createDataFrame([(day, "cat1", v) for v in ["a", "a", "b", None]] + [(day, "cat2", "x")],
                                      "export_date date, column string, value string")
    labeled = spark.createDataFrame([("cat1", v) for v in ["a", "c", "c", "c", None]], "column string, value string")
    got = {(r.column, r.value): tuple(r)[3:] for r in dist.category_drift(delivered, labeled).collect()}
    assert got["cat1", "a"] == pytest.approx((2, 2 / 3, 0.25, 2 / 3 - 0.25, 0.75))
    assert got["cat1", "b"] == pytest.approx((1, 1 / 3, 0, 1 / 3, 0.75))
    assert got["cat1", "c"] == pytest.approx((0, 0, 0.75, -0.75, 0.75))
    assert got["cat2", "x"] == (1, 1.0, None, None, None) and len(got) == 4


def test_residual_quantiles_per_value(spark):
    rows = [(float(i), 0.0, "even" if i % 2 == 0 else "odd") for i in range(1, 101)]
    got = dist.residual_quantiles(spark.createDataFrame(rows, "label double, prediction double, cat1 string"), ["cat1"])
    found = {(r.column, r.value, r.probability): (r.rows, r.residual) for r in got.collect()}
    assert found["all", "all", 0.5] == (100, 50.0)
    assert found["cat1", "even", 0.9] == (50, 90.0) and found["cat1", "odd", 0.01] == (50, 1.0)
    assert len(found) == 3 * len(dist.RESIDUAL_PROBABILITIES)
