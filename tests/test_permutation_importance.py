"""Scrambled features: every value kept, the same on every partitioning, and 0 for unused ones."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, LinearRegressionModel
from pyspark.sql import functions as F

from claimwise.operators import inspection as ins
from claimwise.plans import queries


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 50, (3000, 3)).astype(float)
    data = [(k, *map(float, v), 4.0, float(30 * v[0] - 5 * v[1])) for k, v in enumerate(x)]
    df = spark.createDataFrame(data + data[:20], "id long, a double, b double, unused double, constant double, label double")
    return VectorAssembler(inputCols=["a", "b", "unused", "constant"], outputCol="features").transform(df)


def _importance(model, rows):
    scored = model.transform(rows)
    return {r.feature: r for r in ins.permutation_importance(model, scored, ["a", "b", "unused", "constant"], 12345).collect()}


def test_error_grows_with_the_weight_of_a_feature(rows):
    found = _importance(LinearRegression(solver="normal").fit(rows), rows)
    # Two independent draws of a uniform value differ by sqrt(2) standard deviations on average.
    spread = np.sqrt(2 * (50**2 - 1) / 12)
    assert found["a"].importance == pytest.approx(30 * spread, rel=0.05)
    assert found["b"].importance == pytest.approx(5 * spread, rel=0.05)
    assert found["constant"].importance == 0
    assert [found[name].rank for name in ("a", "b")] == [1, 2] and len({r.base_rmse for r in found.values()}) == 1


def test_unused_features_have_none_and_partitioning_does_not_matter(rows, monkeypatch):
    monkeypatch.setattr(ins, "SCRAMBLED_TOGETHER", 700)
    tree = DecisionTreeRegressor(maxDepth=2, seed=1).fit(rows)
    found, again = _importance(tree, rows.repartition(2)), _importance(tree, rows.repartition(7, "b"))
    assert found["unused"].importance == found["constant"].importance == 0 < found["a"].importance
    assert all(found[name].importance == pytest.approx(again[name].importance, rel=1e-9) for name in found)


def test_a_linear_model_needs_no_new_predictions(rows, monkeypatch):
    model = LinearRegression(solver="normal", regParam=0.5).fit(rows)
    scored = model.transform(rows)
    names = ["a", "b", "unused", "constant"]
    # Behind a plain object, the same model is asked for every prediction.
    asked = {r.feature: r for r in ins.permutation_importance(SimpleNamespace(transform=model.transform), scored, names, 7).collect()}
    monkeypatch.setattr(LinearRegressionModel, "transform", None)
    found = {r.feature: r for r in ins.permutation_importance(model, scored, names, 7).collect()}
    assert all(found[n].importance == pytest.approx(asked[n].importance, rel=1e-9, abs=1e-9) for n in names)
    assert [found[n].rank for n in names] == [asked[n].rank for n in names]


def test_every_value_moves_once(spark):
    rows = spark.createDataFrame([(k % 300, [float(k % 300)]) for k in range(1000)], "id long, features array<double>")
    moved = ins.scrambled(rows, "features", 1, 1000).collect()
    assert Counter(r.other[0] for r in moved) == Counter(r.features[0] for r in moved)
    assert sum(r.other == r.features for r in moved) < 900


def test_every_feature_of_the_tuned_model_is_ranked(spark, tiny):
    found = queries.permutation_importance(spark, tiny).collect()
    assert sorted(r.rank for r in found) == list(range(1, 126))
    metrics = queries.evaluate_saved_model(spark, tiny).where(F.col("split") == "validation").first()
    assert found[0].base_rmse == pytest.approx(metrics.rmse)
