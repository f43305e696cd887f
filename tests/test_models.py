from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import functions as F

from claimwise.operators import tuning
from claimwise.operators.inspection import feature_importance
from claimwise.operators.models import GBT_PRESET, LINEAR_PRESET, RANDOM_FOREST_PRESET, Preset, single_fit


def two_flag_rows(n=400, seed=5):
    rng = np.random.default_rng(seed)
    a = (rng.random(n) < 0.4).astype(float)
    b = (rng.random(n) < 0.3).astype(float)
    y = 1000 + 2500 * a + 160 * b + rng.normal(0, 50, n)
    return a, b, y


def frame(spark, a, b, y):
    df = spark.createDataFrame([(float(x), float(z), float(t)) for x, z, t in zip(a, b, y)],
                               "a double, b double, label double")
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)


def best_stump(X, t):
    """Brute-force depth-1 regression tree on binary features."""
    best = None
    for j in range(X.shape[1]):
        left, right = t[X[:, j] == 0], t[X[:, j] == 1]
        if len(left) == 0 or len(right) == 0:
            continue
        sse = ((left - left.mean()) ** 2).sum() + ((right - right.mean()) ** 2).sum()
        if best is None or sse < best[0]:
            best = (sse, j, left.mean(), right.mean())
    _, j, lo, hi = best
    return lambda Z: np.where(Z[:, j] == 0, lo, hi)


def test_boosted_stumps_match_brute_force(spark):
    a, b, y = two_flag_rows()
    X = np.column_stack([a, b])
    model = GBTRegressor(maxIter=2, maxDepth=1, stepSize=0.1, seed=1).fit(frame(spark, a, b, y))
    first = best_stump(X, y)
    second = best_stump(X, 2 * (y - first(X)))
    cells = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], dtype=float)
    expected = first(cells) + 0.1 * second(cells)
    got = model.transform(frame(spark, cells[:, 0], cells[:, 1], np.zeros(4))).orderBy("a", "b").collect()
    assert [r.prediction for r in got] == pytest.approx(list(expected), rel=1e-9)


def test_unbagged_forest_predicts_cell_means_and_importances_sum_to_one(spark):
    a, b, y = two_flag_rows()
    model = RandomForestRegressor(numTrees=1, maxDepth=2, bootstrap=False, featureSubsetStrategy="all",
                                  seed=1).fit(frame(spark, a, b, y))
    cells = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)]
    got = model.transform(frame(spark, [c[0] for c in cells], [c[1] for c in cells], [0] * 4)).orderBy("a", "b")
    for (ca, cb), r in zip(cells, got.collect()):
        mask = (a == ca) & (b == cb)
        assert r.prediction == pytest.approx(y[mask].mean(), rel=1e-9)
    imp = {r.feature: (r.importance, r.rank) for r in feature_importance(spark, model, ["a", "b"]).collect()}
    assert sum(v[0] for v in imp.values()) == pytest.approx(1.0)
    assert imp["a"][1] == 1 and imp["a"][0] > imp["b"][0]


def test_one_feature_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(50, 10, 300)
    y = 3.0 * x + rng.normal(0, 20, 300)
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        spark.createDataFrame([(float(p), float(q)) for p, q in zip(x, y)], "x double, label double"))
    for reg in (0.0, 0.5):
        m = LinearRegression(regParam=reg, elasticNetParam=0.0, solver="normal").fit(df)
        slope = np.cov(x, y, bias=True)[0, 1] / np.var(x) / (1 + reg / np.std(y))
        assert m.coefficients[0] == pytest.approx(slope, rel=1e-6)


def test_grid_order_and_presets():
    assert [c["numTrees"] for c in RANDOM_FOREST_PRESET.candidates()] == [5, 5, 5, 10, 10, 10, 15, 15, 15]
    assert [c["maxBins"] for c in RANDOM_FOREST_PRESET.candidates()][:3] == [23, 27, 30]
    assert RANDOM_FOREST_PRESET.min_max_bins() == 23 and GBT_PRESET.min_max_bins() == 25
    assert LINEAR_PRESET.candidates() == [{"maxIter": 10, "regParam": 0.001, "tol": 1e-6, "elasticNetParam": 0.001}]
    assert single_fit("random_forest").fixed["numTrees"] == 15


def test_best_candidate_ties_go_to_the_first():
    assert tuning.best_candidate([3.0, 1.0, 1.0, 2.0]) == 1
    scores = [(0, 0, 5, 2.0), (0, 1, 5, 4.0), (1, 0, 5, 3.0), (1, 1, 5, 3.0)]
    assert tuning.mean_scores(scores, 2) == [3.0, 3.0]


def test_cross_validation_scores_every_fold(spark):
    a, b, y = two_flag_rows(300)
    df = frame(spark, a, b, y).withColumn("fold", F.pmod(F.monotonically_increasing_id(), F.lit(3)).cast("int"))
    preset = Preset("linear", {}, [("regParam", [0.0, 10.0])])
    with ThreadPoolExecutor(2) as fits:
        result = tuning.grid_search(preset, df.cache(), num_folds=3, fits=fits)
    assert len(result.fold_scores) == 6
    for ci in range(2):
        assert sum(n for c, _, n, _ in result.fold_scores if c == ci) == 300
    assert result.best_index == 0


def test_reloaded_chain_predicts_bit_for_bit(spark, scratch):
    a, b, y = two_flag_rows()
    df = spark.createDataFrame([(float(x), float(z), float(t)) for x, z, t in zip(a, b, y)],
                               "a double, b double, label double")
    asm = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    gbt = GBTRegressor(maxIter=3, maxDepth=2, seed=3).fit(asm.transform(df))
    chain = PipelineModel(stages=[asm, gbt])
    chain.write().overwrite().save(f"{scratch}/m")
    again = PipelineModel.load(f"{scratch}/m")
    first = [r.prediction for r in chain.transform(df).collect()]
    second = [r.prediction for r in again.transform(df).collect()]
    assert first == second
