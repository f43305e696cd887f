"""Penalty paths from summed products against separate converged fits."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from claimwise.operators import linear_path as lp
from claimwise.plans import jobs, queries
from claimwise.plans.editions import Editions


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(900, 5)) * [1, 10, 0.1, 1, 1] + [0, 50, 0, 3, 0]
    x[:, 4] = 2.5  # a column that never varies
    y = 3000 + 40 * x[:, 0] - 5 * x[:, 1] + 100 * x[:, 2] + rng.normal(size=900) * 20
    data = [(k % 3, *map(float, v), float(t)) for k, (v, t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(data, "fold int, a double, b double, c double, d double, e double, label double")
    return VectorAssembler(inputCols=list("abcde"), outputCol="features").transform(df).repartition(4)


def test_scores_equal_separate_fits(rows):
    penalties = [0.5, 5.0, 45.0]
    for score in lp.cross_validated_path(lp.fold_products(rows, 3), penalties):
        errors = []
        for fold in range(3):
            fitted = LinearRegression(regParam=score.penalty, elasticNetParam=1.0, tol=1e-12, maxIter=1000).fit(rows.where(F.col("fold") != fold))
            held = fitted.transform(rows.where(F.col("fold") == fold))
            errors.append(held.select(F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)))).first()[0])
        assert score.mean_rmse == pytest.approx(np.mean(errors), rel=1e-4)


def test_fits_are_minima(rows):
    """At a minimum no column's pull exceeds the penalty, and that of a used column equals it."""
    products = lp.fold_products(rows, 3).sum(axis=0)
    data = np.array([(*r.features, r.label) for r in rows.select("features", "label").collect()])
    x, y = data[:, :-1], data[:, -1]
    for penalty, fit in lp.penalty_path(products, [0.5, 5.0, 45.0, 1e6]).items():
        left = y - x @ fit.coefficients - fit.intercept
        assert left.mean() == pytest.approx(0, abs=1e-6)
        for k, weight in enumerate(fit.coefficients):
            pull = (x[:, k] - x[:, k].mean()) @ left / len(y) / (x[:, k].std() or 1)
            assert abs(pull) <= penalty + 1e-2 and (weight == 0 or pull == pytest.approx(np.sign(weight) * penalty, abs=1e-2))
        assert fit.coefficients[4] == 0 and (penalty < 1e6 or not fit.coefficients.any())


def test_ties_go_to_the_larger_penalty():
    scores = [lp.PenaltyScore(p, e, lp.LinearFit(np.zeros(1), 0.0)) for p, e in ((1, 2.0), (3, 1.0), (10, 1.0), (30, 5.0))]
    assert lp.best_penalty(scores).penalty == 10


def test_the_best_model_scores_open_claims(spark, tiny, scratch):
    found = queries.linear_penalty_path(spark, tiny).collect()
    assert [r.penalty for r in found] == [1, 3, 10, 30, 100, 300, 1000, 3000] and sum(r.best for r in found) == 1
    assert [r.features for r in found] == sorted((r.features for r in found), reverse=True)
    model = Editions.current(queries._editions(spark, tiny, "linear-penalty"))
    predictions, _ = jobs.batch_score(spark, f"{model}/model", queries._score(spark, tiny), f"{scratch}/scores", keep_unknown=True)
    assert predictions.where("loss is not null").count() == queries.split_counts(spark, tiny).where("set = 'scoring'").first().rows
