import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from claimwise.operators import vocabulary as voc
from claimwise.plans import jobs, queries
from claimwise.sources.tables import read_table


@pytest.fixture(scope="module")
def linear_run(spark, tiny):
    out = spark.sparkContext.getCheckpointDir() + "/test-linear-run"
    return jobs.run_workflow(spark, read_table(spark, tiny, "claims_train"), read_table(spark, tiny, "claims_score"),
                             "linear", out)


def test_linear_run_outputs_agree(spark, tiny, linear_run):
    report = {(r.section, r.name): r.value for r in linear_run.report.collect()}
    assert {s for s, _ in report} == {"counts", "grid", "tuning", "metrics", "params"}
    counts = {r.set: r.rows for r in queries.split_counts(spark, tiny).collect()}
    for name in ("training", "validation", "scoring", "dropped_train", "dropped_score"):
        assert int(report[("counts", name)]) == counts[name]
    assert report[("tuning", "num_folds")] == "10" and report[("tuning", "metric")] == "rmse"
    assert report[("grid", "regParam")] == "0.001"
    # Metrics agree with the scored rows.
    scored = linear_run.scored.filter(F.col("split") == "training").select("label", "prediction").collect()
    mse = sum((r.label - r.prediction) ** 2 for r in scored) / len(scored)
    assert float(report[("metrics", "training_mse")]) == pytest.approx(mse, rel=1e-9)
    assert float(report[("metrics", "training_rmse")]) == pytest.approx(math.sqrt(mse), rel=1e-9)
    # Quality: better than predicting the training mean.
    mean = sum(r.label for r in scored) / len(scored)
    assert mse < sum((r.label - mean) ** 2 for r in scored) / len(scored)
    assert len(linear_run.tuning.fold_scores) == 10
    assert sum(n for _, _, n, _ in linear_run.tuning.fold_scores) == counts["training"]


def test_predictions_come_from_the_reloaded_model(spark, tiny, linear_run):
    preds = linear_run.predictions.collect()
    assert len(preds) == queries.split_counts(spark, tiny).filter("set = 'scoring'").first().rows
    reloaded = PipelineModel.load(linear_run.paths.model)
    again = jobs.score_claims(reloaded, linear_run.prepared.scoring).collect()
    assert sorted((r.id, r.loss) for r in preds) == sorted((r.id, r.loss) for r in again)


def test_tree_run_fails_before_tuning_naming_the_column(spark):
    rows = [(i, f"v{i % 30}", "A", float(i)) for i in range(120)]
    df = spark.createDataFrame(rows, "id long, cat4 string, cat5 string, loss double")
    with pytest.raises(voc.CardinalityError, match="cat4"):
        jobs.run_workflow(spark, df, df.drop("loss"), "random_forest", spark.sparkContext.getCheckpointDir() + "/x")


def test_unknown_values_stop_batch_scoring_unless_kept(spark, tiny, linear_run, scratch):
    claims = read_table(spark, tiny, "claims_score").withColumn("cat2", F.lit("never-seen"))
    with pytest.raises(jobs.UnknownCategoryError, match="cat2"):
        jobs.batch_score(spark, linear_run.paths.model, claims, f"{scratch}/p")
    preds, dropped = jobs.batch_score(spark, linear_run.paths.model, claims, f"{scratch}/p", keep_unknown=True)
    assert preds.count() > 0 and dropped >= 0
