"""The tree workflows from raw claims to predictions, on a small grid, and the runs kept on disk."""

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.ml import PipelineModel

from claimwise.operators import models as mdl
from claimwise.operators.prepare import row_counts
from claimwise.plans import jobs, queries, runs
from claimwise.sources.tables import read_table

SMALL_TREES = {
    "gbt": mdl.Preset("gbt", {"maxIter": 2, "maxDepth": 3, "seed": 1}, [("maxBins", [25, 29])], tree=True),
    "random_forest": mdl.Preset("random_forest", {"maxDepth": 4, "seed": 1},
                                [("numTrees", [2, 3]), ("maxBins", [23])], tree=True),
}


@pytest.fixture(scope="module")
def small_presets():
    """The named queries with small grids in place of the full ones."""
    kept = dict(mdl.PRESETS)
    mdl.PRESETS.update(SMALL_TREES)
    yield
    mdl.PRESETS.update(kept)


def test_tree_jobs_and_their_reports(spark, tiny, small_presets):
    open_claims = row_counts(read_table(spark, tiny, "claims_score")).complete
    compared = queries.model_comparison_job(spark, tiny).collect()
    assert {(r.model, r.split) for r in compared} == {
        (m, s) for m in mdl.PRESET_NAMES for s in ("training", "validation")}
    rmse = {(r.model, r.split): r.value for r in compared if r.metric == "rmse"}
    labeled = queries.score_labeled(spark, tiny).filter("split = 'training'")
    spread = labeled.selectExpr("stddev_pop(label)").first()[0]
    assert all(rmse[m, "training"] < spread for m in mdl.PRESET_NAMES)

    folds = queries.kfold_cv(spark, tiny).collect()
    assert {(r.candidate, r.fold) for r in folds} == {(c, k) for c in range(2) for k in range(10)}
    grid = queries.grid_search(spark, tiny).collect()
    assert {(r.num_trees, r.max_bins) for r in grid} == {(2, 23), (3, 23)}
    best = min(grid, key=lambda r: (r.mean_rmse, r.candidate))
    assert [r.candidate for r in grid if r.best] == [best.candidate]
    for r in grid:
        own = [f.rmse for f in folds if f.candidate == r.candidate]
        assert r.mean_rmse == pytest.approx(sum(own) / len(own))
    importances = queries.feature_importance(spark, tiny).collect()
    assert len(importances) == 125 and sum(r.importance for r in importances) == pytest.approx(1)
    for job in (queries.gbt_job, queries.random_forest_job):
        predictions = job(spark, tiny).collect()
        assert len(predictions) == open_claims and all(r.loss is not None for r in predictions)
    for r in queries.score_saved_model(spark, tiny).collect():
        assert r.prediction == r.reloaded_prediction


def test_runs_are_reused_until_the_tables_change(spark, tiny, small_presets, scratch):
    tables = f"{scratch}/tables"
    for name in ("claims_train", "claims_score"):
        read_table(spark, tiny, name).write.parquet(f"{tables}/{name}.parquet")
    forest = SMALL_TREES["random_forest"]
    spark.conf.set(runs.RUNS_SETTING, f"{scratch}/runs")
    try:
        first = runs.tuned_run(spark, tables, forest)
        assert first.root.startswith(f"{scratch}/runs/")
        assert runs.tuned_run(spark, tables, forest) == first
        assert PipelineModel.load(first.model).stages
        read_table(spark, tiny, "claims_score").limit(5).write.mode("append").parquet(f"{tables}/claims_score.parquet")
        assert runs.current_run(spark, tables, forest) is None
    finally:
        spark.conf.unset(runs.RUNS_SETTING)


def test_a_rerun_replaces_what_a_stopped_run_left(spark, tiny, small_presets, monkeypatch, scratch):
    monkeypatch.setattr(runs, "kept_workspace", lambda *_: scratch)
    forest = SMALL_TREES["random_forest"]
    before = runs.tuned_run(spark, tiny, forest)

    def stop(*_, **__):
        raise KeyboardInterrupt

    monkeypatch.setattr(jobs, "write_csv", stop)
    with pytest.raises(KeyboardInterrupt):
        runs.run_presets(spark, tiny, [forest])
    assert runs.tuned_run(spark, tiny, forest) == before
    monkeypatch.undo()
    monkeypatch.setattr(runs, "kept_workspace", lambda *_: scratch)
    after = runs.run_presets(spark, tiny, [forest])[0].paths
    assert runs.tuned_run(spark, tiny, forest) == after != before
    folders = [name for name in os.listdir(os.path.dirname(before.root)) if name != "log"]
    assert sorted(folders) == sorted(os.path.basename(paths.root) for paths in (before, after))


def test_partitions_follow_the_table_alone(spark):
    assert [jobs.input_partitions(spark, rows) for rows in (1, 5_000, 33_000, 10**7, 10**10)] == [1, 1, 4, 100, 50_000]
    assert jobs.input_partitions(spark, 331_320) == 4


def test_histograms_of_four_tasks_fit_an_executor():
    """Each task holds its histograms up to three times while they are merged."""
    for name in ("gbt", "random_forest"):
        assert 4 * 3 * mdl.preset(name).estimator().getMaxMemoryInMB() <= 4 * 1024


FOREST = """
    import sys, tempfile
    from pyspark.sql import SparkSession
    from claimwise.operators.features import prepare_claims
    from claimwise.operators.models import Preset
    from claimwise.plans import jobs
    spark = (SparkSession.builder.master(sys.argv[1]).config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "3").config("spark.claimwise.rowsPerPartition", "100")
             .config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())
    # Made-up claims; whole-number losses add up exactly in any order.
    claims = spark.range(600).selectExpr("id", "concat('v', id % 7) as cat1", "cast(hash(id) % 1000 as double) as cont1",
                                         "cast(id % 7 * 100 + abs(hash(id)) % 50 as double) as loss")
    encoded = jobs.encoded_labeled(prepare_claims(claims, claims.drop("loss")), 600)
    forest = Preset("random_forest", {"numTrees": 3, "maxDepth": 6, "seed": 5}, tree=True).estimator().fit(encoded)
    print("FOREST", forest.toDebugString.split("\\n", 1)[1].encode().hex())
"""


def test_the_same_forest_on_two_and_four_cores():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

    def fitted(master):
        out = subprocess.run([sys.executable, "-c", textwrap.dedent(FOREST), master], cwd=root, text=True,
                             capture_output=True, timeout=300, check=True).stdout
        return next(line for line in out.splitlines() if line.startswith("FOREST"))

    assert fitted("local[2]") == fitted("local[4]")
