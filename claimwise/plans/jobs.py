"""End-to-end workflows: prepare, tune, evaluate, report, save, reload, score.

``run_workflow`` is the one parameterised job; the linear, boosted-tree and
random-forest jobs are its presets. Every output is written with overwrite,
so a rerun after a stop replaces all of them. Layout of an output folder::

    model/        the tuned chain: encoder, vector packing, regressor
    report/       long table (model, section, name, value)
    fold_scores/  (candidate, fold, held_out_rows, rmse)
    candidates/   (candidate, params, mean_rmse, best)
    vocabulary/   (column, value, count, code)
    importances/  (feature, importance, rank), tree models only
    predictions/  headed CSV of (id, loss) for the complete open claims
"""

from __future__ import annotations

from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.metrics import METRICS
from claimwise.operators import models as mdl
from claimwise.operators import prepare as prep
from claimwise.operators import vocabulary as voc
from claimwise.operators.evaluation import split_metrics
from claimwise.operators.features import PreparedClaims, prepare_claims
from claimwise.operators.inspection import feature_importance
from claimwise.operators.tuning import CANDIDATE_SCORES, TuningResult, grid_search
from claimwise.session import cache, materialize
from claimwise.sources.csv_files import read_claims_csv, write_csv
from claimwise.spec import FeatureSpec

REPORT = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])


@dataclass(frozen=True)
class RunPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        if name in ("model", "report", "fold_scores", "candidates", "vocabulary", "importances", "predictions"):
            return f"{self.root}/{name}"
        raise AttributeError(name)


@dataclass
class RunResult:
    preset: mdl.Preset
    paths: RunPaths
    prepared: PreparedClaims
    tuning: TuningResult
    model: PipelineModel
    scored: DataFrame
    metrics: list[dict[str, Any]]
    counts: dict[str, int]
    report: DataFrame
    predictions: DataFrame


# Rows per partition of the model input. Each partition of a tree fit fills and sends its own
# histograms at every level, so few large partitions are cheaper as long as one (about 1 KB
# a row) fits a task's memory. Small tables still get four, so that a single fit uses several
# cores; several fits at once keep the others busy. The number depends on the table alone,
# never on the cluster, as it decides which rows a tree learner samples together.
FEWEST_ROWS, USUAL_ROWS, MOST_ROWS = 5_000, 100_000, 200_000
FEW_PARTITIONS, USUAL_PARTITIONS = 4, 200
ROWS_SETTING = "spark.claimwise.rowsPerPartition"


def input_partitions(spark: SparkSession, rows: int) -> int:
    """Partitions of a model input of so many rows; a session may set the rows per partition itself."""
    usual = min(max(FEWEST_ROWS, min(-(-rows // FEW_PARTITIONS), USUAL_ROWS), rows // USUAL_PARTITIONS), MOST_ROWS)
    return -(-rows // int(spark.conf.get(ROWS_SETTING, None) or usual))


def dealt_by_id(encoded: DataFrame, partitions: int, id_col: str = "id") -> DataFrame:
    """The same rows in the same order in the same partitions, whatever the cluster or the files.

    Tree learners sample rows per partition, so this is what makes a seeded
    fit repeatable. Rows that share an id are ordered by their content.
    """
    return encoded.repartition(partitions, id_col).sortWithinPartitions(
        id_col, "label", F.xxhash64(vector_to_array("features")))


def encoded_labeled(prepared: PreparedClaims, rows: int) -> DataFrame:
    """The ``rows`` complete labeled rows with their feature vector, written once to the checkpoint folder."""
    if not rows:
        raise NoTrainingRowsError("there are no complete labeled rows to fit a model on")
    spec = prepared.spec
    encoded = prepared.encode(prepared.labeled).select(spec.id_col, "label", "split", "fold", "features")
    return materialize(dealt_by_id(encoded, input_partitions(encoded.sparkSession, rows), spec.id_col))


class NoTrainingRowsError(ValueError):
    """Cleaning left no labeled row."""


@dataclass
class ModelInput:
    """What every preset tuned on the same tables shares: prepared claims, encoded rows and row counts."""

    prepared: PreparedClaims
    encoded: DataFrame
    counts: dict[str, int]

    def release(self) -> None:
        """Free executor memory; the encoded rows stay readable from the checkpoint folder."""
        self.encoded.unpersist()

    def concurrent_fits(self) -> int:
        """As many fits at once as their tasks fill the cluster's cores."""
        return max(1, self.encoded.sparkSession.sparkContext.defaultParallelism // self.encoded.rdd.getNumPartitions())


def model_input(labeled_raw: DataFrame, scoring_raw: DataFrame, presets: list[mdl.Preset],
                spec: FeatureSpec = FeatureSpec(), seed: int = prep.SPLIT_SEED, num_folds: int = prep.NUM_FOLDS,
                handle_invalid: str = "error") -> ModelInput:
    """Clean, split and encode once; stops when a tree preset has fewer bins than a column has codes."""
    prepared = prepare_claims(labeled_raw, scoring_raw, spec, seed, num_folds=num_folds,
                              handle_invalid=handle_invalid)
    for preset in presets:
        if preset.tree:
            voc.check_cardinality(prepared.vocabulary, preset.min_max_bins())
    labeled, scoring = prep.row_counts(labeled_raw), prep.row_counts(scoring_raw)
    counts = {prep.SCORING: scoring.complete, "dropped_train": labeled.rows - labeled.complete,
              "dropped_score": scoring.rows - scoring.complete}
    return ModelInput(prepared, cache(encoded_labeled(prepared, labeled.complete)), counts)


def chain(prepared: PreparedClaims, regressor) -> PipelineModel:
    """Encoder, vector packing and regressor as one model that scores raw claims."""
    return PipelineModel(stages=[prepared.encoder, prepared.packer, regressor])


def _metric_rows(scored: DataFrame) -> list[dict[str, Any]]:
    rows = split_metrics(scored).collect()
    return [r.asDict() for r in sorted(rows, key=lambda r: r["split"])]


def _fmt(value: Any) -> str:
    if value is None:
        return "null"
    if isinstance(value, float):
        return repr(value)
    return str(value)


def report_rows(preset: mdl.Preset, tuning: TuningResult, counts: dict[str, int],
                metrics: list[dict[str, Any]], importances: list[tuple[str, float]] | None,
                num_folds: int) -> list[tuple[str, str, str, str]]:
    """Counts, grid, tuning summary, metrics per split, effective parameters and importances."""
    name = preset.name
    rows = [(name, "counts", k, str(v)) for k, v in counts.items()]
    rows += [(name, "grid", p, ",".join(_fmt(v) for v in values)) for p, values in preset.grid]
    rows += [(name, "tuning", "num_folds", str(num_folds)),
             (name, "tuning", "metric", "rmse"),
             (name, "tuning", "best_mean_rmse", _fmt(tuning.mean_scores[tuning.best_index]))]
    for m in metrics:
        rows += [(name, "metrics", f"{m['split']}_{k}", _fmt(m[k])) for k in METRICS]
    rows += [(name, "params", k, _fmt(v)) for k, v in sorted(preset.effective(tuning.best_params).items())]
    if importances is not None:
        rows += [(name, "importances", f, _fmt(v)) for f, v in importances]
    return rows


def run_workflow(spark: SparkSession, labeled_raw: DataFrame, scoring_raw: DataFrame, preset: str | mdl.Preset,
                 output_dir: str, *, spec: FeatureSpec = FeatureSpec(), seed: int = prep.SPLIT_SEED,
                 num_folds: int = prep.NUM_FOLDS, parallelism: int | None = None, single_file: bool = False,
                 handle_invalid: str = "error") -> RunResult:
    """Clean, split, encode, tune by k-fold CV, report, save, reload and score open claims.

    ``preset`` is the name of a built-in preset or a ``Preset`` of the caller's own.
    """
    chosen = mdl.preset(preset) if isinstance(preset, str) else preset
    given = model_input(labeled_raw, scoring_raw, [chosen], spec, seed, num_folds, handle_invalid)
    try:
        with ThreadPoolExecutor(parallelism or given.concurrent_fits()) as fits:
            return run_on(spark, given, chosen, output_dir, fits, num_folds, single_file)
    finally:
        given.release()


def run_from_csv(spark: SparkSession, labeled_csv: str, scoring_csv: str, output_dir: str,
                 preset: str | mdl.Preset = mdl.LINEAR, **options) -> RunResult:
    """The whole workflow from the paths of two headed CSV files, labeled and open claims."""
    return run_workflow(spark, read_claims_csv(spark, labeled_csv), read_claims_csv(spark, scoring_csv), preset,
                        output_dir, **options)


def run_on(spark: SparkSession, given: ModelInput, preset: mdl.Preset, output_dir: str, fits: Executor,
           num_folds: int = prep.NUM_FOLDS, single_file: bool = False) -> RunResult:
    """Everything after encoding: tune, report, save, reload and score. ``fits`` runs the cross-validation fits."""
    paths = RunPaths(output_dir.rstrip("/"))
    prepared, encoded, spec = given.prepared, given.encoded, given.prepared.spec
    tuning = grid_search(preset, encoded.filter(F.col("split") == prep.TRAINING), num_folds, fits)
    model = chain(prepared, tuning.best_model)

    scored = tuning.best_model.transform(encoded).select(spec.id_col, "split", "label", "prediction")
    metrics = _metric_rows(scored)
    split_rows = {r["split"]: r["rows"] for r in metrics}
    counts = {name: split_rows.get(name, 0) for name in (prep.TRAINING, prep.VALIDATION)} | given.counts
    pairs = None
    if preset.tree:
        importances = feature_importance(spark, tuning.best_model, prepared.feature_names)
        importances.write.mode("overwrite").parquet(paths.importances)
        pairs = [(r["feature"], r["importance"]) for r in importances.orderBy("rank").collect()]

    report = spark.createDataFrame(report_rows(preset, tuning, counts, metrics, pairs, num_folds), REPORT)
    tuning.fold_scores_frame(spark).write.mode("overwrite").parquet(paths.fold_scores)
    spark.createDataFrame(tuning.candidate_rows(), CANDIDATE_SCORES).write.mode("overwrite").parquet(paths.candidates)
    prepared.vocabulary.write.mode("overwrite").parquet(paths.vocabulary)

    model.write().overwrite().save(paths.model)
    reloaded = PipelineModel.load(paths.model)
    predictions = score_claims(reloaded, prepared.scoring, spec)
    write_csv(predictions, paths.predictions, single_file=single_file)
    # The report goes last: its presence marks a finished run.
    report.write.mode("overwrite").parquet(paths.report)
    return RunResult(preset, paths, prepared, tuning, model, scored, metrics, counts,
                     spark.read.parquet(paths.report), spark.read.csv(paths.predictions, header=True,
                                                                       schema="id bigint, loss double"))


def score_claims(model: PipelineModel, claims: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """(id, loss): the model's unclipped prediction for each given claim."""
    encoder = model.stages[0]
    cats = list(encoder.getInputCols()) if isinstance(encoder, StringIndexerModel) else []
    return (model.transform(voc.as_text(claims, cats))
            .select(F.col(spec.id_col).cast("bigint").alias("id"), F.col("prediction").alias("loss")))


def with_unknown_codes(model: PipelineModel) -> PipelineModel:
    """The same chain, mapping values outside the vocabulary to one extra code per column."""
    encoder = model.stages[0]
    if isinstance(encoder, StringIndexerModel):
        encoder = encoder.copy().setHandleInvalid("keep")
    return PipelineModel(stages=[encoder, *model.stages[1:]])


def unknown_values(model: PipelineModel, claims: DataFrame) -> DataFrame:
    """(column, value, rows) of categorical values the model's encoder has never seen."""
    encoder: StringIndexerModel = model.stages[0]
    cols = list(encoder.getInputCols())
    spark = claims.sparkSession
    known = spark.createDataFrame(
        [(c, v) for c, labels in zip(cols, encoder.labelsArray) for v in labels],
        "column string, value string")
    seen = voc.stacked_values(claims, cols).filter(F.col("value").isNotNull())
    return (seen.join(known, ["column", "value"], "left_anti")
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))


class UnknownCategoryError(ValueError):
    """Open claims hold categorical values the saved model has no code for."""


def batch_score(spark: SparkSession, model_path: str, scoring_raw: DataFrame, output_path: str, *,
                spec: FeatureSpec = FeatureSpec(), keep_unknown: bool = False,
                single_file: bool = False) -> tuple[DataFrame, int]:
    """Score every complete open claim with a saved model and write (id, loss) as headed CSV.

    Returns the predictions read back and the number of incomplete rows left
    unscored, which is also written beside them as ``<output_path>-counts``. Unless ``keep_unknown`` is set, a value outside the model's
    vocabulary stops the run with an error that names its column.
    """
    prep.check_model_input(scoring_raw, False, spec)
    model = PipelineModel.load(model_path)
    complete = prep.clean_scoring(scoring_raw)
    if keep_unknown:
        model = with_unknown_codes(model)
    else:
        # One example per column: no more rows than the model has categorical columns.
        bad = (unknown_values(model, complete).groupBy("column").agg(F.min("value").alias("value"))
               .orderBy("column").collect())
        if bad:
            listed = ", ".join(f"{r['column']}={r['value']!r}" for r in bad)
            raise UnknownCategoryError(f"values without a code: {listed}")
    write_csv(score_claims(model, complete, spec), output_path, single_file=single_file)
    counted = prep.row_counts(scoring_raw)
    dropped = counted.rows - counted.complete
    (spark.createDataFrame([(counted.complete, dropped)], "scored_rows bigint, unscored_rows bigint")
     .write.mode("overwrite").parquet(f"{output_path.rstrip('/')}-counts"))
    return spark.read.csv(output_path, header=True, schema="id bigint, loss double"), dropped
