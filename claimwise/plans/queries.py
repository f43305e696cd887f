"""Named queries over a folder of claims tables.

Every function takes ``(spark, tables_dir)``, reads ``claims_train``,
``claims_score`` and/or ``claim_files`` from that folder and returns a
DataFrame. Jobs that write (models, reports, predictions, ingested tables)
write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.columns import any_missing
from claimwise.functions.metrics import single_metric
from claimwise.operators import deliveries as dl
from claimwise.operators import distributions as dist
from claimwise.operators import evaluation as ev
from claimwise.operators import inspection as ins
from claimwise.operators import linear_path as lp
from claimwise.operators import models as mdl
from claimwise.operators import prepare as prep
from claimwise.operators import profile as pf
from claimwise.operators import target_means as tm
from claimwise.operators import vocabulary as voc
from claimwise.operators.features import (PreparedClaims, exclusion_rows, features_array, prepare_claims,
                                          projection_rows)
from claimwise.plans import jobs
from claimwise.plans import runs
from claimwise.plans import updating as up
from claimwise.plans.editions import Editions
from claimwise.session import cache, digest, fresh_workspace, kept_workspace, materialize, workspace
from claimwise.sources import claim_files as cf
from claimwise.sources.csv_files import read_csv, write_csv
from claimwise.sources.tables import (CAT_COLUMNS, CONT_COLUMNS, FILES, LABELED, SCHEMA_REPORT, SCORING,
                                      read_table, schema_rows, validate_schema)
from claimwise.spec import FeatureSpec
from claimwise.streaming.deliveries import score_open_lines

SPEC = FeatureSpec()
FEATURE_QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
LOSS_QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999]
TREE_BIN_LIMIT = 23
PENALTIES = [1.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0, 3000.0]


def _train(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, LABELED)


def _score(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, SCORING)


def _files(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, FILES)


def _prepared(spark: SparkSession, d: str, **kw) -> PreparedClaims:
    return prepare_claims(_train(spark, d), _score(spark, d), SPEC, **kw)


def _out(spark: SparkSession, d: str, name: str) -> str:
    return workspace(spark, "outputs", f"{name}-{digest(d.rstrip('/'))}")


def _editions(spark: SparkSession, d: str, name: str) -> Editions:
    return Editions(spark, kept_workspace(spark, f"{name}-{digest(d.rstrip('/'))}"))


# Files --------------------------------------------------------------------

def file_inventory(spark: SparkSession, d: str) -> DataFrame:
    """Every delivered file: kind, export date, arrival, line counts and header width."""
    return dl.file_inventory(_files(spark, d))


def file_line_validation(spark: SparkSession, d: str) -> DataFrame:
    """Every malformed data line with its rejection reason and field count."""
    return cf.rejected(cf.parsed_lines(_files(spark, d))).select(
        "file_name", "line_no", "reason", F.col("fields").cast("int"))


def file_lateness(spark: SparkSession, d: str) -> DataFrame:
    """Days late per file and whether a later export arrived before it."""
    return dl.file_lateness(_files(spark, d))


def resent_file_report(spark: SparkSession, d: str) -> DataFrame:
    """Files whose content repeats an earlier delivered file."""
    return dl.resent_files(_files(spark, d))


def csv_scan(spark: SparkSession, d: str) -> DataFrame:
    """Inferred type of every header field of every delivered file."""
    return dl.inferred_types(_files(spark, d))


def csv_ingest_job(spark: SparkSession, d: str) -> DataFrame:
    """Parse delivered files by header; write labeled and open claims tables and the quarantine."""
    out = _out(spark, d, "ingest")
    parsed = materialize(cf.parsed_lines(_files(spark, d)))
    rows = cf.accepted(parsed)
    cf.rejected(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    cf.as_claims_table(rows.filter(F.col("kind") == "labeled"), True).write.mode("overwrite").parquet(f"{out}/labeled")
    cf.as_claims_table(rows.filter(F.col("kind") == "open"), False).write.mode("overwrite").parquet(f"{out}/open")
    return rows.drop("kind")


def score_delivered_files(spark: SparkSession, d: str) -> DataFrame:
    """Score complete open claims of all delivered files with the tuned linear model."""
    paths = runs.tuned_run(spark, d, mdl.LINEAR)
    model = jobs.with_unknown_codes(PipelineModel.load(paths.model))
    parsed = materialize(cf.parsed_lines(_files(spark, d)))
    out = _out(spark, d, "delivered-scores")
    cf.rejected(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    scored = score_open_lines(model, parsed)
    write_csv(scored.select("id", "loss"), f"{out}/predictions")
    return scored


def delivered_id_overlap(spark: SparkSession, d: str) -> DataFrame:
    """Accepted lines per delivered file whose claim id already occurs in a claims table."""
    rows = cf.accepted(cf.parsed_lines(_files(spark, d)))
    return dl.id_overlap(rows, _train(spark, d), _score(spark, d))


def retrain_with_deliveries(spark: SparkSession, d: str, preset: str | mdl.Preset = mdl.LINEAR) -> DataFrame:
    """Add accepted labeled file lines to the labeled table, retrain a preset and rescore open claims."""
    train, score = _train(spark, d), _score(spark, d)
    validate_schema(train, score)
    parsed = materialize(cf.parsed_lines(_files(spark, d)))
    editions = _editions(spark, d, "retrained")
    out = editions.begin()
    try:
        cf.rejected(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
        up.add_deliveries(train, parsed).write.mode("overwrite").parquet(f"{out}/labeled")
        result = jobs.run_workflow(spark, spark.read.parquet(f"{out}/labeled"), score, preset, f"{out}/run")
        editions.finish(out)
    finally:
        editions.leave(out)
    return result.predictions


def merge_deliveries_job(spark: SparkSession, d: str) -> DataFrame:
    """Both claims tables brought up to date with the delivered files, each delivered claim once in its newest version."""
    folder = up.publish_merged(_editions(spark, d, "merged-tables"), _train(spark, d), _score(spark, d), _files(spark, d))

    def rows(name: str, loss: F.Column) -> DataFrame:
        return read_table(spark, folder, name).select(
            F.lit(name).alias("table_name"), "id", F.array(*CAT_COLUMNS).alias("cats"), F.array(*CONT_COLUMNS).alias("conts"),
            loss.alias("loss"))

    return rows(LABELED, F.col("loss")).unionByName(rows(SCORING, F.lit(None).cast("double")))


def model_refresh_job(spark: SparkSession, d: str, preset: str = mdl.LINEAR) -> DataFrame:
    """Retrain with delivered claims and keep the better of the tuned and the new model, judged on unseen deliveries."""
    train, score = _train(spark, d), _score(spark, d)
    validate_schema(train, score)
    return up.refresh_model(_editions(spark, d, f"refreshed-{preset}"), train, score, _files(spark, d), preset,
                            runs.tuned_run(spark, d, preset).model).comparison


# Profiles -----------------------------------------------------------------

def schema_validation(spark: SparkSession, d: str) -> DataFrame:
    """Expected columns of both tables with their types as read and whether they are usable."""
    rows = schema_rows(_train(spark, d), LABELED, True, SPEC) + schema_rows(_score(spark, d), SCORING, False, SPEC)
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def null_profile(spark: SparkSession, d: str) -> DataFrame:
    """Null and NaN cells per column of both tables."""
    return pf.null_profile(_train(spark, d), LABELED).unionByName(pf.null_profile(_score(spark, d), SCORING))


def incomplete_row_report(spark: SparkSession, d: str) -> DataFrame:
    """Rows cleaning drops per table, and those dropped only for excluded columns or the loss."""
    return (pf.incomplete_report(_train(spark, d), LABELED, SPEC)
            .unionByName(pf.incomplete_report(_score(spark, d), SCORING, SPEC)))


def duplicate_id_report(spark: SparkSession, d: str) -> DataFrame:
    """Ids in two or more rows of a table, with their copies and distinct versions."""
    return pf.duplicate_ids(_train(spark, d), LABELED).unionByName(pf.duplicate_ids(_score(spark, d), SCORING))


def duplicate_row_report(spark: SparkSession, d: str) -> DataFrame:
    """Exact repeated rows per table."""
    return pf.duplicate_rows(_train(spark, d), LABELED).unionByName(pf.duplicate_rows(_score(spark, d), SCORING))


def category_variant_report(spark: SparkSession, d: str) -> DataFrame:
    """Categorical values that differ from another value only by case or surrounding white space."""
    counts = voc.category_counts(_train(spark, d), _score(spark, d), CAT_COLUMNS)
    return pf.category_variants(counts.select("column", "value",
                                              (F.col("train_rows") + F.col("score_rows")).alias("rows")))


def label_summary(spark: SparkSession, d: str) -> DataFrame:
    """Distribution of the loss over complete labeled claims."""
    return pf.label_summary(prep.clean_labeled(_train(spark, d), SPEC))


def feature_summary(spark: SparkSession, d: str) -> DataFrame:
    """Continuous attributes of both cleaned tables side by side."""
    return (pf.numeric_summary(prep.drop_incomplete(_train(spark, d)), LABELED, CONT_COLUMNS)
            .unionByName(pf.numeric_summary(prep.drop_incomplete(_score(spark, d)), SCORING, CONT_COLUMNS)))


def approx_category_cardinality(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct values per categorical column over all rows of both tables."""
    both = _train(spark, d).select(*CAT_COLUMNS).unionByName(_score(spark, d).select(*CAT_COLUMNS))
    return pf.approx_distinct(both, CAT_COLUMNS)


def approx_feature_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate quantiles of every continuous attribute over complete labeled claims."""
    return pf.approx_quantiles(prep.drop_incomplete(_train(spark, d)), CONT_COLUMNS, FEATURE_QUANTILES)


def approx_loss_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate quantiles of the loss over complete labeled claims."""
    q = pf.approx_quantiles(prep.drop_incomplete(_train(spark, d)), [SPEC.target], LOSS_QUANTILES)
    return q.select("probability", "value")


def feature_correlation(spark: SparkSession, d: str) -> DataFrame:
    """Pearson correlation of every pair of continuous attributes and the loss, complete labeled claims.

    Near-duplicate attributes (correlation close to 1) make linear
    coefficients unstable; attributes correlated with the loss carry signal.
    """
    return pf.pairwise_correlation(prep.drop_incomplete(_train(spark, d)), [*CONT_COLUMNS, SPEC.target])


def category_loss_profile(spark: SparkSession, d: str) -> DataFrame:
    """Rows, mean and sample stddev of the loss per value of each retained categorical column."""
    labeled = prep.clean_labeled(_train(spark, d), SPEC)
    return pf.label_by_category(labeled, SPEC.categorical_columns(labeled.columns)).select(
        "column", "value", "rows", F.col("mean_label").alias("mean_loss"), F.col("stddev_label").alias("stddev_loss"))


# Cleaning, split and features ---------------------------------------------

def drop_incomplete(spark: SparkSession, d: str) -> DataFrame:
    """Ids of complete rows of both tables."""
    t = prep.drop_incomplete(_train(spark, d)).select(F.lit("train").alias("source"), F.col("id").cast("bigint"))
    s = prep.drop_incomplete(_score(spark, d)).select(F.lit("score").alias("source"), F.col("id").cast("bigint"))
    return t.unionByName(s)


def split_counts(spark: SparkSession, d: str) -> DataFrame:
    """Training, validation and scoring rows and the incomplete rows dropped per table."""
    train, score = _train(spark, d), _score(spark, d)
    train_incomplete, score_incomplete = any_missing(train, train.columns), any_missing(score, score.columns)
    in_training = prep.split_column(F.col(SPEC.id_col)) == prep.TRAINING
    return (_set_rows(train, {prep.TRAINING: ~train_incomplete & in_training,
                              prep.VALIDATION: ~train_incomplete & ~in_training, "dropped_train": train_incomplete})
            .unionByName(_set_rows(score, {prep.SCORING: ~score_incomplete, "dropped_score": score_incomplete})))


def _set_rows(df: DataFrame, sets: dict[str, F.Column]) -> DataFrame:
    """(set, rows) for every named condition, zeros included, in one pass."""
    counts = df.agg(*[F.count_if(condition).alias(name) for name, condition in sets.items()])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(n).alias("set"), F.col(n).alias("rows")) for n in sets])))


def _with_absent(df: DataFrame, key: str, names: list[str], count: str) -> DataFrame:
    """One row for each of the names; those that ``df`` lacks have a zero count and nulls."""
    listed = df.sparkSession.createDataFrame([(n,) for n in names], f"`{key}` string")
    return listed.join(df, key, "left").withColumn(count, F.coalesce(count, F.lit(0).cast(df.schema[count].dataType)))


def train_validation_split(spark: SparkSession, d: str) -> DataFrame:
    """Training or validation side of every complete labeled claim."""
    return prep.with_split(prep.clean_labeled(_train(spark, d), SPEC)).select(F.col("id").cast("bigint"), "split")


def fold_assignment(spark: SparkSession, d: str) -> DataFrame:
    """Cross-validation fold of every training claim."""
    labeled = prep.with_fold(prep.with_split(prep.clean_labeled(_train(spark, d), SPEC)))
    return labeled.filter(F.col("split") == prep.TRAINING).select(F.col("id").cast("bigint"), "fold")


def feature_projection(spark: SparkSession, d: str) -> DataFrame:
    """Feature columns in vector order with their source column and kind."""
    cols = prep.with_label(_train(spark, d), SPEC).columns
    return spark.createDataFrame(projection_rows(cols, SPEC),
                                 "position int, feature string, source_column string, kind string")


def feature_exclusion(spark: SparkSession, d: str) -> DataFrame:
    """Columns that are not features, with the rule that excludes each."""
    cols = prep.with_label(_train(spark, d), SPEC).columns
    return spark.createDataFrame(exclusion_rows(cols, SPEC), "column string, reason string")


def category_union(spark: SparkSession, d: str) -> DataFrame:
    """Occurrences of each retained categorical value in complete rows of each table."""
    train, score = prep.drop_incomplete(_train(spark, d)), prep.drop_incomplete(_score(spark, d))
    return voc.category_counts(train, score, SPEC.categorical_columns(train.columns))


def category_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    """Codes of every retained categorical value; written with the encoder model."""
    p = _prepared(spark, d)
    out = _out(spark, d, "vocabulary")
    p.vocabulary.write.mode("overwrite").parquet(f"{out}/table")
    p.encoder.write().overwrite().save(f"{out}/encoder")
    return p.vocabulary.select("column", "value", F.col("count").cast("bigint"), "code")


def cardinality_check(spark: SparkSession, d: str, limit: int = TREE_BIN_LIMIT) -> DataFrame:
    """Codes per retained categorical column against the tree bin limit."""
    train, score = prep.drop_incomplete(_train(spark, d)), prep.drop_incomplete(_score(spark, d))
    counts = voc.category_counts(train, score, SPEC.categorical_columns(train.columns))
    codes = counts.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("codes"))
    return (_with_absent(codes, "column", SPEC.categorical_columns(train.columns), "codes")
            .withColumn("within_limit", F.col("codes") <= limit))


def unseen_category_check(spark: SparkSession, d: str) -> DataFrame:
    """Values of complete open claims that no complete labeled claim has."""
    train, score = prep.drop_incomplete(_train(spark, d)), prep.drop_incomplete(_score(spark, d))
    counts = voc.category_counts(train, score, SPEC.categorical_columns(train.columns))
    return counts.filter((F.col("train_rows") == 0) & (F.col("score_rows") > 0)).select("column", "value", "score_rows")


def _codes(p: PreparedClaims, df: DataFrame) -> tuple[DataFrame, F.Column]:
    encoded = p.encoder.transform(voc.as_text(df, p.categorical))
    return encoded, F.array(*[F.col(SPEC.feature_name(c)) for c in p.categorical])


def category_encode(spark: SparkSession, d: str) -> DataFrame:
    """Codes of every complete row of both tables, retained columns in table order."""
    p = _prepared(spark, d)
    t, tc = _codes(p, p.labeled)
    s, sc = _codes(p, p.scoring)
    return (t.select(F.lit("train").alias("source"), F.col("id").cast("bigint"), tc.alias("codes"))
            .unionByName(s.select(F.lit("score").alias("source"), F.col("id").cast("bigint"), sc.alias("codes"))))


def category_encode_keep(spark: SparkSession, d: str) -> DataFrame:
    """Open claims encoded with labeled-only codes; unseen values get one extra code."""
    p = _prepared(spark, d, handle_invalid="keep", vocabulary_from="labeled")
    s, sc = _codes(p, p.scoring)
    return s.select(F.col("id").cast("bigint"), sc.alias("codes"))


def excluded_category_encode(spark: SparkSession, d: str) -> DataFrame:
    """The excluded columns' values of every complete row with their mean losses, the row's own fold left out."""
    labeled = prep.with_fold(prep.clean_labeled(_train(spark, d), SPEC))
    columns = [c for c in labeled.columns if SPEC.is_excluded(c)]
    means = materialize(tm.value_means(labeled, columns, prep.NUM_FOLDS))
    train = labeled.select(F.lit("train").alias("source"), F.col("id").cast("bigint"), "fold", "label", *columns)
    score = prep.clean_scoring(_score(spark, d)).select(
        F.lit("score").alias("source"), F.col("id").cast("bigint"), F.lit(None).cast("int").alias("fold"),
        F.lit(None).cast("double").alias("label"), *columns)
    encoded = tm.with_means(train.unionByName(score), means, columns, prep.NUM_FOLDS)
    return encoded.select("source", "id", "fold", "label", F.array(*columns).alias("values"), "means")


def feature_assemble(spark: SparkSession, d: str) -> DataFrame:
    """Feature vector of every complete row of both tables, as an array."""
    p = _prepared(spark, d)
    t = features_array(p.encode(p.labeled)).select(F.lit("train").alias("source"), F.col("id").cast("bigint"),
                                                   "features")
    s = features_array(p.encode(p.scoring)).select(F.lit("score").alias("source"), F.col("id").cast("bigint"),
                                                   "features")
    return t.unionByName(s)


def prepare_features_job(spark: SparkSession, d: str) -> DataFrame:
    """Model-ready table of both tables with split and features; writes it and the vocabulary."""
    p = _prepared(spark, d)
    out = _out(spark, d, "prepared")
    labeled = p.encode(p.labeled).select(F.col("id").cast("bigint"), "split", "features", "label")
    scoring = p.encode(p.scoring).select(F.col("id").cast("bigint"), F.lit(prep.SCORING).alias("split"),
                                         "features", F.lit(None).cast("double").alias("label"))
    features_array(labeled.unionByName(scoring)).write.mode("overwrite").parquet(f"{out}/table")
    p.vocabulary.write.mode("overwrite").parquet(f"{out}/vocabulary")
    return spark.read.parquet(f"{out}/table")


# Metrics ------------------------------------------------------------------

def _stand_in_scores(spark: SparkSession, d: str) -> DataFrame:
    """Complete labeled claims with a fixed stand-in prediction 1000 + 4000·cont2."""
    labeled = prep.clean_labeled(_train(spark, d), SPEC)
    return labeled.withColumn("prediction", F.lit(1000.0) + F.lit(4000.0) * F.col("cont2").cast("double"))


def metric_mse(spark: SparkSession, d: str) -> DataFrame:
    """Mean squared error of the stand-in prediction against the loss over complete labeled claims."""
    return single_metric(_stand_in_scores(spark, d), "mse")


def metric_rmse(spark: SparkSession, d: str) -> DataFrame:
    """Root mean squared error of the stand-in prediction against the loss over complete labeled claims."""
    return single_metric(_stand_in_scores(spark, d), "rmse")


def metric_r2(spark: SparkSession, d: str) -> DataFrame:
    """Coefficient of determination (null for a constant loss) of the stand-in prediction against the loss over complete labeled claims."""
    return single_metric(_stand_in_scores(spark, d), "r2")


def metric_mae(spark: SparkSession, d: str) -> DataFrame:
    """Mean absolute error of the stand-in prediction against the loss over complete labeled claims."""
    return single_metric(_stand_in_scores(spark, d), "mae")


def metric_explained_variance(spark: SparkSession, d: str) -> DataFrame:
    """Explained variance, mean of (p - mean(y))², in squared loss units of the stand-in prediction against the loss over complete labeled claims."""
    return single_metric(_stand_in_scores(spark, d), "explained_variance")


def split_metrics(spark: SparkSession, d: str) -> DataFrame:
    """All five metrics per split and over all rows, in one pass."""
    metrics = ev.split_metrics(prep.with_split(_stand_in_scores(spark, d)), with_all=True)
    return _with_absent(metrics.filter("rows > 0"), "split", [prep.TRAINING, prep.VALIDATION, "all"], "rows")


# Models -------------------------------------------------------------------

def _fit_all_labeled(spark: SparkSession, d: str, preset_name: str):
    p = _prepared(spark, d)
    preset = mdl.single_fit(preset_name)
    if preset.tree:
        voc.check_cardinality(p.vocabulary, preset.min_max_bins())
    encoded = cache(jobs.encoded_labeled(p, prep.row_counts(_train(spark, d)).complete))
    return p, encoded, preset.estimator().fit(encoded)


def linear_regression(spark: SparkSession, d: str) -> DataFrame:
    """Coefficients of the linear preset fitted on all complete labeled claims."""
    p, _, model = _fit_all_labeled(spark, d, mdl.LINEAR)
    return ins.coefficients(spark, model, p.feature_names)


def gbt_regression(spark: SparkSession, d: str) -> DataFrame:
    """In-sample predictions of boosted trees fitted on all complete labeled claims."""
    _, encoded, model = _fit_all_labeled(spark, d, mdl.GBT)
    return model.transform(encoded).select(F.col("id").cast("bigint"), "label", "prediction")


def random_forest_regression(spark: SparkSession, d: str) -> DataFrame:
    """In-sample predictions of a 15-tree forest fitted on all complete labeled claims."""
    _, encoded, model = _fit_all_labeled(spark, d, mdl.RANDOM_FOREST)
    return model.transform(encoded).select(F.col("id").cast("bigint"), "label", "prediction")


def chained_model_fit(spark: SparkSession, d: str) -> DataFrame:
    """Fitted encoders, vector packing and linear preset as one saved model, applied to open claims."""
    p, _, regressor = _fit_all_labeled(spark, d, mdl.LINEAR)
    chained = jobs.chain(p, regressor)
    chained.write().overwrite().save(_out(spark, d, "chained-model"))
    return jobs.score_claims(chained, p.scoring).select("id", F.col("loss").alias("prediction"))


def linear_penalty_path(spark: SparkSession, d: str) -> DataFrame:
    """Cross-validated error and features kept of the linear model for each of several penalties; saves the best model."""
    given = jobs.model_input(_train(spark, d), _score(spark, d), [])
    products = lp.fold_products(given.encoded.filter(F.col("split") == prep.TRAINING), prep.NUM_FOLDS)
    given.release()
    scores = lp.cross_validated_path(products, PENALTIES)
    best = lp.best_penalty(scores)
    models = _editions(spark, d, "linear-penalty")
    out = models.begin()
    jobs.chain(given.prepared, lp.spark_model(best.fit)).write().overwrite().save(f"{out}/model")
    models.finish(out)
    return spark.createDataFrame([(s.penalty, s.mean_rmse, s.features, s is best) for s in scores],
                                 "penalty double, mean_rmse double, features int, best boolean")


# Tuned runs ---------------------------------------------------------------

def linear_job(spark: SparkSession, d: str) -> DataFrame:
    """Whole workflow with the linear preset; returns the open-claim predictions."""
    return runs.run_presets(spark, d, [mdl.preset(mdl.LINEAR)])[0].predictions


def gbt_job(spark: SparkSession, d: str) -> DataFrame:
    """Whole workflow with boosted trees; returns the open-claim predictions."""
    return runs.run_presets(spark, d, [mdl.preset(mdl.GBT)])[0].predictions


def random_forest_job(spark: SparkSession, d: str) -> DataFrame:
    """Whole workflow with the random forest; returns the open-claim predictions."""
    return runs.run_presets(spark, d, [mdl.preset(mdl.RANDOM_FOREST)])[0].predictions


def kfold_cv(spark: SparkSession, d: str) -> DataFrame:
    """Held-out rows and RMSE of every candidate and fold of the forest grid."""
    return runs.read_output(spark, runs.tuned_run(spark, d, mdl.RANDOM_FOREST), "fold_scores")


def grid_search(spark: SparkSession, d: str) -> DataFrame:
    """Mean cross-validated RMSE of each forest candidate and the chosen one."""
    cands = runs.read_output(spark, runs.tuned_run(spark, d, mdl.RANDOM_FOREST), "candidates")
    return cands.select("candidate", F.col("params")["numTrees"].cast("int").alias("num_trees"),
                        F.col("params")["maxBins"].cast("int").alias("max_bins"), "mean_rmse", "best")


def feature_importance(spark: SparkSession, d: str) -> DataFrame:
    """Importance and rank of every feature of the tuned boosted-tree model."""
    return runs.read_output(spark, runs.tuned_run(spark, d, mdl.GBT), "importances")


def permutation_importance(spark: SparkSession, d: str, preset: str = mdl.LINEAR) -> DataFrame:
    """How much a tuned model's validation error grows when each feature is scrambled; works for every preset."""
    scored, _ = _scored_labeled(spark, d, preset)
    model = PipelineModel.load(runs.tuned_run(spark, d, preset).model)
    return ins.permutation_importance(model.stages[-1], scored.filter(F.col("split") == prep.VALIDATION),
                                      SPEC.feature_columns(_score(spark, d).columns), prep.SPLIT_SEED)


def run_report(spark: SparkSession, d: str) -> DataFrame:
    """The long report of the tuned linear run."""
    return runs.read_output(spark, runs.tuned_run(spark, d, mdl.LINEAR), "report")


def _scored_labeled(spark: SparkSession, d: str, preset_name: str = mdl.LINEAR) -> tuple[DataFrame, list[str]]:
    paths = runs.tuned_run(spark, d, preset_name)
    model = PipelineModel.load(paths.model)
    labeled = prep.with_split(prep.clean_labeled(_train(spark, d), SPEC))
    cats = SPEC.categorical_columns(labeled.columns)
    scored = model.transform(voc.as_text(labeled, cats))
    return scored, cats


def score_labeled(spark: SparkSession, d: str) -> DataFrame:
    """Label and tuned-model prediction of every complete labeled claim with its split."""
    scored, _ = _scored_labeled(spark, d)
    return scored.select(F.col("id").cast("bigint"), "split", "label", "prediction")


def evaluate_saved_model(spark: SparkSession, d: str) -> DataFrame:
    """Five metrics of the reloaded tuned model on training and validation claims."""
    scored, _ = _scored_labeled(spark, d)
    return ev.split_metrics(scored)


def error_by_category(spark: SparkSession, d: str) -> DataFrame:
    """Validation error of the tuned model per value of each retained categorical column."""
    scored, cats = _scored_labeled(spark, d)
    return ev.error_by_category(scored.filter(F.col("split") == prep.VALIDATION), cats)


def _validation_scores(spark: SparkSession, d: str) -> DataFrame:
    return _scored_labeled(spark, d)[0].filter(F.col("split") == prep.VALIDATION)


def residual_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Quantiles of the tuned linear model's validation residuals, overall and per categorical value."""
    return dist.residual_quantiles(_validation_scores(spark, d), CAT_COLUMNS)


def prediction_calibration(spark: SparkSession, d: str) -> DataFrame:
    """Predicted against actual losses of validation claims, per tenth of the predictions."""
    return dist.calibration_by_tenth(materialize(_validation_scores(spark, d).select("label", "prediction")))


def prediction_drift_report(spark: SparkSession, d: str) -> DataFrame:
    """Whether the predictions for each export date's open claims are spread as the training predictions are."""
    training = _scored_labeled(spark, d)[0].filter(F.col("split") == prep.TRAINING).select("prediction")
    delivered = score_delivered_files(spark, d).select(cf.export_date(F.col("file_name")).alias("export_date"),
                                                       F.col("loss").alias("prediction"))
    return dist.prediction_drift(materialize(delivered), materialize(training))


def delivered_claims_backtest(spark: SparkSession, d: str, preset: str = mdl.LINEAR) -> DataFrame:
    """Five error metrics of a tuned model per export date of the delivered labeled claims, to see when it ages."""
    model = jobs.with_unknown_codes(PipelineModel.load(runs.tuned_run(spark, d, preset).model))
    return ev.errors_by_export(model, cf.parsed_lines(_files(spark, d)))


def category_drift_report(spark: SparkSession, d: str) -> DataFrame:
    """Shares of every retained categorical value per export date of the delivered files and in the labeled table."""
    train = _train(spark, d)
    retained = SPEC.categorical_columns(train.columns)
    rows = cf.accepted(cf.parsed_lines(_files(spark, d)))
    cells = [x for i, c in enumerate(CAT_COLUMNS) if c in retained for x in (F.lit(c), F.col("cats").getItem(i))]
    delivered = rows.select(cf.export_date(F.col("file_name")).alias("export_date"),
                            F.explode(F.create_map(*cells)).alias("column", "value"))
    return dist.category_drift(delivered, voc.stacked_values(train, retained))


def batch_score_job(spark: SparkSession, d: str) -> DataFrame:
    """Score all complete open claims with the saved tuned linear model and write the CSV."""
    paths = runs.tuned_run(spark, d, mdl.LINEAR)
    claims = _score(spark, d)
    validate_schema(None, claims)
    predictions, _ = jobs.batch_score(spark, paths.model, claims, _out(spark, d, "batch-scores"))
    return predictions


def score_saved_model(spark: SparkSession, d: str) -> DataFrame:
    """Predictions of the tuned model and of its saved-and-reloaded copy, side by side."""
    paths = runs.tuned_run(spark, d, mdl.LINEAR)
    done = runs.result_made_here(paths)
    original = done.model if done is not None else PipelineModel.load(paths.model)
    copy_path = fresh_workspace(spark, "model-copy")
    original.write().overwrite().save(copy_path)
    reloaded = PipelineModel.load(copy_path)
    claims = prep.clean_scoring(_score(spark, d))
    cats = SPEC.categorical_columns(claims.columns)
    claims = voc.as_text(claims, cats)
    first = original.transform(claims).withColumnRenamed("prediction", "_original")
    first = first.drop(*[c for c in first.columns if c.startswith(SPEC.code_prefix) or c == "features"])
    both = reloaded.transform(first)
    return both.select(F.col("id").cast("bigint"), F.col("_original").alias("prediction"),
                       F.col("prediction").alias("reloaded_prediction"))


def model_comparison_job(spark: SparkSession, d: str) -> DataFrame:
    """Five metrics per split of the three tuned presets, side by side; writes the table."""
    tuned = runs.tuned_runs(spark, d, [mdl.preset(name) for name in mdl.PRESET_NAMES])
    metrics = reduce(DataFrame.unionByName, (runs.read_output(spark, paths, "report") for paths in tuned)).filter(
        F.col("section") == "metrics")
    split_metric = F.split(F.col("name"), "_", 2)
    table = metrics.select("model", split_metric[0].alias("split"), split_metric[1].alias("metric"),
                           F.when(F.col("value") == "null", None).otherwise(F.col("value")).cast("double").alias("value"))
    out = _out(spark, d, "comparison")
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# CSV round trip -------------------------------------------------------------

def csv_sink(spark: SparkSession, d: str) -> DataFrame:
    """Write the open claims as headed CSV (overwriting) and read them back with the table schema."""
    score = _score(spark, d)
    out = _out(spark, d, "csv-sink")
    write_csv(score, out)
    back = read_csv(spark, out, score.schema)
    return back.select(F.col("id").cast("bigint"), F.array(*CAT_COLUMNS).alias("cats"),
                       F.array(*[F.col(c).cast("double") for c in CONT_COLUMNS]).alias("conts"))

