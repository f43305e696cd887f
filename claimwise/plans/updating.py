"""Bringing claims tables and saved models up to date with delivered files.

Both jobs write everything they make into a new edition and switch to it at the
end. A stop at any point leaves the tables or the model as they were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.metrics import regression_metrics
from claimwise.operators import models as mdl
from claimwise.operators import prepare as prep
from claimwise.plans import jobs
from claimwise.plans.editions import Editions
from claimwise.session import materialize
from claimwise.sources import claim_files as cf
from claimwise.sources.csv_files import write_csv
from claimwise.sources.tables import CONT_COLUMNS, LABELED, SCORING, expected_columns
from claimwise.spec import FeatureSpec

SPEC = FeatureSpec()
QUARANTINE = "quarantine"
SAVED, RETRAINED = "saved", "retrained"


def as_parsed(claims: DataFrame, labeled: bool) -> DataFrame:
    """The expected columns with the types of parsed lines; numbers become doubles, so no delivered amount is rounded."""
    numbers = [*CONT_COLUMNS, SPEC.target]
    return claims.select(*[F.col(c).cast("double" if c in numbers else "bigint" if c == SPEC.id_col else "string").alias(c)
                           for c in expected_columns(labeled, SPEC)])


def newest_lines(parsed: DataFrame) -> DataFrame:
    """One accepted line per delivered claim: latest export, then arrival, then file name and line number."""
    rows = parsed.where(F.col("reason").isNull() & F.col("kind").isNotNull())
    line = F.struct("kind", "file_name", "line_no", "received_at", "cats", "conts",
                    F.when(F.col("kind") == "labeled", F.col("loss")).alias("loss"))
    version = F.struct("export_date", "received_at", "file_name", "line_no")
    return rows.groupBy("id").agg(F.max_by(line, version).alias("line")).select("id", "line.*")


def merge_deliveries(labeled: DataFrame, scoring: DataFrame, newest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both claims tables with every delivered claim replaced by its newest line, in the table of that line's kind."""
    def merged(claims: DataFrame, is_labeled: bool, kind: str) -> DataFrame:
        kept = as_parsed(claims, is_labeled).join(newest.select("id"), "id", "left_anti")
        return kept.unionByName(as_parsed(cf.as_claims_table(newest.where(F.col("kind") == kind), is_labeled), is_labeled))

    return merged(labeled, True, "labeled"), merged(scoring, False, "open")


def publish_merged(tables: Editions, labeled: DataFrame, scoring: DataFrame, lines: DataFrame) -> str:
    """Merge delivered lines into both tables and make the result the current edition; returns its folder.

    The folder holds ``claims_train.parquet`` and ``claims_score.parquet``, like
    any folder of claims tables, and the rejected lines as ``quarantine``.
    """
    parsed = materialize(cf.parsed_lines(lines))
    train, score = merge_deliveries(labeled, scoring, materialize(newest_lines(parsed)))
    folder = tables.begin()
    try:
        cf.rejected(parsed).write.mode("overwrite").parquet(f"{folder}/{QUARANTINE}")
        train.write.mode("overwrite").parquet(f"{folder}/{LABELED}.parquet")
        score.write.mode("overwrite").parquet(f"{folder}/{SCORING}.parquet")
        tables.finish(folder)
    finally:
        tables.leave(folder)
    return folder


def add_deliveries(labeled: DataFrame, parsed: DataFrame) -> DataFrame:
    """The labeled table and every accepted labeled line, resent ones included."""
    delivered = cf.as_claims_table(cf.accepted(parsed).filter(F.col("kind") == "labeled"), True)
    return as_parsed(labeled, True).unionByName(as_parsed(delivered, True))


def unseen_deliveries(parsed: DataFrame) -> DataFrame:
    """Complete delivered labeled claims that no model was trained on, with their ``label``."""
    rows = cf.complete_rows(cf.accepted(parsed).filter(F.col("kind") == "labeled"))
    return materialize(prep.with_label(cf.as_claims_table(
        rows.filter(prep.split_column(F.col("id")) == prep.VALIDATION), True), SPEC))


@dataclass
class Refresh:
    """The comparison of both models and the open claims' predictions by the one that was kept."""

    comparison: DataFrame
    predictions: DataFrame
    folder: str


def _test_errors(models: dict[str, PipelineModel], rows: DataFrame) -> list[tuple]:
    """(model, rows, rmse, mae) of each model over the same rows."""
    found = []
    for name, model in models.items():
        scored = jobs.with_unknown_codes(model).transform(rows).select("label", "prediction")
        errors = regression_metrics(scored).first()
        found.append((name, errors["rows"], errors["rmse"], errors["mae"]))
    return found


def refresh_model(models: Editions, labeled: DataFrame, scoring: DataFrame, lines: DataFrame,
                  preset: str | mdl.Preset, saved: str | None = None, **options) -> Refresh:
    """Retrain with delivered claims and keep the better of the old and the new model.

    ``saved`` is the path of the model to beat, by default the current edition's.
    Both are judged on complete delivered claims whose ids fall in the validation
    set, which neither was trained on as both split claims by id. The saved model
    stays on a tie or when there is nothing to judge on. The new edition holds the
    kept ``model``, its ``predictions`` for open claims as headed CSV, the
    ``comparison``, the rejected lines and the ``retrained`` run.
    """
    spark = labeled.sparkSession
    if saved is None:
        current = models.current()
        if current is None:
            raise ValueError(f"there is no saved model in {models.folder}; pass the path of one")
        saved = f"{current}/model"
    parsed = materialize(cf.parsed_lines(lines))
    folder = models.begin()
    try:
        cf.rejected(parsed).write.mode("overwrite").parquet(f"{folder}/{QUARANTINE}")
        add_deliveries(labeled, parsed).write.mode("overwrite").parquet(f"{folder}/{LABELED}.parquet")
        run = jobs.run_workflow(spark, spark.read.parquet(f"{folder}/{LABELED}.parquet"), scoring, preset,
                                f"{folder}/{RETRAINED}", **options)
        both = {SAVED: PipelineModel.load(saved), RETRAINED: PipelineModel.load(run.paths.model)}
        errors = _test_errors(both, unseen_deliveries(parsed))
        (_, count, old, _), (_, _, new, _) = errors
        kept = RETRAINED if count and new < old else SAVED
        both[kept].write().overwrite().save(f"{folder}/model")
        write_csv(jobs.score_claims(jobs.with_unknown_codes(both[kept]), prep.clean_scoring(scoring), SPEC), f"{folder}/predictions")
        (spark.createDataFrame([(*row, row[0] == kept) for row in errors],
                               "model string, rows bigint, rmse double, mae double, kept boolean")
         .write.mode("overwrite").parquet(f"{folder}/comparison"))
        models.finish(folder)
    finally:
        models.leave(folder)
    return Refresh(spark.read.parquet(f"{folder}/comparison"),
                   spark.read.csv(f"{folder}/predictions", header=True, schema="id bigint, loss double"), folder)
