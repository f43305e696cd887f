"""Scoring labeled rows and breaking the error down by split and by category value."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.metrics import regression_metrics
from claimwise.session import materialize
from claimwise.sources import claim_files as cf
from claimwise.sources.tables import CAT_COLUMNS, CONT_COLUMNS


def split_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                  with_all: bool = False) -> DataFrame:
    """(split, rows, mse, rmse, r2, mae, explained_variance) in one pass.

    With ``with_all`` an 'all' row over every scored row is added; it is
    aggregated in the same pass through a rollup on the split column.
    """
    return regression_metrics(scored, label, prediction, by=["split"], total="all" if with_all else None)


def error_by_category(scored: DataFrame, columns: list[str], label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """(column, value, rows, mae, rmse, mean_residual) for each categorical value of the scored rows."""
    err = (F.col(label) - F.col(prediction)).alias("_err")
    pairs = [x for c in columns for x in (F.lit(c), F.col(c).cast("string"))]
    long = scored.select(err, F.explode(F.create_map(*pairs)).alias("column", "value"))
    return (long.groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.abs("_err")).alias("mae"),
                 F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("rmse"),
                 F.avg("_err").alias("mean_residual")))


def errors_by_export(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """(export_date, rows and five metrics) over complete accepted lines of labeled files."""
    rows = materialize(cf.complete_rows(cf.accepted(parsed).filter(F.col("kind") == "labeled")))
    keyed = rows.select(cf.export_date(F.col("file_name")).alias("export_date"), F.col("loss").alias("label"),
                        *[F.col("cats").getItem(i).alias(c) for i, c in enumerate(CAT_COLUMNS)],
                        *[F.col("conts").getItem(i).alias(c) for i, c in enumerate(CONT_COLUMNS)])
    return regression_metrics(model.transform(keyed), by=["export_date"])
