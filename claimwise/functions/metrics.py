"""Regression error metrics as aggregate expressions.

All five metrics come out of one aggregation, so a single pass over the
scored rows (optionally grouped, e.g. by split) gives every value. The label
``y`` is the observation and ``p`` the prediction; the orientation matters for
R² and explained variance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRICS = ("mse", "rmse", "r2", "mae", "explained_variance")


def _moments(y: Column, p: Column) -> list[Column]:
    err = y - p
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("_mae"),
        F.var_pop(y).alias("_var_y"),
        F.var_pop(p).alias("_var_p"),
        F.avg(y).alias("_mean_y"),
        F.avg(p).alias("_mean_p"),
    ]


def _finish(df: DataFrame, keys: list[str]) -> DataFrame:
    mse = F.col("_mse")
    return df.select(
        *keys,
        F.col("rows").cast("bigint").alias("rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        # Null instead of a division by zero when every label is the same.
        (F.lit(1.0) - F.try_divide(mse, F.when(F.col("_var_y") != 0, F.col("_var_y")))).alias("r2"),
        F.col("_mae").alias("mae"),
        (F.col("_var_p") + F.pow(F.col("_mean_p") - F.col("_mean_y"), 2)).alias("explained_variance"),
    )


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: list[str] | None = None, total: str | None = None) -> DataFrame:
    """rows, mse, rmse, r2, mae, explained_variance, per group of ``by`` (or overall).

    With ``total`` and one grouping column, a rollup adds a row over all
    groups, named ``total``, in the same pass.
    """
    keys = list(by or [])
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    if total is not None and len(keys) == 1:
        agg = df.rollup(*keys).agg(*_moments(y, p))
        agg = agg.withColumn(keys[0], F.coalesce(F.col(keys[0]), F.lit(total)))
    elif keys:
        agg = df.groupBy(*keys).agg(*_moments(y, p))
    else:
        agg = df.agg(*_moments(y, p))
    return _finish(agg, keys)


def single_metric(df: DataFrame, metric: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows and value of one metric over the whole table."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return regression_metrics(df, label, prediction).select("rows", F.col(metric).alias("value"))


def rmse_expr(label: str = "label", prediction: str = "prediction") -> Column:
    err = F.col(label) - F.col(prediction)
    return F.sqrt(F.avg(err * err))
