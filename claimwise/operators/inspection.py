"""What a fitted model learned: importances of features and linear coefficients.

All are model-sized (one value per feature) and are returned as tables so
that they can be joined, ranked and written like any other result.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.columns import hashed_bucket
from claimwise.session import materialize

# Rows among which values change places; a window of this size is sorted in one task.
SCRAMBLED_TOGETHER = 50_000
# Rows whose predictions one task makes anew, each once for every feature.
PREDICTED_TOGETHER = 5_000

IMPORTANCE = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])

COEFFICIENT = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])


def importance_pairs(model, feature_names: list[str]) -> list[tuple[str, float]]:
    """Each feature paired with its own importance, before any sorting."""
    values = model.featureImportances.toArray()
    if len(values) != len(feature_names):
        raise ValueError(f"model has {len(values)} features, expected {len(feature_names)}")
    return [(name, float(v)) for name, v in zip(feature_names, values)]


def feature_importance(spark: SparkSession, model, feature_names: list[str]) -> DataFrame:
    """(feature, importance, rank): rank 1 is the largest, ties by ascending name."""
    df = spark.createDataFrame(importance_pairs(model, feature_names), IMPORTANCE)
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def coefficients(spark: SparkSession, model, feature_names: list[str]) -> DataFrame:
    """(feature, coefficient) for every feature plus one 'intercept' row."""
    values = model.coefficients.toArray()
    if len(values) != len(feature_names):
        raise ValueError(f"model has {len(values)} coefficients, expected {len(feature_names)}")
    rows = [(n, float(v)) for n, v in zip(feature_names, values)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, COEFFICIENT)


def scrambled(rows: DataFrame, values: str, seed: int, count: int) -> DataFrame:
    """``rows`` with ``other``: the ``values`` of another row, each row's exactly once, in an order fixed by the seed.

    A hash of its content deals every row into one of several groups and gives
    it a place there; each row takes the values of the next one. The groups are
    random samples of all rows, so values move among all of them, yet no task
    sorts more than a group and the order does not depend on the partitioning.
    """
    content = F.xxhash64(*[F.col(name) for name in rows.columns])
    dealt = rows.withColumn("_group", hashed_bucket(seed, "group", content, -(-count // SCRAMBLED_TOGETHER) or 1))
    around = Window.partitionBy("_group").orderBy(F.xxhash64(F.lit(seed), content), *rows.columns)
    first = F.first(values).over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return dealt.withColumn("other", F.coalesce(F.lead(values).over(around), first)).drop("_group")


def _replaced(features: Column, others: Column, at: Column) -> Column:
    return F.concat(F.slice(features, F.lit(1), at), F.slice(others, at + 1, F.lit(1)),
                    F.slice(features, at + 2, F.size(features)))


def _growth_of_linear(regressor, moved: DataFrame) -> DataFrame:
    """(position, growth): what a linear model adds for a feature is its coefficient times the value, whatever the others are."""
    weights = F.array(*[F.lit(float(weight)) for weight in regressor.coefficients.toArray()])
    step = F.zip_with("features", "other", lambda own, other: F.when(own != other, other - own).otherwise(F.lit(0.0)))
    shifts = moved.select((F.col("label") - F.col("prediction")).alias("error"),
                          F.posexplode(F.zip_with(step, weights, lambda by, weight: by * weight)).alias("position", "shift"))
    return shifts.groupBy("position").agg(F.sum(F.col("shift") * (F.col("shift") - 2 * F.col("error"))).alias("growth"))


def _growth_by_prediction(regressor, moved: DataFrame, features: int) -> DataFrame:
    """(position, growth) of any model: each row is predicted again for every feature whose value changes."""
    error = F.col("label") - F.col("prediction")
    each = moved.select("features", "other", "label", (error * error).alias("before"),
                        F.explode(F.sequence(F.lit(0), F.lit(features - 1))).alias("position"))
    changed = each.where(F.get("features", F.col("position")) != F.get("other", F.col("position"))).select(
        "position", "label", "before", array_to_vector(_replaced(F.col("features"), F.col("other"), F.col("position"))).alias("features"))
    return regressor.transform(changed).groupBy("position").agg(F.sum(error * error - F.col("before")).alias("growth"))


def permutation_importance(regressor, scored: DataFrame, feature_names: list[str], seed: int) -> DataFrame:
    """(feature, base_rmse, importance, rank): how much the error grows when one feature is scrambled.

    ``scored`` holds ``id, features, label, prediction``. A row whose value
    stays the same when another row's is put in needs no new prediction, and
    what a feature changes is summed up by itself, so the importance of a
    feature that changes no prediction is exactly 0.
    """
    rows = materialize(scored.select("id", vector_to_array("features").alias("features"), "label", "prediction"))
    error = F.col("label") - F.col("prediction")
    count, total = rows.agg(F.count(F.lit(1)), F.sum(error * error)).first()
    # Few groups are scrambled, so their rows are dealt anew before the long part of the work.
    moved = scrambled(rows, "features", seed, count).repartition(count // PREDICTED_TOGETHER + 1, "id", "label")
    growth = (_growth_of_linear(regressor, moved) if isinstance(regressor, LinearRegressionModel)
              else _growth_by_prediction(regressor, moved, len(feature_names)))
    named = scored.sparkSession.createDataFrame(list(enumerate(feature_names)), "position int, feature string")
    base, grown = F.lit((total or 0.0) / max(count, 1)), F.coalesce("growth", F.lit(0.0)) / F.lit(max(count, 1))
    found = named.join(growth, "position", "left").select(
        "feature", F.when(F.lit(count > 0), F.sqrt(base)).alias("base_rmse"),
        F.when(F.lit(count > 0), F.sqrt(F.greatest(base + grown, F.lit(0.0))) - F.sqrt(base)).alias("importance"))
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return found.withColumn("rank", F.row_number().over(order).cast("int"))
