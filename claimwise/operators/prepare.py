"""Cleaning and splitting: label rename, incomplete-row removal, split and folds.

The split and the folds are derived from a salted hash of the claim id. A
seeded ``randomSplit`` depends on how rows are partitioned and ordered, so the
same seed can put a claim on different sides on another cluster; a hash of the
id gives every run the same sets, and repeated ids stay on one side so no
claim leaks from training into validation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.columns import hashed_bucket, hashed_unit
from claimwise.sources.tables import SchemaError
from claimwise.spec import FeatureSpec

TRAINING = "training"
VALIDATION = "validation"
SCORING = "scoring"

SPLIT_SEED = 12345
TRAIN_SHARE = 0.75
NUM_FOLDS = 10


def check_model_input(df: DataFrame, labeled: bool, spec: FeatureSpec = FeatureSpec()) -> None:
    """Fail before any fit when the id or target is missing or a feature has an unusable type."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    if spec.id_col not in fields:
        problems.append(f"missing id column {spec.id_col!r}")
    if labeled:
        if spec.target not in fields:
            problems.append(f"missing target column {spec.target!r}")
        elif not isinstance(fields[spec.target], T.NumericType):
            problems.append(f"target {spec.target!r} is {fields[spec.target].simpleString()}, not numeric")
    for name in spec.source_columns(list(fields)):
        dtype = fields[name]
        if spec.is_categorical(name):
            if not isinstance(dtype, T.AtomicType):
                problems.append(f"categorical column {name!r} has type {dtype.simpleString()}")
        elif not isinstance(dtype, (T.NumericType, T.BooleanType)):
            problems.append(f"numeric column {name!r} has type {dtype.simpleString()}")
    if problems:
        raise SchemaError("; ".join(problems))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with no null and no NaN in any column, excluded columns and target included."""
    return df.dropna(how="any")


class RowCounts(NamedTuple):
    rows: int
    complete: int


def row_counts(df: DataFrame) -> RowCounts:
    """All rows and the complete ones; counting all rows reads no column."""
    return RowCounts(df.count(), drop_incomplete(df).count())


def with_label(df: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Rename the target to the label and cast it to double."""
    if spec.target not in df.columns:
        raise SchemaError(f"missing target column {spec.target!r}")
    return df.withColumn(spec.target, F.col(spec.target).cast("double")).withColumnRenamed(spec.target, spec.label)


def clean_labeled(df: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Complete labeled rows with a double ``label``."""
    return with_label(drop_incomplete(df), spec)


def clean_scoring(df: DataFrame) -> DataFrame:
    return drop_incomplete(df)


def split_column(key: Column, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """'training' for a share of keys fixed by the seed, 'validation' for the rest."""
    return F.when(hashed_unit(seed, "split", key) < F.lit(train_share), F.lit(TRAINING)).otherwise(F.lit(VALIDATION))


def fold_column(key: Column, seed: int = SPLIT_SEED, num_folds: int = NUM_FOLDS) -> Column:
    """Fold number in [0, num_folds), independent of the split's own hash."""
    return hashed_bucket(seed, "fold", key, num_folds)


def with_split(df: DataFrame, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE,
               spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    return df.withColumn("split", split_column(F.col(spec.id_col), seed, train_share))


def with_fold(df: DataFrame, seed: int = SPLIT_SEED, num_folds: int = NUM_FOLDS,
              spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    return df.withColumn("fold", fold_column(F.col(spec.id_col), seed, num_folds))


def random_split(df: DataFrame, weights: tuple[float, float] = (TRAIN_SHARE, 1 - TRAIN_SHARE),
                 seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Spark's sampling split, kept for callers who want it; it is not stable across partitionings."""
    training, validation = df.randomSplit(list(weights), seed)
    return training, validation
