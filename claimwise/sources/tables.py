"""Reading the claims tables and checking their schema before any fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimwise.spec import FeatureSpec

LABELED = "claims_train"
SCORING = "claims_score"
FILES = "claim_files"

# Shape of a claims table: 116 categorical and 14 continuous attributes.
NUM_CATEGORICAL = 116
NUM_CONTINUOUS = 14

CAT_COLUMNS = [f"cat{i}" for i in range(1, NUM_CATEGORICAL + 1)]
CONT_COLUMNS = [f"cont{i}" for i in range(1, NUM_CONTINUOUS + 1)]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def expected_columns(labeled: bool, spec: FeatureSpec = FeatureSpec()) -> list[str]:
    cols = [spec.id_col, *CAT_COLUMNS, *CONT_COLUMNS]
    return cols + [spec.target] if labeled else cols


def _usable(name: str, dtype: T.DataType | None, spec: FeatureSpec) -> bool:
    if dtype is None:
        return False
    if name == spec.id_col:
        return isinstance(dtype, T.IntegralType)
    if spec.is_categorical(name):
        # Any atomic type can be rendered as its text and indexed.
        return isinstance(dtype, T.AtomicType)
    return isinstance(dtype, T.NumericType)


def schema_rows(df: DataFrame | None, table_name: str, labeled: bool,
                spec: FeatureSpec = FeatureSpec()) -> list[tuple]:
    """(table_name, column, found_type, ok) for every expected column."""
    found = {} if df is None else {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for name in expected_columns(labeled, spec):
        dtype = found.get(name)
        rows.append((table_name, name, None if dtype is None else dtype.simpleString(),
                     _usable(name, dtype, spec)))
    return rows


SCHEMA_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("found_type", T.StringType()),
    T.StructField("ok", T.BooleanType()),
])


class SchemaError(ValueError):
    """A claims table lacks a column or has a column of an unusable type."""


def validate_schema(labeled: DataFrame | None, scoring: DataFrame | None,
                    spec: FeatureSpec = FeatureSpec()) -> list[tuple]:
    """Raise SchemaError naming every bad column; return the report rows otherwise."""
    rows = []
    if labeled is not None:
        rows += schema_rows(labeled, LABELED, True, spec)
    if scoring is not None:
        rows += schema_rows(scoring, SCORING, False, spec)
    bad = [f"{t}.{c} ({ft or 'missing'})" for t, c, ft, ok in rows if not ok]
    if bad:
        raise SchemaError("unusable claims columns: " + ", ".join(bad))
    return rows
