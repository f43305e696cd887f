"""Headed comma-separated files: writing tables and reading them back unchanged.

The writer and the reader share one set of options chosen for exact round
trips: white space around values is kept, quotes are escaped by doubling
(RFC 4180), an empty string is written quoted (Spark's default) while a null
is written as an empty field, NaN is written as ``NaN``, and line breaks inside
values are kept. A file with such values can only be read from its start, so the
writer bounds the rows of a part file and reading stays parallel over the parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimwise.spec import FeatureSpec

ROUND_TRIP_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
ROWS_PER_PART = 500_000
# Nulls are written as empty unquoted fields. The reader puts its null marker in
# their place, while a quoted empty field reads as an empty string; the marker is
# therefore a text that no value equals.
WRITE_OPTIONS = {**ROUND_TRIP_OPTIONS, "nullValue": ""}
READ_OPTIONS = {**ROUND_TRIP_OPTIONS, "multiLine": "true", "nullValue": "\u0000no value\u0000"}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV into ``path``, replacing what was there.

    By default every partition writes its own part file, each with a header.
    ``single_file`` yields exactly one part file; the rows are gathered into
    one task for the write only, after the work that produced them ran in
    parallel, so keep it for outputs a person or another tool must open as
    one file.
    """
    out = df.repartition(1) if single_file else df
    rows_per_part = 0 if single_file else ROWS_PER_PART
    out.write.mode(mode).options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_part).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read headed CSV with the round-trip options; infer types only when no schema is given."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_claims_csv(spark: SparkSession, path: str, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Claims from headed CSV: categories as the text they are, other types as their values suggest.

    An empty field is null here, quoted or not.
    """
    reader = spark.read.options(**(READ_OPTIONS | {"nullValue": ""}))
    inferred = reader.option("inferSchema", "true").csv(path).schema
    return reader.schema(T.StructType([
        T.StructField(f.name, T.StringType() if spec.is_categorical(f.name) else f.dataType) for f in inferred
    ])).csv(path)
