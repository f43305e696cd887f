"""Column expressions shared by the cleaning and profiling steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATING)


def missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null, or NaN for a floating-point column."""
    c = F.col(name)
    if is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(df: DataFrame, names: list[str]) -> Column:
    """True when a listed column is null or NaN; one array, as a chain of a hundred ORs compiles slowly."""
    if not names:
        return F.lit(False)
    return F.array_contains(F.array(*(missing(df, n) for n in names)), True)


def hashed_unit(seed: int, salt: str, key: Column) -> Column:
    """A number in [0, 1) fixed by the key, the seed and a salt.

    It depends on nothing but the row's key, so the same rows get the same
    value on every run and under any partitioning.
    """
    bucket = F.pmod(F.xxhash64(F.lit(f"{salt}:{seed}"), key), F.lit(1 << 30))
    return bucket.cast("double") / float(1 << 30)


def hashed_bucket(seed: int, salt: str, key: Column, buckets: int) -> Column:
    """An integer in [0, buckets) fixed by the key, the seed and a salt."""
    return F.pmod(F.xxhash64(F.lit(f"{salt}:{seed}"), key), F.lit(buckets)).cast("int")
