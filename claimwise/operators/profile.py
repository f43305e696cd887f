"""Data-quality profiles of the claims tables: missing cells, repeats, variants, summaries.

Each profile is one aggregation pass (two where repeats must first be
collapsed), built from column expressions so that it runs in the JVM with
partial aggregation; only the finished, small profile is reshaped into rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.columns import any_missing, is_floating
from claimwise.spec import FeatureSpec


def _long(wide: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn the one-row result of a global aggregate into one row per entry."""
    return wide.select(F.inline(F.array(*entries)))


# Columns counted by one aggregate: more take longer to compile than to run.
COLUMNS_PER_AGGREGATE = 22


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column, rows, nulls, nans) for every column.

    Nulls are the row count minus ``count(column)``, the cheapest aggregate
    Spark has; NaN is counted only for floating-point columns. Columns are
    counted a group at a time; every scan reads its own columns only, so no
    cell is read twice.
    """
    groups = [df.columns[i:i + COLUMNS_PER_AGGREGATE] for i in range(0, len(df.columns), COLUMNS_PER_AGGREGATE)]
    return reduce(DataFrame.unionByName, (_null_counts(df.select(*g), table_name) for g in groups))


def _null_counts(df: DataFrame, table_name: str) -> DataFrame:
    floating = [c for c in df.columns if is_floating(df, c)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    aggs += [F.count_if(F.isnan(F.col(c))).alias(f"_x{i}") for i, c in enumerate(df.columns) if c in floating]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column"),
                        F.col("_rows").alias("rows"), (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                        (F.col(f"_x{i}") if c in floating else F.lit(0).cast("bigint")).alias("nans"))
               for i, c in enumerate(df.columns)]
    return _long(wide, entries)


def incomplete_report(df: DataFrame, table_name: str, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """(table_name, rows, incomplete_rows, excluded_only, label_only) in one pass.

    Three flags classify a row: whether a cell is missing among the excluded
    columns, in the target, and among the rest.
    """
    cols = df.columns
    excluded = [c for c in cols if spec.is_excluded(c)]
    target = [c for c in cols if c == spec.target]
    others = [c for c in cols if c not in excluded and c not in target]
    counted = df.select(any_missing(df, excluded).alias("_e"), any_missing(df, target).alias("_t"),
                        any_missing(df, others).alias("_o"))
    e, t, o = F.col("_e"), F.col("_t"), F.col("_o")
    return counted.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(e | t | o).alias("incomplete_rows"),
        F.count_if(e & ~t & ~o).alias("excluded_only"),
        F.count_if(t & ~e & ~o).alias("label_only"),
    )


def _row_key(df: DataFrame) -> list[Column]:
    # Grouping treats null as equal to null and normalises NaN, so equal rows meet in one group.
    return [F.col(c) for c in df.columns]


def distinct_row_counts(df: DataFrame) -> DataFrame:
    """Each distinct row once, with how often it occurs (``_copies``)."""
    return df.groupBy(*_row_key(df)).agg(F.count(F.lit(1)).alias("_copies"))


def _id_copies(df: DataFrame, id_col: str) -> DataFrame:
    """(_id, _copies): rows per id, reading nothing but the ids."""
    return df.groupBy(F.col(id_col).alias("_id")).agg(F.count(F.lit(1)).alias("_copies"))


def _versions_of_repeated(df: DataFrame, id_col: str) -> DataFrame:
    """Distinct rows with their copies, for ids in two or more rows; only these are compared in full."""
    repeated = _id_copies(df, id_col).filter("_copies >= 2")
    return distinct_row_counts(df.join(repeated, F.col(id_col).eqNullSafe(F.col("_id")), "left_semi"))


def duplicate_ids(df: DataFrame, table_name: str, id_col: str = "id") -> DataFrame:
    """(table_name, id, copies, versions) for ids in two or more rows.

    Exact repeats are collapsed map-side into (row, copies), so a row
    repeated a million times costs one entry per partition.
    """
    return (_versions_of_repeated(df, id_col).groupBy(id_col)
            .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("copies") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.col(id_col).cast("bigint").alias("id"),
                    F.col("copies").cast("bigint"), F.col("versions").cast("bigint")))


def duplicate_rows(df: DataFrame, table_name: str, id_col: str = "id") -> DataFrame:
    """(table_name, rows, distinct_rows, repeated_rows). A row whose id is unique is distinct as it stands."""
    unique = _id_copies(df, id_col).filter("_copies = 1").select("_copies")
    return (unique.unionByName(_versions_of_repeated(df, id_col).select("_copies"))
            .agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))


def canonical_text(value: Column) -> Column:
    """Value without surrounding white space (Unicode) and upper-cased."""
    return F.upper(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def category_variants(value_counts: DataFrame) -> DataFrame:
    """(column, value, canonical, rows) for values sharing their canonical form with another value.

    ``value_counts`` holds (column, value, rows), one row per distinct value.
    """
    with_canon = value_counts.withColumn("canonical", canonical_text(F.col("value")))
    group = Window.partitionBy("column", "canonical")
    return (with_canon.withColumn("_forms", F.count(F.lit(1)).over(group))
            .filter(F.col("_forms") > 1)
            .select("column", "value", "canonical", "rows"))


def label_summary(labeled: DataFrame, label: str = "label") -> DataFrame:
    """(rows, mean, stddev, min, max, whole_numbers, below_one) of the label."""
    y = F.col(label).cast("double")
    return labeled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(y).alias("mean"),
        F.stddev_samp(y).alias("stddev"),
        F.min(y).alias("min"),
        F.max(y).alias("max"),
        F.count_if(y == F.floor(y)).alias("whole_numbers"),
        F.count_if(y < 1).alias("below_one"),
    )


def numeric_summary(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table_name, column, rows, mean, stddev, min, max) for each listed column, one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}"),
                 F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column"),
                        F.col("_rows").alias("rows"), F.col(f"_m{i}").alias("mean"),
                        F.col(f"_s{i}").alias("stddev"), F.col(f"_lo{i}").alias("min"),
                        F.col(f"_hi{i}").alias("max"))
               for i, c in enumerate(columns)]
    return _long(wide, entries)


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.02) -> DataFrame:
    """(column, approx_distinct) from one HyperLogLog++ sketch per column.

    The columns are stacked into (column, value) pairs and sketched per
    column with partial aggregation, which keeps each aggregation buffer one
    sketch wide instead of one sketch per column.
    """
    pairs = [x for c in columns for x in (F.lit(c), F.col(c).cast("string"))]
    stacked = df.select(F.explode(F.create_map(*pairs)).alias("column", "value"))
    return (stacked.groupBy("column")
            .agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct")))


def approx_quantiles(df: DataFrame, columns: list[str], probabilities: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """(column, probability, value): values taken by each column near each probability.

    Uses Spark's quantile sketch with a relative rank error of 1/accuracy,
    all columns in one pass.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"_q{i}")
                    for i, c in enumerate(columns)])
    entries = [F.struct(F.lit(c).alias("column"), F.lit(float(p)).alias("probability"),
                        F.col(f"_q{i}").getItem(j).alias("value"))
               for i, c in enumerate(columns) for j, p in enumerate(probabilities)]
    return _long(wide, entries)


def pairwise_correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_a, column_b, correlation): Pearson correlation of every pair, one pass."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    wide = df.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"_r{k}")
                    for k, (a, b) in enumerate(pairs)])
    entries = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"_r{k}").alias("correlation"))
               for k, (a, b) in enumerate(pairs)]
    return _long(wide, entries)


def label_by_category(labeled: DataFrame, columns: list[str], label: str = "label") -> DataFrame:
    """(column, value, rows, mean_label, stddev_label) for every value of the given columns."""
    pairs = [x for c in columns for x in (F.lit(c), F.col(c).cast("string"))]
    stacked = labeled.select(F.col(label).cast("double").alias("_y"),
                             F.explode(F.create_map(*pairs)).alias("column", "value"))
    return (stacked.filter(F.col("value").isNotNull())
            .groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("_y").alias("mean_label"),
                 F.stddev_samp("_y").alias("stddev_label")))
