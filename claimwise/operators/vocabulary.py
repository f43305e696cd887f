"""Category vocabularies: value counts over both tables and the codes built from them.

Every categorical column is counted in one distributed aggregation: the
columns are unpivoted into (column, value) pairs and counted with a partial
(map-side) aggregate, so a hot value never reaches a reducer more than once
per partition. Only the finished vocabulary, whose size is bounded by the
number of distinct codes and checked before it is collected, reaches the
driver to build the ``StringIndexerModel`` that encodes rows.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.spec import FeatureSpec


class CardinalityError(ValueError):
    """A categorical column has more codes than a limit allows."""


def stacked_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) for every cell of the given columns, values as text."""
    pairs = [x for c in columns for x in (F.lit(c), F.col(c).cast("string"))]
    return df.select(F.explode(F.create_map(*pairs)).alias("column", "value"))


def category_counts(labeled: DataFrame, scoring: DataFrame | None, columns: list[str]) -> DataFrame:
    """(column, value, train_rows, score_rows): occurrences of each value in each table.

    Both tables are stacked with a source flag and counted in a single
    aggregation; repeats count, nulls are not values. A cell carries its
    column's position, and only the counts get the name.
    """
    def cells(df: DataFrame, train: int) -> DataFrame:
        values = F.array(*(F.col(c).cast("string") for c in columns)).cast("array<string>")
        return (df.select(F.posexplode(values).alias("position", "value"))
                .filter(F.col("value").isNotNull()).withColumn("_train", F.lit(train)))

    stacked = cells(labeled, 1)
    if scoring is not None:
        stacked = stacked.unionByName(cells(scoring, 0))
    counts = stacked.groupBy("position", "value").agg(F.sum("_train").cast("bigint").alias("train_rows"),
                                                      F.count(F.lit(1)).alias("rows"))
    names = F.array(*map(F.lit, columns)).cast("array<string>")
    return counts.select(F.get(names, F.col("position")).alias("column"), "value", "train_rows",
                         (F.col("rows") - F.col("train_rows")).alias("score_rows"))


def vocabulary_from_counts(counts: DataFrame, count_col: str = "count") -> DataFrame:
    """Number values from 0 per column by descending count, ties by ascending value."""
    order = Window.partitionBy("column").orderBy(F.col(count_col).desc(), F.col("value").asc())
    return counts.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def vocabulary(labeled: DataFrame, scoring: DataFrame | None, columns: list[str]) -> DataFrame:
    """(column, value, count, code) over both tables' rows, as given (clean them first)."""
    counts = category_counts(labeled, scoring, columns)
    return vocabulary_from_counts(
        counts.select("column", "value", (F.col("train_rows") + F.col("score_rows")).alias("count")))


def code_counts(vocab: DataFrame) -> DataFrame:
    """(column, codes): vocabulary size per column."""
    return vocab.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("codes"))


def check_cardinality(vocab: DataFrame, limit: int, what: str = "maxBins") -> None:
    """Raise CardinalityError naming every column with more than ``limit`` codes."""
    over = (code_counts(vocab).filter(F.col("codes") > limit)
            .orderBy("column").collect())
    if over:
        names = ", ".join(f"{r['column']} ({r['codes']} codes)" for r in over)
        raise CardinalityError(f"columns exceed {what}={limit}: {names}")


def labels_by_column(vocab: DataFrame, columns: list[str]) -> list[list[str]]:
    """Ordered labels per column, as the encoder model holds them."""
    rows = (vocab.groupBy("column")
            .agg(F.sort_array(F.collect_list(F.struct("code", "value"))).alias("entries"))
            .collect())
    by_col = {r["column"]: [e["value"] for e in r["entries"]] for r in rows}
    return [by_col.get(c, []) for c in columns]


def _label_matrix(spark: SparkSession, labels: list[list[str]]):
    """A JVM String[][] whose rows keep their own lengths.

    PySpark's list conversion pads nested lists to one length with nulls,
    which would give every column the largest column's code count.
    """
    gateway = spark.sparkContext._gateway
    jstring = gateway.jvm.java.lang.String
    matrix = gateway.new_array(jstring, len(labels), 0)
    split = gateway.jvm.org.apache.commons.lang3.StringUtils.splitByWholeSeparatorPreserveAllTokens
    for i, values in enumerate(labels):
        joined = "\0".join(values)
        if joined and joined.count("\0") == len(values) - 1:
            matrix[i] = split(joined, "\0")  # one call for the whole column
            continue
        row = gateway.new_array(jstring, len(values))
        for j, value in enumerate(values):
            row[j] = value
        matrix[i] = row
    return matrix


def build_encoder(vocab: DataFrame, columns: list[str], spec: FeatureSpec = FeatureSpec(),
                  handle_invalid: str = "error") -> StringIndexerModel:
    """A multi-column StringIndexerModel carrying the vocabulary's codes.

    Each column keeps exactly its own labels, so its code count (and the
    extra code of ``handle_invalid='keep'``) is its vocabulary size; codes
    stay categorical through the column metadata the model writes, so tree
    learners split them as categories. The default ``'error'`` raises on a
    value outside the vocabulary.
    """
    labels = labels_by_column(vocab, columns)
    model = StringIndexerModel._create_from_java_class(
        "org.apache.spark.ml.feature.StringIndexerModel", _label_matrix(vocab.sparkSession, labels))
    return (model.setInputCols(columns).setOutputCols([spec.feature_name(c) for c in columns])
            .setHandleInvalid(handle_invalid))


def as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast categorical columns to strings so that codes look values up by their text."""
    return df.select(*[F.col(c).cast("string").alias(c) if c in columns else F.col(c) for c in df.columns])
