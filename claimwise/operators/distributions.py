"""Comparing distributions: shares of categories, running counts of numbers, residual quantiles.

Comparing two sets of numbers needs each value's rank. A single ordered window
would send every row to one task, so values are first cut into pieces of about
equal size; ranks are counted within each piece and the totals of the pieces
before it, a few hundred numbers, are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECES = 500
RESIDUAL_PROBABILITIES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999]


def piece_edges(df: DataFrame, value: str, pieces: int = PIECES) -> list[float]:
    """Ascending values that cut ``df`` into pieces of about equal size."""
    shares = F.array(*[F.lit(i / pieces) for i in range(1, pieces)])
    found = df.agg(F.percentile_approx(F.col(value), shares, 10 * pieces)).first()[0]
    return sorted(set(found or []))


def with_rows_up_to(counts: DataFrame, value: str, rows: str, edges: list[float], by: list[str]) -> DataFrame:
    """Adds ``<rows>_up_to``: rows of the same group whose value is at most this row's.

    ``counts`` holds each value of a group once, with its number of rows.
    """
    edge_values = F.array(*[F.lit(e) for e in edges]).cast("array<double>")
    pieces = counts.withColumn("_piece", F.size(F.filter(edge_values, lambda e: e < F.col(value))))
    within = Window.partitionBy(*by, "_piece").orderBy(value)
    # One row per group and piece, so this window stays small.
    earlier = Window.partitionBy(*(by or [F.lit(0)])).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = (pieces.groupBy(*by, "_piece").agg(F.sum(rows).alias("_total"))
              .withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total"))
    return (pieces.withColumn("_within", F.sum(rows).over(within)).join(before, [*by, "_piece"])
            .withColumn(f"{rows}_up_to", F.col("_within") + F.col("_before")).drop("_piece", "_within", "_before"))


def prediction_drift(delivered: DataFrame, training: DataFrame) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov comparison of each export date's predictions with the training ones.

    ``delivered`` holds (export_date, prediction), ``training`` (prediction).
    ``drifted`` marks distances beyond the usual 5% level. The largest distance
    is always found at, or just below, one of the date's own predictions.
    """
    edges = piece_edges(training, "prediction")
    dated = delivered.groupBy("export_date", "prediction").agg(F.count(F.lit(1)).alias("m"))
    known = training.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))
    values = (known.unionByName(dated.select("prediction", F.lit(0).cast("bigint").alias("n")))
              .groupBy("prediction").agg(F.sum("n").alias("n")))
    ranks = with_rows_up_to(values, "prediction", "n", edges, [])
    whole = training.agg(F.count(F.lit(1)).alias("n_all"), F.avg("prediction").alias("training_mean_loss"))
    per_date = delivered.groupBy("export_date").agg(F.count(F.lit(1)).alias("rows"),
                                                    F.avg("prediction").alias("mean_loss"))
    share, known_share = F.col("m_up_to") / F.col("rows"), F.col("n_up_to") / F.col("n_all")
    below, known_below = (F.col("m_up_to") - F.col("m")) / F.col("rows"), (F.col("n_up_to") - F.col("n")) / F.col("n_all")
    gap = F.greatest(F.abs(share - known_share), F.abs(below - known_below))
    # ``whole`` is a single row.
    compared = (with_rows_up_to(dated, "prediction", "m", edges, ["export_date"]).join(ranks, "prediction")
                .join(per_date, "export_date").join(whole))
    n, m = F.col("n_all"), F.col("rows")
    return (compared.groupBy("export_date", "rows", "mean_loss", "training_mean_loss", "n_all")
            .agg(F.max(gap).alias("distance"))
            .withColumn("drifted", F.col("distance") > 1.36 * F.sqrt((n + m) / (n.cast("double") * m)))
            .drop("n_all"))


def category_drift(delivered: DataFrame, labeled: DataFrame) -> DataFrame:
    """Shares of each categorical value per export date beside its share of the labeled table.

    ``delivered`` holds (export_date, column, value), ``labeled`` (column, value),
    one row per cell; null cells do not count.
    """
    found = (delivered.filter("value is not null").groupBy("export_date", "column", "value")
             .agg(F.count(F.lit(1)).alias("delivered_rows")))
    dates = found.groupBy("export_date", "column").agg(F.sum("delivered_rows").alias("_delivered"))
    known = labeled.filter("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("_rows"))
    totals = known.groupBy("column").agg(F.sum("_rows").alias("_labeled"))
    listed = (dates.join(known, "column").select("export_date", "column", "value")
              .unionByName(found.select("export_date", "column", "value")).distinct())
    shares = (listed.join(found, ["export_date", "column", "value"], "left").join(known, ["column", "value"], "left")
              .join(dates, ["export_date", "column"]).join(totals, "column", "left")
              .withColumn("delivered_rows", F.coalesce("delivered_rows", F.lit(0)))
              .withColumn("delivered_share", F.col("delivered_rows") / F.col("_delivered"))
              .withColumn("labeled_share", F.coalesce("_rows", F.lit(0)) / F.col("_labeled"))
              .withColumn("shift", F.col("delivered_share") - F.col("labeled_share")))
    largest = shares.groupBy("column").agg(F.max(F.abs("shift")).alias("largest_shift"))
    return shares.join(largest, "column").select("export_date", "column", "value", "delivered_rows", "delivered_share",
                                                 "labeled_share", "shift", "largest_shift")


def residual_quantiles(scored: DataFrame, columns: list[str], label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """(column, value, probability, rows, residual) over all scored rows ('all') and per categorical value."""
    cells = [x for c in columns for x in (F.lit(c), F.col(c).cast("string"))]
    residual = (F.col(label) - F.col(prediction)).alias("residual")
    groups = scored.select(residual, F.explode(F.create_map(F.lit("all"), F.lit("all"), *cells)).alias("column", "value"))
    probabilities = F.array(*[F.lit(p) for p in RESIDUAL_PROBABILITIES])
    found = (groups.groupBy("column", "value")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.percentile_approx("residual", probabilities, 10_000).alias("residuals")))
    return found.select("column", "value", "rows", F.explode(F.arrays_zip(probabilities.alias("probability"),
                                                                          F.col("residuals").alias("residual")))
                        .alias("q")).select("column", "value", F.col("q.probability").alias("probability"), "rows",
                                            F.col("q.residual").alias("residual"))


def calibration_by_tenth(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(tenth, rows, mean_prediction, mean_loss, ratio) from the lowest to the highest tenth of predictions.

    Equal predictions share the tenth of the last of them.
    """
    values = (scored.groupBy(F.col(prediction).alias("prediction"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("losses")))
    ranked = with_rows_up_to(values, "prediction", "n", piece_edges(scored, prediction), [])
    total = scored.agg(F.count(F.lit(1)).alias("n_all"))  # a single row
    tenth = F.ceil(F.col("n_up_to") * 10 / F.col("n_all")).cast("int")
    return (ranked.join(total).groupBy(tenth.alias("tenth"))
            .agg(F.sum("n").alias("rows"), (F.sum(F.col("prediction") * F.col("n")) / F.sum("n")).alias("mean_prediction"),
                 (F.sum("losses") / F.sum("n")).alias("mean_loss"))
            .withColumn("ratio", F.try_divide("mean_loss", "mean_prediction")))
