"""Mean losses per categorical value that never see a row's own loss.

Columns with too many codes for a tree's bins still carry signal: claims from
one place tend to cost alike. Replacing a value by the mean loss of its claims
makes a number of it, but a row's own loss must not leak into its feature. So
labeled rows get the mean over the other folds only, and open claims the mean
over all labeled rows.

Sums are kept per value and fold and added up without the row's own fold. They
are never subtracted, so a row's means do not change in the last digit either
when its loss does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _mean_without(totals: Column, fold: Column) -> Column:
    """Mean over the folds in ``totals`` other than ``fold``; null when they hold no row."""
    others = F.filter(totals, lambda t: t["fold"] != fold)
    total = F.aggregate(others, F.lit(0.0), lambda sum_, t: sum_ + t["total"])
    rows = F.aggregate(others, F.lit(0).cast("long"), lambda sum_, t: sum_ + t["rows"])
    return F.try_divide(total, rows)


def _means_by_fold(totals: Column, num_folds: int) -> Column:
    """Entry k leaves out fold k; the last entry leaves out none."""
    folds = F.array_sort(totals)  # the same order of addition on every run
    return F.transform(F.sequence(F.lit(0), F.lit(num_folds)), lambda fold: _mean_without(folds, fold))


def value_means(labeled: DataFrame, columns: list[str], num_folds: int, label: str = "label") -> DataFrame:
    """``column, value, means``: the mean label of every value without each fold, and over all folds.

    ``labeled`` has a ``fold`` from 0 to ``num_folds`` - 1. The row with a null
    ``column`` holds the means over all rows.
    """
    cells = [F.struct(F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("value"))]
    cells += [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]
    by_fold = (labeled.select("fold", F.col(label).alias("label"), F.explode(F.array(*cells)).alias("cell"))
               .groupBy("cell", "fold").agg(F.sum("label").alias("total"), F.count(F.lit(1)).alias("rows")))
    totals = by_fold.groupBy("cell").agg(F.collect_list(F.struct("fold", "total", "rows")).alias("totals"))
    return totals.select("cell.column", "cell.value", _means_by_fold(F.col("totals"), num_folds).alias("means"))


def with_means(rows: DataFrame, means: DataFrame, columns: list[str], num_folds: int) -> DataFrame:
    """``rows`` with the array ``means``, one per column, by each row's ``fold`` (null for open claims).

    A value without a labeled row that may count gets the mean over all rows
    that may count, and null when there is none.
    """
    entry = F.coalesce("fold", F.lit(num_folds))
    everywhere = means.where("column is null").select(F.col("means").alias("_all"))
    found = rows.join(F.broadcast(everywhere), how="left")  # a single row
    for number, column in enumerate(columns):
        own = means.where(F.col("column") == column).select(F.col("value").alias(f"_value{number}"),
                                                            F.col("means").alias(f"_means{number}"))
        found = found.join(own, F.col(column).cast("string") == F.col(f"_value{number}"), "left")
    chosen = [F.coalesce(F.get(f"_means{number}", entry), F.get("_all", entry)) for number in range(len(columns))]
    return found.select(*[F.col(name) for name in rows.columns], F.array(*chosen).alias("means"))
