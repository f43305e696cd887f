"""Counts of category values over both tables."""

from __future__ import annotations

import contextlib
import io

from claimwise.operators.vocabulary import category_counts


def _plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def test_counts_take_every_cell_once_without_its_column_name(spark):
    """Names and maps per cell made counting slower, so a cell has only a position; counts are those of each table."""
    labeled = spark.createDataFrame([("a", "x"), ("a", None), ("b", "a")], "cat1 string, cat2 string")
    scoring = spark.createDataFrame([("a", "y"), (None, "a")], "cat1 string, cat2 string")
    counts = category_counts(labeled, scoring, ["cat1", "cat2"])
    assert {tuple(row) for row in counts.collect()} == {
        ("cat1", "a", 2, 1), ("cat1", "b", 1, 0), ("cat2", "x", 1, 0), ("cat2", "a", 1, 1), ("cat2", "y", 0, 1)}
    assert {tuple(row) for row in category_counts(labeled, None, ["cat2"]).collect()} == {("cat2", "x", 1, 0), ("cat2", "a", 1, 0)}
    assert "posexplode(" in _plan(counts) and "map(" not in _plan(counts)
