"""Mean losses per value against a plain computation, and their independence of a row's own loss."""

import pytest
from pyspark.sql import functions as F

from claimwise.operators import target_means as tm
from claimwise.plans import queries

COLUMNS = ["cat109", "cat110"]
SCHEMA = "id long, fold int, label double, cat109 string, cat110 string"


def _rows():
    rows = [(k, k * 7 % 4, 0.1 * k * k, f"v{k % 5}", f"w{k % 13}") for k in range(60)]
    rows += [(100, 2, 5.5, "once", "w1"), (101, 1, 1e9, "twice ", "w1"), (102, 1, 3.0, "twice ", "W1"), (0, 0, 0.0, "v0", "w0")]
    return rows + [(200, None, None, "v1", "absent"), (201, None, None, "once", "w12")]


def _means(spark, rows):
    labeled = spark.createDataFrame([r for r in rows if r[1] is not None], SCHEMA)
    means = tm.value_means(labeled.repartition(3), COLUMNS, 4)
    found = tm.with_means(spark.createDataFrame(rows, SCHEMA), means, COLUMNS, 4).collect()
    return {(r.id, r.label, r.cat110): r.means for r in found}, len(found)


def test_means_leave_out_the_own_fold(spark):
    rows = _rows()
    found, count = _means(spark, rows)
    assert count == len(rows)
    for row in rows:
        may_count = [r for r in rows if r[1] is not None and r[1] != row[1]]
        for mean, place in zip(found[row[0], row[2], row[4]], (3, 4)):
            same = [r[2] for r in may_count if r[place] == row[place]] or [r[2] for r in may_count]
            assert mean == pytest.approx(sum(same) / len(same), rel=1e-12)


def test_a_changed_loss_leaves_the_own_means_alone(spark):
    rows = _rows()
    changed = [(*r[:2], r[2] + 12345.678, *r[3:]) if r[0] == 101 else r for r in rows]
    before, after = _means(spark, rows)[0], _means(spark, changed)[0]
    assert before[101, 1e9, "w1"] == after[101, 1e9 + 12345.678, "w1"]
    assert before[1, 0.1, "w1"] != after[1, 0.1, "w1"]


def test_no_other_fold_gives_null(spark):
    rows = [(1, 0, 1.0, "a", "b"), (2, None, None, "a", "c")]
    found, _ = _means(spark, rows)
    assert found == {(1, 1.0, "b"): [None, None], (2, None, "c"): [1.0, 1.0]}


def test_every_complete_row_is_encoded(spark, tiny):
    found = queries.excluded_category_encode(spark, tiny)
    assert found.schema.simpleString() == ("struct<source:string,id:bigint,fold:int,label:double,values:array<string>,"
                                           "means:array<double>>")
    complete = queries.drop_incomplete(spark, tiny)
    assert found.select("source", "id").exceptAll(complete).count() == complete.exceptAll(found.select("source", "id")).count() == 0
    assert found.where(F.exists("means", F.isnull) | (F.size("means") != 5)).count() == 0
