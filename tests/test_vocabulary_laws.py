from collections import defaultdict

from pyspark.sql import functions as F

from claimwise.operators import vocabulary as voc
from claimwise.plans import queries


def test_codes_are_dense_and_ordered_by_count(spark, tiny):
    vocab = queries.category_vocabulary(spark, tiny).collect()
    by_col = defaultdict(list)
    for r in vocab:
        by_col[r.column].append((r.code, r["count"], r.value))
    assert len(by_col) == 111
    for entries in by_col.values():
        entries.sort()
        assert [e[0] for e in entries] == list(range(len(entries)))
        for (c1, n1, v1), (c2, n2, v2) in zip(entries, entries[1:]):
            assert n1 > n2 or (n1 == n2 and v1.encode() < v2.encode())
    union = {(r.column, r.value): (r.train_rows, r.score_rows) for r in queries.category_union(spark, tiny).collect()}
    assert set(union) == {(r.column, r.value) for r in vocab}
    score_only = [k for k, (t, s) in union.items() if t == 0]
    unseen = {(r.column, r.value) for r in queries.unseen_category_check(spark, tiny).collect()}
    assert set(score_only) == unseen


def test_projection_and_exclusion_cover_every_column(spark, tiny):
    proj = queries.feature_projection(spark, tiny).orderBy("position").collect()
    excl = queries.feature_exclusion(spark, tiny).collect()
    assert [r.position for r in proj] == list(range(125))
    assert [r.kind for r in proj] == ["categorical"] * 111 + ["numeric"] * 14
    names = [r.source_column for r in proj] + [r.column for r in excl]
    assert len(names) == len(set(names)) == 132


def test_encoder_takes_a_column_of_very_many_codes(spark):
    rows = spark.range(120_000).select(F.lit("cat1").alias("column"), F.col("id").cast("int").alias("code"),
                                       F.format_string("v%06d", "id").alias("value"))
    labels = voc.labels_by_column(rows, ["cat1", "cat2"])
    matrix = voc._label_matrix(spark, [*labels, ["", "a"], [""]])
    assert [len(row) for row in matrix] == [120_000, 0, 2, 1]
    assert (matrix[0][119_999], matrix[2][0], matrix[2][1], matrix[3][0]) == ("v119999", "", "a", "")
