import pytest
from pyspark.sql import functions as F

from claimwise.operators import prepare as prep
from claimwise.operators import vocabulary as voc
from claimwise.operators.features import exclusion_rows, prepare_claims, projection_rows
from claimwise.spec import FeatureSpec
from tests.helpers import csv_pair


def test_cleaning_and_codes_on_hand_checked_rows(spark, scratch):
    labeled, scoring = csv_pair(spark, scratch)
    p = prepare_claims(labeled, scoring)
    assert sorted(r.id for r in p.labeled.collect()) == [1, 2, 3, 7]
    assert sorted(r.id for r in p.scoring.collect()) == [8, 9]
    vocab = {(r.column, r.value): (r["count"], r.code) for r in p.vocabulary.collect()}
    # cat1: A (3), B (2), D (1, only in open claims); C occurs only in dropped rows.
    assert vocab[("cat1", "A")] == (3, 0)
    assert vocab[("cat1", "B")] == (2, 1)
    assert vocab[("cat1", "D")] == (1, 2)
    assert ("cat1", "C") not in vocab
    # cat2: a 3-3 tie broken by ascending value.
    assert vocab[("cat2", "X")] == (3, 0)
    assert vocab[("cat2", "Y")] == (3, 1)
    # Excluded columns get no codes.
    assert not [k for k in vocab if k[0] == "cat109"]
    enc = p.encode(p.labeled.unionByName(p.scoring.withColumn("label", F.lit(None).cast("double"))
                                          .withColumn("split", F.lit("s")).withColumn("fold", F.lit(0))))
    got = {r.id: (r.idx_cat1, r.idx_cat2, r.num1) for r in enc.collect()}
    assert got == {1: (0, 0, 0.1), 2: (1, 0, 0.2), 3: (0, 1, 0.3), 7: (1, 1, 0.7), 8: (2, 0, 0.8), 9: (0, 1, 0.9)}


def test_null_only_in_excluded_column_drops_row(spark):
    df = spark.createDataFrame([(1, "A", None, 1.0), (2, "A", "P", 2.0)], "id long, cat1 string, cat109 string, loss double")
    assert [r.id for r in prep.clean_labeled(df).collect()] == [2]


def test_empty_string_is_a_value(spark):
    df = spark.createDataFrame([(1, "", 1.0), (2, " ", float("nan"))], "id long, cat1 string, loss double")
    assert [r.id for r in prep.drop_incomplete(df).collect()] == [1]


def test_integer_loss_is_cast_to_double(spark):
    df = spark.createDataFrame([(1, "A", 3)], "id long, cat1 string, loss int")
    assert prep.clean_labeled(df).schema["label"].dataType.simpleString() == "double"


def test_missing_loss_fails_before_any_fit(spark):
    df = spark.createDataFrame([(1, "A", 3.0)], "id long, cat1 string, num1 double")
    with pytest.raises(prep.SchemaError, match="loss"):
        prepare_claims(df, df)


def test_feature_names_follow_whole_name_rules():
    spec = FeatureSpec()
    cols = ["id", "cat1090", "cat11", "category", "cat109", "id2", "label"]
    proj = projection_rows(cols, spec)
    assert [(r[1], r[3]) for r in proj] == [("idx_cat1090", "categorical"), ("idx_cat11", "categorical"),
                                            ("idx_category", "categorical"), ("id2", "numeric")]
    excl = dict(exclusion_rows(cols, spec))
    assert excl == {"id": "identifier", "cat109": "excluded", "label": "target"}
    covered = [r[2] for r in proj] + list(excl)
    assert sorted(covered) == sorted(cols)


def test_split_and_folds_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "id")
    one = prep.with_fold(prep.with_split(df.coalesce(1))).collect()
    four = prep.with_fold(prep.with_split(df.repartition(4))).collect()
    assert sorted((r.id, r.split, r.fold) for r in one) == sorted((r.id, r.split, r.fold) for r in four)
    share = sum(r.split == "training" for r in one) / len(one)
    assert abs(share - 0.75) < 0.005 + 2 / len(one) ** 0.5
    other_seed = prep.with_split(df, seed=7).collect()
    assert sorted((r.id, r.split) for r in other_seed) != sorted((r.id, r.split) for r in one)
    folds = {}
    for r in one:
        if r.split == "training":
            folds[r.fold] = folds.get(r.fold, 0) + 1
    n = sum(folds.values())
    assert sorted(folds) == list(range(10))
    assert all(abs(c - n / 10) <= 0.01 * n / 10 + 3 * (n / 10) ** 0.5 for c in folds.values())


def test_unseen_value_is_an_error_unless_kept(spark, scratch):
    labeled, scoring = csv_pair(spark, scratch)
    p = prepare_claims(labeled, scoring, vocabulary_from="labeled")
    with pytest.raises(Exception):
        p.encoder.transform(p.scoring).collect()
    kept = prepare_claims(labeled, scoring, vocabulary_from="labeled", handle_invalid="keep")
    codes = {r.id: r.idx_cat1 for r in kept.encoder.transform(kept.scoring).collect()}
    # The labeled-only vocabulary of cat1 is A, B: unseen D takes the extra code 2.
    assert codes == {8: 2.0, 9: 0.0}


def test_cardinality_limit_names_the_column(spark):
    rows = [(i, f"v{i}", "A") for i in range(30)]
    df = spark.createDataFrame(rows, "id long, cat4 string, cat5 string")
    vocab = voc.vocabulary(df, None, ["cat4", "cat5"])
    with pytest.raises(voc.CardinalityError, match="cat4"):
        voc.check_cardinality(vocab, 22)
    voc.check_cardinality(vocab, 30)


def test_each_column_keeps_its_own_code_count(spark):
    train = spark.createDataFrame(
        [(1, "A", "P", 1.0), (2, "B", "Q", 2.0), (3, "A", "R", 3.0), (4, "A", "S", 4.0)],
        "id long, cat1 string, cat2 string, loss double")
    score = spark.createDataFrame([(5, "Z", "Z"), (6, "B", "S")], "id long, cat1 string, cat2 string")
    p = prepare_claims(train, score, vocabulary_from="labeled", handle_invalid="keep")
    assert [len(x) for x in p.encoder.labelsArray] == [2, 4]
    codes = {r.id: (r.idx_cat1, r.idx_cat2) for r in p.encoder.transform(p.scoring).collect()}
    # Unseen values take the column's own vocabulary size: 2 for cat1, 4 for cat2.
    assert codes == {5: (2.0, 4.0), 6: (1.0, 3.0)}
    attrs = p.encode(p.labeled).schema["features"].metadata["ml_attr"]["attrs"]["nominal"]
    # The extra code for unseen values is one more category of each column.
    assert [len(a["vals"]) for a in attrs] == [3, 5]


def test_sampling_split_is_disjoint_and_complete(spark):
    df = spark.range(0, 2000)
    training, validation = prep.random_split(df)
    a = {r.id for r in training.collect()}
    b = {r.id for r in validation.collect()}
    assert not a & b and len(a | b) == 2000
