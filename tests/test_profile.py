from claimwise.operators import profile as pf


def test_variants_differ_only_by_case_or_surrounding_space(spark):
    rows = [("cat1", "A", 5), ("cat1", "a", 1), ("cat1", " A ", 2), ("cat1", "B", 3),
            ("cat2", "Öl", 1), ("cat2", "öl", 1), ("cat2", "A", 1)]
    df = spark.createDataFrame(rows, "column string, value string, rows long")
    got = sorted((r.column, r.value, r.canonical, r.rows) for r in pf.category_variants(df).collect())
    assert got == sorted([("cat1", "A", "A", 5), ("cat1", "a", "A", 1), ("cat1", " A ", "A", 2),
                          ("cat2", "Öl", "ÖL", 1), ("cat2", "öl", "ÖL", 1)])


def test_duplicates_treat_null_and_nan_as_equal(spark):
    nan = float("nan")
    rows = [(1, "A", nan), (1, "A", nan), (1, None, 1.0), (2, "B", 2.0), (3, None, None), (3, None, None)]
    df = spark.createDataFrame(rows, "id long, cat1 string, cont1 double")
    ids = {r.id: (r.copies, r.versions) for r in pf.duplicate_ids(df, "t").collect()}
    assert ids == {1: (3, 2), 3: (2, 1)}
    rep = pf.duplicate_rows(df, "t").first()
    assert (rep.rows, rep.distinct_rows, rep.repeated_rows) == (6, 4, 2)
    nulls = {r.column: (r.nulls, r.nans) for r in pf.null_profile(df, "t").collect()}
    assert nulls == {"id": (0, 0), "cat1": (3, 0), "cont1": (2, 2)}


def test_incomplete_report_splits_reasons(spark):
    rows = [(1, "A", None, 1.0), (2, None, "P", 2.0), (3, "A", "P", None), (4, "A", "P", float("nan")),
            (5, "A", "P", 3.0)]
    df = spark.createDataFrame(rows, "id long, cat1 string, cat109 string, loss double")
    r = pf.incomplete_report(df, "t").first()
    assert (r.rows, r.incomplete_rows, r.excluded_only, r.label_only) == (5, 4, 1, 2)
