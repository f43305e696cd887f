"""Approximate profiles stay within their stated error of exact answers computed here."""

import bisect
import math
import os

import pyarrow.parquet as pq
import pytest

from claimwise.plans import queries
from claimwise.sources.tables import CAT_COLUMNS, CONT_COLUMNS


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def complete_train(folder):
    df = pq.read_table(f"{folder}/claims_train.parquet").to_pandas()
    return df.dropna()


def test_distinct_estimates_within_tolerance(spark, folder):
    train = pq.read_table(f"{folder}/claims_train.parquet").to_pandas()
    score = pq.read_table(f"{folder}/claims_score.parquet").to_pandas()
    got = {r.column: r.approx_distinct for r in queries.approx_category_cardinality(spark, folder).collect()}
    assert set(got) == set(CAT_COLUMNS)
    for c in CAT_COLUMNS:
        exact = len(set(train[c].dropna().astype(str)) | set(score[c].dropna().astype(str)))
        assert abs(got[c] - exact) <= 0.2 * exact + 2


def check_rank(values, probability, value):
    n = len(values)
    lo = bisect.bisect_left(values, value)
    hi = bisect.bisect_right(values, value)
    target = probability * n
    slack = 0.001 * n + 1
    assert lo - slack <= target <= hi + slack


def test_quantiles_within_rank_error(spark, folder):
    train = complete_train(folder)
    if train.empty:
        pytest.skip("no complete labeled rows")
    rows = queries.approx_feature_quantiles(spark, folder).collect()
    for c in CONT_COLUMNS:
        values = sorted(train[c].tolist())
        mine = sorted((r.probability, r.value) for r in rows if r.column == c)
        assert [v for _, v in mine] == sorted(v for _, v in mine)
        for p, v in mine:
            check_rank(values, p, v)
    losses = sorted(float(x) for x in train["loss"])
    for r in queries.approx_loss_quantiles(spark, folder).collect():
        assert not math.isnan(r.value)
        check_rank(losses, r.probability, r.value)
