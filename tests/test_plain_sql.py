"""The named queries agree with their plain-SQL statements run in DuckDB."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from claimwise.plans import queries as q
from claimwise.plans import plain_sql as R

PAIRS = {
    "drop_incomplete": R.DROP_INCOMPLETE_SQL,
    "metric_mse": R.METRIC_MSE_SQL,
    "metric_rmse": R.METRIC_RMSE_SQL,
    "metric_mae": R.METRIC_MAE_SQL,
    "metric_r2": R.METRIC_R2_SQL,
    "metric_explained_variance": R.METRIC_EXPLAINED_VARIANCE_SQL,
    "label_summary": R.LABEL_SUMMARY_SQL,
    "null_profile": R.NULL_PROFILE_SQL,
    "incomplete_row_report": R.INCOMPLETE_ROW_REPORT_SQL,
    "duplicate_row_report": R.DUPLICATE_ROW_REPORT_SQL,
    "duplicate_id_report": R.DUPLICATE_ID_REPORT_SQL,
    "category_union": R.CATEGORY_UNION_SQL,
    "category_vocabulary": R.CATEGORY_VOCABULARY_SQL,
    "cardinality_check": R.CARDINALITY_CHECK_SQL,
    "unseen_category_check": R.UNSEEN_CATEGORY_CHECK_SQL,
    "feature_summary": R.FEATURE_SUMMARY_SQL,
    "file_lateness": R.FILE_LATENESS_SQL,
    "resent_file_report": R.RESENT_FILE_REPORT_SQL,
    "feature_correlation": R.FEATURE_CORRELATION_SQL,
    "category_loss_profile": R.CATEGORY_LOSS_PROFILE_SQL,
}


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of(values):
    return Counter(tuple(norm(x) for x in r) for r in values)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("claims_train", "claims_score", "claim_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, folder, duck, name):
    got = getattr(q, name)(spark, folder)
    expected = duck.execute(PAIRS[name]).fetchall()
    actual = [tuple(r) for r in got.collect()]
    assert rows_of(actual) == rows_of(expected)
