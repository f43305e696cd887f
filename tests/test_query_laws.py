"""Laws that tie the named queries together, checked on the smallest tables."""

import math

import pytest
from pyspark.sql import functions as F

from claimwise.plans import queries


def test_prepared_table_matches_assembled_features(spark, tiny):
    prepared = queries.prepare_features_job(spark, tiny).collect()
    assembled = queries.feature_assemble(spark, tiny).collect()
    assert len(prepared) == len(assembled)
    assert all(len(r.features) == 125 and not any(math.isnan(x) for x in r.features) for r in prepared)
    by_split = {}
    for r in prepared:
        by_split.setdefault(r.split, []).append(r)
    assert set(by_split) == {"training", "validation", "scoring"}
    assert all(r.label is None for r in by_split["scoring"])
    assert all(r.label is not None for r in by_split["training"] + by_split["validation"])
    def key(rows):
        return sorted((r.id, tuple(r.features)) for r in rows)
    assert key(by_split["scoring"]) == key([r for r in assembled if r.source == "score"])
    encoded = sorted((r.source, r.id, tuple(r.codes)) for r in queries.category_encode(spark, tiny).collect())
    assert encoded == sorted((r.source, r.id, tuple(r.features[:111])) for r in assembled)


def test_schema_validation_flags_a_missing_loss(spark, tiny, scratch):
    assert all(r.ok for r in queries.schema_validation(spark, tiny).collect())
    train = spark.read.parquet(f"{tiny}/claims_train.parquet").drop("loss")
    train.write.parquet(f"{scratch}/claims_train.parquet")
    spark.read.parquet(f"{tiny}/claims_score.parquet").write.parquet(f"{scratch}/claims_score.parquet")
    rows = {(r.table_name, r.column): r for r in queries.schema_validation(spark, scratch).collect()}
    assert rows[("claims_train", "loss")].ok is False and rows[("claims_train", "loss")].found_type is None
    with pytest.raises(Exception, match="loss"):
        queries.linear_job(spark, scratch)


def test_chained_model_equals_coefficients_applied_to_features(spark, tiny):
    coef = {r.feature: r.coefficient for r in queries.linear_regression(spark, tiny).collect()}
    names = [r.feature for r in queries.feature_projection(spark, tiny).orderBy("position").collect()]
    chained = {}
    for r in queries.chained_model_fit(spark, tiny).collect():
        chained.setdefault(r.id, set()).add(round(r.prediction, 6))
    for r in queries.feature_assemble(spark, tiny).filter(F.col("source") == "score").collect():
        manual = coef["intercept"] + sum(coef[n] * x for n, x in zip(names, r.features))
        assert round(manual, 6) in chained[r.id] or any(abs(manual - p) <= 1e-6 * max(1, abs(p))
                                                         for p in chained[r.id])


def test_evaluation_agrees_with_scored_rows(spark, tiny):
    scored = queries.score_labeled(spark, tiny).collect()
    metrics = {r.split: r for r in queries.evaluate_saved_model(spark, tiny).collect()}
    for split in ("training", "validation"):
        rows = [r for r in scored if r.split == split]
        mse = sum((r.label - r.prediction) ** 2 for r in rows) / len(rows)
        assert metrics[split].rows == len(rows)
        assert metrics[split].mse == pytest.approx(mse, rel=1e-9)
        assert metrics[split].mae <= metrics[split].rmse
    report = {r.name: r.value for r in queries.run_report(spark, tiny).collect() if r.section == "metrics"}
    assert float(report["validation_mse"]) == pytest.approx(metrics["validation"].mse, rel=1e-9)
