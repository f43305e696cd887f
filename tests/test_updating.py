"""Tables and models brought up to date with delivered files, and what a stop leaves behind."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.plans import queries, updating
from claimwise.plans.editions import Editions
from claimwise.sources import claim_files as cf
from claimwise.sources.tables import CAT_COLUMNS, CONT_COLUMNS, read_table


def _expected_versions(spark, tiny):
    """Newest accepted line per id, worked out row by row."""
    newest = {}
    for r in queries.csv_ingest_job(spark, tiny).collect():
        date = r.file_name.split("_")[2]
        version = (date, r.received_at, r.file_name.encode(), r.line_no)
        if r.id not in newest or version > newest[r.id][0]:
            table = "claims_train" if r.file_name.startswith("claims_labeled_") else "claims_score"
            newest[r.id] = (version, (table, r.id, *map(str, (r.cats, r.conts, r.loss))))
    return {row for _, row in newest.values()}


def _rows(df):
    return [(r.table_name, r.id, *map(str, (r.cats, r.conts, r.loss))) for r in df.collect()]


def test_every_delivered_claim_stands_once_in_its_newest_version(spark, tiny):
    merged = queries.merge_deliveries_job(spark, tiny)
    found, newest = _rows(merged), _expected_versions(spark, tiny)
    assert len(newest) > 10
    delivered = {row[1] for row in newest}
    assert sorted(row for row in found if row[1] in delivered) == sorted(newest)
    for name in ("claims_train", "claims_score"):
        kept = read_table(spark, tiny, name).where(~F.col("id").isin(list(delivered)))
        assert kept.count() == sum(row[0] == name and row[1] not in delivered for row in found)


def test_newest_version_replaces_both_tables_and_merging_again_changes_nothing(spark):
    """Made-up claims 1 to 4; claim 2 was open and gets a loss, claim 3 is delivered twice."""
    header = ",".join(["id", *CAT_COLUMNS, *CONT_COLUMNS])

    def line(claim, code, loss=""):
        return ",".join([str(claim), *[code] * 116, *["0.5"] * 14, *([loss] if loss else [])])

    files = [("claims_labeled_20260102_1.csv", f"{header},loss", [line(2, "N", "7.5"), line(3, "late", "1")], 5),
             ("claims_open_20260103_1.csv", header, [line(3, "new"), line(3, "newer"), "broken"], 4)]
    lines = spark.createDataFrame([(name, k, text, day) for name, first, rest, day in files for k, text in enumerate([first, *rest], 1)],
                                  "file_name string, line_no int, line string, day int").select(
        "file_name", "line_no", "line", F.expr("make_timestamp_ntz(2026, 1, day, 0, 0, 0)").alias("received_at"))

    def table(claims, *more):
        return spark.createDataFrame([(k, *["O"] * 116, *[0.1] * 14, *more) for k in claims],
                                     ", ".join(["id long", *[f"{c} string" for c in CAT_COLUMNS], *[f"{c} double" for c in CONT_COLUMNS],
                                                *["loss double"] * len(more)]))

    newest = updating.newest_lines(cf.parsed_lines(lines))
    train, score = table([1, 1, 3], 9.0), table([2, 4])
    for _ in range(2):
        train, score = updating.merge_deliveries(train, score, newest)
        assert sorted((r.id, r.cat1, r.loss) for r in train.collect()) == [(1, "O", 9.0), (1, "O", 9.0), (2, "N", 7.5)]
        assert sorted((r.id, r.cat1) for r in score.collect()) == [(3, "newer"), (4, "O")]


def test_a_stop_between_the_tables_leaves_the_old_ones(spark, tiny, scratch, monkeypatch):
    tables = Editions(spark, f"{scratch}/tables")
    given = [read_table(spark, tiny, name) for name in ("claims_train", "claims_score", "claim_files")]
    before = updating.publish_merged(tables, *given)
    count, merge = read_table(spark, before, "claims_score").count(), updating.merge_deliveries

    def stops_at_the_second(*args) -> tuple[DataFrame, DataFrame]:
        train, score = merge(*args)
        return train, score.withColumn("cat1", F.raise_error(F.lit("stopped")))

    monkeypatch.setattr(updating, "merge_deliveries", stops_at_the_second)
    with pytest.raises(Exception, match="stopped"):
        updating.publish_merged(tables, *given)
    assert tables.current() == before and read_table(spark, before, "claims_score").count() == count
    monkeypatch.undo()
    after = updating.publish_merged(tables, *given)
    assert tables.current() == after != before


def test_the_better_model_is_kept(spark, data_root):
    tiny = f"{data_root}/sf0.01"
    found = {r.model: r for r in queries.model_refresh_job(spark, tiny).collect()}
    assert set(found) == {"saved", "retrained"} and found["saved"].rows == found["retrained"].rows > 0
    assert found["retrained"].kept == (found["retrained"].rmse < found["saved"].rmse) != found["saved"].kept
    assert all(r.mae <= r.rmse for r in found.values())

    models = queries._editions(spark, tiny, "refreshed-linear")
    first = models.current()
    assert PipelineModel.load(f"{first}/model").stages
    given = [read_table(spark, tiny, name) for name in ("claims_train", "claims_score", "claim_files")]
    # The same data again: once the retrained model is the saved one, both are equal and it stays.
    again = updating.refresh_model(models, *given, "linear", f"{first}/retrained/model")
    assert [r.model for r in again.comparison.where("kept").collect()] == ["saved"]
    assert again.predictions.count() == queries.split_counts(spark, tiny).where("set = 'scoring'").first().rows
    # Without unseen deliveries there is nothing to judge on.
    none = updating.refresh_model(models, *given[:2], given[2].limit(0), "linear")
    assert [(r.model, r.rows, r.rmse) for r in none.comparison.where("kept").collect()] == [("saved", 0, None)]


def test_backtest_covers_every_complete_delivered_claim(spark, tiny):
    found = queries.delivered_claims_backtest(spark, tiny).collect()
    rows = cf.complete_rows(cf.accepted(cf.parsed_lines(read_table(spark, tiny, "claim_files"))).where("kind = 'labeled'"))
    expected = rows.groupBy(cf.export_date(F.col("file_name")).alias("day")).count().collect()
    assert {r.export_date: r.rows for r in found} == {r["day"]: r["count"] for r in expected}
    assert all(r.mae <= r.rmse * (1 + 1e-9) for r in found)
