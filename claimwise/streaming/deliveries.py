"""Structured Streaming over delivered export files as they land.

The landing folder receives each delivered file's lines as Parquet drops
with the line-table schema ``(file_name, line_no, line, received_at)``, one
drop never splitting a file. A file stream source reads the drops in arrival
order and every micro-batch is parsed with the batch parser, so a line is
accepted or rejected exactly as the batch ingest would.

Exactly-once: the source's offsets and the commit log live in the
checkpoint folder, and every sink below writes its micro-batch output to a
folder named after the batch id with overwrite. A batch that is replayed
after a stop rewrites the same folder with the same rows, so nothing is
lost or doubled. Running totals are kept as one snapshot per batch id,
each computed from the previous snapshot plus the batch's partial counts;
readers take the newest snapshot.
"""

from __future__ import annotations

from typing import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from claimwise.plans.jobs import with_unknown_codes
from claimwise.sources import claim_files as cf
from claimwise.sources.tables import CAT_COLUMNS, CONT_COLUMNS

BATCH = "batch_id"


def lines_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The landing folder as a stream of line rows, oldest drops first, so many drops a micro-batch at most."""
    return (spark.readStream.schema(cf.LINES_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def start(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint_dir: str,
          available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Run ``batch_fn`` on every micro-batch, with progress kept in ``checkpoint_dir``."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema + f", {BATCH} int")


# Ingest -------------------------------------------------------------------

def ingest_batch(output_dir: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch sink: accepted rows, labeled and open claims tables, and quarantine."""
    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.transform(cf.parsed_lines).persist()
        try:
            rows = cf.accepted(parsed)
            _write_batch(rows, f"{output_dir}/accepted", batch_id)
            _write_batch(cf.as_claims_table(rows.filter(F.col("kind") == "labeled"), True),
                         f"{output_dir}/labeled", batch_id)
            _write_batch(cf.as_claims_table(rows.filter(F.col("kind") == "open"), False),
                         f"{output_dir}/open", batch_id)
            _write_batch(cf.rejected(parsed), f"{output_dir}/quarantine", batch_id)
        finally:
            parsed.unpersist()
    return run


ACCEPTED_SCHEMA = ("file_name string, line_no int, received_at timestamp_ntz, id bigint, "
                   "cats array<string>, conts array<double>, loss double, kind string")


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every accepted line ingested so far."""
    return _read_batches(spark, f"{output_dir}/accepted", ACCEPTED_SCHEMA).drop(BATCH)


# Running totals -------------------------------------------------------------

def _snapshot_batch(output_dir: str, partial: Callable[[DataFrame], DataFrame], keys: list[str],
                    measures: list[str], schema: str) -> Callable[[DataFrame, int], None]:
    def previous_totals(spark: SparkSession, batch_id: int) -> DataFrame | None:
        # Batch ids follow each other, so the newest earlier snapshot is
        # normally the one just before; the folder is listed only otherwise.
        try:
            return spark.read.parquet(f"{output_dir}/totals/{BATCH}={batch_id - 1}")
        except AnalysisException:
            pass
        snapshots = _read_batches(spark, f"{output_dir}/totals", schema)
        last = snapshots.filter(F.col(BATCH) < batch_id).agg(F.max(BATCH)).first()[0]
        return None if last is None else snapshots.filter(F.col(BATCH) == last).drop(BATCH)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = partial(batch)
        previous = previous_totals(spark, batch_id) if batch_id > 0 else None
        combined = fresh if previous is None else previous.select(*fresh.columns).unionByName(fresh)
        totals = combined.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
        _write_batch(totals, f"{output_dir}/totals", batch_id)
    return run


def read_totals(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """The newest totals snapshot."""
    snapshots = _read_batches(spark, f"{output_dir}/totals", schema)
    newest = snapshots.agg(F.max(BATCH).alias("_newest"))
    return snapshots.join(newest, F.col(BATCH) == F.col("_newest")).drop(BATCH, "_newest")


COUNTS_SCHEMA = "column string, value string, rows bigint"


def category_count_partial(batch: DataFrame) -> DataFrame:
    """(column, value, rows) over the accepted lines of a batch, every cat column."""
    rows = cf.accepted(cf.parsed_lines(batch))
    pairs = [x for i, c in enumerate(CAT_COLUMNS) for x in (F.lit(c), F.col("cats").getItem(i))]
    return (rows.select(F.explode(F.create_map(*pairs)).alias("column", "value"))
            .filter(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))


def category_counts_batch(output_dir: str) -> Callable[[DataFrame, int], None]:
    return _snapshot_batch(output_dir, category_count_partial, ["column", "value"], ["rows"], COUNTS_SCHEMA)


INTAKE_SCHEMA = "export_date date, kind string, files bigint, accepted_lines bigint, rejected_lines bigint"


def intake_partial(batch: DataFrame) -> DataFrame:
    """(export_date, kind, files, accepted_lines, rejected_lines) of a batch."""
    files = (batch.filter(F.col("line_no") == 1)
             .select(cf.export_date(F.col("file_name")).alias("export_date"),
                     cf.file_kind(F.col("file_name")).alias("kind"),
                     F.lit(1).alias("files"), F.lit(0).alias("accepted_lines"), F.lit(0).alias("rejected_lines")))
    lines = (cf.parsed_lines(batch)
             .select("export_date", "kind", F.lit(0).alias("files"),
                     F.col("reason").isNull().cast("int").alias("accepted_lines"),
                     F.col("reason").isNotNull().cast("int").alias("rejected_lines")))
    return (files.unionByName(lines).groupBy("export_date", "kind")
            .agg(F.sum("files").alias("files"), F.sum("accepted_lines").alias("accepted_lines"),
                 F.sum("rejected_lines").alias("rejected_lines")))


def intake_batch(output_dir: str) -> Callable[[DataFrame, int], None]:
    return _snapshot_batch(output_dir, intake_partial, ["export_date", "kind"],
                           ["files", "accepted_lines", "rejected_lines"], INTAKE_SCHEMA)


# Scoring --------------------------------------------------------------------

def score_open_lines(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """(file_name, line_no, id, loss) for complete accepted lines of open-claim files."""
    rows = cf.complete_rows(cf.accepted(parsed).filter(F.col("kind") == "open"))
    keyed = rows.select("file_name", "line_no", "id",
                        *[F.col("cats").getItem(i).alias(c) for i, c in enumerate(CAT_COLUMNS)],
                        *[F.col("conts").getItem(i).alias(c) for i, c in enumerate(CONT_COLUMNS)])
    return (model.transform(keyed)
            .select("file_name", "line_no", F.col("id").cast("bigint"), F.col("prediction").alias("loss")))


def score_batch(model_path: str, output_dir: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch sink: predictions for open claims and quarantine of rejected lines."""
    model = with_unknown_codes(PipelineModel.load(model_path))

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.transform(cf.parsed_lines).persist()
        try:
            _write_batch(score_open_lines(model, parsed), f"{output_dir}/predictions", batch_id)
            _write_batch(cf.rejected(parsed), f"{output_dir}/quarantine", batch_id)
        finally:
            parsed.unpersist()
    return run


PREDICTIONS_SCHEMA = "file_name string, line_no int, id bigint, loss double"


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    return _read_batches(spark, f"{output_dir}/predictions", PREDICTIONS_SCHEMA).drop(BATCH)
