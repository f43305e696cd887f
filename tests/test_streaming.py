import glob
import os

from pyspark.sql import functions as F

from claimwise.sources import claim_files as cf
from claimwise.streaming import deliveries as sd
from tests.test_claim_files import make_lines


def drop_files(lines, landing, names):
    for name in names:
        lines.filter(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)


def run_legs(spark, lines, batch_fn, root, legs):
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    for names in legs:
        drop_files(lines, landing, names)
        sd.start(sd.lines_stream(spark, landing, 1), batch_fn, checkpoint).awaitTermination()
    return checkpoint


def file_order(lines):
    files = lines.groupBy("file_name").agg(F.max("received_at").alias("t")).orderBy("t", "file_name")
    return [r.file_name for r in files.collect()]


def key_rows(df):
    return sorted((r.file_name, r.line_no, r.id, tuple(r.cats), r.loss if r.loss == r.loss else "nan")
                  for r in df.collect())


def test_ingest_stream_matches_batch_ingest_across_a_restart(spark, scratch):
    lines = make_lines(spark)
    names = file_order(lines)
    out = f"{scratch}/ingest"
    checkpoint = run_legs(spark, lines, sd.ingest_batch(out), scratch, [names[:1], names[1:]])
    batch = cf.accepted(cf.parsed_lines(lines))
    assert key_rows(sd.read_ingested(spark, out)) == key_rows(batch)
    # Replaying the last batch (as after a stop before its commit) writes the same rows once.
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    sd.start(sd.lines_stream(spark, f"{scratch}/landing", 1), sd.ingest_batch(out), checkpoint).awaitTermination()
    assert key_rows(sd.read_ingested(spark, out)) == key_rows(batch)


def test_running_counts_and_intake_equal_batch_totals(spark, scratch):
    lines = make_lines(spark)
    names = file_order(lines)
    run_legs(spark, lines, sd.category_counts_batch(f"{scratch}/counts"), f"{scratch}/c",
             [names[:2], names[2:]])
    counts = {(r.column, r.value): r.rows for r in sd.read_totals(spark, f"{scratch}/counts", sd.COUNTS_SCHEMA).collect()}
    rows = cf.accepted(cf.parsed_lines(lines)).collect()
    expected = {}
    for r in rows:
        for i, v in enumerate(r.cats):
            if v is not None:
                expected[(f"cat{i + 1}", v)] = expected.get((f"cat{i + 1}", v), 0) + 1
    assert counts == expected

    run_legs(spark, lines, sd.intake_batch(f"{scratch}/intake"), f"{scratch}/i", [names[:1], names[1:]])
    intake = {(str(r.export_date), r.kind): (r.files, r.accepted_lines, r.rejected_lines)
              for r in sd.read_totals(spark, f"{scratch}/intake", sd.INTAKE_SCHEMA).collect()}
    assert intake == {("2026-03-20", "labeled"): (1, 4, 4), ("2026-03-22", "open"): (2, 4, 0)}
