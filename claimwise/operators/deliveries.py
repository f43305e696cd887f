"""Reports over delivered export files: inventory, lateness, resends, column types and id overlap.

All of them aggregate the line table per file; per-file results are small
(one row per file) while the line table is the large input, so each report
is one scan with a partial aggregation per file, plus small follow-up steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.sources import claim_files as cf


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per file: kind, export date, arrival, line counts and header width."""
    c = cf.classified(lines)
    return (c.groupBy("file_name")
            .agg(F.max("received_at").alias("received_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if("is_data").alias("data_lines"),
                 F.count_if("is_empty").alias("empty_lines"),
                 F.count_if("is_header_repeat").alias("header_repeats"),
                 F.max("header_fields").cast("int").alias("header_fields"))
            .select("file_name",
                    cf.file_kind(F.col("file_name")).alias("kind"),
                    cf.export_date(F.col("file_name")).alias("export_date"),
                    "received_at", "lines", "data_lines", "empty_lines", "header_repeats", "header_fields"))


def file_arrivals(lines: DataFrame) -> DataFrame:
    """(file_name, export_date, received_at), one row per file."""
    return (lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
            .withColumn("export_date", cf.export_date(F.col("file_name"))))


def file_lateness(lines: DataFrame) -> DataFrame:
    """Days from export to arrival, and whether a file exported later arrived strictly earlier.

    The earliest arrival among files exported after each date is a suffix
    minimum over export dates; it runs over one row per date (a few hundred
    per year), not per file or line, and joins back by date.
    """
    files = file_arrivals(lines)
    per_date = files.groupBy("export_date").agg(F.min("received_at").alias("_first_arrival"))
    later = Window.orderBy(F.col("export_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    suffix = per_date.select("export_date", F.min("_first_arrival").over(later).alias("_later_first"))
    return (files.join(suffix, "export_date", "left")
            .select("file_name", "export_date", "received_at",
                    F.datediff(F.to_date("received_at"), F.col("export_date")).cast("int").alias("days_late"),
                    F.coalesce(F.col("_later_first") < F.col("received_at"), F.lit(False)).alias("out_of_order")))


def resent_files(lines: DataFrame) -> DataFrame:
    """(file_name, original, lines) for each file that repeats an earlier file line for line.

    Files are fingerprinted by their line count and two independent sums of
    per-line hashes of (line_no, line); files with equal fingerprints are
    candidates, and each candidate is then compared line by line with the
    group's original (earliest arrival, then smallest name) so a hash
    collision can never report a false copy. No file is compared with more
    than that one original.
    """
    keyed = lines.select("file_name", "line_no", "line", "received_at")
    prints = (keyed.groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.max("received_at").alias("received_at"),
                   F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("_h1"),
                   F.sum(F.hash(F.lit("copy"), "line_no", "line").cast("decimal(38,0)")).alias("_h2")))
    first = Window.partitionBy("lines", "_h1", "_h2").orderBy("received_at", "file_name")
    ranked = prints.withColumn("_rank", F.row_number().over(first))
    originals = ranked.filter(F.col("_rank") == 1).select("lines", "_h1", "_h2", F.col("file_name").alias("original"))
    candidates = (ranked.filter(F.col("_rank") > 1)
                  .join(originals, ["lines", "_h1", "_h2"])
                  .select("file_name", "original", "lines"))
    # Line-by-line check of each candidate against its original.
    cand_lines = candidates.join(keyed.select("file_name", "line_no", "line"), "file_name")
    orig_lines = keyed.select(F.col("file_name").alias("original"), "line_no", F.col("line").alias("_orig_line"))
    matched = (cand_lines.join(orig_lines, ["original", "line_no"], "left")
               .groupBy("file_name", "original", "lines")
               .agg(F.count_if(F.col("_orig_line").isNull() | (F.col("_orig_line") != F.col("line"))).alias("_diff")))
    return matched.filter(F.col("_diff") == 0).select("file_name", "original", F.col("lines").cast("bigint"))


# Inferred types, from narrowest to widest.
TYPE_ORDER = ("int", "bigint", "double", "string")


def inferred_types(lines: DataFrame) -> DataFrame:
    """(file_name, position, column_name, inferred_type) for every header field of every file.

    Each data-line field is classified as int, bigint, double or string;
    the column's type is the widest class among its non-empty fields, or
    string when it has none. Missing trailing fields count as empty and
    fields beyond the header are ignored.
    """
    c = cf.classified(lines)
    data = c.filter("is_data").select("file_name", "header_fields", cf.split_fields(F.col("line")).alias("_f"))
    cells = data.select("file_name", F.posexplode(F.col("_f")).alias("_pos", "_v")).filter(
        F.col("_v").isNotNull())
    v = F.col("_v")
    rank = (F.when(cf.is_integer_text(v, "int"), 0)
            .when(cf.is_integer_text(v, "bigint"), 1)
            .when(cf.is_number_text(v), 2)
            .otherwise(3))
    widest = cells.groupBy("file_name", "_pos").agg(F.max(rank).alias("_rank"))
    header = (cf.headers(lines)
              .select("file_name", F.posexplode("header").alias("_pos", "column_name")))
    names = F.array(*[F.lit(t) for t in TYPE_ORDER])
    return (header.join(widest, ["file_name", "_pos"], "left")
            .select("file_name", (F.col("_pos") + 1).cast("int").alias("position"), "column_name",
                    F.coalesce(F.get(names, F.col("_rank")), F.lit("string")).alias("inferred_type")))


def id_overlap(rows: DataFrame, labeled_ids: DataFrame, scoring_ids: DataFrame) -> DataFrame:
    """(file_name, kind, accepted_lines, ids_in_train, ids_in_score) per file with accepted lines.

    Delivered claims should be new; a delivered id already in a claims table
    would be counted twice when deliveries are added to the labeled table.
    The id tables are reduced to distinct ids before the joins, so a
    repeated id never multiplies a line.
    """
    train = labeled_ids.select("id").distinct().withColumn("_in_train", F.lit(True))
    score = scoring_ids.select("id").distinct().withColumn("_in_score", F.lit(True))
    joined = rows.select("file_name", "kind", "id").join(train, "id", "left").join(score, "id", "left")
    return (joined.groupBy("file_name", "kind")
            .agg(F.count(F.lit(1)).alias("accepted_lines"),
                 F.count_if(F.col("_in_train").isNotNull()).alias("ids_in_train"),
                 F.count_if(F.col("_in_score").isNotNull()).alias("ids_in_score")))
