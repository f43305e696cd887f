"""Removing lines that an earlier document already holds.

Documents are taken in batches of ascending id. The distinct line hashes of
all earlier batches are kept as runs: tables hashed and sorted by line hash,
in levels. A new batch is merge-joined with the runs; what no run holds forms a
new run of level 0, and as soon as a level has ``fan_in`` runs they are
compacted into one run of the next level. So each hash is rewritten only
logarithmically often, however many batches follow.

Only DataFrame functions are used. Lines are compared by a key: white space
stripped at both ends and A-Z folded to a-z. Short keys never count as
repeats. A null or empty text is one empty line. Rows with the same id are one
document; a row without an id neither loses lines nor makes others lose any.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.staging import staged
from claimwise.session import fresh_workspace

# Lines of all runs that share a bucket. Few lines make few files, as a file costs more than what it holds then.
LINES_PER_BUCKET = 500_000
BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without outer white space, A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    plain = F.length(bare) == F.octet_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


@dataclass
class LineRuns:
    """Disjoint runs of line hashes ``h1, h2`` by level, each a bucketed and sorted table."""

    spark: SparkSession
    buckets: int
    fan_in: int = 3
    levels: list[list[str]] = field(default_factory=list)
    tables: list[str] = field(default_factory=list)

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        # No more tasks than buckets write, so a run is a few large files however finely its rows are dealt.
        (rows.repartition(self.buckets, "h1", "h2").coalesce(self.buckets)
         .write.option("path", fresh_workspace(self.spark, "line-run"))
         .bucketBy(self.buckets, "h1", "h2").sortBy("h1", "h2").saveAsTable(name))
        self.tables.append(name)
        return name

    def add(self, batch: DataFrame) -> DataFrame:
        """The rows of ``batch`` that no run holds; they become a run of level 0."""
        new = batch
        for name in (name for level in self.levels for name in level):
            new = new.join(self.spark.table(name).select("h1", "h2"), ["h1", "h2"], "left_anti")
        name = self._write(new)
        self._place(0, name)
        return self.spark.table(name)

    def _place(self, level: int, name: str) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fan_in:
            merged = reduce(DataFrame.unionAll, [self.spark.table(run).select("h1", "h2") for run in self.levels[level]])
            self.levels[level] = []
            self._place(level + 1, self._write(merged))

    def forget(self) -> None:
        """Drop the catalog entries; the files stay in the shared folder."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, part, body, at, h1, h2``: every line long enough to count, by the hash of its key."""
    text = F.coalesce("text", F.lit(""))
    lines = documents.where("doc_id is not null").select(
        "doc_id", "part", F.xxhash64("text").alias("body"), F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
    keys = lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    return keys.select("doc_id", "part", "body", "at",
                       F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def _with_part(documents: DataFrame, batches: int) -> DataFrame:
    """Number the batches: ranges of ascending ids with about as many documents each."""
    cuts = documents.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01) if batches > 1 else []
    return documents.withColumn("part", reduce(
        lambda part, cut: part + (F.col("doc_id") > F.lit(int(cut))).cast("int"), cuts, F.lit(0)))


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """``document, n_lines, n_dropped, kept_text`` for every row of ``documents``.

    Of the lines whose key has at least ``min_chars`` characters and occurs in
    two or more documents, only those of the smallest id stay in ``kept_text``.
    ``document`` is the whole row as it came, whatever its columns are named.
    """
    spark = documents.sparkSession
    numbered = _with_part(documents.select(F.col("doc_id").cast("long"), "text"), batches)
    own = staged(_lines(numbered, min_chars).groupBy("part", "h1", "h2")
                 .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "batch-lines")
    runs = LineRuns(spark, own.count() // LINES_PER_BUCKET + 1)
    repeats = []
    for part in range(batches):
        batch = own.where(F.col("part") == part)
        new = runs.add(batch)
        # A line of an earlier batch goes everywhere; a new one stays in the first document that has it.
        known = batch.join(new.select("h1", "h2"), ["h1", "h2"], "left_anti").withColumn("first", F.lit(None).cast("long"))
        repeats.append(staged(known.unionByName(new.where("first < last")).select("part", "h1", "h2", "first"),
                              "repeated-lines"))
    runs.forget()
    lost = (_lines(numbered, min_chars).join(reduce(DataFrame.unionAll, repeats), ["part", "h1", "h2"])
            .where("first is null or first <> doc_id")
            .groupBy(F.col("doc_id").alias("id"), "body").agg(F.collect_set("at").alias("lost")))
    whole = documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"),
                             F.xxhash64("text").alias("body"), F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "lost"), lambda at: F.get("lines", at))
    return whole.join(lost, ["id", "body"], "left").select(
        "document", F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("lost").isNull(), 0).otherwise(F.size("lost")).cast("long").alias("n_dropped"),
        F.when(F.col("lost").isNull(), F.array_join("lines", "\n")).otherwise(F.array_join(kept, "\n")).alias("kept_text"))
