"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as
``(spark, docs, sf_dir)``, and returns a DataFrame. Stages but the last return
the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import near_duplicates, quality_ranking, toxicity
from claimwise.llm.labelled import id_remainder
from claimwise.llm.packing import pack_documents
from claimwise.llm.queries import tokenizer_file
from claimwise.llm.repeated_lines import BLANKS, drop_repeated_lines
from claimwise.llm.staging import staged
from claimwise.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking lets pass."""
    labels = read_table(spark, sf_dir, "labels")
    return quality_ranking.keep_good_documents(
        docs, quality_ranking.fit_quality_ranking(docs, labels, id_remainder(4) != 2))


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a toxic passage."""
    labels = read_table(spark, sf_dir, "labels")
    return toxicity.keep_harmless_documents(docs, toxicity.fit_toxicity_model(docs, labels, id_remainder(5) != 0))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the lines that an earlier one holds; ``n_chars`` follows the text. Those without text left go."""
    changed = {"text": F.col("kept_text").alias("text"), "n_chars": F.length("kept_text").cast("long").alias("n_chars")}
    return (drop_repeated_lines(docs).where(F.btrim("kept_text", F.lit(BLANKS)) != "")
            .select(*(changed.get(name, F.col(f"document.`{name}`")) for name in docs.columns)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares 80 per cent of its pairs of words, the one with the smallest id.

    Rows are compared by their texts alone, so those that merely share an id, or have none, all stay.
    """
    rows = staged(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered-rows")
    groups = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"),
                                             near_duplicates.Rule(width=2))
    ids = rows.select("row", F.col("document.doc_id").alias("id"))
    first = (groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("row")))
    return rows.join(first, "row", "left_semi").select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The kept documents' tokens, placed in sequences of 2048.

    Workers that served the other stages stay alive, so they remember fewer words than packing alone would.
    """
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), remembered=100_000)


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
