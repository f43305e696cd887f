"""Corpus jobs over a folder of tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import near_duplicates as near
from claimwise.llm import quality_ranking as quality
from claimwise.llm import rule_outliers, token_files, toxicity, vector_search
from claimwise.llm.labelled import id_remainder
from claimwise.llm.lexical_search import search_documents
from claimwise.llm.packing import pack_documents
from claimwise.llm.page_text import extract_pages
from claimwise.llm.piece_dropout import encode_pieces
from claimwise.llm.repeated_lines import drop_repeated_lines
from claimwise.llm.repeated_passages import drop_repeated_passages
from claimwise.session import fresh_workspace
from claimwise.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table; Python workers of a local session find this package where the session found it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return read_table(spark, tables_dir, name)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines kept and dropped per document, with the digest of the text that is left."""
    kept = drop_repeated_lines(corpus_table(spark, tables_dir, "documents"))
    return kept.select("document.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from preference pairs outside the held-out ids."""
    documents = corpus_table(spark, tables_dir, "documents")
    model = quality.fit_quality_ranking(documents, corpus_table(spark, tables_dir, "labels"), id_remainder(4) != 2)
    return quality.score_quality(documents, model).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= quality.PASS_SCORE).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return vector_search.search(corpus_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned outside the held-out ids."""
    documents = corpus_table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity_model(documents, corpus_table(spark, tables_dir, "labels"), id_remainder(5) != 0)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(corpus_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 2048 tokens."""
    return pack_documents(corpus_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 per cent of their two-word shingles."""
    return near.near_duplicates(corpus_table(spark, tables_dir, "documents"), near.Rule(width=2))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids under merge dropout, and whether they decode to its text."""
    return encode_pieces(corpus_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to directly addressable files and read every document back."""
    path = fresh_workspace(spark, "token-files")
    token_files.write_token_files(corpus_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    documents = corpus_table(spark, tables_dir, "documents")
    model = rule_outliers.fit_outlier_model(documents, corpus_table(spark, tables_dir, "labels"))
    return rule_outliers.judge_documents(documents, model)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find benchmark text in a corpus."""
    return search_documents(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed per document because an earlier one holds the passage, with the digest of what is left."""
    kept = drop_repeated_passages(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("document.doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
