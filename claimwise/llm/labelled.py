"""Labelled documents for fitting classifiers: measures of all of them, or texts of a bounded, repeatable sample."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.staging import staged


def _marks(labels: DataFrame, label: str, usable: Column | None) -> DataFrame:
    marks = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        marks = marks.where(usable)
    return marks.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))


def labelled_measures(documents: DataFrame, labels: DataFrame, label: str, measure: Callable[[pa.Array], np.ndarray],
                      usable: Column | None = None) -> DataFrame:
    """``doc_id, label, row`` of every labelled document, where ``row`` holds the numbers that ``measure`` gives its text.

    Ids and labels count as in ``labelled_sample``. Texts are measured where
    they are read, so only the numbers are moved to their labels.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(rows), pa.list_(pa.float64()))],
                                             ["doc_id", "row"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text")
    rows = (texts if usable is None else texts.where(usable)).mapInArrow(measured, f"doc_id {kind}, row array<double>")
    return staged(rows.join(_marks(labels, label, usable), "doc_id").select("doc_id", "label", "row"), "labelled-measures")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    usable: Column | None = None, salt: int = 11) -> DataFrame:
    """``doc_id, text, label`` of at most ``max_rows`` labelled ids, chosen by a hash of the id.

    Rows whose id or label is null take no part; an id labelled more than
    once counts with its smallest label. ``usable`` is a condition on
    ``doc_id`` that a row must meet to be learned from.
    """
    marks = _marks(labels, label, usable).orderBy(F.xxhash64(F.lit(salt), "doc_id"), "doc_id").limit(max_rows)
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(marks), "doc_id"))  # never more than max_rows rows


def id_remainder(modulus: int) -> Column:
    """crc32 of the document id's decimal text modulo ``modulus``: a stable hold-out split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus
