"""Quality rules with an isolation forest over the rule statistics.

Two fixed rules reject a document outright: fewer than ten words, or more than
a fifth of its words inside five-word passages that the document repeats. The
rest is judged by an isolation forest: trees of random splits, grown on the
statistics of documents labelled good, in which an unusual document ends up
alone after few splits. The anomaly score above which a document is rejected
is the one that keeps a chosen share of the good labelled documents.

Null and empty texts have no words and fail the first rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.labelled import labelled_measures
from claimwise.llm.text_statistics import COUNTS, RATIOS, text_counts, text_ratios

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
TREES, TREE_ROWS = 150, 256
RANK_ACCURACY = 100_000  # the cut is exact up to this many documents, then off by one in so many
REPORTED = COUNTS[:5]
JUDGED = [RATIOS.index(name) for name in
          ("word_length", "symbols", "duplicate_lines", "upper_case", "marks", "distinct_words")]


def _mean_depth(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search in a binary tree of ``n`` values."""
    n = np.maximum(np.asarray(n, dtype=np.float64), 2)
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Trees as flat arrays: split feature (-1 in leaves), split value, first child, depth of a leaf."""

    feature: np.ndarray
    value: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    height: int
    scale: float
    cut: float = 1.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score in (0, 1): near 1 for rows that random splits isolate early."""
        total = np.zeros(len(rows))
        at_row = np.arange(len(rows))
        for tree in range(len(self.feature)):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.height):
                feature = self.feature[tree, node]
                right = rows[at_row, np.maximum(feature, 0)] >= self.value[tree, node]
                node = np.where(feature < 0, node, self.child[tree, node] + right)
            total += self.depth[tree, node]
        return 2.0 ** (-total / len(self.feature) / self.scale)


def grow_forest(rows: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, margin: float = 0.5,
                seed: int = 5) -> IsolationForest:
    """Grow trees on random subsamples, each split at a random value of a random feature.

    Splits are drawn from the members' range widened by ``margin`` of it on
    both sides, so that values beyond all that was learned are cut off early.
    """
    rng = np.random.default_rng(seed)
    size = min(sample, len(rows))
    height = max(1, int(np.ceil(np.log2(max(size, 2)))))
    nodes = 2 ** (height + 1)
    feature = np.full((trees, nodes), -1)
    value, depth = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    child = np.zeros((trees, nodes), dtype=np.int64)
    for tree in range(trees):
        open_nodes, free = [(0, rng.choice(len(rows), size, replace=False), 0)], 1
        while open_nodes:
            node, members, level = open_nodes.pop()
            low, high = (rows[members].min(axis=0), rows[members].max(axis=0)) if len(members) > 1 else (0, 0)
            varying = np.flatnonzero(np.greater(high, low))
            if level == height or not len(varying):
                depth[tree, node] = level + (_mean_depth(len(members)) if len(members) > 1 else 0)
                continue
            pick = rng.choice(varying)
            beyond = margin * (high[pick] - low[pick])
            split = rng.uniform(low[pick] - beyond, high[pick] + beyond)
            right = rows[members, pick] >= split
            feature[tree, node], value[tree, node], child[tree, node] = pick, split, free
            open_nodes += [(free, members[~right], level + 1), (free + 1, members[right], level + 1)]
            free += 2
    return IsolationForest(feature, value, child, depth, height, float(_mean_depth(size)))


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The fixed rules: too few words, or too many inside repeated passages."""
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]))


def _judged_or_failed(texts: pa.Array) -> np.ndarray:
    """The statistics that the forest judges, after a 1 for texts that the fixed rules reject."""
    counts = text_counts(texts)
    return np.column_stack([base_failed(counts), text_ratios(counts)[:, JUDGED]])


def fit_outlier_model(documents: DataFrame, labels: DataFrame, kept_share: float = 0.998) -> IsolationForest:
    """Grow the forest on labelled good documents and calibrate its cut on them.

    Half of all good ones are there to grow the trees. An isolation tree takes
    ``TREE_ROWS`` of them by definition, so the driver gets no more than all
    trees take together. The cut is the score that keeps ``kept_share`` of the
    whole other half. Without good labelled documents every score passes.
    """
    good = (labelled_measures(documents, labels, "quality", _judged_or_failed).where("label = 1 and row[0] = 0")
            .select(F.xxhash64(F.lit(11), "doc_id").alias("place"), F.slice("row", 2, len(JUDGED)).alias("row")))
    growing = F.col("place") % 2 == 0
    drawn = good.where(growing).orderBy("place", "row").limit(TREES * TREE_ROWS).select("row").collect()
    if len(drawn) < 2:
        return grow_forest(np.zeros((4, len(JUDGED))), trees=1)
    forest = grow_forest(np.array([row["row"] for row in drawn]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.stack(batch.column("row").to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([pa.array(forest.score(rows))], ["anomaly"])

    cut = (good.where(~growing).select("row").mapInArrow(scored, "anomaly double")
           .agg(F.percentile_approx("anomaly", kept_share, RANK_ACCURACY)).first()[0])
    forest.cut = 1.0 if cut is None else float(cut)
    return forest


def judge_documents(documents: DataFrame, model: IsolationForest) -> DataFrame:
    """Rule statistics, anomaly score and verdict of every document, from ``doc_id`` and ``text``."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, " + ", ".join(f"{name} long" for name in REPORTED)
              + ", base_failed boolean, anomaly double, kept boolean")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_counts(batch.column("text"))
            failed, anomaly = base_failed(counts), model.score(text_ratios(counts)[:, JUDGED])
            columns = [batch.column("doc_id"), *(pa.array(counts[name]) for name in REPORTED),
                       pa.array(failed), pa.array(anomaly), pa.array(~failed & (anomaly <= model.cut))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *REPORTED, "base_failed", "anomaly", "kept"])

    return documents.select("doc_id", "text").mapInArrow(judged, schema)
