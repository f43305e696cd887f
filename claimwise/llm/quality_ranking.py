"""Quality scores learned from preference pairs (Bradley-Terry).

Each pair holds a document labelled good and one labelled poor. The chance
that the good one is preferred is the logistic function of the difference of
their scores, so only feature differences enter the loss. Scores are then
placed on a 0 to 1 scale on which documents above a quantile of all labelled
documents' scores, their share of poor ones, pass.

Every labelled document is learned from. They are dealt into shares of bounded
size, each share is fitted in a task of its own, and the fits are averaged.

Null and empty texts are scored like any other, from features that are all
zero; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.labelled import labelled_measures
from claimwise.llm.text_statistics import RATIOS, text_counts, text_ratios

PASS_SCORE = 0.7
RANK_ACCURACY = 100_000  # the cut is exact up to this many documents, then off by one in so many
_FEATURES = 2 * len(RATIOS)


def features(texts: pa.Array) -> np.ndarray:
    """Text ratios and their square roots, which tell small shares apart."""
    ratios = text_ratios(text_counts(texts))
    return np.hstack([ratios, np.sqrt(ratios)])


@dataclass
class QualityRanking:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    steepness: float

    def standard(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.spread, -8, 8)

    def strength(self, rows: np.ndarray) -> np.ndarray:
        """Bradley-Terry strength: a linear function of standardised features."""
        return self.standard(rows) @ self.weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Strengths on a 0 to 1 scale whose ``PASS_SCORE`` lies at the learned cut."""
        shifted = (self.strength(features(texts)) - self.cut) * self.steepness
        shifted += np.log(PASS_SCORE / (1 - PASS_SCORE))
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def _dealt(rows: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """``count`` rows in random order, each as often as any other, give or take once."""
    return rows[np.concatenate([rng.permutation(len(rows)) for _ in range(-(-count // len(rows)))])[:count]]


def fit_pairs(good: np.ndarray, poor: np.ndarray, pairs: int = 40_000, steps: int = 400,
              penalty: float = 1e-3, seed: int = 3) -> np.ndarray:
    """Weights that minimise the logistic loss over random (good, poor) pairs.

    Every row is in a pair; there are more than ``pairs`` if that takes more.
    """
    rng = np.random.default_rng(seed)
    pairs = max(pairs, len(good), len(poor))
    differences = _dealt(good, pairs, rng) - _dealt(poor, pairs, rng)
    weights, velocity = np.zeros(good.shape[1]), np.zeros(good.shape[1])
    rate = 4 / max(np.mean(np.sum(differences ** 2, axis=1)), 1e-9)
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(differences @ weights, -30, 30)))
        gradient = penalty * weights - differences.T @ lost / pairs
        velocity = 0.9 * velocity - rate * gradient
        weights = weights + velocity
    return weights


def _shares(rows: int, rarer: int, share_rows: int) -> int:
    """How many shares to fit: none much larger than ``share_rows``, unless the rarer label would be missing from some."""
    return max(1, min(-(-rows // share_rows), rarer // 50))


def fit_quality_ranking(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                        share_rows: int = 8000) -> QualityRanking:
    """Learn from all labelled documents that meet ``usable``, about ``share_rows`` of them in a task.

    When only one label occurs there is no pair to learn from and every
    document gets the same passing score.
    """
    rows = labelled_measures(documents, labels, "quality", features, usable)
    column = [F.col("row")[k] for k in range(_FEATURES)]
    count, good, *moments = rows.agg(F.count("*"), F.count_if(F.col("label") == 1), *map(F.avg, column),
                                     *map(F.stddev_pop, column)).first()
    poor = count - good
    if not good or not poor:
        return QualityRanking(np.zeros(_FEATURES), np.ones(_FEATURES), np.zeros(_FEATURES), 0.0, 1.0)
    # Rounded, as the last digits of a sum depend on the order in which rows arrive.
    centre, spread = np.array([float(f"{value:.9g}") for value in moments]).reshape(2, -1)
    model = QualityRanking(centre, np.where(spread > 1e-9, spread, 1.0), np.zeros(_FEATURES), 0.0, 1.0)

    def fitted(share: pa.Table) -> pa.Table:
        label = share["label"].to_numpy()
        standard = model.standard(np.stack(share["row"].to_numpy()))
        order = np.lexsort((*standard.T, label))  # the same fit whatever order the rows arrive in
        label, standard = label[order], standard[order]
        both = len(set(label.tolist())) == 2
        weights = [fit_pairs(standard[label == 1], standard[label == 0])] if both else []
        return pa.table({"n": pa.array([len(label)] * both, pa.int64()), "weights": pa.array(weights, pa.list_(pa.float64()))})

    shares = _shares(count, min(good, poor), share_rows)
    fits = (rows.groupBy(F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(shares)).alias("share"))
            .applyInArrow(fitted, "n long, weights array<double>").collect())
    fits.sort()
    model.weights = np.average([fit["weights"] for fit in fits], axis=0, weights=[fit["n"] for fit in fits])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                strength = model.strength(np.stack(batch.column("row").to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_arrays([pa.array(strength)], ["strength"])

    first_passing = min(poor, count - 1)
    around = F.array(*(F.lit((first_passing + half) / count) for half in (-0.5, 0.5)))
    model.cut = float(np.mean(rows.select("row").mapInArrow(placed, "strength double").agg(
        F.percentile_approx("strength", around, RANK_ACCURACY)).first()[0]))
    return model


def score_quality(documents: DataFrame, model: QualityRanking) -> DataFrame:
    """``doc_id, score`` of every document, from ``doc_id`` and ``text``."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))],
                                             ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def keep_good_documents(documents: DataFrame, model: QualityRanking) -> DataFrame:
    """The documents whose score passes, with all their columns."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column("text")) >= PASS_SCORE))

    return documents.mapInArrow(kept, documents.schema)
