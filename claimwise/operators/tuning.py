"""K-fold cross-validation and grid search over a preset's candidates.

Folds come from the ``fold`` column (a hash of the claim id), so every run
and every partitioning holds out the same rows. Each (candidate, fold) fit
is an ordinary distributed fit; several of them run at once from a thread
pool (which several searches may share), to keep a cluster busy when single
fits are short. Only the
per-fold scores, a few numbers per fit, come back to the driver.
"""

from __future__ import annotations

from concurrent.futures import Executor
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.metrics import rmse_expr
from claimwise.operators.models import Preset

FOLD_SCORES = T.StructType([
    T.StructField("candidate", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("held_out_rows", T.LongType()),
    T.StructField("rmse", T.DoubleType()),
])

CANDIDATE_SCORES = T.StructType([
    T.StructField("candidate", T.IntegerType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("mean_rmse", T.DoubleType()),
    T.StructField("best", T.BooleanType()),
])


@dataclass
class TuningResult:
    preset: Preset
    candidates: list[dict[str, Any]]
    fold_scores: list[tuple[int, int, int, float]]
    mean_scores: list[float]
    best_index: int
    best_model: Any

    @property
    def best_params(self) -> dict[str, Any]:
        return self.candidates[self.best_index]

    def fold_scores_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.fold_scores, FOLD_SCORES)

    def candidate_rows(self) -> list[tuple]:
        return [(i, {k: str(v) for k, v in c.items()}, self.mean_scores[i], i == self.best_index)
                for i, c in enumerate(self.candidates)]


def _score_fold(preset: Preset, candidate: dict[str, Any], data: DataFrame, fold: int) -> tuple[int, float]:
    model = preset.estimator(**candidate).fit(data.filter(F.col("fold") != fold))
    held_out = model.transform(data.filter(F.col("fold") == fold))
    row = held_out.agg(F.count(F.lit(1)).alias("n"), rmse_expr().alias("rmse")).first()
    return int(row["n"]), float(row["rmse"]) if row["rmse"] is not None else float("nan")


def cross_validate(preset: Preset, data: DataFrame, num_folds: int, fits: Executor,
                   candidates: list[dict[str, Any]] | None = None) -> list[tuple[int, int, int, float]]:
    """(candidate, fold, held_out_rows, rmse) for every candidate and fold.

    ``data`` holds ``features``, ``label`` and ``fold``; each model is fitted
    on the other folds and scored on the held-out one.
    """
    cands = preset.candidates() if candidates is None else candidates
    jobs = [(ci, k) for ci in range(len(cands)) for k in range(num_folds)]

    def run(job: tuple[int, int]) -> tuple[int, int, int, float]:
        ci, k = job
        n, rmse = _score_fold(preset, cands[ci], data, k)
        return ci, k, n, rmse

    return list(fits.map(run, jobs))


def mean_scores(fold_scores: list[tuple[int, int, int, float]], n_candidates: int) -> list[float]:
    """Unweighted mean of the per-fold RMSE values of each candidate."""
    sums = [0.0] * n_candidates
    counts = [0] * n_candidates
    for ci, _, _, rmse in fold_scores:
        sums[ci] += rmse
        counts[ci] += 1
    return [s / c if c else float("nan") for s, c in zip(sums, counts)]


def best_candidate(scores: list[float]) -> int:
    """Lowest mean score; ties go to the earliest candidate."""
    return min(range(len(scores)), key=lambda i: (scores[i], i))


def grid_search(preset: Preset, data: DataFrame, num_folds: int, fits: Executor) -> TuningResult:
    """Cross-validate every candidate, pick the best and refit it on all of ``data``."""
    cands = preset.candidates()
    folds = cross_validate(preset, data, num_folds, fits, cands)
    means = mean_scores(folds, len(cands))
    best = best_candidate(means)
    model = preset.estimator(**cands[best]).fit(data)
    return TuningResult(preset, cands, folds, means, best, model)
