"""Linear models for many penalties and folds from one pass over the rows.

Least squares needs no rows once the sums of products of all columns are known.
They add up: each task sums its own rows per fold, and any set of folds is the
sum of its parts. So one pass gives every model of a cross-validation, whatever
the number of penalties, and also its error on the fold that was held out. What
reaches the driver has a fixed size, folds times columns squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

GAP = 1e-8  # how far, relative to it, a fit may be from the minimum
MOST_SWEEPS = 100_000


def fold_products(rows: DataFrame, num_folds: int) -> np.ndarray:
    """Per fold, the sums of products of the columns 1, features and label of ``fold, features, label``."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            folds, label = batch.column("fold").to_numpy(), batch.column("label").to_numpy()
            features = batch.column("features").flatten().to_numpy().reshape(len(folds), -1)
            columns = np.column_stack((np.ones(len(folds)), features, label))
            for fold in np.unique(folds).tolist():
                own = columns[folds == fold]
                sums[fold] = sums.get(fold, 0) + own.T @ own
        for fold, products in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([fold] * len(products), pa.int32()), pa.array(range(len(products)), pa.int32()),
                 pa.array(list(products), pa.list_(pa.float64()))], ["fold", "line", "sums"])

    def added(parts: pa.Table) -> pa.Table:
        total = np.sum(np.stack(parts["sums"].to_numpy()), axis=0)
        return parts.slice(0, 1).set_column(2, "sums", pa.array([total], pa.list_(pa.float64())))

    schema = "fold int, line int, sums array<double>"
    found = (rows.select("fold", "label", vector_to_array("features").alias("features")).mapInArrow(summed, schema)
             .groupBy("fold", "line").applyInArrow(added, schema).collect())
    width = len(found[0]["sums"]) if found else 2
    products = np.zeros((num_folds, width, width))
    for row in found:
        products[row["fold"], row["line"]] = row["sums"]
    return products


@dataclass
class LinearFit:
    coefficients: np.ndarray
    intercept: float

    def squared_error(self, products: np.ndarray) -> float:
        """Summed squared error over the rows behind the products."""
        difference = np.concatenate(([self.intercept], self.coefficients, [-1.0]))
        return max(0.0, float(difference @ products @ difference))


def penalty_path(products: np.ndarray, penalties: list[float]) -> dict[float, LinearFit]:
    """For each penalty c the fit that minimises squared error / 2n + c * sum(deviation * |coefficient|).

    Coordinate descent over standardised columns, from the largest penalty
    down, each fit starting from the one before. Once it has found which
    columns are used and in which direction, a linear system gives the rest. A
    fit ends when its duality gap, which bounds the distance to the minimum, is
    small enough.
    """
    count, means = products[0, 0], products[0] / products[0, 0]
    spread = products / count - np.outer(means, means)
    deviation = np.sqrt(np.maximum(np.diag(spread)[1:-1], 0))
    varies = deviation > 1e-9 * np.maximum(1, np.abs(means[1:-1]))
    scale = np.where(varies, deviation, 1)
    between = spread[1:-1, 1:-1] / np.outer(scale, scale) * np.outer(varies, varies)
    toward, variance = spread[1:-1, -1] / scale * varies, spread[-1, -1]

    def settled(weights: np.ndarray, penalty: float) -> bool:
        left = toward - between @ weights
        explained = toward @ weights
        residual = variance - explained - left @ weights
        reached = residual / 2 + penalty * np.abs(weights).sum()
        shrink = min(1.0, penalty / max(np.abs(left).max(initial=0), 1e-300))
        return reached - (shrink * (variance - explained) - shrink**2 * residual / 2) <= GAP * reached

    weights, fits = np.zeros(len(scale)), {}
    for penalty in sorted(penalties, reverse=True):
        left = toward - between @ weights  # what each column still explains
        for sweep in range(MOST_SWEEPS):
            for k in np.flatnonzero(varies):
                pull = left[k] + weights[k]
                moved = np.sign(pull) * max(abs(pull) - penalty, 0) - weights[k]
                if moved:
                    weights[k] += moved
                    left -= moved * between[k]
            if settled(weights, penalty):
                break
            used = np.flatnonzero(weights)
            if sweep % 10 == 9 and len(used):
                signs, exact = np.sign(weights[used]), np.zeros(len(weights))
                exact[used] = np.linalg.lstsq(between[np.ix_(used, used)], toward[used] - penalty * signs, rcond=None)[0]
                if (np.sign(exact[used]) == signs).all() and settled(exact, penalty):
                    weights = exact
                    break
        else:
            raise ArithmeticError(f"the fit for penalty {penalty} did not settle")
        coefficients = weights / scale
        fits[penalty] = LinearFit(coefficients, float(means[-1] - means[1:-1] @ coefficients))
    return fits


@dataclass
class PenaltyScore:
    penalty: float
    mean_rmse: float
    fit: LinearFit

    @property
    def features(self) -> int:
        return int(np.count_nonzero(self.fit.coefficients))


def cross_validated_path(products: np.ndarray, penalties: list[float]) -> list[PenaltyScore]:
    """Each penalty with its mean error on held-out folds and its fit on all of them; folds without rows do not count."""
    errors: dict[float, list[float]] = {penalty: [] for penalty in penalties}
    for fold in np.flatnonzero(products[:, 0, 0]):
        others = np.delete(products, fold, axis=0).sum(axis=0)
        if others[0, 0]:
            for penalty, fit in penalty_path(others, penalties).items():
                errors[penalty].append(np.sqrt(fit.squared_error(products[fold]) / products[fold, 0, 0]))
    fits = penalty_path(products.sum(axis=0), penalties)
    return [PenaltyScore(penalty, float(np.mean(errors[penalty])), fits[penalty]) for penalty in penalties]


def best_penalty(scores: list[PenaltyScore]) -> PenaltyScore:
    """Lowest mean error; ties go to the larger penalty."""
    return min(scores, key=lambda score: (score.mean_rmse, -score.penalty))


def spark_model(fit: LinearFit) -> LinearRegressionModel:
    """The fit as a Spark model, which can be chained, saved and loaded like a fitted one."""
    return LinearRegressionModel._create_from_java_class(
        "org.apache.spark.ml.regression.LinearRegressionModel", f"linear_path_{abs(hash(fit.intercept)):x}",
        Vectors.dense(fit.coefficients), fit.intercept)
