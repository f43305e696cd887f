"""Regressor presets: the estimator, its fixed settings and its tuning grid.

Every preset fixes a seed, so a rerun on the same data grows the same trees.
The histogram budget counts for every running task and is held about twice
more while histograms are merged, so it is kept at a level that several tasks
of one executor can afford; the depth-20 forest also caches each row's node ids
(measured faster for it, slower for the depth-10 boosted trees).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

MODEL_SEED = 20240601
TREE_MEMORY_MB = 256

LINEAR = "linear"
GBT = "gbt"
RANDOM_FOREST = "random_forest"
PRESET_NAMES = (LINEAR, GBT, RANDOM_FOREST)


@dataclass(frozen=True)
class Preset:
    """A named estimator with fixed parameters and an ordered grid of candidates."""

    name: str
    fixed: dict[str, Any]
    grid: list[tuple[str, list[Any]]] = field(default_factory=list)
    tree: bool = False

    def estimator(self, **overrides: Any):
        params = {**self.fixed, **overrides}
        cls = {LINEAR: LinearRegression, GBT: GBTRegressor, RANDOM_FOREST: RandomForestRegressor}[self.name]
        extra = {} if not self.tree else {"cacheNodeIds": self.name == RANDOM_FOREST, "maxMemoryInMB": TREE_MEMORY_MB}
        return cls(featuresCol="features", labelCol="label", predictionCol="prediction", **extra, **params)

    def candidates(self) -> list[dict[str, Any]]:
        """Grid points in order; the first grid parameter varies slowest."""
        combos: list[dict[str, Any]] = [{}]
        for name, values in self.grid:
            combos = [{**c, name: v} for c in combos for v in values]
        return combos

    def effective(self, candidate: dict[str, Any]) -> dict[str, Any]:
        """Parameters the model is actually fitted with."""
        return {**self.fixed, **candidate}

    def min_max_bins(self) -> int | None:
        values = [v for n, vs in self.grid if n == "maxBins" for v in vs]
        if "maxBins" in self.fixed:
            values.append(self.fixed["maxBins"])
        return min(values) if values else None


# Elastic-net least squares; category codes enter as plain numbers.
LINEAR_PRESET = Preset(
    name=LINEAR,
    fixed={"fitIntercept": True, "standardization": True},
    grid=[("maxIter", [10]), ("regParam", [0.001]), ("tol", [1e-6]), ("elasticNetParam", [0.001])],
)

# Boosted trees with squared loss, tuned over three bin counts.
GBT_PRESET = Preset(
    name=GBT,
    fixed={"lossType": "squared", "maxIter": 10, "maxDepth": 10, "stepSize": 0.1, "seed": MODEL_SEED},
    grid=[("maxBins", [25, 27, 29])],
    tree=True,
)

# Bagged variance-split trees, tuned over tree counts (outer) and bin counts (inner).
RANDOM_FOREST_PRESET = Preset(
    name=RANDOM_FOREST,
    fixed={"impurity": "variance", "bootstrap": True, "maxDepth": 20, "featureSubsetStrategy": "auto",
           "seed": MODEL_SEED},
    grid=[("numTrees", [5, 10, 15]), ("maxBins", [23, 27, 30])],
    tree=True,
)

PRESETS = {p.name: p for p in (LINEAR_PRESET, GBT_PRESET, RANDOM_FOREST_PRESET)}


def preset(name: str) -> Preset:
    if name not in PRESETS:
        raise ValueError(f"unknown preset {name!r}; expected one of {PRESET_NAMES}")
    return PRESETS[name]


def single_fit(name: str) -> Preset:
    """The preset with its grid collapsed to the settings used for one plain fit."""
    base = preset(name)
    if name == LINEAR:
        return Preset(LINEAR, {**base.fixed, **base.candidates()[0]})
    if name == GBT:
        return Preset(GBT, {**base.fixed, "maxBins": 25}, tree=True)
    return Preset(RANDOM_FOREST, {**base.fixed, "numTrees": 15, "maxBins": 23}, tree=True)
