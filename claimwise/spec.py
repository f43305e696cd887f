"""Column roles of a claims table, decided by column name.

A claims table has one identifier column, an optional target, categorical
columns recognised by a name prefix and numeric columns for everything else.
A handful of high-cardinality categorical columns are kept out of the model
because tree learners cannot bin more categories than ``maxBins``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Categorical columns left out of the features: their code counts exceed the
# tree bin limits of the presets (cat109, cat110, cat112, cat113, cat116).
DEFAULT_EXCLUDED = ("cat109", "cat110", "cat112", "cat113", "cat116")


@dataclass(frozen=True)
class FeatureSpec:
    """Naming rules that turn table columns into model features."""

    id_col: str = "id"
    target: str = "loss"
    label: str = "label"
    cat_prefix: str = "cat"
    excluded: tuple[str, ...] = field(default=DEFAULT_EXCLUDED)
    code_prefix: str = "idx_"

    def is_categorical(self, name: str) -> bool:
        return name.startswith(self.cat_prefix)

    def is_excluded(self, name: str) -> bool:
        return name in self.excluded

    def is_feature(self, name: str) -> bool:
        return name not in (self.id_col, self.label, self.target) and not self.is_excluded(name)

    def feature_name(self, name: str) -> str:
        return f"{self.code_prefix}{name}" if self.is_categorical(name) else name

    def categorical_columns(self, columns: list[str]) -> list[str]:
        """Retained categorical columns, in table order."""
        return [c for c in columns if self.is_feature(c) and self.is_categorical(c)]

    def all_categorical_columns(self, columns: list[str]) -> list[str]:
        """Every categorical column, excluded ones included, in table order."""
        return [c for c in columns if c not in (self.id_col, self.label, self.target) and self.is_categorical(c)]

    def numeric_columns(self, columns: list[str]) -> list[str]:
        return [c for c in columns if self.is_feature(c) and not self.is_categorical(c)]

    def feature_columns(self, columns: list[str]) -> list[str]:
        """Assembler inputs: codes of categorical columns and numeric columns, in table order."""
        return [self.feature_name(c) for c in columns if self.is_feature(c)]

    def source_columns(self, columns: list[str]) -> list[str]:
        """Table columns that feed the features, in table order."""
        return [c for c in columns if self.is_feature(c)]
