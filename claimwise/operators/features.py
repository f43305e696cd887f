"""Feature selection by name rules, vector packing and the prepared model input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.operators import prepare as prep
from claimwise.operators import vocabulary as voc
from claimwise.session import materialize
from claimwise.spec import FeatureSpec


def projection_rows(columns: list[str], spec: FeatureSpec = FeatureSpec()) -> list[tuple]:
    """(position, feature, source_column, kind) for each feature, in vector order."""
    rows = []
    for pos, name in enumerate(spec.source_columns(columns)):
        kind = "categorical" if spec.is_categorical(name) else "numeric"
        rows.append((pos, spec.feature_name(name), name, kind))
    return rows


def exclusion_rows(columns: list[str], spec: FeatureSpec = FeatureSpec()) -> list[tuple]:
    """(column, reason) for each column that is not a feature."""
    rows = []
    for name in columns:
        if name == spec.id_col:
            rows.append((name, "identifier"))
        elif name in (spec.label, spec.target):
            rows.append((name, "target"))
        elif spec.is_excluded(name):
            rows.append((name, "excluded"))
    return rows


def assembler(columns: list[str], spec: FeatureSpec = FeatureSpec(), output: str = "features") -> VectorAssembler:
    """Packs codes and numeric columns, in table order, into one vector column."""
    return VectorAssembler(inputCols=spec.feature_columns(columns), outputCol=output, handleInvalid="error")


def features_array(df: DataFrame, vector: str = "features") -> DataFrame:
    return df.withColumn(vector, vector_to_array(F.col(vector)))


@dataclass
class PreparedClaims:
    """Cleaned, split and encodable claims: the input of every model.

    ``labeled`` holds complete labeled rows with ``label``, ``split`` and
    ``fold``; ``scoring`` the complete open claims. ``encoder`` and
    ``packer`` turn either into a ``features`` vector.
    """

    spec: FeatureSpec
    columns: list[str]
    categorical: list[str]
    labeled: DataFrame
    scoring: DataFrame
    vocabulary: DataFrame
    encoder: StringIndexerModel
    packer: VectorAssembler

    def encode(self, df: DataFrame) -> DataFrame:
        """Adds the code columns and the feature vector."""
        return self.packer.transform(self.encoder.transform(voc.as_text(df, self.categorical)))

    @property
    def feature_names(self) -> list[str]:
        return self.spec.feature_columns(self.columns)


def prepare_claims(labeled_raw: DataFrame, scoring_raw: DataFrame, spec: FeatureSpec = FeatureSpec(),
                   seed: int = prep.SPLIT_SEED, train_share: float = prep.TRAIN_SHARE,
                   num_folds: int = prep.NUM_FOLDS, handle_invalid: str = "error",
                   vocabulary_from: str = "both") -> PreparedClaims:
    """Validate, clean, split and fit the category codes of a labeled and an open claims table.

    The vocabulary is counted over complete rows of both tables
    (``vocabulary_from='both'``) or of the labeled table only ('labeled').
    Collecting it is the one step that brings data to the driver.
    """
    prep.check_model_input(labeled_raw, True, spec)
    prep.check_model_input(scoring_raw, False, spec)
    labeled = prep.clean_labeled(labeled_raw, spec)
    labeled = prep.with_fold(prep.with_split(labeled, seed, train_share, spec), seed, num_folds, spec)
    scoring = prep.clean_scoring(scoring_raw)
    columns = [c for c in labeled.columns if c not in ("split", "fold")]
    categorical = spec.categorical_columns(columns)
    vocab = voc.vocabulary(voc.as_text(labeled, categorical),
                           voc.as_text(scoring, categorical) if vocabulary_from == "both" else None,
                           categorical)
    vocab = materialize(vocab)
    encoder = voc.build_encoder(vocab, categorical, spec, handle_invalid)
    return PreparedClaims(spec=spec, columns=columns, categorical=categorical, labeled=labeled,
                          scoring=scoring, vocabulary=vocab, encoder=encoder,
                          packer=assembler(columns, spec))
