"""Feature engineering shared by the trip models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    FeatureHasher,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, floor, lit, log2

from tripmart.functions.columns import ColumnOrName, as_column

# Longer distances are treated as meter errors.
MAX_PLAUSIBLE_MILES = 100


def categorical_feature(*columns: ColumnOrName) -> Column:
    """Cross the columns into a categorical feature with one level per combination of values, including nulls."""
    return concat_ws(
        "|",
        *[coalesce(as_column(column).cast("string"), lit("?")) for column in columns],
    )


def log_bucket(value: ColumnOrName, per_doubling: int = 1) -> Column:
    """Return the log-scale bucket index of a positive value."""
    return floor(log2(value) * per_doubling)


def build_one_hot_encoder(
    features: Mapping[str, Column], numeric: Sequence[str]
) -> Pipeline:
    """Build a pipeline that one-hot encodes and assembles the features. Unseen levels encode as all zeros.

    Columns not in `numeric` are treated as low-cardinality categoricals and indexed in a single pass.
    """
    categorical_cols = [name for name in features if name not in numeric]
    index_cols, encoded_cols = (
        [f"_{name}_{suffix}" for name in categorical_cols]
        for suffix in ("level", "flags")
    )
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=categorical_cols,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=encoded_cols),
            VectorAssembler(inputCols=[*numeric, *encoded_cols], outputCol="features"),
        ]
    )


def build_feature_hasher(
    features: Mapping[str, Column], num_features: int
) -> FeatureHasher:
    """Build a hasher for the feature columns. Hashing needs no fitting pass and handles unseen levels."""
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=num_features
    )
