"""Linear and logistic regression models fitted with MLlib and stored as plain weights."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from linkpace.sources.tables import VersionedTable

_MODEL_FILE = "model.json"

_L2_PENALTY = 0.001

# Task completion order affects the last digits of the coefficients. Rounding makes reruns reproducible.
_DECIMALS = 8


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert the score from log-odds to a probability."""
        return 1 / (1 + exp(-self.score()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as the next `version=<n>` under `path`."""
        table = VersionedTable(spark, path)
        with table.folder.staging() as staging_dir:
            staging_dir.write_text(_MODEL_FILE, json.dumps(asdict(self), indent=2))
            staging_dir.publish_as(table.version_folder(table.version() + 1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load the latest model version saved under `path`."""
        table = VersionedTable(spark, path)
        if not table.version():
            raise FileNotFoundError(f"no model has been saved to {path}")
        return cls(
            **json.loads(table.version_folder(table.version()).read_text(_MODEL_FILE))
        )


def fit_linear(
    train_df: DataFrame, features: Sequence[str], label: str, fallback: LinearModel
) -> LinearModel:
    """Fit a ridge regression of `label` on `features` in one pass. Return `fallback` if `train_df` is empty."""
    return _fit(
        LinearRegression(regParam=_L2_PENALTY, solver="normal"),
        train_df,
        features,
        label,
        fallback,
    )


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a logistic regression of the boolean `label` on `features`. The model predicts 0.5 if `train_df` is empty."""
    estimator = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4)
    return _fit(estimator, train_df, features, label, LinearModel(0.0, {}))


def _fit(
    estimator: Predictor,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    fallback: LinearModel,
) -> LinearModel:
    if train_df.isEmpty():
        return fallback
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        train_df
    )
    model = estimator.fit(vectors.selectExpr("features", f"double({label}) AS label"))
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    return LinearModel(
        round(model.intercept, _DECIMALS), dict(zip(features, weights, strict=True))
    )
