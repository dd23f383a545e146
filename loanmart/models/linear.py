"""Linear models over named features: fitted with MLlib, saved as JSON and scored as columns."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, exp, lit

from loanmart.sources.folders import Folder

_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per named feature."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        estimator: LogisticRegression | LinearRegression,
        cases: DataFrame,
        features: Mapping[str, Column],
        target_col: str,
        sample_weight: Column | float = 1.0,
    ) -> Self:
        """Fit an MLlib linear estimator to predict `target_col` from the feature expressions."""
        feature_vector = array_to_vector(
            array(*[expr.cast("double") for expr in features.values()])
        )
        examples = cases.select(feature_vector, target_col, lit(sample_weight))
        model = estimator.setWeightCol("weight").fit(
            examples.toDF("features", "label", "weight")
        )
        return cls(
            model.intercept,
            dict(zip(features, map(float, model.coefficients.toArray()))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        text = Folder(spark, path).read_text(_MODEL_FILE)
        if text is None:
            raise FileNotFoundError(f"{path} holds no model")
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON under `path`, which must not already contain a model."""
        Folder(spark, path).write_text(_MODEL_FILE, json.dumps(asdict(self), indent=2))

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Convert the score from log-odds to a probability with the sigmoid function."""
        return 1 / (1 + exp(-self.score(features)))
