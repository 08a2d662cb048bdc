"""Shared training pipeline for the linear models: derived features, feature hashing and L2 regularization."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame

from skyledger.functions import exprs
from skyledger.plans.scratch import materialize

# Feature hashing bounds the model size and handles null and unseen categories.
HASH_BUCKETS = 384
EXAMPLES_PER_TASK = 250_000

# Cyclical encoding of the month, which generalizes to months missing from the training data.
SEASONAL_FEATURES = {
    "season_cos": "cos(2 * pi() * month(departure_time) / 12)",
    "season_sin": "sin(2 * pi() * month(departure_time) / 12)",
}


@dataclass(frozen=True)
class FitResult:
    """A fitted model that scores raw rows, with its predictions, one row of metrics and required lookup `tables`."""

    model: PipelineModel
    predictions: DataFrame
    quality: DataFrame
    tables: Mapping[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class Features:
    """Numeric and categorical features as SQL expressions keyed by name. Numeric features must not be null."""

    numbers: Mapping[str, str]
    categories: Mapping[str, str]

    @property
    def select_items(self) -> list[str]:
        numeric_items = [
            f"double({expression}) AS {name}"
            for name, expression in self.numbers.items()
        ]
        return [
            *numeric_items,
            *(
                f"string({expression}) AS {name}"
                for name, expression in self.categories.items()
            ),
        ]


def least_squares(penalty: float) -> Estimator:
    """Create a weighted ridge regression estimator for continuous labels."""
    return LinearRegression(
        weightCol="weight", regParam=penalty, standardization=False, solver="normal"
    )


def logistic(penalty: float) -> Estimator:
    """Create a weighted logistic regression estimator for labels that are proportions."""
    return GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=penalty, tol=1e-2
    )


def fit(
    df: DataFrame,
    features: Features,
    estimator_factory: Callable[[float], Estimator],
    default: float,
) -> PipelineModel:
    """Fit a model on rows with `label` and `weight` columns. For empty input, the model always predicts `default`.

    Rows with identical features are aggregated into one weighted example, which does not change the fit.
    Examples are sorted deterministically so that floating-point sums are reproducible.
    """
    aggregations = exprs(
        "round(sum(label * weight) / sum(weight), 7) AS label",
        "double(sum(weight)) AS weight",
    )
    examples = materialize(
        df.groupBy(*exprs(*features.select_items)).agg(*aggregations)
    )
    n_examples = examples.count()
    if not n_examples:
        return PipelineModel([add_columns_stage(f"double({default}) AS prediction")])
    feature_names = [*features.numbers, *features.categories]
    examples = examples.repartition(
        math.ceil(n_examples / EXAMPLES_PER_TASK), *feature_names
    ).sortWithinPartitions(*feature_names)
    stages = [
        FeatureHasher(
            inputCols=list(features.categories),
            outputCol="hashed",
            numFeatures=HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*features.numbers, "hashed"], outputCol="features"),
        estimator_factory(1 / n_examples),
    ]
    return PipelineModel(
        [
            add_columns_stage(*features.select_items),
            *Pipeline(stages=stages).fit(examples).stages,
        ]
    )


def add_columns_stage(*select_items: str) -> SQLTransformer:
    """Create a pipeline stage that adds columns and is saved with the model."""
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(select_items)} FROM __THIS__"
    )
