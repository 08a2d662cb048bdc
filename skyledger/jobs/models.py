"""Jobs that train models and publish them with their results."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.draws import DEFAULT_SEED
from skyledger.models import demand, recommendations, segments, tickets
from skyledger.models.linear import FitResult
from skyledger.sources.database import Database
from skyledger.sources.store import Store


def fare_estimates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a fare model and predict each ticket's fare. Publishes the `model` and its `quality` metrics."""
    return _publish(
        tickets.fare_estimates(Database.open(spark, source)), Store(spark, output)
    )


def checked_bag_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict each ticket's probability of checked baggage. Publishes the `model` and its `quality` metrics."""
    return _publish(
        tickets.checked_bag_model(Database.open(spark, source)), Store(spark, output)
    )


def flight_demand_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: datetime = datetime(2025, 10, 1),
) -> DataFrame:
    """Forecast ticket sales for flights on or after `cutoff`.

    Publishes the `model`, the `airport_sizes` table needed for scoring, and the `quality` metrics.
    """
    return _publish(
        demand.flight_demand_forecast(Database.open(spark, source), cutoff),
        Store(spark, output),
    )


def score_tickets(spark: SparkSession, source: str, trained: str) -> DataFrame:
    """Score the tickets at `source` with the model in `trained`, an output of the fare or checked bag job."""
    return tickets.score_tickets(
        Database.open(spark, source), _load(Store(spark, trained))
    )


def score_flights(spark: SparkSession, source: str, trained: str) -> DataFrame:
    """Score the flights at `source` with the model in `trained`, an output of `flight_demand_forecast`."""
    store = Store(spark, trained)
    return demand.score_flights(
        Database.open(spark, source), _load(store), store.read("airport_sizes")
    )


def passenger_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    count: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster passengers by flight frequency, fares and baggage. Publishes the cluster `centres`."""
    result = segments.passenger_segments(Database.open(spark, source), count, seed)
    Store(spark, output).publish(centres=result.centres)
    return result.passengers


def destination_recommendations(
    spark: SparkSession, source: str, output: str | None = None, count: int = 5
) -> DataFrame:
    """Recommend new destinations to each passenger. Publishes the `suggestions` and their `quality` metrics."""
    result = recommendations.destination_recommendations(
        Database.open(spark, source), count
    )
    return (
        Store(spark, output)
        .publish(suggestions=result.suggestions, quality=result.quality)
        .read("suggestions")
    )


def _publish(fit_result: FitResult, store: Store) -> DataFrame:
    with store.new_version() as version:
        version.write_files("model", fit_result.model.save)
        for name, df in {"quality": fit_result.quality, **fit_result.tables}.items():
            version.write(name, df)
    return fit_result.predictions


def _load(store: Store) -> PipelineModel:
    return PipelineModel.read().session(store.spark).load(store.folder("model"))
