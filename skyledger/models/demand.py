"""Forecast ticket sales per flight."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions.times import timestamp
from skyledger.models.linear import (
    SEASONAL_FEATURES,
    Features,
    FitResult,
    add_columns_stage,
    fit,
    least_squares,
)
from skyledger.operators.flights import get_flight_schedule, with_capacity, with_sales
from skyledger.plans.joins import lookup_join
from skyledger.plans.scratch import materialize
from skyledger.sources.database import Database

DEMAND_FEATURES = Features(
    {
        **{f"weekday_{day}": f"weekday(departure_time) = {day}" for day in range(7)},
        **{
            f"{side}_size": f"ln(coalesce({side}_movements, 1))"
            for side in ("departure", "arrival")
        },
        **SEASONAL_FEATURES,
    },
    {"airline": "airline_id"},
)


def flight_demand_forecast(db: Database, cutoff: datetime) -> FitResult:
    """Train on flights departing before `cutoff` and forecast ticket sales for flights at or after it.

    The model predicts load factor (the fraction of seats sold) from weekday, season, airline and both airport
    sizes. The sizes are part of the fitted state and are returned with the model as the `airport_sizes` table.
    """
    airports = db.flights.selectExpr(
        "explode(array(departure_airport, arrival_airport)) AS airport"
    )
    airport_sizes = airports.groupBy("airport").agg(expr("count(*) AS movements"))
    flights = materialize(
        with_sales(_forecastable_flights(db, airport_sizes), db.tickets).drop("revenue")
    )

    is_before_cutoff = f"departure_time < {timestamp(cutoff)}"
    train_flights = flights.where(is_before_cutoff)
    train_df = train_flights.selectExpr(
        "*", "tickets_sold / capacity AS label", "capacity AS weight"
    )
    load_factor_model = fit(train_df, DEMAND_FEATURES, least_squares, default=0.0)
    model = PipelineModel(
        [
            *load_factor_model.stages,
            add_columns_stage("greatest(prediction, 0) * capacity AS forecast_tickets"),
        ]
    )
    forecasts = model.transform(flights.where(f"NOT {is_before_cutoff}")).select(
        "flight_id", "capacity", "tickets_sold", "forecast_tickets"
    )
    baseline_load_factor = train_flights.selectExpr(
        "sum(tickets_sold) / sum(capacity)"
    ).scalar()
    metrics = forecasts.withColumn("usual_share", baseline_load_factor).selectExpr(
        "count(*) AS n_flights",
        "avg(abs(tickets_sold - forecast_tickets)) AS mean_error",
        "avg(abs(tickets_sold - usual_share * capacity)) AS baseline_mean_error",
    )
    return FitResult(model, forecasts, metrics, {"airport_sizes": airport_sizes})


def score_flights(
    db: Database, model: PipelineModel, airport_sizes: DataFrame
) -> DataFrame:
    """Apply a saved model to every flight with a departure time and positive capacity, without reading tickets."""
    return model.transform(_forecastable_flights(db, airport_sizes)).select(
        "flight_id", "capacity", "forecast_tickets"
    )


def _forecastable_flights(db: Database, airport_sizes: DataFrame) -> DataFrame:
    flights = with_capacity(get_flight_schedule(db), db.planes).where(
        "departure_time IS NOT NULL AND capacity > 0"
    )
    for side in ("departure", "arrival"):
        flights = lookup_join(
            flights,
            airport_sizes.toDF(f"{side}_airport", f"{side}_movements"),
            f"{side}_airport",
        )
    return flights
