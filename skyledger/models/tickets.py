"""Models for ticket fares and checked bag probability, both evaluated on held-out flights.

A ticket's features depend only on its flight and cabin (front or back rows). Tickets are therefore aggregated
by flight and cabin before training, and each cabin is scored once for all of its tickets.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from skyledger.functions import exprs
from skyledger.models.linear import (
    SEASONAL_FEATURES,
    Features,
    FitResult,
    add_columns_stage,
    fit,
    least_squares,
    logistic,
)
from skyledger.operators.flights import HAS_POSITIVE_DURATION, get_flight_schedule
from skyledger.operators.traffic import SEAT_ROW, tickets_with_bags
from skyledger.plans.running import preceding, with_running_aggregates
from skyledger.plans.scratch import materialize
from skyledger.sources.database import Database

HOLDOUT_CONDITION = "flight_id % 5 = 0"
FRONT_ROWS = 2

_CABIN_KEY = ["flight_id", "in_front"]
_IN_FRONT = f"coalesce({SEAT_ROW} <= {FRONT_ROWS}, false) AS in_front"

# Flight duration in hours, bucketed to the next 15-minute boundary and capped at 24 hours.
_DURATION_HOURS = (
    "least(((arrival_time - departure_time) div INTERVAL '15' MINUTE + 1) / 4, 24)"
)
_TRIP_FEATURES = {
    "hours": _DURATION_HOURS,
    "log_hours": f"ln({_DURATION_HOURS})",
    "front_row": "in_front",
}
FARE_FEATURES = Features(
    {**_TRIP_FEATURES, **SEASONAL_FEATURES}, {"airline": "airline_id"}
)
BAG_FEATURES = Features(_TRIP_FEATURES, {"airline": "airline_id"})


def fare_estimates(db: Database) -> FitResult:
    """Estimate every ticket's fare from its flight and seat.

    All training tickets priced above 0 are used. Fitting on log prices limits the influence of outliers.
    """
    tickets = db.tickets.selectExpr(
        "id AS ticket_id",
        "flight_id",
        "price",
        _IN_FRONT,
        f"{HOLDOUT_CONDITION} AS held_out",
    )
    train_df = tickets.where("NOT held_out AND price > 0")
    cabins = train_df.groupBy(_CABIN_KEY).agg(
        *exprs("avg(ln(price)) AS label", "count(*) AS weight")
    )
    log_price_model = fit(
        cabins.join(_cabins(db), _CABIN_KEY), FARE_FEATURES, least_squares, default=0.0
    )
    model = PipelineModel(
        [
            *log_price_model.stages,
            add_columns_stage("exp(prediction) AS estimated_price"),
        ]
    )
    fares = materialize(
        model.transform(_cabins(db)).select(*_CABIN_KEY, "estimated_price")
    )
    estimates = tickets.join(fares, _CABIN_KEY).select(
        "ticket_id", "held_out", "price", "estimated_price"
    )

    priced_tickets = estimates.where("price > 0")
    median_price = (
        priced_tickets.where("NOT held_out")
        .selectExpr("percentile_approx(double(price), 0.5, 1000)")
        .scalar()
    )
    holdout_df = priced_tickets.where("held_out").withColumn(
        "usual_price", median_price
    )
    metrics = holdout_df.selectExpr(
        "count(*) AS held_out_tickets",
        "percentile_approx(abs(price - estimated_price), 0.5, 1000) AS median_error",
        "percentile_approx(abs(price - usual_price), 0.5, 1000) AS baseline_median_error",
    )
    return FitResult(_prepend_cabin_stage(model), estimates, metrics)


def checked_bag_model(db: Database) -> FitResult:
    """Predict the probability that each ticket has checked baggage."""
    tickets = tickets_with_bags(db).selectExpr(
        "ticket_id", "flight_id", _IN_FRONT, "n_bags IS NOT NULL AS has_bag"
    )
    tickets = materialize(tickets)
    cabins = tickets.groupBy(_CABIN_KEY).agg(
        *exprs("count_if(has_bag) AS with_bag", "count(*) AS weight")
    )
    cabins = materialize(
        cabins.join(_cabins(db), _CABIN_KEY).selectExpr(
            "*", "with_bag / weight AS label"
        )
    )
    model = fit(
        cabins.where(f"NOT {HOLDOUT_CONDITION}"), BAG_FEATURES, logistic, default=0.5
    )
    model = PipelineModel(
        [*model.stages, add_columns_stage("prediction AS bag_probability")]
    )
    scored = model.transform(cabins)
    predictions = tickets.join(scored, _CABIN_KEY).selectExpr(
        "ticket_id", f"{HOLDOUT_CONDITION} AS held_out", "has_bag", "bag_probability"
    )

    score_groups = scored.where(HOLDOUT_CONDITION).groupBy("bag_probability")
    score_groups = score_groups.agg(
        *exprs("sum(weight) AS n", "sum(with_bag) AS with_bag")
    )
    metrics = with_running_aggregates(
        score_groups,
        [],
        ["bag_probability"],
        {"bagless_below": preceding.sum("n - with_bag")},
    ).selectExpr(
        "coalesce(sum(n), 0) AS held_out_tickets",
        """try_divide(sum(with_bag * (bagless_below + (n - with_bag) / 2)), double(sum(with_bag)) * sum(n - with_bag))
           AS area_under_roc""",
        "sum(n * bag_probability) / sum(n) AS mean_probability",
        "sum(with_bag) / sum(n) AS share_with_bags",
    )
    return FitResult(_prepend_cabin_stage(model), predictions, metrics)


def score_tickets(db: Database, model: PipelineModel) -> DataFrame:
    """Return `ticket_id` and a saved fare or bag model's prediction for tickets on flights with a positive duration."""
    tickets = db.tickets.selectExpr("id AS ticket_id", "flight_id", "seat_number")
    scored = model.transform(
        tickets.join(get_flight_schedule(db).where(HAS_POSITIVE_DURATION), "flight_id")
    )
    return scored.select("ticket_id", scored.columns[-1])


def _cabins(db: Database) -> DataFrame:
    """Return one row per cabin (front and back) for every flight with a positive duration."""
    return (
        get_flight_schedule(db)
        .where(HAS_POSITIVE_DURATION)
        .selectExpr("*", "explode(array(true, false)) AS in_front")
    )


def _prepend_cabin_stage(model: PipelineModel) -> PipelineModel:
    """Prepend a pipeline stage that derives the cabin from `seat_number`."""
    return PipelineModel([add_columns_stage(_IN_FRONT), *model.stages])
