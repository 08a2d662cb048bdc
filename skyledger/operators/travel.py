"""Passenger travel analytics. Tickets may be heavily skewed toward a single passenger account."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions import exprs
from skyledger.functions.times import interval
from skyledger.operators.flights import (
    HAS_ROUTE,
    ROUTE_COLUMNS,
    HAS_POSITIVE_DURATION,
    get_flight_schedule,
)
from skyledger.operators.sales import MONEY_TYPE
from skyledger.operators.traffic import tickets_with_bags
from skyledger.plans.joins import lookup_join
from skyledger.plans.running import preceding, with_running_aggregates
from skyledger.sources.database import Database


def passenger_travel_profiles(db: Database) -> DataFrame:
    """Summarize every passenger's tickets, spending, bags, airlines, first and last departure, and top destination."""
    tickets = (
        tickets_with_bags(db)
        .where("passenger_id IS NOT NULL")
        .join(get_flight_schedule(db), "flight_id", "left")
    )
    # Unpivot each ticket into a destination row with its measures and an airline row without, to aggregate both in one pass.
    unpivoted_tickets = tickets.selectExpr(
        "passenger_id",
        """stack(2, true, arrival_airport, price, n_bags, departure_time, false, airline_id, NULL, NULL, NULL)
           AS (is_airport, id, price, n_bags, departure_time)""",
    )
    subtotals = unpivoted_tickets.groupBy("passenger_id", "is_airport", "id").agg(
        *exprs(
            "count_if(is_airport) AS n",
            "sum(price) AS spent",
            "sum(n_bags) AS bags",
            "min(departure_time) AS first_departure",
            "max(departure_time) AS last_departure",
        )
    )
    profiles = subtotals.groupBy("passenger_id").agg(
        *exprs(
            "sum(n) AS n_tickets",
            "sum(spent) AS total_spent",
            "sum(bags) AS n_bags",
            "count(id) FILTER (WHERE NOT is_airport) AS n_airlines",
            "min(first_departure) AS first_departure",
            "max(last_departure) AS last_departure",
            "min(struct(-n, id)) FILTER (WHERE is_airport AND id IS NOT NULL) AS top",
        )
    )
    return (
        db.passengers.selectExpr("id AS passenger_id")
        .join(profiles, "passenger_id", "left")
        .selectExpr(
            "passenger_id",
            "coalesce(n_tickets, 0) AS n_tickets",
            f"CAST(coalesce(total_spent, 0) AS {MONEY_TYPE}) AS total_spent",
            "coalesce(n_bags, 0) AS n_bags",
            "coalesce(n_airlines, 0) AS n_airlines",
            "first_departure",
            "last_departure",
            "top.id AS top_destination",
        )
    )


def passenger_overlapping_flights(db: Database) -> DataFrame:
    """Return the flights that overlap in time with other flights of the same passenger, with their overlap counts.

    Running counts avoid a self-join: a flight's overlap count is the number of flights that departed before
    its arrival, minus those that had arrived by its departure, minus one for itself.
    """
    events = _get_passenger_legs(db, HAS_POSITIVE_DURATION).selectExpr(
        "passenger_id",
        "flight_id",
        "stack(2, arrival_time, false, departure_time, true) AS (time, leaves)",
    )
    running_counts = {
        "departed": preceding.count("leaves"),
        "landed": preceding.count("NOT leaves"),
    }
    return (
        with_running_aggregates(
            events, ["passenger_id"], ["time", "leaves", "flight_id"], running_counts
        )
        .groupBy("passenger_id", "flight_id")
        .agg(expr("sum(if(leaves, -landed, departed)) - 1 AS n_overlaps"))
        .where("n_overlaps > 0")
    )


def passenger_journeys(
    db: Database, max_layover: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Sessionize each passenger's flights into journeys.

    A flight continues a journey if it departs from the previous flight's arrival airport within `max_layover`.
    """
    new_journey_flag = f"""if(previous.arrival_airport = departure_airport
        AND departure_time BETWEEN previous.arrival_time AND previous.arrival_time + {interval(max_layover)}, 0, 1)"""
    legs = with_running_aggregates(
        _get_passenger_legs(db, f"{HAS_ROUTE} AND {HAS_POSITIVE_DURATION}"),
        ["passenger_id"],
        ["departure_time", "flight_id"],
        {"previous": preceding.nearest("struct(arrival_airport, arrival_time)")},
        {"journeys_before": preceding.sum(new_journey_flag)},
    )
    return legs.groupBy(
        *exprs("passenger_id", f"journeys_before + {new_journey_flag} AS journey_no")
    ).agg(
        *exprs(
            "count(*) AS n_legs",
            "min_by(departure_airport, departure_time) AS origin",
            "max_by(arrival_airport, arrival_time) AS destination",
            "min(departure_time) AS started_at",
            "max(arrival_time) AS ended_at",
        )
    )


def _get_passenger_legs(db: Database, flight_condition: str) -> DataFrame:
    """Return each passenger's flights with route and times, deduplicating multiple tickets on the same flight."""
    passenger_flights = (
        db.tickets.where("passenger_id IS NOT NULL")
        .select("passenger_id", "flight_id")
        .distinct()
    )
    flights = (
        get_flight_schedule(db)
        .where(flight_condition)
        .selectExpr("flight_id", *ROUTE_COLUMNS, "departure_time", "arrival_time")
    )
    return lookup_join(passenger_flights, flights, "flight_id", how="inner")
