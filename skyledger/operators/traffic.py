"""Day-to-day operations: airport traffic, plane rotations, manifests and baggage loads."""

from datetime import timedelta

from pyspark.sql import DataFrame

from skyledger.functions import exprs, quoted
from skyledger.functions.times import interval, seconds_between
from skyledger.operators.flights import (
    HAS_POSITIVE_DURATION,
    filter_valid_foreign_keys,
    get_flight_schedule,
    with_sales,
)
from skyledger.plans.running import preceding, with_row_numbers, with_running_aggregates
from skyledger.sources.database import Database

HEAVY_BAG_KG = 30
REGULAR_SEAT = quoted(r"\A([0-9]{1,3})[A-Z]\z")
SEAT_ROW = f"try_cast(regexp_extract(seat_number, {REGULAR_SEAT}) AS int)"


def tickets_with_bags(db: Database) -> DataFrame:
    """Return tickets with `id` renamed to `ticket_id` and baggage totals, which are null for tickets without bags."""
    bag_aggregates = exprs(
        "count(*) AS n_bags",
        f"count_if(weight > {HEAVY_BAG_KG}) AS heavy_bags",
        "sum(weight) AS bag_weight",
        "max(weight) AS max_weight",
    )
    bag_totals = db.baggage.groupBy("ticket_id").agg(*bag_aggregates)
    return db.tickets.withColumnRenamed("id", "ticket_id").join(
        bag_totals, "ticket_id", "left"
    )


def airport_daily_traffic(db: Database) -> DataFrame:
    """Count departing and arriving flights and tickets per airport and day, with a rolling 7-day movement total."""
    daily_traffic = (
        _movements(db, with_sales(get_flight_schedule(db), db.tickets))
        .groupBy(*exprs("airport_id", "date(time) AS day"))
        .agg(
            *exprs(
                "count_if(NOT lands) AS departures",
                "count_if(lands) AS arrivals",
                "sum(if(lands, 0, tickets_sold)) AS departing_tickets",
                "sum(if(lands, tickets_sold, 0)) AS arriving_tickets",
            )
        )
    )
    # There is one row per airport and day after aggregation, so window partitions stay small even for busy airports.
    window_7d = "PARTITION BY airport_id ORDER BY unix_date(day) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"
    return daily_traffic.selectExpr(
        "*", f"sum(departures + arrivals) OVER ({window_7d}) AS movements_7d"
    )


def airport_peak_hour(
    db: Database, window_duration: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find each airport's busiest window of `window_duration` starting at a movement. Ties go to the earliest.

    A movement falls in every window that starts in (time - window_duration, time]. Emitting +1 at the start
    of that interval and -1 at its end lets a single running sum count the movements in all windows.
    """
    deltas = (
        _movements(db, db.flights)
        .selectExpr(
            "airport_id",
            f"stack(2, time - {interval(window_duration)}, 1, time, -1) AS (time, step)",
        )
        .groupBy("airport_id", "time")
        .agg(*exprs("sum(step) AS step", "count_if(step < 0) AS movements"))
    )
    window_counts = with_running_aggregates(
        deltas, ["airport_id"], ["time"], {"in_span": preceding.sum("step")}
    ).where("movements > 0")
    return window_counts.groupBy("airport_id").agg(
        *exprs(
            "min(struct(-in_span, time)).time AS peak_start",
            "max(in_span) AS peak_movements",
            "sum(movements) AS total_movements",
        )
    )


def plane_rotation_checks(db: Database) -> DataFrame:
    """Compute the ground time since each plane's previous flight, and flag double assignments and airport mismatches."""
    flights = get_flight_schedule(db).where(
        f"plane_id IS NOT NULL AND {HAS_POSITIVE_DURATION}"
    )
    aggregates = {
        "previous": preceding.nearest(
            "struct(flight_id, arrival_airport, arrival_time)"
        ),
        "busy_until": preceding.max("arrival_time"),
    }
    return with_running_aggregates(
        flights, ["plane_id"], ["departure_time", "flight_id"], aggregates, rescan=True
    ).selectExpr(
        "flight_id",
        "plane_id",
        "previous.flight_id AS previous_flight_id",
        f"{seconds_between('previous.arrival_time', 'departure_time')} AS ground_seconds",
        "coalesce(busy_until > departure_time, false) AS double_assigned",
        "coalesce(previous.arrival_airport <> departure_airport, false) AS wrong_airport",
    )


def flight_manifests(db: Database) -> DataFrame:
    """Build each flight's manifest: one numbered line per ticket, with the passenger's name and baggage totals.

    Regular seats sort first, by row and then letter, so that 2A precedes 10A. Other seats follow in lexicographic order.
    """
    parsed_seats = db.tickets.where("flight_id IS NOT NULL").selectExpr(
        "*",
        f"{SEAT_ROW} AS seat_row",
        "seat_row IS NULL AS irregular",
        "if(irregular, seat_number, right(seat_number, 1)) AS seat_text",
    )
    manifest_lines = with_row_numbers(
        parsed_seats,
        "line",
        ["irregular", "seat_row", "seat_text", "id"],
        by=["flight_id"],
        rescan=True,
    )
    dated_lines = manifest_lines.join(
        db.flights.selectExpr(
            "id AS flight_id", "date(departure_time) AS departure_date"
        ),
        "flight_id",
    )
    return (
        tickets_with_bags(db.replace(tickets=dated_lines))
        .join(
            db.passengers.withColumnRenamed("id", "passenger_id"),
            "passenger_id",
            "left",
        )
        .selectExpr(
            "ticket_id",
            "flight_id",
            "departure_date",
            "line",
            "seat_number",
            "first_name",
            "last_name",
            "coalesce(n_bags, 0) AS n_bags",
            "CAST(coalesce(bag_weight, 0) AS decimal(15,2)) AS bag_weight",
        )
    )


def flight_baggage_load(db: Database) -> DataFrame:
    """Aggregate tickets and checked baggage for every flight, using the weights as stored."""
    totals = {
        "n_tickets": "count(*)",
        "tickets_with_bags": "count(n_bags)",
        "n_bags": "sum(n_bags)",
        "heavy_bags": "sum(heavy_bags)",
        "total_weight": "CAST(sum(bag_weight) AS decimal(15,2))",
    }
    aggregates = exprs(
        *(f"{expression} AS {name}" for name, expression in totals.items()),
        "max(max_weight) AS max_weight",
    )
    flight_loads = get_flight_schedule(db).join(
        tickets_with_bags(db).groupBy("flight_id").agg(*aggregates), "flight_id", "left"
    )
    return flight_loads.selectExpr(
        "flight_id",
        *(f"coalesce({name}, 0) AS {name}" for name in totals),
        "max_weight",
    )


def _movements(db: Database, flights: DataFrame) -> DataFrame:
    """Unpivot flights into departures and arrivals (`airport_id`, `time`, `lands`) with a known airport and time."""
    unpivot_sql = "stack(2, departure_airport, departure_time, false, arrival_airport, arrival_time, true)"
    movements = flights.selectExpr(
        "*", f"{unpivot_sql} AS (airport_id, time, lands)"
    ).where("time IS NOT NULL")
    return filter_valid_foreign_keys(movements, airport_id=db.airports)
