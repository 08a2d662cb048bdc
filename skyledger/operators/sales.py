"""Revenue reports and checks for ticket sales anomalies that constraints do not prevent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skyledger.functions import exprs
from skyledger.functions.times import month_start
from skyledger.operators.flights import (
    HAS_ROUTE,
    ROUTE_COLUMNS,
    get_flights_with_known_airports,
    filter_valid_foreign_keys,
    get_flight_schedule,
    with_capacity,
    with_sales,
)
from skyledger.plans.frames import union_all
from skyledger.plans.joins import lookup_join
from skyledger.plans.running import (
    preceding,
    following,
    with_row_numbers,
    with_running_aggregates,
)
from skyledger.plans.scratch import materialize
from skyledger.sources.database import Database

MONEY_TYPE = "decimal(20,2)"
ROLLUP_LEVEL = "CASE grouping_id() WHEN 0 THEN 'MONTH' WHEN 1 THEN 'AIRLINE' ELSE 'TOTAL' END AS level"


def airline_revenue_rollup(db: Database) -> DataFrame:
    """Roll up flights, seats, tickets, revenue and load factor by airline and month, by airline, and overall."""
    flights = with_capacity(
        filter_valid_foreign_keys(get_flight_schedule(db), airline_id=db.airlines),
        db.planes,
    )
    measures = {
        "n_flights": "count(flight_id)",
        "full_flights": "count_if(tickets_sold >= capacity)",
        "seats": "coalesce(sum(capacity), 0)",
        "n_tickets": "coalesce(sum(tickets_sold), 0)",
        "revenue": f"CAST(coalesce(sum(revenue), 0) AS {MONEY_TYPE})",
        "load_factor": "try_divide(sum(tickets_sold), sum(capacity))",
    }
    # A rollup of empty input has no grand total, so add a placeholder row that affects no measure.
    placeholder_row = db.spark.sql("SELECT bigint(NULL) AS flight_id")
    return (
        union_all([with_sales(flights, db.tickets), placeholder_row])
        .selectExpr("*", f"{month_start('departure_time')} AS month")
        .rollup("airline_id", "month")
        .agg(
            *exprs(
                ROLLUP_LEVEL,
                *(f"{measure} AS {name}" for name, measure in measures.items()),
            )
        )
        .where("n_flights > 0 OR level = 'TOTAL'")
        .selectExpr("level", "airline_id", "month", *measures)
    )


def top_routes_per_airline(db: Database, top_n: int = 3) -> DataFrame:
    """Return each airline's `top_n` routes by tickets sold, counting distinct passengers only for those routes."""
    route_keys = ["airline_id", *ROUTE_COLUMNS]
    flights = filter_valid_foreign_keys(
        get_flights_with_known_airports(db), airline_id=db.airlines
    )
    measures = exprs(
        "count(*) AS n_flights",
        "sum(tickets_sold) AS n_tickets",
        "sum(revenue) AS revenue",
    )
    # Spark applies the row_number limit in each task before the shuffle, so large airlines do not cause skew.
    position_expr = f"row_number() OVER (PARTITION BY airline_id ORDER BY n_tickets DESC, {', '.join(ROUTE_COLUMNS)}) AS position"
    ranked = (
        with_sales(flights, db.tickets)
        .groupBy(route_keys)
        .agg(*measures)
        .selectExpr("*", position_expr)
    )
    top_routes = materialize(ranked.where(col("position") <= top_n))

    top_route_flights = lookup_join(
        get_flight_schedule(db), top_routes, *route_keys, how="left_semi"
    )
    passenger_counts = (
        lookup_join(db.tickets, top_route_flights, "flight_id", how="inner")
        .groupBy(route_keys)
        .agg(expr("count(DISTINCT passenger_id) AS n_passengers"))
    )
    return top_routes.join(passenger_counts, route_keys, "left").selectExpr(
        "airline_id",
        "position",
        *ROUTE_COLUMNS,
        "n_flights",
        "n_tickets",
        "coalesce(n_passengers, 0) AS n_passengers",
        f"CAST(revenue AS {MONEY_TYPE}) AS revenue",
    )


def current_plane_discounts(db: Database) -> DataFrame:
    """Return each plane's latest two discounts, flight count and revenue. Discounts are not applied to prices."""
    recency_rank_expr = (
        "row_number() OVER (PARTITION BY plane_id ORDER BY id DESC) AS age"
    )
    facts = union_all(
        [
            db.planes.selectExpr("id AS plane_id", "true AS is_plane"),
            db.discounts.selectExpr("plane_id", "id AS discount_id"),
            db.discounts.selectExpr("plane_id", "discount", recency_rank_expr).where(
                "age <= 2"
            ),
            with_sales(get_flight_schedule(db), db.tickets).select(
                "plane_id", "flight_id", "revenue"
            ),
        ]
    )
    measures = exprs(
        "any(is_plane) AS is_plane",
        "count(discount_id) AS n_discounts",
        "max(if(age = 1, discount, NULL)) AS discount",
        "max(if(age = 2, discount, NULL)) AS previous_discount",
        "count(flight_id) AS n_flights",
        f"CAST(coalesce(sum(revenue), 0) AS {MONEY_TYPE}) AS revenue",
    )
    return facts.groupBy("plane_id").agg(*measures).where("is_plane").drop("is_plane")


def seats_sold_twice(db: Database) -> DataFrame:
    """Find seats assigned to more than one ticket on the same flight."""
    measures = exprs(
        "count(*) AS n_tickets",
        "count(DISTINCT passenger_id) AS n_passengers",
        "min(id) AS first_ticket_id",
        "max(id) AS last_ticket_id",
    )
    tickets_by_seat = db.tickets.where("flight_id IS NOT NULL").groupBy(
        "flight_id", "seat_number"
    )
    return tickets_by_seat.agg(*measures).where("n_tickets > 1")


def ticket_price_outliers(db: Database, factor: int = 5) -> DataFrame:
    """Find tickets priced more than `factor` times above or below their route's exact lower median.

    The median is computed from cumulative counts over each route's distinct prices, without collecting them.
    """
    flights = (
        get_flight_schedule(db).where(HAS_ROUTE).select("flight_id", *ROUTE_COLUMNS)
    )
    tickets = db.tickets.join(flights, "flight_id")
    price_counts = tickets.groupBy(*ROUTE_COLUMNS, "price").agg(expr("count(*) AS n"))
    medians = (
        with_running_aggregates(
            price_counts,
            ROUTE_COLUMNS,
            ["price"],
            {"below": preceding.sum("n"), "above": following.sum("n")},
        )
        .where("(below + n + above + 1) div 2 BETWEEN below + 1 AND below + n")
        .selectExpr(*ROUTE_COLUMNS, "price AS median_price")
    )
    side = f"""CASE WHEN {factor:d} * price < median_price THEN 'LOW'
                    WHEN price > {factor:d} * median_price THEN 'HIGH' END"""
    return (
        db.tickets.join(
            materialize(lookup_join(flights, medians, *ROUTE_COLUMNS, how="inner")),
            "flight_id",
        )
        .selectExpr(
            "id AS ticket_id",
            *ROUTE_COLUMNS,
            "price",
            "median_price",
            f"{side} AS side",
        )
        .where("side IS NOT NULL")
    )


def rebook_oversold_tickets(db: Database) -> DataFrame:
    """Match each oversold ticket to the next flight on its route with an available seat.

    Tickets are ordered by departure time, then by id, and each takes the earliest available seat on a later
    flight. Each route is therefore a FIFO queue, and a ticket's queue position determines its new flight.
    """
    flights = with_sales(
        with_capacity(get_flight_schedule(db), db.planes), db.tickets
    ).selectExpr(
        "flight_id",
        *ROUTE_COLUMNS,
        "departure_time",
        "capacity",
        "greatest(capacity - tickets_sold, 0) AS free",
        "greatest(tickets_sold - greatest(capacity, 0), 0) AS excess",
    )
    flights = materialize(flights)
    tickets = db.tickets.selectExpr("id AS ticket_id", "flight_id")
    candidates = lookup_join(
        tickets,
        flights.where("excess > 0").drop("free", "excess"),
        "flight_id",
        how="inner",
    )
    oversold = with_row_numbers(
        candidates, "sale_number", ["ticket_id"], by=["flight_id"]
    ).where("sale_number > capacity")
    queued = with_row_numbers(
        oversold, "turn", ["departure_time", "ticket_id"], by=ROUTE_COLUMNS
    )
    return queued.join(
        _assign_queue_positions(flights).hint("merge"), [*ROUTE_COLUMNS, "turn"], "left"
    ).selectExpr("ticket_id", "flight_id", "sale_number", "new_flight_id")


def _assign_queue_positions(flights: DataFrame) -> DataFrame:
    """Map each route's queue positions (`turn`) to a `new_flight_id`, omitting those that get no seat.

    Each flight takes queued tickets up to its number of free seats. The last position served is therefore
    the cumulative sum of free seats minus the unused seats, which are a running maximum. Tickets with a null
    departure time sort to the head of the queue and are skipped as if already served.
    """
    # On equal timestamps, seats are offered before tickets are enqueued, since the new flight must depart later.
    events_expr = "stack(2, if(departure_time IS NULL, 0L, free), 0L, 0L, excess) AS (free, joining)"
    events = flights.where(HAS_ROUTE).selectExpr(
        *ROUTE_COLUMNS, "departure_time", "flight_id", events_expr
    )
    queue = with_running_aggregates(
        events.where("free + joining > 0"),
        ROUTE_COLUMNS,
        ["departure_time", "joining", "flight_id"],
        {
            "offered": preceding.sum("if(departure_time IS NULL, joining, free)"),
            "joined": preceding.sum("joining"),
        },
        {"unused": preceding.max("offered + free - joined")},
        rescan=True,
    )
    return (
        queue.selectExpr(
            "*",
            "offered - greatest(unused, 0) AS served",
            "least(served + free, joined) AS last_turn",
        )
        .where("last_turn > served")
        .selectExpr(
            *ROUTE_COLUMNS,
            "explode(sequence(served + 1, last_turn)) AS turn",
            "flight_id AS new_flight_id",
        )
    )
