"""Enrich flights with plane, airline, airport and occupancy data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions import exprs
from skyledger.plans.joins import lookup_join, with_join_hint
from skyledger.sources.database import Database

# Matches flights that arrive after they depart. Flights with a null timestamp are excluded.
HAS_POSITIVE_DURATION = "arrival_time > departure_time"
HAS_ROUTE = "departure_airport IS NOT NULL AND arrival_airport IS NOT NULL"
ROUTE_COLUMNS = ("departure_airport", "arrival_airport")

DETAIL_COLUMNS = (
    "plane_id",
    "flight_number",
    "airline_id",
    "plane_capacity",
    "plane_name",
    "airline_name",
    "departure_airport",
    "departure_city",
    "arrival_airport",
    "arrival_city",
)


def availability(tickets_sold: str, capacity: str) -> str:
    """Build a SQL expression that labels a flight as 'Available' or 'Full'."""
    return f"if({tickets_sold} < {capacity}, 'Available', 'Full')"


def get_flight_schedule(db: Database) -> DataFrame:
    """Return flights with `id` renamed to `flight_id`, the join key for tickets."""
    return db.flights.withColumnRenamed("id", "flight_id")


def filter_valid_foreign_keys(rows: DataFrame, **parents: DataFrame) -> DataFrame:
    """Keep rows in which each named column matches an id in its parent table."""
    for column, parent in parents.items():
        rows = lookup_join(
            rows, parent.selectExpr(f"id AS {column}"), column, how="left_semi"
        )
    return rows


def get_flights_with_known_airports(db: Database) -> DataFrame:
    """Filter `get_flight_schedule` to flights whose departure and arrival airports both exist."""
    return filter_valid_foreign_keys(
        get_flight_schedule(db),
        departure_airport=db.airports,
        arrival_airport=db.airports,
    )


def with_capacity(
    flights: DataFrame, planes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `capacity` of each flight's plane. An inner join drops flights without a known plane."""
    return flights.join(
        planes.selectExpr("id AS plane_id", "capacity"), "plane_id", how
    )


def with_sales(flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add `tickets_sold` and `revenue` to rows with a unique `flight_id`; both are 0 for flights with no tickets.

    Tickets are aggregated before the join, so each task shuffles only one row per flight.
    """
    sales = tickets.groupBy("flight_id").agg(
        *exprs("count(*) AS tickets_sold", "sum(price) AS revenue")
    )
    zero_filled_columns = {
        name: expr(f"coalesce({name}, 0)") for name in ("tickets_sold", "revenue")
    }
    return flights.join(sales, "flight_id", "left").withColumns(zero_filled_columns)


def flight_capacity(db: Database) -> DataFrame:
    """Return the seat capacity of every flight that has a known plane."""
    return with_capacity(get_flight_schedule(db), db.planes).select(
        "flight_id", "capacity"
    )


def flight_occupancy(db: Database) -> DataFrame:
    """Return each flight's ticket count and capacity. Capacity is null if the plane is unknown."""
    flights = with_capacity(get_flight_schedule(db), db.planes, "left")
    return with_sales(flights, db.tickets).selectExpr(
        "flight_id", "tickets_sold AS occupied_seats", "capacity"
    )


def get_enriched_flights(db: Database) -> DataFrame:
    """Return `flight_id`, `departure_id`, `arrival_id` and `DETAIL_COLUMNS` for flights whose foreign keys all match."""
    planes = db.planes.selectExpr(
        "id AS plane_id", "capacity AS plane_capacity", "model AS plane_name"
    )
    flights = _get_flights_with_names(db).join(planes, "plane_id")
    return flights.selectExpr(
        "flight_id", "departure_id", "arrival_id", *DETAIL_COLUMNS
    )


def with_flight_names(db: Database, rows: DataFrame) -> DataFrame:
    """Add the name columns of `get_enriched_flights` using a flight's four foreign keys. Unmatched rows are dropped."""
    planes = db.planes.selectExpr("id AS plane_id", "model AS plane_name")
    return _get_flights_with_names(
        db.replace(
            flights=rows.join(with_join_hint(planes, planes.count()), "plane_id")
        )
    )


def flight_details(db: Database) -> DataFrame:
    """Return flights with plane, airline and airport names, dropping flights with any unmatched foreign key."""
    return get_enriched_flights(db).selectExpr("flight_id AS id", *DETAIL_COLUMNS)


def get_flights_with_availability(db: Database) -> DataFrame:
    """Return `get_enriched_flights` with `tickets_sold` and `availability`."""
    availability_expr = expr(availability("tickets_sold", "plane_capacity"))
    return with_sales(get_enriched_flights(db), db.tickets).withColumn(
        "availability", availability_expr
    )


def flight_availability(db: Database) -> DataFrame:
    """Return `flight_details` with tickets sold and seat availability. A double-booked seat counts twice."""
    return get_flights_with_availability(db).selectExpr(
        "flight_id AS id", *DETAIL_COLUMNS, "tickets_sold", "availability"
    )


def flight_summary(db: Database) -> DataFrame:
    """Return each flight's number with its airport and airline names. Duplicate rows are preserved."""
    return _get_flights_with_names(db).selectExpr(
        "flight_number", *ROUTE_COLUMNS, "airline_name AS airline"
    )


def occupancy_summary(db: Database) -> DataFrame:
    """Return `flight_summary` with each flight's id and ticket count."""
    return with_sales(_get_flights_with_names(db), db.tickets).selectExpr(
        "flight_id",
        "flight_number",
        *ROUTE_COLUMNS,
        "airline_name AS airline",
        "tickets_sold AS occupied_seats",
    )


def _get_flights_with_names(db: Database) -> DataFrame:
    flights = db.flights.withColumnsRenamed(
        {
            "id": "flight_id",
            "departure_airport": "departure_id",
            "arrival_airport": "arrival_id",
        }
    )
    for side in ("departure", "arrival"):
        airports = db.airports.selectExpr(
            f"id AS {side}_id", f"name AS {side}_airport", f"city AS {side}_city"
        )
        flights = flights.join(airports, f"{side}_id")
    return flights.join(
        db.airlines.selectExpr("id AS airline_id", "name AS airline_name"), "airline_id"
    )
