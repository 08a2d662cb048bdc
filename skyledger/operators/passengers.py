"""Passenger queries: the sign-in list, home pages, lookups and duplicate account detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from skyledger.functions import exprs
from skyledger.operators.flights import (
    ROUTE_COLUMNS,
    get_flight_schedule,
    with_flight_names,
)
from skyledger.operators.requests import select_requests
from skyledger.plans.components import connected_components
from skyledger.plans.frames import union_all
from skyledger.plans.joins import MAX_BROADCAST_ROWS, lookup_join
from skyledger.schema import PASSENGERS
from skyledger.sources.database import Database

CONTACT_COLUMNS = ("first_name", "last_name", "email")

# Each joined flight row holds the flight number and four keys, about 70 bytes in total.
MAX_BROADCAST_FLIGHTS = MAX_BROADCAST_ROWS


def passenger_list(db: Database) -> DataFrame:
    """Return all passengers as stored."""
    return db.passengers.select(PASSENGERS.columns)


def passenger_tickets(db: Database, passenger_id: int | None = None) -> DataFrame:
    """Return tickets for one or all passengers, enriched with flight, plane, airline and airport details.

    Tickets with incomplete flight details are dropped. Unknown passengers have null names.
    """
    tickets = db.tickets.where("passenger_id IS NOT NULL").withColumnRenamed(
        "id", "ticket_id"
    )
    flights = get_flight_schedule(db).select(
        "flight_id", "flight_number", "plane_id", "airline_id", *ROUTE_COLUMNS
    )
    contacts = db.passengers.selectExpr("id AS passenger_id", *CONTACT_COLUMNS)
    # Every branch adds the name columns only after the last shuffle of the tickets.
    if passenger_id is not None:
        bookings = tickets.where(col("passenger_id") == passenger_id).join(
            flights, "flight_id"
        )
        bookings = bookings.join(contacts, "passenger_id", "left")
    elif flights.count() <= MAX_BROADCAST_FLIGHTS:
        bookings = tickets.join(contacts, "passenger_id", "left").join(
            broadcast(flights), "flight_id"
        )
    else:
        bookings = tickets.join(flights.hint("merge"), "flight_id").join(
            contacts, "passenger_id", "left"
        )
    return with_flight_names(db, bookings).selectExpr(
        "ticket_id",
        "passenger_id",
        *CONTACT_COLUMNS,
        "seat_number",
        "price",
        "flight_number",
        "plane_name",
        "airline_name",
        "departure_airport",
        "departure_city",
        "arrival_airport",
        "arrival_city",
    )


def row_by_id(df: DataFrame, row_id: int) -> DataFrame:
    """Return the row with the given primary key, if any."""
    return df.where(col("id") == row_id)


def lookup_by_id(db: Database) -> DataFrame:
    """Look up the passenger for each home page request and the flight for each booking request."""

    def resolve_requests(
        kind: str, join_key: str, lookup_df: DataFrame, *columns: str
    ) -> DataFrame:
        requests = select_requests(
            db.app_requests, kind, "kind", f"{join_key} AS row_id"
        )
        return requests.join(lookup_df, expr("row_id = id"), "left").selectExpr(
            "request_seq", "kind", "row_id", "id IS NOT NULL AS found", *columns
        )

    home_pages = resolve_requests(
        "home", "passenger_id", db.passengers, *CONTACT_COLUMNS
    )
    bookings = resolve_requests(
        "book", "flight_id", db.flights, "flight_number", "plane_id", "departure_time"
    )
    return union_all([home_pages, bookings])


def lookup_passengers_by_email(requests: DataFrame, passengers: DataFrame) -> DataFrame:
    """Join e-mail requests to passengers on an exact e-mail match, with nulls for unmatched requests."""
    return (
        select_requests(requests, "email", "email")
        .join(passengers, "email", "left")
        .selectExpr(
            "request_seq", "email", "id AS passenger_id", "first_name", "last_name"
        )
    )


def passenger_identity_groups(db: Database) -> DataFrame:
    """Resolve passenger records into one identity group per person, keyed by the group's lowest id.

    Two records match if, after trimming and lowercasing, they share an e-mail, or both names and the
    e-mail's local part. Matches are transitive. Each record is linked only to the lowest id with the same
    match key, so even a frequent key produces at most one edge per record.
    """
    normalized = db.passengers.selectExpr(
        "id AS node",
        *(f"lower(trim({column})) AS {column}" for column in CONTACT_COLUMNS),
    )
    match_keys = normalized.selectExpr(
        "node",
        "explode(array(array(email), array(substring_index(email, '@', 1), first_name, last_name))) AS trait",
    ).where("trait[0] <> ''")
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(*exprs("min(node) AS neighbour", "count(*) AS holders"))
        .where("holders > 1")
    )
    groups = connected_components(
        normalized.select("node"),
        lookup_join(match_keys, shared_keys, "trait", how="inner"),
    )
    return groups.selectExpr(
        "node AS passenger_id", "component AS group_id", "size AS group_size"
    )
