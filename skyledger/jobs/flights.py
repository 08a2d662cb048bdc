"""Flight listing and search jobs for the booking site."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.draws import DEFAULT_SEED
from skyledger.operators import flights, search, sql_catalog
from skyledger.operators.requests import select_requests
from skyledger.plans.joins import lookup_join
from skyledger.sources.database import Database


def flight_details(spark: SparkSession, source: str) -> DataFrame:
    """Return each flight with its plane, airline and airports."""
    return flights.flight_details(Database.open(spark, source))


def flight_capacity(spark: SparkSession, source: str) -> DataFrame:
    """Return the seat capacity of each flight with an assigned plane."""
    return flights.flight_capacity(Database.open(spark, source))


def flight_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Return the ticket count and plane capacity for each flight."""
    return flights.flight_occupancy(Database.open(spark, source))


def flight_availability(spark: SparkSession, source: str) -> DataFrame:
    """Return seat availability by flight, with flight details and tickets sold."""
    return flights.flight_availability(Database.open(spark, source))


def flight_summary(spark: SparkSession, source: str) -> DataFrame:
    """Register and return the `flight_summary` SQL view of flight numbers with airport and airline names."""
    sql_catalog.register_flight_summary(Database.open(spark, source))
    return spark.table("flight_summary")


def occupied_capacity(spark: SparkSession, source: str) -> DataFrame:
    """Register the `occupied_capacity` SQL function and evaluate it for the flight in each booking and reservation."""
    db = Database.open(spark, source)
    sql_catalog.register_occupied_capacity(db)
    flight_ids_df = (
        db.app_requests.where("kind IN ('book', 'reserve')")
        .select("flight_id")
        .distinct()
    )
    occupancy_df = flight_ids_df.selectExpr(
        "flight_id", "occupied_capacity(flight_id) AS occupied_seats"
    )
    requests_df = select_requests(db.app_requests, ["book", "reserve"], "flight_id")
    return lookup_join(requests_df, occupancy_df, "flight_id").fillna(
        {"occupied_seats": 0}
    )


def search_flights(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run each distinct flight number or route search, returning availability and a price quote."""
    db = Database.open(spark, source)
    return search.search_flights(db, search.search_forms(db), seed)


def find_flights(
    spark: SparkSession,
    source: str,
    number: str = "",
    departure: str = "",
    arrival: str = "",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a single search by flight number or by departure and arrival airport names."""
    return search.find_flights(
        Database.open(spark, source), number, departure, arrival, seed
    )


def flights_by_number(spark: SparkSession, source: str) -> DataFrame:
    """List flights whose number appears in a search request."""
    db = Database.open(spark, source)
    return search.flights_by_number(
        db, db.app_requests.where("kind = 'search' AND flight_number <> ''")
    )


def flights_by_route(spark: SparkSession, source: str) -> DataFrame:
    """List direct flights whose route appears in a search request."""
    db = Database.open(spark, source)
    return search.flights_by_route(db, db.app_requests.where("kind = 'search'"))


def search_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Return the outcome of each search request, with counts of matching and available flights."""
    return search.search_outcomes(Database.open(spark, source))


def unserved_route_demand(spark: SparkSession, source: str) -> DataFrame:
    """Find searched routes that have no flights or are fully booked."""
    return search.unserved_route_demand(Database.open(spark, source))


def served_airports(spark: SparkSession, source: str) -> DataFrame:
    """List the sorted names of airports with at least one flight, for use in the search form."""
    return search.served_airports(Database.open(spark, source))
