"""Jobs for passenger lookups, app pages and travel history."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import passengers, travel
from skyledger.sources.database import Database
from skyledger.sources.lookup_tables import lookup_by_value, write_for_lookup
from skyledger.sources.store import Store


def passenger_list(spark: SparkSession, source: str) -> DataFrame:
    """List all passengers for the sign-in page."""
    return passengers.passenger_list(Database.open(spark, source))


def passenger_tickets(
    spark: SparkSession, source: str, passenger_id: int | None = None
) -> DataFrame:
    """Return tickets with full flight details for the home page, optionally filtered to one passenger."""
    db = Database.open_in_small_tasks(spark, source, "passengers", "tickets")
    return passengers.passenger_tickets(db, passenger_id)


def lookup_by_id(spark: SparkSession, source: str) -> DataFrame:
    """Look up the passenger for each home page request and the flight for each booking request."""
    return passengers.lookup_by_id(Database.open(spark, source))


def passenger_by_email(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish `passengers` optimised for e-mail lookups and resolve all e-mail requests against it."""
    db = Database.open(spark, source)
    store = Store(spark, output)
    with store.new_version() as version:
        write_for_lookup(version, "passengers", db.passengers, "email")
    return passengers.lookup_passengers_by_email(
        db.app_requests, store.read("passengers")
    )


def find_passenger(spark: SparkSession, source: str, email: str) -> DataFrame:
    """Look up one e-mail address in the output of `passenger_by_email`."""
    return lookup_by_value(Store(spark, source).read("passengers"), "email", email)


def passenger_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group duplicate passenger records that belong to the same person."""
    return passengers.passenger_identity_groups(Database.open(spark, source))


def passenger_travel_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each passenger's tickets, spending, bags, airlines and favourite destination."""
    db = Database.open_in_small_tasks(spark, source, "passengers", "tickets", "baggage")
    return travel.passenger_travel_profiles(db)


def passenger_overlapping_flights(spark: SparkSession, source: str) -> DataFrame:
    """Find passengers booked on flights that overlap in time."""
    return travel.passenger_overlapping_flights(Database.open(spark, source))


def passenger_journeys(spark: SparkSession, source: str) -> DataFrame:
    """Group each passenger's connecting flights into journeys."""
    return travel.passenger_journeys(Database.open(spark, source))
