"""Spark SQL catalog registration for the tables, the `flight_summary` view and the `occupied_capacity` function."""

from skyledger.operators.flights import flight_summary
from skyledger.schema import TABLES
from skyledger.sources.database import Database


def register_all(db: Database) -> None:
    """Register all views and functions for use with `spark.sql` in the current session."""
    register_tables(db)
    register_flight_summary(db)
    register_occupied_capacity(db)


def register_tables(db: Database) -> None:
    """Register each of the nine stored tables as a temporary view of the same name."""
    for name in TABLES:
        db[name].createOrReplaceTempView(name)


def register_flight_summary(db: Database) -> None:
    """Register `flight_summary` as a non-materialized temporary view."""
    flight_summary(db).createOrReplaceTempView("flight_summary")


def register_occupied_capacity(db: Database) -> None:
    """Register `occupied_capacity(flight_id)`, which takes a literal or column. Spark runs it as a count and a join."""
    db.tickets.createOrReplaceTempView("tickets")
    db.spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION occupied_capacity(asked_flight BIGINT) RETURNS BIGINT
        COMMENT 'The number of tickets of a flight; 0 for a null or unknown id'
        RETURN (SELECT count(*) FROM tickets WHERE tickets.flight_id = asked_flight)""")
