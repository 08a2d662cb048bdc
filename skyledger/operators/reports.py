"""Standard reports on database size and data distribution."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from skyledger.plans.frames import union_all
from skyledger.plans.running import with_row_numbers
from skyledger.schema import TABLES
from skyledger.sources.database import Database


def table_row_counts(db: Database, table_names: Iterable[str] = TABLES) -> DataFrame:
    """Return the exact row count of each table, including 0 for empty tables."""
    return union_all(
        db[name].selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name in table_names
    )


def avg_rows_per_table(row_counts: DataFrame) -> DataFrame:
    """Return the mean `row_count` across tables."""
    return row_counts.selectExpr("avg(row_count) AS avg_count")


def next_ids(db: Database) -> DataFrame:
    """Return the next id for each table, computed as max(id) + 1. Gaps are not reused."""
    return union_all(
        db[name].selectExpr(
            f"'{name}' AS table_name", "coalesce(max(id), 0) + 1 AS next_id"
        )
        for name in TABLES
    )


def busiest_departure_airport(db: Database) -> DataFrame:
    """Return the airport with the most departures (lowest id on ties), or no rows if that id is unknown."""
    departure_counts = (
        db.flights.selectExpr("departure_airport AS id")
        .where("id IS NOT NULL")
        .groupBy("id")
        .count()
    )
    return db.airports.join(
        departure_counts.orderBy(desc("count"), "id").limit(1), "id"
    ).select("name", "city")


def airline_flight_counts(db: Database, threshold: int = 5) -> DataFrame:
    """Return airline flight counts above `threshold` in ascending order, combining airlines with the same name."""
    counts_by_id = db.flights.selectExpr("airline_id AS id").groupBy("id").count()
    counts_by_name = (
        counts_by_id.join(db.airlines, "id")
        .groupBy("name")
        .agg(expr("sum(count) AS total_flights"))
    )
    filtered_counts = counts_by_name.where(col("total_flights") > threshold)
    return with_row_numbers(
        filtered_counts, "position", ["total_flights", "name"]
    ).orderBy("position")
