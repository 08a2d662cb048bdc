"""Operational reports on airports, planes and departures."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import traffic
from skyledger.sources.database import Database
from skyledger.sources.store import Store

LINES_PER_PART = 50_000


def airport_daily_traffic(spark: SparkSession, source: str) -> DataFrame:
    """Report each airport's daily inbound and outbound flights and passengers, with a seven-day total."""
    return traffic.airport_daily_traffic(Database.open(spark, source))


def airport_peak_hour(spark: SparkSession, source: str) -> DataFrame:
    """Find each airport's busiest 60-minute window."""
    return traffic.airport_peak_hour(Database.open(spark, source))


def plane_rotation_checks(spark: SparkSession, source: str) -> DataFrame:
    """Check each plane's flights for turnaround time, overlapping assignments and airport continuity."""
    return traffic.plane_rotation_checks(Database.open(spark, source))


def flight_baggage_load(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate checked baggage per flight."""
    return traffic.flight_baggage_load(Database.open(spark, source))


def flight_manifests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish `manifests`: each flight's passengers in seat order, partitioned by departure date."""
    manifests = traffic.flight_manifests(Database.open(spark, source))
    # Rebalance to write few files per date while still splitting a skewed date or large manifest across tasks.
    rebalanced = manifests.selectExpr("*", f"line div {LINES_PER_PART} AS part").hint(
        "rebalance", "departure_date", "part"
    )
    sorted_manifests = rebalanced.drop("part").sortWithinPartitions(
        "departure_date", "flight_id", "line"
    )
    store = Store(spark, output)
    with store.new_version() as version:
        version.write("manifests", sorted_manifests, partition_by="departure_date")
    return store.read("manifests").select(manifests.columns)
