"""Streaming jobs that process all available input and then stop.

Each job processes the pending files in `inbox`, or else replays the feed stored at `source`. Rerunning it
with the same `output` resumes from its checkpoint. To run a stream continuously, use its `start` method.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.database import Database
from skyledger.streaming.activity import (
    ConversionStream,
    HourlyRequestStream,
    SessionStream,
)
from skyledger.streaming.booking import AvailabilityStream, ReservationStream
from skyledger.streaming.changes import AuditStream, TicketChangeStream
from skyledger.streaming.ingest import TicketCsvStream


def reservation_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Accept or reject incoming reservations based on all prior sales, and update `tickets`."""
    return ReservationStream(Database.open(spark, source), output).catch_up(inbox)


def booking_availability_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each flight's tickets sold and `availability` from incoming web bookings."""
    return AvailabilityStream(Database.open(spark, source), output).catch_up(inbox)


def audit_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Apply incoming airport changes, update the `audit_log` and return its new entries."""
    return AuditStream(Database.open(spark, source), output).catch_up(inbox)


def ticket_change_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Apply a change stream to `tickets` and report on every ticket it references."""
    return TicketChangeStream(Database.open(spark, source), output).catch_up(inbox)


def ticket_csv_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest incoming ticket CSV records, deduplicate them by id and quarantine rejected records."""
    return TicketCsvStream(Database.open(spark, source), output).catch_up(inbox)


def hourly_request_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Count incoming requests and their passengers per kind and hour, including late-arriving requests."""
    return HourlyRequestStream(Database.open(spark, source), output).catch_up(inbox)


def request_session_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Group each passenger's incoming requests into sessions with a 30-minute inactivity gap."""
    return SessionStream(Database.open(spark, source), output).catch_up(inbox)


def search_conversion_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Attribute each incoming web booking to the search that led to it."""
    return ConversionStream(Database.open(spark, source), output).catch_up(inbox)
