"""Jobs for seat reservations, ticket bookings and discount generation."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.draws import DEFAULT_SEED
from skyledger.operators import booking
from skyledger.operators.inserts import draw_discounts
from skyledger.operators.requests import select_requests
from skyledger.plans.scratch import materialize
from skyledger.schema import DISCOUNTS
from skyledger.sources.database import Database
from skyledger.sources.store import Store


def seat_is_reserved(spark: SparkSession, source: str) -> DataFrame:
    """Check whether the seat in each reservation request is already assigned to an existing ticket."""
    db = Database.open(spark, source)
    return booking.seat_is_reserved(
        select_requests(db.app_requests, "reserve", *booking.SEAT_KEY), db.tickets
    )


def reserve_seats(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Process reservation requests in order, checking flight capacity and seat availability.

    Publishes `tickets` with the accepted requests appended, and `refused_reservations` with rejection reasons.
    """
    db = Database.open(spark, source)
    results_df = materialize(
        booking.reserve_seats(
            db,
            select_requests(db.app_requests, "reserve", *booking.RESERVATION_COLUMNS),
        )
    )
    Store(spark, output).publish(
        base=db.origin,
        added={"tickets": booking.issued_tickets(results_df, "ticket_price")},
        refused_reservations=results_df.where("status <> 'ACCEPTED'").drop(
            "ticket_id", "ticket_price"
        ),
    )
    return results_df.select(
        "request_seq",
        "flight_id",
        "passenger_id",
        "seat_number",
        "status",
        "ticket_id",
        "ticket_price",
    )


def book_tickets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Issue a ticket with a random seat code and price for each web booking, even on a full flight.

    Publishes `tickets` with the bookings appended, and `failed_bookings`.
    """
    db = Database.open(spark, source)
    requests_df = select_requests(db.app_requests, "book", "flight_id", "passenger_id")
    bookings_df = materialize(booking.book_tickets(db, requests_df, seed))
    Store(spark, output).publish(
        base=db.origin,
        added={"tickets": booking.issued_tickets(bookings_df, "price")},
        failed_bookings=bookings_df.where("status <> 'BOOKED'").select(
            *requests_df.columns, "status"
        ),
    )
    return bookings_df


def replay_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replay web bookings, reservations and home page views in sequence, so each reflects all earlier sales.

    Publishes `tickets` with bookings and reservations appended, and `refused_requests` with rejection reasons.
    """
    db = Database.open(spark, source)
    requests_df = select_requests(
        db.app_requests,
        ["book", "reserve", "home"],
        "kind",
        *booking.RESERVATION_COLUMNS
    )
    results_df = materialize(booking.serve_requests(db, materialize(requests_df), seed))
    Store(spark, output).publish(
        base=db.origin,
        added={"tickets": booking.issued_tickets(results_df, "ticket_price")},
        refused_requests=results_df.where("status NOT IN ('ISSUED', 'SHOWN')").select(
            *requests_df.columns, "status", "fault"
        ),
    )
    return results_df.select(
        "request_seq", "kind", "status", "ticket_id", "page_tickets"
    )


def generate_discounts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append one random discount per plane and return the full table, with new rows flagged by `is_new`.

    Publishes `discounts` and `skipped_planes`. Each rerun with the same `output` appends another set of discounts.
    """
    db = Database.open(spark, source)
    store = Store(spark, output)
    if "discounts" in store:
        db = db.replace(discounts=store.read("discounts").drop("is_new"))
    generated_df = materialize(draw_discounts(db, seed))
    valid_df = generated_df.where("fault IS NULL").selectExpr(
        *DISCOUNTS.columns, "true AS is_new"
    )
    store.publish(
        base=db.origin,
        discounts=db.discounts.selectExpr("*", "false AS is_new").unionByName(valid_df),
        skipped_planes=generated_df.where("fault IS NOT NULL").select(
            "plane_id", "fault"
        ),
    )
    return store.read("discounts")
