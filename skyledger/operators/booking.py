"""Issue tickets for reservations, which check seat availability, and web bookings, which do not."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from skyledger.functions import exprs
from skyledger.functions.draws import DEFAULT_SEED, KeyedRandom
from skyledger.functions.rules import first_fault, cast_to_field_type
from skyledger.operators.checks import with_dangling_key
from skyledger.operators.flights import get_enriched_flights, flight_occupancy
from skyledger.operators.ids import largest_id, with_new_ids
from skyledger.plans.frames import union_all
from skyledger.plans.joins import lookup_join
from skyledger.plans.running import preceding, with_running_aggregates
from skyledger.schema import TICKETS
from skyledger.sources.database import Database

RESERVATION_COLUMNS = ("flight_id", "passenger_id", "seat_number", "price")
SEAT_KEY = ("flight_id", "seat_number")

# Web bookings get a random code instead of a real seat number, and a random integer price.
SEAT_CODE_ALPHABET = string.ascii_uppercase + string.digits
SEAT_CODE_LENGTH = 5
WEB_PRICE_RANGE = (100, 1000)


def seat_is_reserved(requested_seats: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add `seat_reserved`, which is true if any ticket matches the row's `flight_id` and `seat_number`."""
    sold_seats = (
        _find_sold_seats(requested_seats, tickets)
        .distinct()
        .selectExpr("*", "true AS seat_reserved")
    )
    return lookup_join(requested_seats, sold_seats, *SEAT_KEY).fillna(
        {"seat_reserved": False}
    )


def reserve_seats(
    db: Database,
    requests: DataFrame,
    max_ticket_id: Column | None = None,
    occupancy: DataFrame | None = None,
) -> DataFrame:
    """Resolve reservations as if processed sequentially by their unique `request_seq`.

    `status` is the first of PLANE_FULL, SEAT_TAKEN and INVALID that applies, otherwise ACCEPTED. `fault` holds
    the validation error, if any. Accepted requests get a `ticket_id` and the rounded `ticket_price`. A null
    flight or passenger is allowed, and a flight without a known plane is never full. Ticket ids start above
    `max_ticket_id`, which defaults to the maximum stored id. Pass `occupancy` to reuse a precomputed
    `flight_occupancy`.
    """
    occupancy = flight_occupancy(db) if occupancy is None else occupancy
    resolved_requests = _allocate_seats_in_order(
        db, _validate_requests(db, requests, occupancy), requests
    )
    max_ticket_id = largest_id(db.tickets) if max_ticket_id is None else max_ticket_id
    return with_new_ids(
        resolved_requests,
        "ticket_id",
        "request_seq",
        max_ticket_id,
        "status = 'ACCEPTED'",
    )


def serve_requests(
    db: Database, requests: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Resolve web bookings, reservations and home page views together, as if processed in `request_seq` order.

    Reservations follow the `reserve_seats` rules and also see tickets from earlier bookings. A booking requires only
    an existing flight and passenger. Requests that get a `ticket_id` are ISSUED, and views are SHOWN. `page_tickets`
    is the number of tickets on an existing passenger's home page immediately after the request.
    """
    is_booking = "kind = 'book'"
    generated_columns = {
        name: expr(f"if({is_booking}, {value}, {name})")
        for name, value in _generate_web_ticket(seed).items()
    }
    ticket_requests = requests.where("kind <> 'home'").withColumns(generated_columns)
    null_key_clauses = " ".join(
        f"WHEN {is_booking} AND {key} IS NULL THEN '{key}: not_null'"
        for key in RESERVATION_COLUMNS[:2]
    )
    validated_requests = _validate_requests(db, ticket_requests, flight_occupancy(db))
    validated_requests = validated_requests.withColumn(
        "fault", expr(f"CASE {null_key_clauses} ELSE fault END")
    )
    resolved_requests = _allocate_seats_in_order(
        db, validated_requests, ticket_requests, unchecked=is_booking
    ).replace("ACCEPTED", "ISSUED", "status")
    resolved_requests = with_new_ids(
        resolved_requests,
        "ticket_id",
        "request_seq",
        largest_id(db.tickets),
        "status = 'ISSUED'",
    )
    page_views = requests.where("kind = 'home'").selectExpr("*", "'SHOWN' AS status")
    return _with_page_ticket_counts(db, union_all([resolved_requests, page_views]))


def check_bookings(db: Database, requests: DataFrame) -> DataFrame:
    """Add the `status` of web bookings: UNKNOWN_FLIGHT, UNKNOWN_PASSENGER or BOOKED. Seats are not checked."""
    flights = db.flights.selectExpr("id AS flight_id", "true AS flight_known")
    passengers = db.passengers.selectExpr(
        "id AS passenger_id", "true AS passenger_known"
    )
    status_expr = """CASE WHEN flight_known IS NULL THEN 'UNKNOWN_FLIGHT'
                     WHEN passenger_known IS NULL THEN 'UNKNOWN_PASSENGER'
                     ELSE 'BOOKED' END AS status"""
    joined_requests = requests.join(flights, "flight_id", "left").join(
        passengers, "passenger_id", "left"
    )
    return joined_requests.selectExpr(*requests.columns, status_expr)


def book_tickets(
    db: Database, requests: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign a `ticket_id`, a random `seat_number` and a random `price` to every BOOKED web booking."""
    is_booked = "status = 'BOOKED'"
    bookings = with_new_ids(
        check_bookings(db, requests),
        "ticket_id",
        "request_seq",
        largest_id(db.tickets),
        is_booked,
    )
    generated_columns = [
        f"if({is_booked}, {value}, NULL) AS {name}"
        for name, value in _generate_web_ticket(seed).items()
    ]
    return bookings.selectExpr("*", *generated_columns)


def issued_tickets(resolved_requests: DataFrame, price_expr: str) -> DataFrame:
    """Return the rows to append to the tickets table for successful reservations or bookings."""
    issued = resolved_requests.where("ticket_id IS NOT NULL")
    return issued.selectExpr(
        "ticket_id AS id",
        "flight_id",
        "passenger_id",
        "seat_number",
        f"{price_expr} AS price",
    )


def _generate_web_ticket(seed: int) -> dict[str, str]:
    rng = KeyedRandom(seed, "request_seq")
    return {
        "seat_number": rng.code("seat", SEAT_CODE_ALPHABET, SEAT_CODE_LENGTH),
        "price": cast_to_field_type(
            TICKETS.field("price"), rng.integer("price", *WEB_PRICE_RANGE)
        ),
    }


def _allocate_seats_in_order(
    db: Database,
    validated_requests: DataFrame,
    requests: DataFrame,
    unchecked: str = "false",
) -> DataFrame:
    """Allocate seats in request order. Valid requests matching the `unchecked` predicate skip availability checks.

    No iteration is needed. While a flight has capacity, a request succeeds if and only if it is the first valid
    one for an unsold seat, and a full flight stays full. A running count of those requests therefore identifies
    when each flight reaches capacity.
    """
    is_eligible = f"fault IS NULL AND ({unchecked} OR NOT seat_taken)"
    flagged_requests = _with_seat_taken(
        validated_requests, _find_sold_seats(requests, db.tickets)
    )
    requests_with_counts = with_running_aggregates(
        flagged_requests,
        ["flight_id"],
        ["request_seq"],
        {"sold_ahead": preceding.count(is_eligible)},
    )
    return requests_with_counts.selectExpr(
        *requests.columns,
        f"""CASE WHEN NOT {unchecked} AND occupied_seats + sold_ahead >= capacity THEN 'PLANE_FULL'
                 WHEN NOT {unchecked} AND seat_taken THEN 'SEAT_TAKEN'
                 WHEN fault IS NOT NULL THEN 'INVALID'
                 ELSE 'ACCEPTED' END AS status""",
        "fault",
        f"if(status = 'ACCEPTED', {cast_to_field_type(TICKETS.field('price'), 'price')}, NULL) AS ticket_price",
    )


def _with_page_ticket_counts(db: Database, resolved_requests: DataFrame) -> DataFrame:
    visible_flights = get_enriched_flights(db).selectExpr(
        "flight_id", "true AS is_shown"
    )
    ticket_counts = (
        lookup_join(db.tickets, visible_flights, "flight_id", how="left_semi")
        .groupBy("passenger_id")
        .count()
    )
    passengers_with_counts = (
        db.passengers.selectExpr("id AS passenger_id")
        .join(ticket_counts, "passenger_id", "left")
        .fillna({"count": 0})
    )
    adds_visible_ticket = "coalesce(is_shown AND status = 'ISSUED', false)"
    enriched_requests = lookup_join(
        lookup_join(resolved_requests, visible_flights, "flight_id"),
        passengers_with_counts,
        "passenger_id",
    )
    requests_with_counts = with_running_aggregates(
        enriched_requests,
        ["passenger_id"],
        ["request_seq"],
        {"added": preceding.count(adds_visible_ticket)},
    )
    return requests_with_counts.selectExpr(
        *resolved_requests.columns,
        f"count + added + int({adds_visible_ticket}) AS page_tickets",
    )


def _validate_requests(
    db: Database, requests: DataFrame, occupancy: DataFrame
) -> DataFrame:
    checked_requests = with_dangling_key(db, requests, [TICKETS.field("passenger_id")])
    flight_error_expr = "if(flight_id IS NOT NULL AND occupied_seats IS NULL, 'flight_id: foreign_key', NULL)"
    error_expr = f"coalesce({first_fault(TICKETS.value_fields)}, {flight_error_expr}, dangling_key)"
    return lookup_join(checked_requests, occupancy, "flight_id").withColumn(
        "fault", expr(error_expr)
    )


def _find_sold_seats(requested_seats: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the seat key of each ticket that matches a requested seat."""
    return lookup_join(
        tickets.select(*SEAT_KEY),
        requested_seats.select(*SEAT_KEY).distinct(),
        *SEAT_KEY,
        how="left_semi",
    )


def _with_seat_taken(requests: DataFrame, sold_seats: DataFrame) -> DataFrame:
    """Add `seat_taken`, which is true if a stored ticket or an earlier valid request has the same seat."""
    seat_claims = union_all(
        [
            sold_seats,
            requests.where("fault IS NULL").selectExpr(*SEAT_KEY, "request_seq"),
        ]
    )
    seat_states = seat_claims.groupBy(*SEAT_KEY).agg(
        *exprs("any(request_seq IS NULL) AS sold", "min(request_seq) AS first_claim")
    )
    is_taken = expr("coalesce(sold OR first_claim < request_seq, false)")
    return lookup_join(requests, seat_states, *SEAT_KEY).withColumn(
        "seat_taken", is_taken
    )
