"""Tests for reservations, web bookings, rebookings and discounts."""

import re
from datetime import datetime
from decimal import Decimal

from skyledger.jobs.booking import book_tickets, generate_discounts, reserve_seats
from tests.harness import assert_same_rows, collect_rows
from tests.tiny_data import TINY_TABLES

# (flight, passenger, seat, expected status, expected ticket id). Results depend on this request order.
RESERVATIONS = [
    (1, 3, "1A", "PLANE_FULL", None),
    (2, 3, "1A", "SEAT_TAKEN", None),
    (2, 99, "2A", "INVALID", None),
    (2, 3, "2A", "ACCEPTED", 10),
    (2, 2, "2A", "SEAT_TAKEN", None),
    (2, 2, "2a", "ACCEPTED", 11),
    (2, 1, "3A", "PLANE_FULL", None),
    (4, 2, "9F", "ACCEPTED", 12),
    (99, 1, "1A", "INVALID", None),
    (None, 1, "3C", "ACCEPTED", 13),
    (None, None, "3C", "ACCEPTED", 14),
]


def test_reservations_apply_in_order_and_are_idempotent(dataset_of):
    requests = [
        (seq, None, "reserve", passenger, flight, seat, Decimal("99.995"))
        for seq, (flight, passenger, seat, *_) in enumerate(RESERVATIONS)
    ]
    data = dataset_of(**TINY_TABLES, app_requests=requests * 2)
    assert [row[1:-1] for row in sorted(data.run("reserve_seats"))] == RESERVATIONS

    reserve_seats(data.spark, data.source, data.output("reserve_seats").root)
    issued = [
        (case[4], *case[:3], Decimal("100.00")) for case in RESERVATIONS if case[4]
    ]
    assert_same_rows(
        data.published("reserve_seats", "tickets"), TINY_TABLES["tickets"] + issued
    )
    assert_same_rows(
        collect_rows(data.output("reserve_seats").additions("tickets")), issued
    )
    violations = {
        row.request_seq: row.fault
        for row in data.published("reserve_seats", "refused_reservations")
    }
    assert violations == {
        0: None,
        1: None,
        2: "passenger_id: foreign_key",
        4: None,
        6: None,
        8: "flight_id: foreign_key",
    }


def test_web_bookings_get_sequential_ids_without_capacity_check(awkward):
    expected_sql = """
        SELECT *, if(status = 'BOOKED', (SELECT max(id) FROM tickets)
                     + row_number() OVER (PARTITION BY status ORDER BY request_seq), NULL)
        FROM (SELECT DISTINCT request_seq, flight_id, passenger_id,
                     CASE WHEN NOT EXISTS (FROM flights WHERE id = flight_id) THEN 'UNKNOWN_FLIGHT'
                          WHEN NOT EXISTS (FROM passengers WHERE id = passenger_id) THEN 'UNKNOWN_PASSENGER'
                          ELSE 'BOOKED' END AS status
              FROM app_requests WHERE kind = 'book')"""
    rows = awkward.run("book_tickets")
    assert_same_rows([row[:5] for row in rows], awkward.sql(expected_sql))
    assert all(row[4:] == (None, None, None) for row in rows if row.status != "BOOKED")
    issued = [
        (row.ticket_id, *row[1:3], row.seat_number, row.price)
        for row in rows
        if row.status == "BOOKED"
    ]
    assert all(
        re.fullmatch("[A-Z0-9]{5}", seat) and price in range(100, 1001)
        for *_, seat, price in issued
    )
    assert_same_rows(
        awkward.published("book_tickets", "tickets"), awkward.table("tickets") + issued
    )


def test_web_bookings_are_independent_of_partitioning(awkward, spark):
    assert_same_rows(
        collect_rows(book_tickets(spark, awkward.source)), awkward.run("book_tickets")
    )


def test_oversold_tickets_are_rebooked_in_order_on_strictly_later_flights(dataset_of):
    # (departure hour, tickets sold) per flight. All flights share one route and a two-seat plane.
    loads = dict(
        enumerate(
            [
                (None, 3),
                (None, 0),
                (6, 0),
                (8, 5),
                (8, 0),
                (9, 1),
                (10, 4),
                (11, 0),
                (11, 1),
            ],
            1,
        )
    )
    data = dataset_of(
        planes=TINY_TABLES["planes"],
        flights=[
            (flight, 1, "F", 1, 1, 2, hour and datetime(2025, 1, 1, hour))
            for flight, (hour, _) in loads.items()
        ],
        tickets=[
            (10 * flight + n, flight, 1, "", Decimal(1))
            for flight in loads
            for n in range(loads[flight][1])
        ],
    )
    rebookings = {
        row.ticket_id: row.new_flight_id for row in data.run("rebook_oversold_tickets")
    }
    assert rebookings == {12: None, 42: 6, 43: 8, 44: 8, 72: 9, 73: None}


def test_each_call_adds_one_discount_per_plane(awkward, tmp_path):
    existing_rows, plane_ids = awkward.table("discounts"), sorted(
        plane.id for plane in awkward.table("planes")
    )
    discounts_by_run = []
    for _ in range(2):
        rows = collect_rows(
            generate_discounts(awkward.spark, awkward.source, str(tmp_path))
        )
        new_rows = sorted(row for row in rows if row.is_new)
        assert_same_rows(
            [row[:3] for row in rows if not row.is_new],
            [row[:3] for row in existing_rows],
        )
        assert [row[:2] for row in new_rows] == list(
            enumerate(plane_ids, max(row.id for row in existing_rows) + 1)
        )
        assert all(row.discount in range(1, 21) for row in new_rows)
        existing_rows = rows
        discounts_by_run.append([row.discount for row in new_rows])
    assert discounts_by_run[0] != discounts_by_run[1]


def test_plane_is_skipped_and_reported_when_discount_id_overflows(dataset_of):
    data = dataset_of(
        planes=TINY_TABLES["planes"], discounts=[(2**63 - 2, None, Decimal(5))]
    )
    assert [row.plane_id for row in data.run("generate_discounts") if row.is_new] == [1]
    assert data.published("generate_discounts", "skipped_planes") == [
        (2, "id: not_null")
    ]


def test_reservation_seat_and_capacity_checks_include_web_bookings(dataset_of):
    booking = (1, None, "book", 3, 2)
    (booked,) = dataset_of(**TINY_TABLES, app_requests=[booking]).run("book_tickets")
    requests = [
        booking,
        (2, None, "reserve", 3, 2, booked.seat_number, Decimal(1)),
        (3, None, "book", 3, 2),
        (4, None, "reserve", 3, 2, "5A", Decimal(1)),
        (5, None, "book", 3, 2),
        (6, None, "book", None, 2),
        (7, None, "home", 1),
    ]
    data = dataset_of(**TINY_TABLES, app_requests=requests)
    assert [row[2:] for row in sorted(data.run("replay_requests"))] == [
        ("ISSUED", 10, 1),
        ("SEAT_TAKEN", None, 1),
        ("ISSUED", 11, 2),
        ("PLANE_FULL", None, 2),
        ("ISSUED", 12, 3),
        ("INVALID", None, None),
        ("SHOWN", None, 2),
    ]
    assert {
        row.request_seq for row in data.published("replay_requests", "refused_requests")
    } == {2, 4, 6}
