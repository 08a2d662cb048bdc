"""Tests that generated and sampled data satisfies its invariants and is deterministic for a given seed."""

import re
from collections import Counter
from datetime import timedelta
from itertools import batched

import numpy as np
import pytest

from skyledger.functions.draws import KeyedRandom
from skyledger.operators import generate
from skyledger.schema import CSV_TABLES
from tests.harness import JOBS, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def tables(spark) -> dict[str, list[tuple]]:
    sizes = generate.TableSizes(
        airports=2, airlines=3, planes=3000, flights=400, passengers=999
    )
    db = generate.generate_database(spark, sizes)
    return {
        table.name: sorted(collect_rows(db[table.name].select(table.columns)))
        for table in CSV_TABLES
    }


def test_dataset_has_contiguous_ids_no_nulls_and_valid_foreign_keys(tables):
    for table in CSV_TABLES:
        rows = tables[table.name]
        assert [row.id for row in rows] == list(range(1, len(rows) + 1))
        assert all(None not in row for row in rows)
        for key in table.foreign_keys:
            assert all(
                1 <= getattr(row, key.name) <= len(tables[key.parent]) for row in rows
            )
    assert len({passenger.email for passenger in tables["passengers"]}) == 999
    assert (
        len({bag.ticket_id for bag in tables["baggage"]})
        == len(tables["baggage"])
        == 105 * 400
    )


def test_random_values_cover_inclusive_ranges(tables):
    flights = tables["flights"]
    tickets = tables["tickets"]
    assert {plane.capacity for plane in tables["planes"]} == set(range(100, 301))
    assert all(
        plane.model == f"Model-{plane.id}" and 2000 <= plane.range_km <= 15000
        for plane in tables["planes"]
    )
    assert {row.arrival_time - row.departure_time for row in flights} == {
        timedelta(hours=n) for n in range(1, 13)
    }
    assert {f"{row.departure_time:%Y-%m}" for row in flights} == {
        f"2025-{month:02}" for month in range(1, 13)
    }
    assert {(row.departure_airport, row.arrival_airport) for row in flights} == {
        (1, 2),
        (2, 1),
    }
    tickets_per_flight = Counter(ticket.flight_id for ticket in tickets).values()
    assert (min(tickets_per_flight), max(tickets_per_flight)) == (119, 179)
    assert {row.seat_number for row in tickets} == {
        f"{row}{letter}" for row in range(1, 31) for letter in "ABCDEF"
    }
    assert all(50 <= ticket.price <= 500 for ticket in tickets)
    assert {int(bag.weight * 100) for bag in tables["baggage"]} == set(range(500, 3001))


@pytest.mark.parametrize("size", [1, 2, 9, 10, 20_011])
def test_shuffle_produces_uncorrelated_permutation(spark, size):
    df = spark.range(1, size + 1).selectExpr("id", "id AS position")
    positions = np.array(
        [
            row.position
            for row in sorted(
                collect_rows(KeyedRandom(1, "0").shuffle(df, "position", size))
            )
        ]
    )
    assert sorted(positions) == list(range(1, size + 1))
    if size > 1000:
        assert abs(np.corrcoef(positions, np.arange(size))[0, 1]) < 0.03
        assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.03
        assert len(set(np.diff(positions))) > size / 2


def test_flights_reference_existing_ids_and_flight_numbers_are_not_truncated(awkward):
    flights = sorted(
        collect_rows(generate.generate_flights(awkward.db, count=10_001)),
        key=lambda row: row.id,
    )
    assert [row.flight_number for row in flights] == [
        f"FL-{number:04}" for number in range(1, 10_002)
    ]
    airport_ids = {row.id for row in awkward.table("airports")}
    routes = {
        (origin, destination)
        for origin in airport_ids
        for destination in airport_ids - {origin}
    }
    assert {(row.departure_airport, row.arrival_airport) for row in flights} == routes
    assert {row.plane_id for row in flights} == {
        row.id for row in awkward.table("planes")
    }
    assert {row.airline_id for row in flights} == {
        row.id for row in awkward.table("airlines")
    }


def test_passengers_are_assigned_without_replacement_and_reshuffled_each_cycle(awkward):
    tickets = sorted(awkward.run("generate_tickets"))
    passenger_ids = {row.id for row in awkward.table("passengers")}
    assert [row.id for row in tickets] == list(range(1, len(tickets) + 1))
    assert list(dict.fromkeys(row.flight_id for row in tickets)) == sorted(
        row.id for row in awkward.table("flights")
    )
    cycles = list(batched((row.passenger_id for row in tickets), len(passenger_ids)))
    assert all(len(set(cycle) & passenger_ids) == len(cycle) for cycle in cycles)
    assert len(set(cycles)) == len(cycles)


def test_exactly_70_percent_of_tickets_have_baggage(awkward):
    bags = awkward.run("generate_baggage")
    ticket_ids = {row.id for row in awkward.table("tickets")}
    assert sorted(bag.id for bag in bags) == list(
        range(1, 7 * len(ticket_ids) // 10 + 1)
    )
    assert len({bag.ticket_id for bag in bags} & ticket_ids) == len(bags)


def test_generated_row_counts_match_source_tables(awkward):
    rows = awkward.run("generate_dataset")
    row_counts = Counter(row.table_name for row in rows)
    assert all(
        row_counts[name] == len(awkward.table(name))
        for name in generate.TableSizes._fields
    )
    assert all(
        re.fullmatch(rf"{row.id},\d+,\d+\.\d\d", row.record)
        for row in rows
        if row.table_name == "baggage"
    )


@pytest.mark.parametrize(
    "job",
    ["generate_flights", "generate_tickets", "generate_baggage", "generate_dataset"],
)
def test_generated_rows_are_independent_of_partitioning(awkward, spark, job):
    assert_same_rows(collect_rows(JOBS[job](spark, awkward.source)), awkward.run(job))


@pytest.mark.parametrize(
    "job",
    [
        "generate_flights",
        "generate_tickets",
        "generate_baggage",
        "sample_test_database",
    ],
)
def test_empty_database_produces_no_rows(empty, job):
    assert empty.run(job) == []


def test_dataset_has_at_least_two_airports(empty):
    assert sorted(row[:2] for row in empty.run("generate_dataset")) == [
        ("airports", 1),
        ("airports", 2),
    ]


def test_generate_flights_requires_two_airports(tiny):
    with pytest.raises(ValueError, match="two airports"):
        generate.generate_flights(
            tiny.db.replace(airports=tiny.db.airports.where("id = 1"))
        )


def test_sample_contains_exactly_the_rows_related_to_sampled_flights(awkward):
    sampled = {
        table.name: awkward.published("sample_test_database", table.name)
        for table in CSV_TABLES
    }
    assert_same_rows(
        awkward.run("sample_test_database"),
        [(name, row.id) for name in sampled for row in sampled[name]],
    )
    assert 0 < len(sampled["flights"]) <= 33

    def get_sampled_keys(name: str, *columns: str) -> set:
        return {getattr(row, column) for row in sampled[name] for column in columns}

    key_filters = {
        "flights": ("id", get_sampled_keys("flights", "id")),
        "tickets": ("flight_id", get_sampled_keys("flights", "id")),
        "baggage": ("ticket_id", get_sampled_keys("tickets", "id")),
        "passengers": ("id", get_sampled_keys("tickets", "passenger_id")),
        "planes": ("id", get_sampled_keys("flights", "plane_id")),
        "airlines": ("id", get_sampled_keys("flights", "airline_id")),
        "airports": (
            "id",
            get_sampled_keys("flights", "departure_airport", "arrival_airport"),
        ),
    }
    for name, (column, keys) in key_filters.items():
        assert_same_rows(
            sampled[name],
            [row for row in awkward.table(name) if getattr(row, column) in keys],
        )
