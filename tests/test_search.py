"""Tests for searches, lookups and the SQL interface."""

import pytest

from skyledger.jobs.flights import find_flights, search_flights
from skyledger.jobs.passengers import find_passenger, passenger_tickets
from skyledger.jobs.reports import run_sql
from skyledger.jobs.sql import with_shared_queries
from skyledger.operators.passengers import row_by_id
from skyledger.operators.search import airport_id_by_name
from skyledger.sources.lookup_tables import NUM_BUCKETS
from tests.harness import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("form", "flights"),
    [
        pytest.param(
            ("FL-0001", "", ""), {1: "Full", 5: "Available"}, id="numbers repeat"
        ),
        pytest.param(
            ("FL-0002", "Alpha", "Beta"), {1: "Full"}, id="a route replaces the number"
        ),
        pytest.param(
            ("FL-0002", "Alpha", "Idle"), {}, id="even if nothing flies there"
        ),
        pytest.param(
            ("FL-0002", "Aton", "Beta"),
            {2: "Available"},
            id="a city is no airport name",
        ),
        pytest.param(
            ("FL-0002", "Alpha", "Gamma"), {}, id="an ambiguous name fails the search"
        ),
    ],
)
def test_find_flights_returns_expected_matches(tiny, form, flights):
    assert {
        row.flight_id: row.availability
        for row in collect_rows(find_flights(tiny.spark, tiny.source, *form))
    } == flights


def test_find_flights_requires_flight_number_or_route(tiny):
    with pytest.raises(ValueError, match="needs a flight number"):
        find_flights(tiny.spark, tiny.source, departure="Alpha")


def test_search_flights_returns_expected_matches_with_deterministic_prices(
    awkward, spark
):
    rows = awkward.run("search_flights")
    columns = [
        column for column in awkward.columns("search_flights") if column != "price"
    ]
    reference_query = with_shared_queries(
        f"SELECT DISTINCT {', '.join(columns)} FROM (SELECT id AS flight_id, * FROM search_hits)"
    )
    assert_same_rows(
        [[getattr(row, column) for column in columns] for row in rows],
        awkward.sql(reference_query),
    )
    assert (
        all(100 <= row.price <= 1000 for row in rows)
        and len({row.price for row in rows}) > 100
    )
    assert_same_rows(collect_rows(search_flights(spark, awkward.source)), rows)
    assert set(collect_rows(search_flights(spark, awkward.source, seed=7))) != set(rows)


def test_airport_names_resolve_to_one_id_or_none(tiny):
    assert (
        airport_id_by_name(tiny.db, "Beta"),
        airport_id_by_name(tiny.db, "beta"),
    ) == (2, None)
    with pytest.raises(ValueError, match="2 airports"):
        airport_id_by_name(tiny.db, "Gamma")


def test_passenger_tickets_excludes_flights_without_plane(tiny):
    assert {
        row.ticket_id
        for row in collect_rows(
            passenger_tickets(tiny.spark, tiny.source, passenger_id=1)
        )
    } == {1, 3}
    assert [
        row.first_name for row in collect_rows(row_by_id(tiny.db.passengers, 1))
    ] == ["Ana"]


def test_email_lookup_prunes_to_one_partition(small, capsys):
    store = small.output("passenger_by_email")
    passenger = small.table("passengers")[0]
    result_df = find_passenger(small.spark, store.root, passenger.email)
    assert collect_rows(result_df) == [passenger]
    assert (
        len(
            {
                row.lookup_bucket
                for row in small.published("passenger_by_email", "passengers")
            }
        )
        == NUM_BUCKETS
    )
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PartitionFilters: [isnotnull(lookup_bucket" in plan
        and "EqualTo(email," in plan
    )


def test_run_sql_exposes_tables_view_and_function(tiny):
    query = """SELECT occupied_capacity(1), occupied_capacity(NULL), occupied_capacity(99), occupied_capacity(id),
                      (SELECT count(*) FROM flight_summary) FROM flights WHERE id = 4"""
    assert collect_rows(run_sql(tiny.spark, tiny.source, query)) == [(2, 0, 0, 1, 6)]


def test_standard_reports_are_published(tiny):
    assert dict(tiny.run("run_reports")) == {
        "table_row_counts": 9,
        "avg_rows_per_table": 1,
        "busiest_departure_airport": 1,
        "airline_flight_counts": 1,
        "flight_summary": 6,
    }
    assert tiny.published("run_reports", "avg_rows_per_table") == [(26 / 9,)]
    assert tiny.published("run_reports", "busiest_departure_airport") == [
        ("Alpha", "Aton")
    ]
    assert tiny.published("run_reports", "airline_flight_counts") == [("Air One", 6, 1)]


@pytest.mark.parametrize("job", ["served_airports", "airline_flight_counts"])
def test_results_are_ordered_by_position(awkward, job):
    positions = [row.position for row in awkward.run(job)]
    assert positions == sorted(positions)
