"""Sketch estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from skyledger import Database
from skyledger.operators import sketches
from tests.harness import Dataset, assert_same_rows, collect_rows

AIRLINE_TICKETS = """
    SELECT airline_id, t.* FROM tickets t JOIN flights f ON f.id = flight_id JOIN airlines a ON a.id = airline_id"""


@pytest.fixture(scope="module", params=["medium", "awkward", "empty"])
def data(request) -> Dataset:
    dataset = request.getfixturevalue(request.param)
    dataset.start(
        "approx_distinct_passengers",
        "approx_price_quantiles",
        "approx_frequent_passengers",
        "approx_airline_overlap",
    )
    return dataset


def test_distinct_passengers(data):
    exact_counts = data.sql("""
        SELECT airline_id, date_trunc('month', departure_time)::DATE AS month, count(*), count(DISTINCT passenger_id)
        FROM tickets JOIN flights f ON f.id = flight_id
        WHERE passenger_id IS NOT NULL AND airline_id IS NOT NULL AND departure_time IS NOT NULL
        GROUP BY ROLLUP (airline_id, month) HAVING count(*) > 0""")
    estimates = {
        row[1:4]: row.approx_passengers
        for row in data.run("approx_distinct_passengers")
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.05, abs=2
    )


def test_price_quantiles(data):
    prices_by_airline = defaultdict(list)
    for ticket in data.sql(f"{AIRLINE_TICKETS} ORDER BY price"):
        prices_by_airline[ticket.airline_id].append(ticket.price)
    rows = data.run("approx_price_quantiles")
    assert_same_rows(
        [(row.airline_id, row.n_tickets, row.min_price, row.max_price) for row in rows],
        [
            (airline_id, len(prices), prices[0], prices[-1])
            for airline_id, prices in prices_by_airline.items()
        ],
    )
    for row in rows:
        prices = prices_by_airline[row.airline_id]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(prices, estimate) + 1, bisect_right(prices, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(prices)) for rank in ranks)
                <= 0.002 * len(prices) + 1
            )


def test_frequent_passengers(data):
    ticket_counts = Counter(
        ticket.passenger_id
        for ticket in data.table("tickets")
        if ticket.passenger_id is not None
    )
    expected = [
        (passenger_id, count, ticket_counts.total())
        for passenger_id, count in ticket_counts.items()
        if count * 1000 >= ticket_counts.total()
    ]
    assert_same_rows(data.run("approx_frequent_passengers"), expected)


def test_airline_overlap(data):
    passenger_sets = defaultdict(set)
    for ticket in data.sql(f"{AIRLINE_TICKETS} WHERE passenger_id IS NOT NULL"):
        passenger_sets[ticket.airline_id].add(ticket.passenger_id)
    exact_jaccard = {
        (a, b): len(passenger_sets[a] & passenger_sets[b])
        / len(passenger_sets[a] | passenger_sets[b])
        for a, b in combinations(sorted(passenger_sets), 2)
    }
    assert {
        row[:2]: row.overlap for row in data.run("approx_airline_overlap")
    } == pytest.approx(exact_jaccard, abs=0.03)


def test_saturated_sketches_are_accurate_and_ignore_duplicates_and_order(spark):
    airlines_df = spark.range(2)
    flights_df = airlines_df.selectExpr(
        "id", "id AS airline_id", "TIMESTAMP_NTZ '2025-01-01' AS departure_time"
    )
    # Each airline has 150,000 passengers, and they share 100,000.
    tickets_df = spark.range(300_000).selectExpr(
        "id % 2 AS flight_id", "id div 2 + id % 2 * 50000 AS passenger_id"
    )
    estimates = []
    for variant_df in (
        tickets_df.coalesce(1),
        tickets_df.union(tickets_df.where("passenger_id % 3 = 0")).repartition(5),
    ):
        db = Database.of(
            spark, airlines=airlines_df, flights=flights_df, tickets=variant_df
        )
        distinct_counts = collect_rows(
            sketches.approx_distinct_passengers(sketches.passenger_sketches(db))
        )
        (pair,) = collect_rows(sketches.approx_airline_overlap(db))
        estimates.append(
            [pair.overlap, *sorted(row.approx_passengers for row in distinct_counts)]
        )
    assert (
        estimates[0]
        == estimates[1]
        == pytest.approx([0.5, *[150_000] * 4, 200_000], rel=0.05)
    )
