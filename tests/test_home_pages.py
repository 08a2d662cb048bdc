"""Tests that name columns are joined to tickets only after the final ticket shuffle."""

from skyledger import Database
from skyledger.operators import passengers
from skyledger.session import clone_session
from tests.harness import assert_same_rows, collect_rows


def test_ticket_shuffles_exclude_name_columns_even_when_flights_exceed_broadcast_limit(
    small, monkeypatch, capsys
):
    expected = small.run("passenger_tickets")
    monkeypatch.setattr(passengers, "MAX_BROADCAST_FLIGHTS", 0)
    db = Database.open(clone_session(small.spark, {}), small.source)
    tickets_df = passengers.passenger_tickets(
        db.replace(passengers=db.passengers.hint("merge"))
    )
    tickets_df.explain("formatted")
    shuffles = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if ") Exchange" in node and "price#" in node
    ]
    assert shuffles and not [node for node in shuffles if "name#" in node]
    assert_same_rows(collect_rows(tickets_df), expected)
