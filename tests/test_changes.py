"""Tests for change job outputs and dependencies between changes. All names and emails are synthetic."""

import json
from decimal import Decimal
from unittest.mock import patch

import pytest

from skyledger.jobs.changes import apply_all_changes
from skyledger.operators import inserts, linked_changes
from skyledger.operators.checks import ConstraintError
from skyledger.operators.inserts import insert_rows
from skyledger.plans import chains
from skyledger.schema import AUDIT_LOG, PASSENGERS, TABLES, TICKETS
from tests import brute_force
from tests.harness import assert_same_rows, create_dataframe, collect_rows


def passenger_change(
    operation: str, passenger_id: int | None, email: str | None = None
) -> dict:
    values = dict(passenger_id=passenger_id, first_name="A", last_name="B", email=email)
    return dict(table_name="passengers", operation=operation, **values)


def ticket_change(
    operation: str, ticket_id: int, passenger_id: int | None = None
) -> dict:
    values = dict(
        ticket_id=ticket_id,
        passenger_id=passenger_id,
        seat_number="1A",
        price=Decimal(1),
    )
    return dict(table_name="tickets", operation=operation, **values)


def add_change_seq(changes) -> list[dict]:
    return [{"change_seq": seq, **change} for seq, change in enumerate(changes)]


def test_changes_apply_in_order_across_tables(dataset_of):
    cases = [
        (passenger_change("INSERT", 2, "x"), "DUPLICATE"),
        (ticket_change("INSERT", 1, 2), "ORPHAN"),
        (ticket_change("INSERT", 1, 1), "APPLIED"),
        (passenger_change("DELETE", 1), "REFERENCED"),
        (passenger_change("INSERT", 2, "x"), "DUPLICATE"),
        (passenger_change("UPDATE", 1, "x"), "APPLIED"),
        (passenger_change("UPDATE", 1, "y"), "APPLIED"),
        (passenger_change("INSERT", 2, "x"), "APPLIED"),
        (ticket_change("UPDATE", 1, 2), "APPLIED"),
        (passenger_change("DELETE", 1), "APPLIED"),
        (ticket_change("UPDATE", 1, 1), "ORPHAN"),
        (passenger_change("UPDATE", 1, "z"), "NO_ROW"),
    ]
    data = dataset_of(
        passengers=[(1, "A", "B", "x")],
        row_changes=add_change_seq(change for change, _ in cases),
    )
    assert [row.status for row in sorted(data.run("apply_all_changes"))] == [
        status for _, status in cases
    ]


def test_rejected_inserts_in_conflict_chain_do_not_reserve_id_or_email(dataset_of):
    chain = [
        passenger_change("INSERT", 1 + (i + 1) // 2, f"mail {i // 2}") for i in range(7)
    ]
    data = dataset_of(
        row_changes=add_change_seq([passenger_change("INSERT", None, "first"), *chain])
    )
    assert_same_rows(data.run("insert_passengers"), brute_force.insert_passengers(data))
    assert_same_rows(
        [
            (row.id, row.email)
            for row in data.published("insert_passengers", "passengers")
        ],
        [(1, "mail 0"), (2, "mail 1"), (3, "mail 2"), (4, "mail 3"), (5, "first")],
    )


def test_long_insert_chain_with_hot_email_key_resolves_in_few_passes(dataset_of):
    chain = [
        passenger_change("INSERT", 1 + (i + 1) // 2, f"mail {i // 2}")
        for i in range(1000)
    ]
    data = dataset_of(
        row_changes=add_change_seq(
            [*chain, *[passenger_change("INSERT", None, "mail 499")] * 2000]
        )
    )
    with patch.object(
        inserts, "_earliest_for_both", wraps=inserts._earliest_for_both
    ) as pass_spy:
        assert_same_rows(
            data.run("insert_passengers"), brute_force.insert_passengers(data)
        )
    assert pass_spy.call_count == 2


def test_long_rejection_chain_with_hot_passenger_key_resolves_in_few_passes(dataset_of):
    changes = []
    for i in range(1, 1001):
        changes += [
            passenger_change("UPDATE", i, f"mail {i - 1}"),
            ticket_change("INSERT", i, 0),
        ]
        changes += [passenger_change("DELETE", 0), ticket_change("UPDATE", i, 0)]
    passengers = [(i, "A", "B", f"mail {i}") for i in range(1001)]
    data = dataset_of(passengers=passengers, row_changes=add_change_seq(changes))
    with patch.object(
        linked_changes, "_followed", wraps=linked_changes._followed
    ) as pass_spy:
        assert_same_rows(
            data.run("apply_all_changes"), brute_force.apply_all_changes(data)
        )
    assert pass_spy.call_count <= 7


def test_replay_in_small_blocks_matches_brute_force(spark, awkward, monkeypatch):
    monkeypatch.setattr(linked_changes, "PLAIN_PASSES", 0)
    monkeypatch.setattr(linked_changes, "BUSY_PASSENGER_CHANGES", 20)
    monkeypatch.setattr(chains, "ROWS_PER_REPLAY", 60)
    assert_same_rows(
        collect_rows(apply_all_changes(spark, awkward.source)),
        brute_force.apply_all_changes(awkward),
    )


def test_writes_only_accepted_batches_and_records_all_violations(awkward):
    rows = awkward.run("insert_rows")
    for name in TABLES:
        inserted_ids = [
            (row.id,)
            for row in rows
            if (row.target_table, row.status) == (name, "INSERTED")
        ]
        existing_ids = [row[:1] for row in awkward.table(name)]
        assert_same_rows(
            [row[:1] for row in awkward.published("insert_rows", name)],
            existing_ids + inserted_ids,
        )
    assert_same_rows(
        [
            (row.row_seq, f"{row.column_name}:{row.rule}")
            for row in awkward.published("insert_rows", "violations")
        ],
        [
            (row.row_seq, violation)
            for row in rows
            for violation in row.violations.split(",")
            if violation
        ],
    )


def test_full_change_feed_output_matches_sequential_replay(awkward):
    outcomes, tables = brute_force.replay_all_changes(awkward)
    for name, rows in tables.items():
        assert_same_rows(
            [row[:-1] for row in awkward.published("apply_all_changes", name)],
            rows.values(),
        )
    assert_same_rows(
        [
            (row.change_seq, row.status)
            for row in awkward.published("apply_all_changes", "refused_changes")
        ],
        [(seq, status) for seq, *_, status in outcomes if status != "APPLIED"],
    )


def test_every_ticket_change_records_row_image_or_rejection(awkward):
    job = "apply_ticket_changes"
    recorded = awkward.published(job, "row_images") + awkward.published(
        job, "refused_changes"
    )
    expected = awkward.sql(
        "SELECT DISTINCT change_seq FROM row_changes WHERE table_name = 'tickets'"
    )
    assert_same_rows([(row.change_seq,) for row in recorded], expected)


@pytest.mark.parametrize(
    ("job", "table"),
    [("audit_airport_changes", "airports"), ("audit_ticket_changes", "tickets")],
)
def test_replaying_new_audit_entries_reproduces_published_table(awkward, job, table):
    def parse_row_image(image: str) -> tuple:
        return tuple(json.loads(image, parse_float=Decimal).values())

    rows = set(awkward.table(table))
    for entry in sorted(awkward.run(job)):
        if entry.old_values:
            rows.remove(parse_row_image(entry.old_values))
        if entry.new_values:
            rows.add(parse_row_image(entry.new_values))
    assert_same_rows([row[:-1] for row in awkward.published(job, table)], rows)
    new_entries = [(entry.id, *entry[2:]) for entry in awkward.run(job)]
    assert_same_rows(
        awkward.published(job, "audit_log"), awkward.table("audit_log") + new_entries
    )


def test_insert_fills_missing_ids_and_defaults(tiny):
    entries = [(None, "a", "INSERT"), (7, "b", "DELETE")]
    df = create_dataframe(
        tiny.spark, "id bigint, table_name string, operation string", entries
    )
    audit_rows = collect_rows(insert_rows(tiny.db, AUDIT_LOG, df))
    assert {(row.id, row.table_name) for row in audit_rows} == {(7, "b"), (8, "a")}
    assert all(
        row.operation_time is not None and row.user_name is None for row in audit_rows
    )


@pytest.mark.parametrize(
    ("table", "rows", "broken"),
    [
        (
            PASSENGERS,
            [(3, "x" * 51, None, "a@example.org")],
            {"primary_key", "length", "not_null", "unique"},
        ),
        (
            TICKETS,
            [(20, 99, None, "1A", Decimal(1)), (20, 1, 1, "1A", Decimal(1))],
            {"foreign_key", "primary_key"},
        ),
    ],
)
def test_any_constraint_violation_rejects_entire_insert(tiny, table, rows, broken):
    with pytest.raises(ConstraintError) as exc_info:
        insert_rows(tiny.db, table, create_dataframe(tiny.spark, table.ddl, rows))
    assert {row.rule for row in collect_rows(exc_info.value.violations)} == broken
