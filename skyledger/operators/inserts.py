"""Insert operations: atomic batch inserts, row-by-row inserts and upserts."""

from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, try_add

from skyledger.functions.draws import DEFAULT_SEED, KeyedRandom
from skyledger.functions.rules import first_fault, cast_to_field_type
from skyledger.operators.checks import check_new_rows, raise_on_violations
from skyledger.operators.ids import largest_id, with_new_ids
from skyledger.plans import chains
from skyledger.plans.frames import union_all
from skyledger.plans.joins import lookup_join, semi_join
from skyledger.plans.running import with_row_numbers
from skyledger.plans.scratch import IterationCheckpoints, materialize
from skyledger.plans.shipping import distribute_library
from skyledger.schema import DISCOUNTS, PASSENGERS, Table
from skyledger.sources.database import Database

DISCOUNT_RANGE = (1, 20)


def insert_rows(db: Database, table: Table, rows: DataFrame) -> DataFrame:
    """Return the table with `rows` appended. Any violation rejects the whole batch with a `ConstraintError`.

    Missing columns are filled with their default, or null. Rows without an id are assigned one above all other ids.
    """
    missing_fields = [field for field in table.fields if field.name not in rows.columns]
    default_exprs = [
        f"CAST({field.default or 'NULL'} AS {field.type}) AS {field.name}"
        for field in missing_fields
    ]
    rows = materialize(
        rows.selectExpr(
            "*", *default_exprs, "monotonically_increasing_id() AS _arrival"
        )
    )
    max_id = largest_id(db[table.name].select("id").unionByName(rows.select("id")))
    rows = with_new_ids(rows, "_new_id", "_arrival", max_id, "id IS NULL")
    rows = materialize(rows.withColumn("id", coalesce("id", "_new_id")))
    raise_on_violations(table, check_new_rows(db, table, rows))
    typed_rows = rows.selectExpr(
        *(
            f"{cast_to_field_type(field, field.name)} AS {field.name}"
            for field in table.fields
        )
    )
    return db[table.name].unionByName(typed_rows)


def insert_passengers(passengers: DataFrame, changes: DataFrame) -> DataFrame:
    """Resolve the passenger inserts in `changes` as if applied sequentially in `change_seq` order.

    `status` is the first of INVALID, DUPLICATE_ID and DUPLICATE_EMAIL that applies, otherwise INSERTED. A
    rejected insert reserves neither its id nor its email. Inserted rows keep their `asked_id` as `id`;
    those without one are assigned an id above all others.
    """
    inserts = changes.where("operation = 'INSERT'").selectExpr(
        "*", f"{first_fault(PASSENGERS.value_fields)} AS fault"
    )
    for column in ("id", "email"):
        existing_matches = semi_join(passengers, column, changes, column)
        inserts = lookup_join(
            inserts,
            existing_matches.selectExpr(column, f"true AS {column}_stored").distinct(),
            column,
        )
    inserts = materialize(inserts)
    accepted = _resolve_insert_conflicts(
        inserts.where("fault IS NULL AND id_stored IS NULL AND email_stored IS NULL")
    )

    results = inserts.join(
        accepted.selectExpr("change_seq", "true AS won"), "change_seq", "left"
    )
    results = lookup_join(
        results, accepted.selectExpr("id", "change_seq AS id_taken_at"), "id"
    ).selectExpr(
        "change_seq",
        "id AS asked_id",
        *(field.name for field in PASSENGERS.value_fields),
        """CASE WHEN fault IS NOT NULL THEN 'INVALID'
                WHEN id_stored OR id_taken_at < change_seq THEN 'DUPLICATE_ID'
                WHEN won THEN 'INSERTED'
                ELSE 'DUPLICATE_EMAIL' END AS status""",
        "fault",
    )
    max_id = largest_id(passengers.select("id").unionByName(accepted.select("id")))
    results = with_new_ids(
        results, "id", "change_seq", max_id, "status = 'INSERTED' AND asked_id IS NULL"
    )
    return results.withColumn(
        "id", expr("if(status = 'INSERTED', coalesce(asked_id, id), NULL)")
    )


def get_passenger_upserts(changes: DataFrame) -> DataFrame:
    """Return the passenger inserts and updates, with `fault` set to any validation error that prevents a merge."""
    upserts = changes.where("operation IN ('INSERT', 'UPDATE')")
    return upserts.selectExpr("*", f"{first_fault(PASSENGERS.fields)} AS fault")


def upsert_passengers(passengers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the passengers with the latest valid insert or update for each id merged in.

    `action` is INSERTED, UPDATED or UNCHANGED. The merge does not enforce email uniqueness, so
    `email_shared` flags emails that now belong to multiple passengers.
    """
    contact_sql = "struct(first_name, last_name, email)"
    valid_upserts = get_passenger_upserts(changes).where("fault IS NULL")
    latest = valid_upserts.groupBy("id").agg(
        expr(f"max_by({contact_sql}, change_seq) AS new")
    )
    merged = (
        passengers.selectExpr("id", f"{contact_sql} AS old")
        .join(latest, "id", "full")
        .selectExpr(
            "id",
            "inline(array(coalesce(new, old)))",
            "CASE WHEN old IS NULL THEN 'INSERTED' WHEN new <> old THEN 'UPDATED' ELSE 'UNCHANGED' END AS action",
        )
    )
    duplicate_emails = (
        merged.groupBy("email")
        .agg(expr("count(*) > 1 AS email_shared"))
        .where("email_shared")
    )
    return lookup_join(merged, duplicate_emails, "email").fillna(
        {"email_shared": False}
    )


def draw_discounts(db: Database, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one row per plane with a random integer discount, setting `fault` if the row fails validation.

    The random value is keyed on the new row's id, so later batches get different discounts.
    """
    planes = with_row_numbers(
        db.planes.selectExpr("id AS plane_id"), "position", ["plane_id"], rescan=True
    )
    discount_sql = cast_to_field_type(
        DISCOUNTS.field("discount"),
        KeyedRandom(seed, "id").integer("discount", *DISCOUNT_RANGE),
    )
    rows = planes.withColumn("id", try_add(largest_id(db.discounts), "position"))
    return rows.selectExpr(
        "id",
        "plane_id",
        f"{discount_sql} AS discount",
        f"{first_fault(DISCOUNTS.fields)} AS fault",
    )


def _resolve_insert_conflicts(candidates: DataFrame) -> DataFrame:
    """Return the accepted inserts, where each id and email is reserved by the first successful insert that uses it.

    Each iteration accepts inserts that are guaranteed to succeed and drops those that conflict on id or email. Two cheap
    iterations resolve most conflicts. Sequential replay then resolves the remaining dependency chains, of any length.
    """
    undecided = candidates.select("change_seq", "id", "email")
    accepted_batches = []
    checkpoints = IterationCheckpoints(candidates.sparkSession)
    for select_accepted in cycle(
        [_earliest_for_both, _earliest_for_both, _replay_conflicting_inserts]
    ):
        accepted_batches.append(materialize(select_accepted(undecided)))
        for column in ("id", "email"):
            undecided = undecided.join(accepted_batches[-1], column, "left_anti")
        with checkpoints.next():
            undecided = materialize(undecided)
        if undecided.isEmpty():
            return union_all(accepted_batches)


def _earliest_for_both(undecided: DataFrame) -> DataFrame:
    accepted = undecided
    for column in ("id", "email"):
        earliest = undecided.groupBy(column).agg(expr("min(change_seq) AS earliest"))
        accepted = (
            lookup_join(accepted, earliest, column)
            .where(f"{column} IS NULL OR change_seq = earliest")
            .drop("earliest")
        )
    return accepted


def _replay_conflicting_inserts(undecided: DataFrame) -> DataFrame:
    """Group inserts by shared ids and emails, then replay each group's earliest inserts within a single task."""
    distribute_library(undecided.sparkSession)
    inserts = undecided.selectExpr("*", "xxhash64(change_seq) AS node")
    groups = chains.group_nodes_by_shared_keys(
        inserts.selectExpr("node", "explode(array('i' || id, 'e' || email)) AS key")
    )
    ranked = with_row_numbers(
        inserts.join(groups, "node"), "place", ["change_seq"], by=["group"]
    )
    earliest = ranked.where(f"place <= {chains.ROWS_PER_REPLAY}").groupBy("group")
    return earliest.applyInArrow(
        _accept_inserts_in_order, "change_seq bigint, id bigint, email string"
    )


def _accept_inserts_in_order(group: pa.Table) -> pa.Table:
    inserts = group.select(["change_seq", "id", "email"]).sort_by("change_seq")
    reserved_keys, accepted_mask = set(), []
    for insert in inserts.to_pylist():
        insert_keys = {insert["id"], insert["email"]} - {None}
        accepted_mask.append(reserved_keys.isdisjoint(insert_keys))
        if accepted_mask[-1]:
            reserved_keys |= insert_keys
    return inserts.filter(accepted_mask)
