"""Apply ordered inserts, updates and deletes to one table as a batch.

Changes have the columns `change_seq`, `changed_at`, `user_name` and `operation`, followed by the full new row.
They are resolved as if processed sequentially by `change_seq`, and get the first `status` that applies:

* INVALID: an unknown operation, a null id, or a new value that violates a column constraint.
* NO_ROW: an update or delete of an id that does not exist.
* DUPLICATE: an insert of an existing id, or a unique constraint violation.
* ORPHAN: a foreign key in the new row has no parent row.
* REFERENCED: a delete of a row that another row references.
* APPLIED: the change succeeded. A deleted id may be inserted again.
"""

from pyspark.sql import DataFrame

from skyledger.functions import exprs
from skyledger.functions.rules import first_fault
from skyledger.operators.checks import with_dangling_key
from skyledger.plans.frames import empty_frame, union_all
from skyledger.plans.joins import lookup_join, semi_join
from skyledger.plans.running import RunningAggregate, preceding, with_running_aggregates
from skyledger.schema import Table, get_referencing_foreign_keys
from skyledger.sources.database import Database

ENVELOPE_COLUMNS = ("change_seq", "changed_at", "user_name", "operation")

# Maps each table in the `row_changes` feed to the feed column that holds its id.
FEED_ID_COLUMNS = {
    "airports": "airport_id",
    "passengers": "passenger_id",
    "tickets": "ticket_id",
}

# For valid changes with no `objection`, the row always exists after an insert and never after a delete, even
# if the change was a no-op. The latest preceding such change therefore determines whether the row exists.
ROW_EXISTS_MEASURES: dict[str, RunningAggregate] = {
    "left_present": preceding.nearest(
        "if(fault IS NULL AND objection IS NULL AND operation <> 'UPDATE', operation = 'INSERT', NULL)"
    )
}
STATUS = """CASE
    WHEN fault IS NOT NULL THEN 'INVALID'
    WHEN coalesce(left_present, stored_row IS NOT NULL) = (operation = 'INSERT')
        THEN if(operation = 'INSERT', 'DUPLICATE', 'NO_ROW')
    ELSE coalesce(objection, 'APPLIED') END"""
LAST_WRITE_MEASURES: dict[str, RunningAggregate] = {
    "last_write": preceding.nearest(f"if({STATUS} = 'APPLIED', struct(new_row), NULL)")
}
OLD_ROW = "if(last_write IS NULL, stored_row, last_write.new_row)"


def get_table_changes(feed: DataFrame, table: Table) -> DataFrame:
    """Return one table's changes from the `row_changes` feed, dropping exact duplicates."""
    value_columns = [field.name for field in table.value_fields]
    table_changes = feed.where(f"table_name = '{table.name}'")
    return table_changes.selectExpr(
        *ENVELOPE_COLUMNS, f"{FEED_ID_COLUMNS[table.name]} AS id", *value_columns
    ).distinct()


def resolve_changes(
    db: Database, table: Table, changes: DataFrame, referenced: DataFrame | None = None
) -> DataFrame:
    """Resolve the status of each change to one table, assuming all other tables are unchanged.

    The result has `ENVELOPE_COLUMNS`, `id`, `status`, `fault`, and the structs `old_row` and `new_row`.
    Passengers are handled by `linked_changes`, since unique emails create dependencies between rows.
    Pass `referenced` to reuse precomputed `referenced_ids`.
    """
    if len(table.unique_fields) > 1:
        raise ValueError(
            f"Changes to {table.name} depend on each other; use decide_linked_changes."
        )
    return resolve_attempts(prepare_attempts(db, table, changes, referenced=referenced))


def referenced_ids(db: Database, table: Table) -> DataFrame:
    """Return the values of all foreign keys that reference this table as a single `id` column."""
    foreign_key_values = [
        db[child.name].selectExpr(f"{key.name} AS id")
        for child, key in get_referencing_foreign_keys(table)
    ]
    return union_all(foreign_key_values or [empty_frame(db.spark, "id bigint")])


def prepare_attempts(
    db: Database,
    table: Table,
    changes: DataFrame,
    unchecked_key: str | None = None,
    referenced: DataFrame | None = None,
) -> DataFrame:
    """Validate each change against the stored tables, independently of other changes.

    `fault` is the validation error, and `objection` is the rejection status from foreign key checks.
    `stored_row` is the row before any changes, and `new_row` is the row to write.
    `unchecked_key` names a foreign key that the caller checks because its parent table is also changing.
    """
    row_expr = f"struct({', '.join(table.columns)})"
    error_expr = f"""CASE
        WHEN operation NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'operation: unknown'
        WHEN operation = 'DELETE' THEN {first_fault([table.field("id")])}
        ELSE {first_fault(table.fields)} END"""
    foreign_keys = [key for key in table.foreign_keys if key.name != unchecked_key]
    attempts = with_dangling_key(db, changes, foreign_keys).selectExpr(
        *ENVELOPE_COLUMNS,
        "id",
        "dangling_key",
        f"{error_expr} AS fault",
        f"if(operation = 'DELETE', NULL, {row_expr}) AS new_row",
    )
    foreign_key_status_expr = """CASE
        WHEN operation = 'DELETE' THEN if(has_children, 'REFERENCED', NULL)
        WHEN dangling_key IS NOT NULL THEN 'ORPHAN' END"""
    referenced = referenced_ids(db, table) if referenced is None else referenced
    attempts = lookup_join(
        attempts, _get_stored_state(db, table, changes, referenced), "id"
    )
    return attempts.selectExpr(
        *ENVELOPE_COLUMNS,
        "id",
        "fault",
        f"{foreign_key_status_expr} AS objection",
        "stored_row",
        "new_row",
    )


def resolve_attempts(attempts: DataFrame) -> DataFrame:
    """Compute `status` and `old_row` in `change_seq` order per id, given each attempt's `objection`."""
    attempts_with_state = with_running_aggregates(
        attempts, ["id"], ["change_seq"], ROW_EXISTS_MEASURES, LAST_WRITE_MEASURES
    )
    return attempts_with_state.selectExpr(
        *ENVELOPE_COLUMNS,
        "id",
        f"{STATUS} AS status",
        "fault",
        f"{OLD_ROW} AS old_row",
        "new_row",
    )


def row_images(resolved_changes: DataFrame) -> DataFrame:
    """Return applied changes with their before and after images. An image is null if the row does not exist."""
    return resolved_changes.where("status = 'APPLIED'").drop("status", "fault")


def refused_changes(resolved_changes: DataFrame) -> DataFrame:
    """Return rejected changes with their rejection reasons."""
    return resolved_changes.where("status <> 'APPLIED'").drop("old_row")


def get_final_row_states(resolved_changes: DataFrame) -> DataFrame:
    """Return each changed id's final `row` (null if deleted) and the `last_change_seq` applied to it."""
    aggregates = exprs(
        "max_by(new_row, change_seq) AS row", "max(change_seq) AS last_change_seq"
    )
    return row_images(resolved_changes).groupBy("id").agg(*aggregates)


def apply_decided_changes(
    stored_rows: DataFrame, resolved_changes: DataFrame
) -> DataFrame:
    """Merge applied changes into the stored rows and add `last_change_seq`, which is null for unchanged rows."""
    final_states = get_final_row_states(resolved_changes)
    unchanged_rows = stored_rows.join(final_states, "id", "left_anti")
    return union_all(
        [
            unchanged_rows,
            final_states.where("row IS NOT NULL").selectExpr(
                "row.*", "last_change_seq"
            ),
        ]
    )


def _get_stored_state(
    db: Database, table: Table, changes: DataFrame, referenced: DataFrame
) -> DataFrame:
    """Return `stored_row` and `has_children` for the changed ids. Semi-joins prefilter the large tables."""
    sources = [
        db[table.name].selectExpr("id", f"struct({', '.join(table.columns)}) AS row"),
        referenced,
    ]
    matched_rows = union_all(
        semi_join(source, "id", changes, "id") for source in sources
    )
    return matched_rows.groupBy("id").agg(
        *exprs("max(row) AS stored_row", "any(row IS NULL) AS has_children")
    )
