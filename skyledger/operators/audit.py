"""Write audit log entries and reconstruct row history from them.

An entry's `old_values` and `new_values` are *row images* if they are JSON objects with an integer `id`; any
other text is treated as a missing image. Entries are ordered by audit id, since timestamps can be null or late.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from skyledger.functions import exprs, evaluate_once
from skyledger.functions.json_text import (
    normalize_json,
    image_id,
    parse_json_strict,
    row_json,
)
from skyledger.functions.rules import cast_to_field_type
from skyledger.functions.times import timestamp
from skyledger.operators.ids import with_new_ids
from skyledger.plans.frames import union_all
from skyledger.plans.running import preceding, following, with_running_aggregates
from skyledger.plans.sizes import repartition_if_small
from skyledger.schema import AIRPORTS, FLIGHTS, PASSENGERS, TICKETS, Table
from skyledger.sources.database import Database

AUDITED_TABLES = (AIRPORTS, PASSENGERS, TICKETS)


def rows_to_json(
    db: Database, tables: tuple[Table, ...] = (FLIGHTS, PASSENGERS, TICKETS)
) -> DataFrame:
    """Serialize every row of the given tables as a JSON object, including null fields."""
    return union_all(
        db[table.name].selectExpr(
            f"'{table.name}' AS table_name", "id", f"{row_json(table)} AS row_json"
        )
        for table in tables
    )


def audit_changes(images: DataFrame, table: Table, after: Column) -> DataFrame:
    """Build one audit entry, with its `change_seq`, for each of a table's `row_images`.

    Audit ids start above `after`. No-op updates are also logged.
    """
    entries = images.selectExpr(
        "change_seq",
        f"'{table.name}' AS table_name",
        "operation",
        "changed_at AS operation_time",
        "user_name",
        f"{row_json(table, 'old_row')} AS old_values",
        f"{row_json(table, 'new_row')} AS new_values",
    )
    return with_new_ids(entries, "id", "change_seq", after).selectExpr(
        "id", *entries.columns
    )


def audit_field_changes(audit_log: DataFrame) -> DataFrame:
    """Return one row per changed field of each logged update. A missing field is treated as null."""
    updates = _with_parsed_images(audit_log.where("operation = 'UPDATE'")).where(
        "old_image IS NOT NULL AND new_image IS NOT NULL"
    )
    entry_columns = ("audit_id", "table_name", "row_id", "user_name")
    exploded_fields = updates.selectExpr(
        *entry_columns,
        "CAST(old_image AS map<string, variant>) AS old",
        "CAST(new_image AS map<string, variant>) AS new",
    ).selectExpr(
        "*", "explode(array_union(map_keys(old), map_keys(new))) AS column_name"
    )
    old_value = "old[column_name]"
    new_value = "new[column_name]"
    is_unchanged = f"to_json({old_value}) <=> to_json({new_value}) OR {normalize_json(old_value)} <=> {normalize_json(new_value)}"
    return exploded_fields.where(f"NOT ({is_unchanged})").selectExpr(
        *entry_columns,
        "column_name",
        f"{_format_json_value(old_value)} AS old_value",
        f"{_format_json_value(new_value)} AS new_value",
    )


def audit_row_versions(audit_log: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one version per insert or update, valid until the row's next audit entry."""
    entries = _with_parsed_images(
        audit_log.where("operation IN ('INSERT', 'UPDATE', 'DELETE')")
    ).selectExpr(
        "audit_id", "table_name", "row_id", "operation", "operation_time", "new_values"
    )
    creates_version = "operation <> 'DELETE'"
    aggregates = {
        "written": preceding.count(creates_version),
        "next": following.nearest("struct(operation, operation_time)"),
    }
    return (
        with_running_aggregates(
            entries, ["row_id", "table_name"], ["audit_id"], aggregates
        )
        .where(creates_version)
        .selectExpr(
            "audit_id",
            "table_name",
            "row_id",
            "written + 1 AS version",
            "operation_time AS valid_from",
            "next.operation_time AS valid_to",
            "next.operation AS ended_by",
            "new_values AS row_values",
        )
    )


def table_as_of(db: Database, table: Table, as_of: datetime) -> DataFrame:
    """Reconstruct a point-in-time snapshot of a table.

    A row changed at or after `as_of` is restored from the old image of its first such entry, or excluded
    if that entry has no old image. Missing or unparseable values become null.
    """
    later_entries = db.audit_log.where(
        f"table_name = '{table.name}' AND operation_time >= {timestamp(as_of)}"
    )
    value_exprs = [
        cast_to_field_type(field, f"variant_get(old_image, '$.{field.name}', 'string')")
        + f" AS {field.name}"
        for field in table.value_fields
    ]
    old_row_expr = f"if(old_image IS NULL, NULL, struct({', '.join(value_exprs)}))"
    prior_states = (
        _with_parsed_images(later_entries)
        .groupBy(expr("row_id AS id"))
        .agg(expr(f"min_by({old_row_expr}, audit_id) AS old"))
    )
    restored_rows = prior_states.where("old IS NOT NULL").selectExpr("id", "old.*")
    return (
        db[table.name].join(prior_states, "id", "left_anti").unionByName(restored_rows)
    )


def audit_reconciliation(db: Database) -> DataFrame:
    """Check each logged row's history for gaps and reconcile it with the stored table.

    `n_breaks` counts entries whose old image differs from the previous entry's new image, which suggests
    missing entries. `status` compares the latest image with the stored row: MATCH, DIFFERS, MISSING from the
    table, or NOT_DELETED from it.
    """
    audit_log = db.audit_log.where(
        col("table_name").isin([table.name for table in AUDITED_TABLES])
    )
    entries = _with_parsed_images(audit_log).selectExpr(
        "audit_id",
        "table_name",
        "row_id",
        "to_json(old_image) AS old",
        "to_json(new_image) AS new",
    )
    row_summaries = (
        with_running_aggregates(
            entries,
            ["row_id", "table_name"],
            ["audit_id"],
            {"previous": preceding.nearest("struct(new)")},
        )
        .selectExpr(
            "*",
            f"previous IS NOT NULL AND NOT {_images_equal('previous.new', 'old')} AS breaks",
        )
        .groupBy("row_id", "table_name")
        .agg(
            *exprs(
                "count(*) AS n_entries",
                "count_if(breaks) AS n_breaks",
                "max_by(new, audit_id) AS logged",
            )
        )
    )
    stored_rows = union_all(
        db[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            "id AS row_id",
            f"struct(*) AS {table.name}",
        )
        for table in AUDITED_TABLES
    )
    stored_image_expr = f"coalesce({', '.join(f'to_variant_object({table.name})' for table in AUDITED_TABLES)})"
    status_expr = f"""CASE WHEN {_images_equal("logged", "stored")} THEN 'MATCH'
        WHEN stored IS NULL THEN 'MISSING' WHEN logged IS NULL THEN 'NOT_DELETED' ELSE 'DIFFERS' END"""
    return (
        row_summaries.join(stored_rows, ["row_id", "table_name"], "left")
        .selectExpr("*", f"to_json({stored_image_expr}) AS stored")
        .selectExpr(
            "table_name", "row_id", "n_entries", "n_breaks", f"{status_expr} AS status"
        )
    )


def _with_parsed_images(audit_log: DataFrame) -> DataFrame:
    """Parse the old and new images and extract `row_id`, dropping entries that have neither image."""
    parsed = repartition_if_small(audit_log, "id").withColumnRenamed("id", "audit_id")
    for side in ("old", "new"):
        parsed = parsed.selectExpr(
            "*", evaluate_once(parse_json_strict(f"{side}_values"), f"{side}_json")
        )
        parsed = parsed.selectExpr(
            "*", evaluate_once(image_id(f"{side}_json"), f"{side}_id")
        )
    return parsed.selectExpr(
        "*",
        "if(old_id IS NULL, NULL, old_json) AS old_image",
        "if(new_id IS NULL, NULL, new_json) AS new_image",
        "coalesce(new_id, old_id) AS row_id",
    ).where("row_id IS NOT NULL")


def _images_equal(left: str, right: str) -> str:
    """Build a null-safe SQL predicate comparing two images (normalized JSON strings) on their table's columns.

    String equality short-circuits nearly all comparisons, so few images need to be parsed again.
    """
    paths_by_table = {
        table.name: ", ".join(f"'$.{column}'" for column in table.columns)
        for table in AUDITED_TABLES
    }
    when_clauses = " ".join(
        f"WHEN '{name}' THEN array({paths})" for name, paths in paths_by_table.items()
    )
    values_equal = " <=> ".join(
        normalize_json(f"variant_get(try_parse_json({image}), path)")
        for image in (left, right)
    )
    return f"({left} <=> {right} OR forall(CASE table_name {when_clauses} END, path -> {values_equal}))"


def _format_json_value(value: str) -> str:
    """Build SQL to format a JSON value as text. Prices use two decimals, since parsing drops trailing zeros."""
    is_price = f"column_name = 'price' AND schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"coalesce(if({is_price}, string(try_cast({value} AS decimal(38,2))), NULL), string({value}))"
