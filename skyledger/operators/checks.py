"""Constraint checks on typed tables.

All checks return violations with the same schema: `table_name`, `column_name`, `rule`, `value` and `n_rows`.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions.rules import verdicts
from skyledger.plans.frames import union_all
from skyledger.plans.id_sets import IdFilter, difference, build_id_bitmaps
from skyledger.plans.scratch import materialize
from skyledger.schema import TABLES, Field, Table
from skyledger.sources.database import Database

VIOLATION_COLUMNS = ("table_name", "column_name", "rule", "value")


class ConstraintError(ValueError):
    """Raised when a batch of rows is rejected. `violations` lists every constraint violation."""

    def __init__(self, table: Table, violations: DataFrame):
        super().__init__(
            f"Rows for {table.name} break its constraints, for example: {violations.first()}"
        )
        self.violations = violations


def raise_on_violations(table: Table, violations: DataFrame) -> None:
    """Raise a `ConstraintError` if `violations` is not empty."""
    violations = materialize(violations)
    if not violations.isEmpty():
        raise ConstraintError(table, violations)


def count_violations(check_results: DataFrame) -> DataFrame:
    """Count violations by table, column, rule and value. A null `rule` means the value is valid."""
    return (
        check_results.where("rule IS NOT NULL")
        .groupBy(*VIOLATION_COLUMNS)
        .agg(expr("count(*) AS n_rows"))
    )


def get_unique_rule_name(field: Field) -> str:
    """Return the rule name used to report duplicates in a unique field."""
    return "primary_key" if field.name == "id" else "unique"


def key_values_sql(table: Table, get_value_expr: Callable[[Field], str]) -> str:
    """Build SQL for an array of a row's unique and foreign key values.

    Each element has `column_name`, `rule`, `value` and `target`, the unique column to check the value against.
    """
    unique_checks = [
        (key, get_unique_rule_name(key), f"{table.name}.{key.name}")
        for key in table.unique_fields
    ]
    foreign_key_checks = [
        (key, "foreign_key", f"{key.parent}.id") for key in table.foreign_keys
    ]
    struct_exprs = [
        f"struct('{key.name}' AS column_name, '{rule}' AS rule, '{target}' AS target, string({get_value_expr(key)}) AS value)"
        for key, rule, target in unique_checks + foreign_key_checks
    ]
    return f"array({', '.join(struct_exprs)})"


def check_columns(rows: DataFrame, table: Table) -> DataFrame:
    """Find values that violate their column's not-null, length or range constraint."""
    return count_violations(
        rows.selectExpr(
            f"'{table.name}' AS table_name", f"inline({verdicts(table.fields)})"
        )
    )


def check_unique(rows: DataFrame, table: Table) -> DataFrame:
    """Find duplicate values in primary key and unique columns."""
    return union_all(
        _format_violations(
            _count_values(rows, field).where("n_rows > 1"),
            table,
            field,
            get_unique_rule_name(field),
        )
        for field in table.unique_fields
    )


def check_foreign_keys(
    db: Database, tables: Iterable[Table] = TABLES.values()
) -> DataFrame:
    """Find foreign keys with no parent row. Null keys are valid.

    Missing ids are found by set difference with the parent ids, and only rows that reference them are counted.
    """

    def select_key_values(table: Table, key: Field) -> DataFrame:
        metadata_exprs = (
            f"'{table.name}' AS table_name",
            f"'{key.name}' AS column_name",
            f"'{key.parent}' AS parent",
        )
        return db[table.name].selectExpr(*metadata_exprs, f"{key.name} AS id")

    foreign_keys = [(table, key) for table in tables for key in table.foreign_keys]
    key_values = union_all(select_key_values(table, key) for table, key in foreign_keys)
    parent_tables = sorted({key.parent for _, key in foreign_keys})
    parent_ids = union_all(
        db[name].selectExpr(f"'{name}' AS parent", "id") for name in parent_tables
    )
    dangling_keys = IdFilter(
        difference(
            build_id_bitmaps(key_values, "id", "parent"),
            build_id_bitmaps(parent_ids, "id", "parent"),
        )
    ).inside(key_values, "id")
    return count_violations(
        dangling_keys.selectExpr("*", "'foreign_key' AS rule", "string(id) AS value")
    )


def check_new_rows(db: Database, table: Table, rows: DataFrame) -> DataFrame:
    """Find the violations that appending `rows` would cause, ignoring pre-existing violations in the table."""
    violations = [
        check_columns(rows, table),
        *(
            _find_foreign_key_violations(db, rows, table, key)
            for key in table.foreign_keys
        ),
    ]
    for field in table.unique_fields:
        new_values = rows.select(field.name)
        existing_values = (
            db[table.name]
            .select(field.name)
            .join(new_values.distinct(), field.name, "left_semi")
        )
        duplicates = _count_values(
            new_values.unionByName(existing_values), field
        ).where("n_rows > 1")
        violations.append(
            _format_violations(duplicates, table, field, get_unique_rule_name(field))
        )
    return union_all(violations)


def with_dangling_key(
    db: Database, rows: DataFrame, foreign_keys: Sequence[Field]
) -> DataFrame:
    """Add `dangling_key`: the error for the first non-null foreign key with no parent row, or null if all are valid."""
    columns, error_exprs = rows.columns, []
    for key in foreign_keys:
        parent_ids = db[key.parent].selectExpr(
            f"id AS {key.name}", f"true AS _{key.name}_known"
        )
        rows = rows.join(parent_ids, key.name, "left")
        error_exprs.append(
            f"if({key.name} IS NOT NULL AND _{key.name}_known IS NULL, '{key.name}: foreign_key', NULL)"
        )
    return rows.selectExpr(
        *columns,
        f"coalesce({', '.join([*error_exprs, 'string(NULL)'])}) AS dangling_key",
    )


def _count_values(rows: DataFrame, field: Field) -> DataFrame:
    values = rows.selectExpr(f"{field.name} AS value").where("value IS NOT NULL")
    return values.groupBy("value").agg(expr("count(*) AS n_rows"))


def _find_foreign_key_violations(
    db: Database, rows: DataFrame, table: Table, key: Field
) -> DataFrame:
    dangling_keys = _count_values(rows, key).join(
        db[key.parent].selectExpr("id AS value"), "value", "left_anti"
    )
    return _format_violations(dangling_keys, table, key, "foreign_key")


def _format_violations(
    counts: DataFrame, table: Table, field: Field, rule: str
) -> DataFrame:
    return counts.selectExpr(
        f"'{table.name}' AS table_name",
        f"'{field.name}' AS column_name",
        f"'{rule}' AS rule",
        "string(value) AS value",
        "n_rows",
    )
