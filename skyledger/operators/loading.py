"""Load raw CSV records into an empty database, parent tables first, enforcing all constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skyledger.functions import exprs, evaluate_once
from skyledger.functions.rules import first_fault, cast_to_field_type
from skyledger.operators.checks import raise_on_violations, get_unique_rule_name
from skyledger.operators.inserts import insert_rows
from skyledger.operators.records import (
    IS_HEADER,
    check_columns,
    inspect_records,
    case_by_table_sql,
    filter_records_by_table,
    split_records,
    typed_columns_sql,
)
from skyledger.plans.frames import union_all
from skyledger.plans.id_sets import (
    IdFilter,
    find_duplicate_candidates,
    build_id_bitmaps_with_counts,
    difference,
    build_id_bitmaps,
)
from skyledger.plans.joins import lookup_join
from skyledger.plans.scratch import COMPACT_PARQUET_OPTIONS, materialize
from skyledger.schema import CSV_TABLES, Field, Table
from skyledger.sources.csv_files import csv_record_sql
from skyledger.sources.database import Database

FILE_KEY_COLUMNS = ("delivery_id", "table_name")
LINEAGE_COLUMNS = ("record_id", *FILE_KEY_COLUMNS, "line_no", "raw_text")

# `unit` is the rejection scope of a bad record: its whole file (one table in one delivery), or just the record.
_RECORD_COLUMNS = ("record_id", "table_name", "unit")
_ERROR_COLUMNS = (*_RECORD_COLUMNS, "status", "reason")

# Key values are checked against `target`: a unique column of the same table, or a parent table.
_KEY = ("table_name", "rule", "target")
_IS_FOREIGN_KEY = "rule = 'foreign_key'"

# Tables without foreign keys are loaded together, followed by the remaining tables one at a time.
_LOAD_STEPS = [
    [table for table in CSV_TABLES if not table.foreign_keys],
    *([table] for table in CSV_TABLES if table.foreign_keys),
]


@dataclass(frozen=True)
class LoadResult:
    """The result of a load.

    `records` has one row per data record in `delivered`. `faults` has the `record_id`, `status` and `reason` of
    each bad record. Its status is the first of MALFORMED, BAD_VALUE, DUPLICATE and ORPHAN that applies.
    """

    database: Database
    delivered: DataFrame
    records: DataFrame
    faults: DataFrame

    @cached_property
    def bad_records(self) -> DataFrame:
        """Return `faults` joined with the `LINEAGE_COLUMNS` of their source records."""
        lineage = (
            filter_records_by_table(self.delivered)
            .where(f"NOT {IS_HEADER}")
            .select(*LINEAGE_COLUMNS)
        )
        return (
            IdFilter(build_id_bitmaps(self.faults, "record_id"))
            .inside(lineage, "record_id")
            .join(self.faults, "record_id")
        )


def load_records(
    records: DataFrame, *, refuse_whole_files: bool, order: str = "record_id"
) -> LoadResult:
    """Load all deliveries into one database, rejecting bad records or, with `refuse_whole_files`, their entire files.

    A record is a DUPLICATE if an earlier record (by `order`) with valid values has the same id or email, even if
    that record is not loaded. It is an ORPHAN if it references a row that was not loaded, so rejections cascade from
    parents to children. Records are materialized once as typed rows. Keys are compared using id bitmaps, so
    individual records are shuffled only if they may violate a key constraint.
    """
    unit_column = "delivery_id" if refuse_whole_files else "record_id"
    checked_records = materialize(
        _cast_and_validate_records(records, unit_column, order),
        ["table_name", "status"],
        **COMPACT_PARQUET_OPTIONS,
    )
    valid_records = checked_records.where("status IS NULL")
    errors = checked_records.where("status IS NOT NULL").select(*_ERROR_COLUMNS)
    key_bitmaps = materialize(
        build_id_bitmaps_with_counts(_keys(valid_records, CSV_TABLES), "number", *_KEY),
        "table_name",
        **COMPACT_PARQUET_OPTIONS,
    )
    loaded_tables: dict[str, DataFrame] = {}
    for tables in _LOAD_STEPS:
        in_step = col("table_name").isin([table.name for table in tables])
        suspect_ids = IdFilter(
            _find_suspect_ids(key_bitmaps.where(in_step), tables, loaded_tables)
        )
        if not suspect_ids.is_empty:
            errors = errors.union(
                _find_key_errors(
                    suspect_ids.inside(_keys(valid_records, tables), "number")
                )
            )
        rejected_units = IdFilter(
            build_id_bitmaps(errors.where(in_step), "unit", "table_name")
        )
        loaded_tables |= {
            table.name: rejected_units.outside(
                _select_table_rows(valid_records, table), "unit"
            )
            for table in tables
        }

    # DUPLICATE takes precedence over ORPHAN when both apply.
    first_errors = (
        errors.groupBy(*_RECORD_COLUMNS)
        .agg(expr("min(struct(status, reason)) AS first"))
        .select("record_id", "first.*")
    )
    rows_by_table = {
        table.name: loaded_tables[table.name].select(table.columns)
        for table in CSV_TABLES
    }
    return LoadResult(
        Database.of(records.sparkSession, **rows_by_table),
        records,
        checked_records,
        first_errors,
    )


def copy_into(db: Database, table: Table, records: DataFrame) -> DataFrame:
    """Return the table with `records` appended. Any bad record rejects the whole batch with a `ConstraintError`."""
    raise_on_violations(table, check_columns(records))
    return insert_rows(
        db, table, split_records(records, [table]).selectExpr(*typed_columns_sql(table))
    )


def get_file_statuses(records: DataFrame, errors: DataFrame) -> DataFrame:
    """Return each file's record count, bad record count, first error and status (LOADED or REFUSED)."""
    aggregates = exprs(
        f"count_if(NOT {IS_HEADER}) AS n_records",
        "count(status) AS n_bad",
        "min(struct(line_no, reason, raw_text)) FILTER (WHERE status IS NOT NULL) AS first",
    )
    records_by_file = (
        filter_records_by_table(records)
        .select(*LINEAGE_COLUMNS)
        .join(errors, "record_id", "left")
        .groupBy(*FILE_KEY_COLUMNS)
    )
    return records_by_file.agg(*aggregates).selectExpr(
        *FILE_KEY_COLUMNS,
        "n_records",
        "n_bad",
        "first.line_no AS first_bad_line",
        "if(n_bad = 0, 'LOADED', 'REFUSED') AS status",
        "first.reason AS first_fault",
        "first.raw_text AS first_bad_record",
    )


def get_record_statuses(load_result: LoadResult) -> DataFrame:
    """Return each record's status, with its `row_id` if its values are valid."""
    row_id_sql = case_by_table_sql(CSV_TABLES, lambda table: f"{table.name}.id")
    records = load_result.records.selectExpr(
        "record_id", "table_name", f"{row_id_sql} AS row_id"
    )
    rejections = load_result.faults.select("record_id", "status")
    return records.join(rejections, "record_id", "left").fillna({"status": "LOADED"})


def find_altered_rows(loaded_db: Database, original_db: Database) -> DataFrame:
    """Return the `table_name` and `id` of each loaded row with no identical row in the original database."""

    def find_mismatches(table: Table) -> DataFrame:
        loaded_rows = loaded_db[table.name].alias("loaded")
        original_rows = original_db[table.name].alias("stored")
        value_conditions = (
            f"loaded.{name} <=> stored.{name}" for name in table.columns if name != "id"
        )
        join_condition = expr(
            " AND ".join(["loaded.id = stored.id", *value_conditions])
        )
        return loaded_rows.join(original_rows, join_condition, "left_anti").selectExpr(
            f"'{table.name}' AS table_name", "id"
        )

    return union_all(map(find_mismatches, CSV_TABLES))


def build_load_reconciliation(loaded_db: Database, bad_records: DataFrame) -> DataFrame:
    """Return each table's record counts by outcome and control totals for its loaded rows."""

    def compute_control_totals(table: Table) -> DataFrame:
        null_count_sql = " + ".join(f"int({name} IS NULL)" for name in table.columns)
        char_count_sql = " + ".join(
            f"length({field.name})" for field in table.fields if field.type == "string"
        )
        amount_sql = " + ".join(
            field.name for field in table.fields if field.type.startswith("decimal")
        )
        return loaded_db[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS n_loaded",
            "coalesce(sum(CAST(id AS decimal(38,0))), 0) AS id_sum",
            f"coalesce(sum({null_count_sql}), 0) AS n_nulls",
            f"coalesce(sum({char_count_sql or 0}), 0) AS n_chars",
            f"CAST(coalesce(sum({amount_sql or 0}), 0) AS decimal(20,2)) AS amount",
        )

    error_categories = {
        "n_bad_value": "'MALFORMED', 'BAD_VALUE'",
        "n_duplicate": "'DUPLICATE'",
        "n_orphan": "'ORPHAN'",
    }
    count_exprs = [
        f"count_if(status IN ({statuses})) AS {name}"
        for name, statuses in error_categories.items()
    ]
    control_totals = union_all(map(compute_control_totals, CSV_TABLES))
    return (
        control_totals.join(
            bad_records.groupBy("table_name").agg(*exprs(*count_exprs)),
            "table_name",
            "left",
        )
        .fillna(0, list(error_categories))
        .selectExpr(
            "table_name",
            f"n_loaded + {' + '.join(error_categories)} AS n_records",
            *error_categories,
            *control_totals.columns[1:],
        )
    )


def cast_and_validate_rows(
    raw_rows: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Check string rows against the column rules. Return typed valid rows, and rejected rows' `raw_text` and `reason`."""
    checked_rows = materialize(
        raw_rows.selectExpr(
            "*", f"{first_fault(table.csv_fields, as_text=True)} AS reason"
        )
    )
    cast_exprs = [
        f"{cast_to_field_type(field, field.name)} AS {field.name}"
        for field in table.csv_fields
    ]
    rejected_rows = checked_rows.where("reason IS NOT NULL").selectExpr(
        f"{csv_record_sql(table)} AS raw_text", "reason"
    )
    return checked_rows.where("reason IS NULL").selectExpr(*cast_exprs), rejected_rows


def _cast_and_validate_records(
    records: DataFrame, unit_column: str, order: str
) -> DataFrame:
    """Validate each data record's values. Valid records get a sort key (`place`) and a typed struct named after their table."""
    sort_key_sql = f"if(status IS NULL, {order}, NULL)"
    rows = inspect_records(records).selectExpr(
        "*", f"{unit_column} AS unit", evaluate_once(sort_key_sql, "place")
    )
    rows = rows.select(*_ERROR_COLUMNS, "place", "fields")
    # One projection per table keeps each generated method small enough for the JVM to compile.
    for table in CSV_TABLES:
        row_sql = f"if(status IS NULL AND table_name = '{table.name}', struct({', '.join(typed_columns_sql(table))}), NULL)"
        rows = rows.selectExpr("*", evaluate_once(row_sql, table.name))
    return rows.drop("fields")


def _select_table_rows(valid_records: DataFrame, table: Table) -> DataFrame:
    return valid_records.where(f"table_name = '{table.name}'").select(
        *_RECORD_COLUMNS, "place", f"{table.name}.*"
    )


def _keys(valid_records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Explode each record into one row per unique or foreign key. `number` is the id, or the hash of a string key's `text`."""

    def key_struct_sql(key: Field, rule: str, target: str) -> str:
        number_sql, text_sql = (
            (f"xxhash64({key.name})", key.name)
            if key.type == "string"
            else (key.name, "''")
        )
        metadata_sql = (
            f"'{key.name}: {rule}' AS reason, '{rule}' AS rule, '{target}' AS target"
        )
        return f"struct({metadata_sql}, {number_sql} AS number, {text_sql} AS text)"

    def extract_table_keys(table: Table) -> DataFrame:
        unique_keys = [
            key_struct_sql(key, get_unique_rule_name(key), key.name)
            for key in table.unique_fields
        ]
        foreign_keys = [
            key_struct_sql(key, "foreign_key", key.parent) for key in table.foreign_keys
        ]
        return _select_table_rows(valid_records, table).selectExpr(
            *_RECORD_COLUMNS,
            "place",
            f"inline(array({', '.join(unique_keys + foreign_keys)}))",
        )

    return union_all(map(extract_table_keys, tables))


def _find_suspect_ids(
    key_bitmaps: DataFrame,
    tables: Sequence[Table],
    loaded_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Return bitmaps of possibly duplicated unique keys and of foreign keys with no loaded parent row."""
    duplicate_candidates = find_duplicate_candidates(
        key_bitmaps.where(f"NOT {_IS_FOREIGN_KEY}")
    )
    parent_ids = [
        loaded_tables[parent]
        .dropna(subset=["unit", "place"])
        .selectExpr(
            f"'{table.name}' AS table_name",
            "'foreign_key' AS rule",
            f"'{parent}' AS target",
            "id",
        )
        for table in tables
        for parent in sorted({key.parent for key in table.foreign_keys})
    ]
    if not parent_ids:
        return duplicate_candidates
    orphan_keys = difference(
        key_bitmaps.where(_IS_FOREIGN_KEY).drop("n_rows"),
        build_id_bitmaps(union_all(parent_ids), "id", *_KEY),
    )
    return duplicate_candidates.unionByName(orphan_keys)


def _find_key_errors(suspect_keys: DataFrame) -> DataFrame:
    """Return an error for each suspect foreign key and for each unique key that duplicates an earlier record's."""
    keys = materialize(suspect_keys, "rule", **COMPACT_PARQUET_OPTIONS)
    unique_keys = keys.where(f"NOT {_IS_FOREIGN_KEY}")
    key_columns = (*_KEY, "number", "text")
    violations = keys.where(_IS_FOREIGN_KEY)
    if not unique_keys.isEmpty():
        first_occurrences = unique_keys.groupBy(*key_columns).agg(
            expr("min(place) AS first_place")
        )
        duplicates = lookup_join(
            unique_keys, first_occurrences, *key_columns, how="inner"
        ).where("place > first_place")
        violations = union_all(
            [violations, materialize(duplicates, **COMPACT_PARQUET_OPTIONS)]
        )
    return violations.selectExpr(
        *_RECORD_COLUMNS,
        f"if({_IS_FOREIGN_KEY}, 'ORPHAN', 'DUPLICATE') AS status",
        "reason",
    )
