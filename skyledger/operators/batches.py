"""Append batches of rows to populated tables, accepting or rejecting each batch atomically.

A batch consists of the rows sharing a `delivery_no` and `table_name`. The result is equivalent to processing batches
sequentially, by delivery and then parent tables first, with each seeing stored rows and previously accepted batches.

Execution is not sequential. Each key is looked up once to find whether it is stored and which earlier batches contain
it. A check's result then depends only on the small set of accepted batches, which is computed by fixed-point iteration
using plain scans of the checks. Each iteration resolves at least the earliest unresolved batch.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from skyledger.functions import exprs
from skyledger.functions.rules import cast_to_field_type, verdicts
from skyledger.functions.times import timestamp
from skyledger.operators.checks import key_values_sql
from skyledger.operators.records import (
    inspect_records,
    case_by_table_sql,
    filter_records_by_table,
    typed_field,
)
from skyledger.plans.concurrency import run_concurrently
from skyledger.plans.frames import union_all
from skyledger.plans.joins import lookup_join
from skyledger.plans.running import preceding, with_running_aggregates
from skyledger.plans.scratch import materialize
from skyledger.schema import CSV_TABLES, NEW_ROW_IDS, TABLES, Field, Table
from skyledger.sources.database import Database

ValueGetter = Callable[[Table, Field], str]

_MAX_ID = 2**63 - 1
_VIOLATION_COLUMNS = ("row_no", "column_name", "rule", "value")


@dataclass(frozen=True)
class AppendResult:
    """Rows `added` per table, the status of each row or file (`verdicts`), and rejection reasons (`faults`)."""

    added: dict[str, DataFrame]
    verdicts: DataFrame
    faults: DataFrame


def insert_batches(db: Database, new_rows: DataFrame, now: datetime) -> AppendResult:
    """Append the `new_rows` feed.

    Missing ids continue from the maximum id in the table or batch. Missing timestamps default to `now`.
    """
    tables = list(TABLES.values())

    def get_value_expr(table: Table, column: Field) -> str:
        value = (
            f"given.{NEW_ROW_IDS[table.name] if column.name == 'id' else column.name}"
        )
        return f"coalesce({value}, {timestamp(now)})" if column.default else value

    validation_expr = case_by_table_sql(
        tables,
        lambda table: verdicts(table.value_fields, partial(get_value_expr, table)),
    )
    rows = new_rows.selectExpr(
        "batch_no AS delivery_no",
        "target_table AS table_name",
        "row_seq AS row_no",
        "struct(*) AS given",
    )
    rows = filter_records_by_table(rows, tables).selectExpr(
        "*", f"filter({validation_expr}, v -> v.rule IS NOT NULL) AS broken"
    )
    rows = materialize(rows).selectExpr("*", "size(broken) > 0 AS is_faulty")
    result = _validate_and_append(db, tables, rows, rows, get_value_expr)

    violations = rows.selectExpr("row_no", "inline(broken)").unionByName(result.faults)
    violation_summary = expr(
        "concat_ws(',', sort_array(collect_list(column_name || ':' || rule))) AS violations"
    )
    operation_time_expr = get_value_expr(
        TABLES["audit_log"], TABLES["audit_log"].field("operation_time")
    )
    row_statuses = result.verdicts.join(
        violations.groupBy("row_no").agg(violation_summary), "row_no", "left"
    ).selectExpr(
        "row_no AS row_seq",
        "delivery_no AS batch_no",
        "table_name AS target_table",
        "if(id IS NULL, 'REFUSED', 'INSERTED') AS status",
        "coalesce(violations, '') AS violations",
        "id",
        f"if(id IS NOT NULL AND table_name = 'audit_log', {operation_time_expr}, NULL) AS operation_time",
    )
    return AppendResult(
        result.added, row_statuses, violations.withColumnRenamed("row_no", "row_seq")
    )


def load_batches(db: Database, files: DataFrame, records: DataFrame) -> AppendResult:
    """Append CSV files, treating files with the same `delivery_no` and `table_name` as one batch.

    `files` also contains `path`, `file_id` and `delivery_id`, the join key to `records`.
    Records that are malformed or violate a column constraint are excluded from key checks.
    """
    delivery_numbers = files.select("delivery_id", "delivery_no")
    rows = materialize(
        lookup_join(inspect_records(records), delivery_numbers, "delivery_id"),
        partition_by="table_name",
    )
    rows = rows.selectExpr(
        "*", "record_id AS row_no", "reason IS NOT NULL AS is_faulty"
    )
    result = _validate_and_append(
        db, CSV_TABLES, rows, rows.where("NOT is_faulty"), typed_field
    )

    key_violations = result.faults.groupBy("row_no").agg(
        expr("min(column_name || ': ' || rule) AS clash")
    )
    bad_records = rows.join(key_violations, "row_no", "left").selectExpr(
        "delivery_id",
        "bigint(line_no - 1) AS position",
        "coalesce(reason, clash) AS reason",
        "raw_text",
    )
    bad_records = materialize(bad_records.where("reason IS NOT NULL"))
    bad_records_with_paths = lookup_join(
        bad_records, files.select("delivery_id", "file_id", "path"), "delivery_id"
    )
    return AppendResult(
        result.added,
        _build_file_statuses(db, files, rows, bad_records),
        bad_records_with_paths,
    )


@dataclass
class _Outcome:
    """Accepted batches, their generated id ranges (if any), and batches rejected for id overflow."""

    accepted: list[int] = field(default_factory=list)
    new_ids: list[tuple[int, str, int, int]] = field(default_factory=list)
    out_of_ids: list[int] = field(default_factory=list)

    @classmethod
    def of(
        cls, candidates: Sequence[Row], stored_max_ids: Mapping[str, int | None]
    ) -> "_Outcome":
        outcome, max_ids = cls(), dict(stored_max_ids)
        for batch in candidates:
            max_id = max(
                {max_ids[batch.table_name], batch.largest_id} - {None}, default=0
            )
            if max_id + batch.n_without_id > _MAX_ID:
                outcome.out_of_ids.append(batch.batch)
                continue
            outcome.accepted.append(batch.batch)
            max_ids[batch.table_name] = max_id + batch.n_without_id
            if batch.n_without_id:
                outcome.new_ids.append(
                    (
                        batch.batch,
                        batch.table_name,
                        max_id + 1,
                        max_id + batch.n_without_id,
                    )
                )
        return outcome

    @property
    def check_fails(self) -> str:
        """SQL predicate that matches the failing rows of `_build_key_checks`."""
        generated_id_conditions = [
            f"(batch > {batch} AND target = '{table}.id' AND try_cast(value AS bigint) BETWEEN {first_id} AND {last_id})"
            for batch, table, first_id, last_id in self.new_ids
        ]
        key_exists = " OR ".join(
            [
                "is_stored",
                f"arrays_overlap(held_before, {_array_literal(self.accepted)})",
                *generated_id_conditions,
            ]
        )
        return (
            f"if(rule = 'foreign_key', NOT ({key_exists}), is_repeat OR {key_exists})"
        )


def _validate_and_append(
    db: Database,
    tables: Sequence[Table],
    rows: DataFrame,
    key_check_rows: DataFrame,
    get_value_expr: ValueGetter,
) -> AppendResult:
    """Validate batches and append the accepted ones, checking key constraints on `key_check_rows` only.

    `rows` must have a unique `row_no` and an `is_faulty` flag. The returned `verdicts` contain each row with
    its assigned `id`, which is null if its batch was rejected.
    """
    batch_expr = f"bigint(delivery_no) * {len(TABLES)} + array_position(array{tuple(TABLES)}, table_name) AS batch"
    rows = rows.selectExpr(
        "*",
        batch_expr,
        f"{case_by_table_sql(tables, lambda t: get_value_expr(t, t.field('id')))} AS given_id",
    )
    batch_aggregates = exprs(
        "any(is_faulty) AS faulty",
        "max(given_id) AS largest_id",
        "count_if(given_id IS NULL) AS n_without_id",
    )
    batch_stats, stored_max_ids, key_checks = run_concurrently(
        db.spark,
        [
            rows.groupBy("batch", "table_name").agg(*batch_aggregates).collect,
            union_all(
                db[table.name].selectExpr(f"'{table.name}' AS name", "max(id)")
                for table in tables
            ).collect,
            lambda: materialize(
                _build_key_checks(
                    db,
                    tables,
                    key_check_rows.selectExpr("*", batch_expr),
                    get_value_expr,
                )
            ),
        ],
    )
    previous_failed_batches, failed_batches = None, set()
    while failed_batches != previous_failed_batches:
        previous_failed_batches = failed_batches
        candidates = [
            row
            for row in sorted(batch_stats)
            if not row.faulty and row.batch not in previous_failed_batches
        ]
        outcome = _Outcome.of(candidates, dict(stored_max_ids))
        failed_checks = key_checks.where(outcome.check_fails)
        failed_batches = {
            row.batch for row in failed_checks.select("batch").distinct().collect()
        }

    id_overflow_rows = rows.where(
        f"given_id IS NULL AND array_contains({_array_literal(outcome.out_of_ids)}, batch)"
    )
    violations = failed_checks.select(*_VIOLATION_COLUMNS).union(
        id_overflow_rows.selectExpr("row_no", "'id'", "'range'", "''")
    )
    rows_with_ids = _with_ids(rows, outcome)

    def get_accepted_rows(table: Table) -> DataFrame:
        value_exprs = [
            f"{cast_to_field_type(column, get_value_expr(table, column))} AS {column.name}"
            for column in table.value_fields
        ]
        return rows_with_ids.where(
            f"table_name = '{table.name}' AND id IS NOT NULL"
        ).selectExpr("id", *value_exprs)

    return AppendResult(
        {table.name: get_accepted_rows(table) for table in tables},
        rows_with_ids,
        violations,
    )


def _build_key_checks(
    db: Database, tables: Sequence[Table], rows: DataFrame, get_value_expr: ValueGetter
) -> DataFrame:
    """Return one row per unique or foreign key check that could fail, recording where its value occurs in `target`."""
    join_keys = ("target", "value")
    key_values_expr = case_by_table_sql(
        tables, lambda table: key_values_sql(table, partial(get_value_expr, table))
    )
    incoming_keys = materialize(
        rows.selectExpr("batch", "row_no", f"inline({key_values_expr})").where(
            "value IS NOT NULL"
        )
    )
    stored_keys = union_all(
        db[table.name].selectExpr(
            f"'{table.name}.{column.name}' AS target", f"string({column.name}) AS value"
        )
        for table in tables
        for column in table.unique_fields
    )
    incoming_unique_keys = incoming_keys.where("rule <> 'foreign_key'").select(
        *join_keys, "batch", "row_no"
    )
    # Deduplicate to one entry per value and batch, however many rows contain the value.
    key_occurrences = (
        union_all(
            [
                incoming_unique_keys,
                lookup_join(
                    stored_keys,
                    incoming_keys.select(*join_keys).distinct(),
                    *join_keys,
                    how="left_semi",
                ),
            ]
        )
        .groupBy(*join_keys, "batch")
        .agg(expr("min(row_no) AS first_row"))
        .groupBy(*join_keys)
        .agg(expr("collect_list(struct(batch, first_row)) AS holders"))
    )
    return (
        lookup_join(incoming_keys, key_occurrences, *join_keys)
        .withColumn("holders", expr("coalesce(holders, array())"))
        .selectExpr(
            *incoming_keys.columns,
            "exists(holders, h -> h.batch IS NULL) AS is_stored",
            "filter(holders.batch, other -> other < batch) AS held_before",
            "exists(holders, h -> h.batch <=> batch AND h.first_row < row_no) AS is_repeat",
        )
        .where("rule <> 'foreign_key' OR NOT is_stored")
    )


def _with_ids(rows: DataFrame, outcome: _Outcome) -> DataFrame:
    id_expr = "given_id"
    if outcome.new_ids:
        ranked_rows = with_running_aggregates(
            rows,
            ["batch"],
            ["row_no"],
            {"rank": preceding.count("given_id IS NULL")},
            rescan=True,
        )
        rows = materialize(ranked_rows, partition_by="table_name")
        first_ids = ", ".join(
            f"{batch}L, {first_id}L" for batch, _, first_id, _ in outcome.new_ids
        )
        id_expr = f"coalesce(given_id, map({first_ids})[batch] + rank)"
    return rows.selectExpr(
        "*",
        f"if(array_contains({_array_literal(outcome.accepted)}, batch), {id_expr}, NULL) AS id",
    )


def _build_file_statuses(
    db: Database, files: DataFrame, rows: DataFrame, bad_records: DataFrame
) -> DataFrame:
    record_counts = rows.groupBy("delivery_id").agg(expr("count(*) AS n_records"))
    bad_record_stats = bad_records.groupBy("delivery_id").agg(
        *exprs("count(*) AS n_bad", "min(position) AS first_bad_record")
    )
    files = files.join(record_counts, "delivery_id", "left").join(
        bad_record_stats, "delivery_id", "left"
    )
    files = files.fillna(0, ["n_records", "n_bad"])
    stored_counts = union_all(
        db[table.name].selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS stored_rows"
        )
        for table in CSV_TABLES
    )
    batch_statuses = (
        files.groupBy("delivery_no", "table_name")
        .agg(
            *exprs(
                "sum(n_bad) = 0 AS is_clean",
                "if(sum(n_bad) = 0, sum(n_records), 0) AS added",
            )
        )
        .join(stored_counts, "table_name")
        .selectExpr(
            "*",
            "if(is_clean, 'LOADED', 'REFUSED') AS status",
            "stored_rows + sum(added) OVER (PARTITION BY table_name ORDER BY delivery_no) AS table_rows",
        )
    )
    return files.join(batch_statuses, ["delivery_no", "table_name"]).select(
        "file_id",
        "delivery_no",
        "table_name",
        "n_records",
        "n_bad",
        "first_bad_record",
        "status",
        "table_rows",
        "path",
    )


def _array_literal(batches: Sequence[int]) -> str:
    return f"CAST(array({', '.join(map(str, batches))}) AS array<bigint>)"
