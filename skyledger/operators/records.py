"""Parsing, validation and type casting of raw CSV records.

Input follows the schema of the `csv_records` feed. Fields are mapped by position, the first line of a file
is always treated as a header, and records for tables without a CSV layout are ignored. Records for all
tables are processed in a single pass.
"""

import string
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from skyledger.functions import evaluate_once, quoted
from skyledger.functions.csv_text import split_record, unquote
from skyledger.functions.draws import DEFAULT_SEED, KeyedRandom
from skyledger.functions.rules import (
    violated_rule,
    first_fault,
    cast_to_field_type,
    verdicts,
)
from skyledger.operators.checks import count_violations, get_unique_rule_name
from skyledger.plans.sizes import repartition_if_small
from skyledger.schema import CSV_TABLES, PASSENGERS, Field, Table

IS_HEADER = "line_no = 1"
EMAIL_PREFIX_LENGTH = 2


def filter_records_by_table(
    records: DataFrame, tables: Sequence[Table] = CSV_TABLES
) -> DataFrame:
    """Return the records for the given tables, including headers."""
    return records.where(
        f"table_name IN ({', '.join(quoted(table.name) for table in tables)})"
    )


def split_records(
    records: DataFrame, tables: Sequence[Table] = CSV_TABLES
) -> DataFrame:
    """Parse each non-header record for the given tables into the string array `fields`.

    `fields` is null for a malformed record: one with the wrong number of fields or invalid quoting.
    """
    field_count = case_by_table_sql(tables, lambda table: str(len(table.fields)))
    field_exprs = [
        unquote(f"get(pieces, {index})")
        for index in range(max(len(table.fields) for table in tables))
    ]
    return (
        repartition_if_small(
            filter_records_by_table(records, tables).where(f"NOT {IS_HEADER}"),
            "record_id",
        )
        .selectExpr("*", evaluate_once(split_record("raw_text"), "pieces"))
        .selectExpr(
            *records.columns,
            evaluate_once(
                f"if(size(pieces) = {field_count}, array({', '.join(field_exprs)}), NULL)",
                "fields",
            ),
        )
    )


def inspect_records(
    records: DataFrame, tables: Sequence[Table] = CSV_TABLES
) -> DataFrame:
    """Run `split_records` and flag invalid records with a `status` (MALFORMED or BAD_VALUE) and a `reason`."""
    validated = split_records(records, tables).selectExpr(
        "*", "if(fields IS NULL, '*: malformed', NULL) AS reason"
    )
    # One projection per table keeps each generated method small enough for the JVM to compile.
    for table in tables:
        violation_expr = first_fault(
            table.csv_fields, partial(text_of, table), as_text=True
        )
        reason_expr = f"if(reason IS NULL AND table_name = '{table.name}', {violation_expr}, reason)"
        validated = validated.selectExpr(
            "* EXCEPT (reason)", evaluate_once(reason_expr, "reason")
        )
    status_expr = "CASE WHEN fields IS NULL THEN 'MALFORMED' WHEN reason IS NOT NULL THEN 'BAD_VALUE' END"
    return validated.selectExpr("*", f"{status_expr} AS status")


def text_of(table: Table, field: Field) -> str:
    """Return SQL that extracts a field's string value from a parsed record's `fields` array."""
    return f"get(fields, {table.csv_fields.index(field)})"


def typed_field(table: Table, field: Field) -> str:
    """Return SQL that casts a field of a valid record to its schema type."""
    return cast_to_field_type(field, text_of(table, field))


def typed_columns_sql(table: Table) -> list[str]:
    """Return select expressions that cast a valid record to its table's schema."""
    return [f"{typed_field(table, field)} AS {field.name}" for field in table.fields]


def row_id() -> str:
    """Return SQL that extracts the id from a record of any table."""
    return case_by_table_sql(
        CSV_TABLES, lambda table: typed_field(table, table.field("id"))
    )


def unique_values_sql() -> str:
    """Return a select expression that yields `column_name`, `rule` and `value` for each unique field of a record.

    Ids are normalized so that +7, 007 and 7 compare equal. Non-integer ids become null.
    """

    def field_struct_sql(table: Table, field: Field) -> str:
        value = text = text_of(table, field)
        if field.type != "string":
            value = f"if({violated_rule(field, text, as_text=True)} IS NULL, string({cast_to_field_type(field, text)}), NULL)"
        return f"struct('{field.name}' AS column_name, '{get_unique_rule_name(field)}' AS rule, {value} AS value)"

    def unique_fields_sql(table: Table) -> str:
        return f"array({', '.join(field_struct_sql(table, field) for field in table.unique_fields)})"

    return f"inline({case_by_table_sql(CSV_TABLES, unique_fields_sql)})"


def check_columns(records: DataFrame) -> DataFrame:
    """Count malformed records and violations of type, range, length and not-null rules."""
    violations_expr = case_by_table_sql(
        CSV_TABLES,
        lambda table: verdicts(table.fields, partial(text_of, table), as_text=True),
    )
    malformed_expr = (
        "array(struct('*' AS column_name, 'malformed' AS rule, raw_text AS value))"
    )
    invalid_records = inspect_records(records).where("reason IS NOT NULL")
    return count_violations(
        invalid_records.selectExpr(
            "table_name",
            f"inline(if(fields IS NULL, {malformed_expr}, {violations_expr}))",
        )
    )


def check_unique(records: DataFrame) -> DataFrame:
    """Find duplicate ids and e-mails among well-formed records, regardless of their other fields."""
    values = split_records(records).selectExpr("table_name", unique_values_sql())
    return count_violations(values.where("value IS NOT NULL")).where("n_rows > 1")


def prefix_emails(
    df: DataFrame, key: str = "id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Prefix each `email` with random letters generated per `key`, keeping the original as `old_email`.

    This usually makes duplicate e-mails distinct, but collisions are still possible.
    """
    prefix = KeyedRandom(seed, key).code(
        "email prefix", string.ascii_lowercase, EMAIL_PREFIX_LENGTH
    )
    return df.withColumnRenamed("email", "old_email").selectExpr(
        "*", f"{prefix} || old_email AS email"
    )


def rewrite_passenger_emails(records: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Parse well-formed passenger records into string columns and apply `prefix_emails`."""
    field_exprs = [
        f"{text_of(PASSENGERS, field)} AS {field.name}" for field in PASSENGERS.fields
    ]
    well_formed = split_records(records, [PASSENGERS]).where("fields IS NOT NULL")
    return prefix_emails(
        well_formed.selectExpr("record_id", *field_exprs), "record_id", seed
    )


def case_by_table_sql(
    tables: Sequence[Table], build_expr: Callable[[Table], str]
) -> str:
    """Return a SQL CASE expression that branches on the row's `table_name`."""
    return (
        "CASE table_name "
        + " ".join(f"WHEN '{table.name}' THEN {build_expr(table)}" for table in tables)
        + " END"
    )
