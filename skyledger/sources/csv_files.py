"""Lossless reading and writing of well-formed CSV files.

By default, Spark trims whitespace, escapes with backslashes, drops microseconds and reads empty strings as null.
This module overrides those defaults. Use `deliveries` to read external files, which may be malformed.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.csv_text import join_record, quote_if_needed, format_csv_value
from skyledger.schema import Table

# Multiline CSV files are not splittable across tasks, so keep them small.
RECORDS_PER_FILE = 1_000_000

# The reader requires a null sentinel. Unicode reserves these two code points for internal use.
_NULL_MARKER = "\ufffe\uffff"


def write_csv(rows: DataFrame, table: Table, folder: str) -> None:
    """Write UTF-8 files in the table's CSV layout, each with a header and minimal quoting."""
    formatted_df = rows.selectExpr(
        *(f"{format_csv_value(field)} AS {field.name}" for field in table.csv_fields)
    )
    formatted_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
        folder,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv_text(
    spark: SparkSession, folder: str, table: Table, line_sep: str = "\n"
) -> DataFrame:
    """Read a table's CSV files by column position, keeping all values as strings for validation."""
    schema = ", ".join(f"{field.name} string" for field in table.csv_fields)
    return spark.read.schema(schema).csv(
        folder,
        header=True,
        multiLine=True,
        lineSep=line_sep,
        escape='"',
        charToEscapeQuoteEscaping='"',
        nullValue=_NULL_MARKER,
    )


def csv_record_sql(table: Table) -> str:
    """Return a SQL expression that serializes a row from `read_csv_text` as a CSV record."""
    return join_record(quote_if_needed(field.name) for field in table.csv_fields)
