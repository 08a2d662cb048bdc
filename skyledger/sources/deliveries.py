"""Conversion between delivered CSV files, which may be malformed, and rows of the `csv_records` feed.

Lines end with CRLF or LF. The first line is always the header, regardless of its quotes. A record ends at the first
line ending where its quote count is even, so an unclosed quote makes the rest of the file a single record.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from skyledger import filesystem
from skyledger.functions import exprs, quoted
from skyledger.functions.csv_text import (
    has_unescaped_quote,
    has_odd_quotes,
    quote_if_needed,
)
from skyledger.plans.frames import union_all
from skyledger.plans.joins import lookup_join, with_join_hint
from skyledger.plans.running import preceding, with_row_numbers, with_running_aggregates
from skyledger.plans.scratch import COMPACT_PARQUET_OPTIONS, materialize
from skyledger.plans.shipping import distribute_library
from skyledger.schema import CSV_TABLES, Table
from skyledger.sources.csv_files import RECORDS_PER_FILE
from skyledger.sources.database import Database
from skyledger.sources.store import Store

CRLF = "\r\n"

# A record over this line limit is always invalid. Its `raw_text` keeps this many lines, plus the few needed to
# classify the error. The rest go to `overflow_lines`, so that no row has to hold an entire file.
MAX_RAW_TEXT_LINES = 1000
_MAX_FIELDS = max(len(table.fields) for table in CSV_TABLES)
_LINES_PER_FILE = 2**32
_LINE_POSITION = "struct(block, read_order)"

_TABLE_NAMES = "|".join(table.name for table in CSV_TABLES)
_DELIVERY_PATH = quoted(rf"/(-?[0-9]{{1,9}})/({_TABLE_NAMES})/([^/]*)\.csv\z")


@dataclass(frozen=True)
class PathLayout:
    """SQL expressions that parse a file's `path`. `table_name` is empty if unmatched; `details` are the sort keys."""

    table_name: str
    details: dict[str, str] = field(default_factory=dict)


# The file or its parent directory is named after the table.
TABLE_NAME_LAYOUT = PathLayout(
    f"regexp_extract(path, {quoted(rf'/({_TABLE_NAMES})(/[^/]*)?\.csv\z')})"
)

# <delivery_no>/<table>/<file_id>.csv
DELIVERY_LAYOUT = PathLayout(
    f"regexp_extract(path, {_DELIVERY_PATH}, 2)",
    {
        "delivery_no": f"try_cast(regexp_extract(path, {_DELIVERY_PATH}, 1) AS int)",
        "file_id": f"try_cast(regexp_extract(path, {_DELIVERY_PATH}, 3) AS bigint)",
    },
)


@dataclass(frozen=True)
class DeliveryData:
    """Delivered `records`. File input also lists the `files` read, and skipped files and lines in `left_out`."""

    records: DataFrame
    files: DataFrame | None = None
    left_out: dict[str, DataFrame] = field(default_factory=dict)


def delivered(spark: SparkSession, location: str) -> DeliveryData:
    """Read delivery data at `location` from its `csv_records` feed, a published export, or plain CSV files."""
    if filesystem.exists(spark, f"{location}/csv_records.parquet"):
        return DeliveryData(Database.open(spark, location).csv_records)
    store = Store(spark, location)
    export_paths = [
        store.folder(table.name) for table in CSV_TABLES if table.name in store
    ]
    return read_files(spark, export_paths or [location])


def read_delivered_records(spark: SparkSession, location: str) -> DataFrame:
    """Return only the records from `delivered`."""
    return delivered(spark, location).records


def read_records(
    spark: SparkSession, paths: list[str], table: Table | None = None
) -> DataFrame:
    """Return only the records from `read_files`. If `table` is given, all files are assigned to it."""
    return read_files(
        spark, paths, PathLayout(quoted(table.name)) if table else TABLE_NAME_LAYOUT
    ).records


def read_files(
    spark: SparkSession, paths: list[str], layout: PathLayout = TABLE_NAME_LAYOUT
) -> DeliveryData:
    """Split the `.csv` files under `paths` into records, assigning each file a unique `delivery_id`.

    Non-CSV files and files that match no known table are listed in `skipped_files`. Spark's CSV reader cannot
    split a file across tasks in multiline mode. This reader splits files at any line and uses a running quote
    count to detect continuation lines. Files without multiline records need no shuffle.
    """
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    table_name_sql = f"if(endswith(path, '.csv'), {layout.table_name}, '')"
    lines_df = text_df.selectExpr(
        _normalize_path("_metadata.file_path"),
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS block",
        "value AS text",
    )
    lines_df = lines_df.where(f"{table_name_sql} <> ''").withColumn(
        "read_order", monotonically_increasing_id()
    )
    lines_df = materialize(lines_df, **COMPACT_PARQUET_OPTIONS)
    blocks_df = materialize(_blocks(lines_df))

    # Spark strips the three-byte byte order mark (BOM). Joining the file listing adds files with no lines.
    file_aggs = exprs(
        "min(struct(block, first_read AS read_order)) AS first_line",
        "max(struct(block, first_read + n_lines - 1 AS read_order)) AS last_line",
        "max(file_size) - sum(n_bytes) IN (0, 3) AS has_last_line_end",
        "bool_or(has_odd_quotes) AS has_odd_quotes",
    )
    file_paths = text_df.inputFiles()
    listing_df = spark.createDataFrame(
        pa.table({"name": pa.array(file_paths, pa.string())})
    ).selectExpr(_normalize_path("name"))
    all_files_df = listing_df.join(
        blocks_df.groupBy("path").agg(*file_aggs), "path", "full"
    ).selectExpr(
        "*",
        f"{table_name_sql} AS table_name",
        *(f"{sql} AS {name}" for name, sql in layout.details.items()),
    )
    all_files_df = materialize(
        with_row_numbers(all_files_df, "delivery_id", [*layout.details, "path"])
    )
    files_df = all_files_df.where("table_name <> ''")

    blocks_df = blocks_df.select("path", "block", "first_read", "lines_before").join(
        files_df, "path"
    )
    block_counts = dict(blocks_df.groupBy("has_odd_quotes").count().collect())

    def select_file_lines(*, odd_quotes: bool) -> DataFrame:
        matching_blocks_df = with_join_hint(
            blocks_df.where(col("has_odd_quotes") == odd_quotes),
            block_counts.get(odd_quotes, 0),
            max_rows=100_000,
        )
        return lookup_join(
            lines_df if odd_quotes in block_counts else lines_df.limit(0),
            matching_blocks_df,
            "path",
            "block",
            how="inner",
        )

    numbered_df = _assign_record_numbers(select_file_lines(odd_quotes=True))
    excluded = {
        "skipped_files": all_files_df.where("table_name = ''").select("path"),
        "overflow_lines": numbered_df.where("NOT in_raw_text").drop(
            "is_record", "in_raw_text"
        ),
    }
    file_metadata_df = files_df.select(
        "delivery_id", "table_name", "path", *layout.details
    )
    return DeliveryData(
        _assemble_records(
            _lines_to_records(select_file_lines(odd_quotes=False)),
            numbered_df,
            files_df,
        ),
        file_metadata_df,
        excluded,
    )


def write_feed_files(csv_files_df: DataFrame, folder: str) -> None:
    """Write each `content` value of the `csv_files` feed verbatim to a file, following `DELIVERY_LAYOUT`.

    Spark's text writer would append a line ending, so tasks write the files directly. Retries overwrite them.
    """
    distribute_library(csv_files_df.sparkSession)
    filesystem.create_text_atomically(
        csv_files_df.sparkSession, f"{folder}/_started", ""
    )
    csv_files_df.foreachPartition(
        partial(
            _write_contents, filesystem.qualify_path(csv_files_df.sparkSession, folder)
        )
    )


def write_deliveries(records_df: DataFrame, table: Table, folder: str) -> None:
    """Write a table's parsed, well-formed records as CSV files with CRLF line endings, partitioned by delivery.

    Large deliveries are split into multiple parts, each with a header.
    """
    requoted_sql = (
        f"array_join(transform(fields, f -> {quote_if_needed('f')}), ',', '')"
    )
    lines_df = records_df.selectExpr(
        "delivery_id",
        f"line_no div {RECORDS_PER_FILE} AS part",
        "line_no",
        rf"if(raw_text RLIKE '[\r\n]', {requoted_sql}, raw_text) AS text",
    )
    partition_cols = ["delivery_id", "part"]
    header = ",".join(field.name for field in table.csv_fields)
    headers_df = (
        lines_df.select(partition_cols)
        .distinct()
        .selectExpr("*", "int(NULL) AS line_no", f"'{header}' AS text")
    )
    sorted_df = (
        lines_df.unionByName(headers_df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
    )
    sorted_df.drop("line_no").write.partitionBy(partition_cols).text(
        folder, lineSep=CRLF
    )


def _normalize_path(uri_col: str) -> str:
    """Return SQL that normalizes local file URIs, which Spark reports with either one or three slashes."""
    return f"regexp_replace({uri_col}, '^file:/+', 'file:/') AS path"


def _blocks(lines_df: DataFrame) -> DataFrame:
    """Return one row of statistics per file split. Within a split, `read_order` is consecutive from `first_read`."""
    block_aggs = exprs(
        "min(read_order) AS first_read",
        "count(*) AS n_lines",
        "sum(octet_length(text) + 1) AS n_bytes",
        "max(file_size) AS file_size",
        f"bool_or({has_odd_quotes('text')}) AS has_odd_quotes",
    )
    line_offset_sql = (
        "sum(n_lines) OVER (PARTITION BY path ORDER BY block) - n_lines AS lines_before"
    )
    return (
        lines_df.groupBy("path", "block")
        .agg(*block_aggs)
        .selectExpr("*", line_offset_sql)
    )


def _lines_to_records(lines_df: DataFrame) -> DataFrame:
    """Convert each line to a record, for files in which every line has balanced quotes."""
    line_index = "lines_before + read_order - first_read"
    has_line_end = f"(has_last_line_end OR {_LINE_POSITION} <> last_line)"
    return lines_df.selectExpr(
        "delivery_id",
        "table_name",
        f"int({line_index} + 1) AS line_no",
        f"{line_index} AS line",
        _strip_carriage_return_sql(has_line_end),
    )


def _strip_carriage_return_sql(ends_record: str) -> str:
    return f"if({ends_record} AND endswith(text, '\\r'), left(text, length(text) - 1), text) AS text"


def _assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign each physical `line` its record number, `line_no`, and strip the record terminator."""
    flagged_df = lines_df.selectExpr(
        "delivery_id",
        "table_name",
        "block",
        "read_order",
        "text",
        f"{_LINE_POSITION} <> first_line AND {has_odd_quotes('text')} AS flips",
        f"{_LINE_POSITION} = last_line AS is_last",
        "has_last_line_end OR NOT is_last AS has_line_end",
    )
    starts_record = "flipped % 2 = 0"
    ends_record = "((flipped + int(flips)) % 2 = 0 OR is_last)"
    closes_quoted_field = has_unescaped_quote("text")
    running_counts_df = with_running_aggregates(
        flagged_df,
        ["delivery_id"],
        ["block", "read_order"],
        {
            "line": preceding.count(),
            "flipped": preceding.count("flips"),
            "exits": preceding.count(closes_quoted_field),
        },
        {
            "started": preceding.count(starts_record),
            "start": preceding.nearest(
                f"if({starts_record}, struct(line, exits), NULL)"
            ),
        },
        rescan=True,
    )
    needed_for_validation = f"line - start.line < {MAX_RAW_TEXT_LINES} OR {closes_quoted_field} AND exits - start.exits <= {_MAX_FIELDS}"
    numbered_df = running_counts_df.selectExpr(
        "delivery_id",
        "table_name",
        f"int(started + int({starts_record})) AS line_no",
        "line",
        _strip_carriage_return_sql(f"{ends_record} AND has_line_end"),
        f"{starts_record} AND {ends_record} AS is_record",
        f"{starts_record} OR {ends_record} OR {needed_for_validation} AS in_raw_text",
    )
    return materialize(numbered_df, **COMPACT_PARQUET_OPTIONS)


def _assemble_records(
    single_line_df: DataFrame, numbered_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Assemble records, shuffling only multiline ones. Empty files get an empty header so they are still validated."""
    concat_lines_sql = (
        "concat_ws('\\n', sort_array(collect_list(struct(line, text))).text) AS text"
    )
    multiline_groups = numbered_df.where("in_raw_text AND NOT is_record").groupBy(
        "delivery_id", "table_name", "line_no"
    )
    empty_headers_df = files_df.where("first_line IS NULL").selectExpr(
        "delivery_id", "table_name", "1 AS line_no", "0L AS line", "'' AS text"
    )
    multiline_df = multiline_groups.agg(*exprs("min(line) AS line", concat_lines_sql))
    records_df = union_all(
        [single_line_df, numbered_df.where("is_record"), multiline_df, empty_headers_df]
    )
    record_id_sql = f"delivery_id * {_LINES_PER_FILE} + line AS record_id"
    return records_df.selectExpr(
        record_id_sql, "delivery_id", "table_name", "line_no", "text AS raw_text"
    )


def _write_contents(folder: str, files: Iterator[Row]) -> None:
    fs, root = FileSystem.from_uri(
        folder.removeprefix("file:").replace("s3a://", "s3://", 1)
    )
    for file in files:
        escaped_name = re.sub(
            r"\A_|\W",
            lambda match: f"%{ord(match[0]):02X}",
            file.table_name[:30],
            flags=re.ASCII,
        )
        fs.create_dir(parent := f"{root}/{file.delivery_no}/{escaped_name or '%'}")
        with fs.open_output_stream(f"{parent}/{file.file_id}.csv") as stream:
            stream.write(file.content.encode())
