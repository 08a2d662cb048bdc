"""Jobs that validate and load incoming CSV files.

`source` contains either the `csv_records` feed or raw files, each matched to a table by its file or directory
name. Loading from files also publishes `skipped_files` (files that match no table) and `overflow_lines`
(the part of an invalid record that exceeds the `raw_text` size limit).
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.draws import DEFAULT_SEED
from skyledger.operators import batches, flights, loading, records
from skyledger.plans.frames import union_all
from skyledger.plans.scratch import materialize, new_scratch_folder
from skyledger.schema import CSV_TABLES, FLIGHTS, PASSENGERS, TABLES
from skyledger.sources import deliveries
from skyledger.sources.csv_files import read_csv_text, write_csv
from skyledger.sources.database import Database
from skyledger.sources.deliveries import (
    CRLF,
    read_delivered_records,
    read_records,
    write_deliveries,
)
from skyledger.sources.store import Store


def check_columns(spark: SparkSession, source: str) -> DataFrame:
    """List malformed records and values that violate a type, range, length or not-null constraint."""
    return records.check_columns(read_delivered_records(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate ids and passenger emails in the input records."""
    return records.check_unique(read_delivered_records(spark, source))


def database_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a new database from input files, rejecting any file that contains an invalid record.

    Publishes all nine tables and `files`, which contains each file's status and first validation error.
    """
    store = _load_files_atomically(spark, source, output)
    return store.read("files").drop("first_fault", "first_bad_record")


def database_load_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a new database from input files, quarantining invalid records individually.

    Publishes all nine tables and `quarantine`, and returns the status of each record.
    """
    delivery = deliveries.delivered(spark, source)
    result = loading.load_records(delivery.records, refuse_whole_files=False)
    tables = {name: result.database[name] for name in TABLES}
    Store(spark, output).publish(
        quarantine=result.bad_records, **delivery.left_out, **tables
    )
    return loading.get_record_statuses(result)


def load_and_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run `database_load`, then publish `flight_report`, a summary of the loaded flights with occupied seat counts."""
    store = _load_files_atomically(spark, source, output)
    loaded_db = Database.of(
        spark, **{table.name: store.read(table.name) for table in CSV_TABLES}
    )
    with store.new_version(keep=True) as version:
        version.write("flight_report", flights.occupancy_summary(loaded_db))
    return store.read("flight_report")


def csv_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Append CSV files to the existing tables at `source`, in one atomic batch per delivery and table.

    `files` uses the layout <delivery_no>/<table>/<file_id>.csv. If omitted, the stored `csv_files` feed is first
    staged in that layout. Publishes the seven updated tables, per-file statuses in `files`, and `bad_records`.
    """
    db = Database.open(spark, source)
    if not files:
        deliveries.write_feed_files(db.csv_files, files := new_scratch_folder(spark))
    delivery = deliveries.read_files(spark, [files], deliveries.DELIVERY_LAYOUT)
    result = batches.load_batches(db, delivery.files, delivery.records)
    store = Store(spark, output).publish(
        base=db.origin,
        added=result.added,
        files=result.verdicts,
        bad_records=result.faults,
        **delivery.left_out,
    )
    return store.read("files").drop("path")


def load_into_table(
    spark: SparkSession, source: str, table: str, files: str, output: str | None = None
) -> DataFrame:
    """Append the CSV `files` to one table at `source` and publish it, or raise an error listing the violations."""
    db = Database.open(spark, source)
    updated_df = loading.copy_into(
        db, TABLES[table], read_records(spark, [files], TABLES[table])
    )
    return (
        Store(spark, output).publish(base=db.origin, **{table: updated_df}).read(table)
    )


def export_and_reload(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the database to CSV, reload it with all constraints enforced, and reconcile it with the source.

    Publishes the files as `csv/<table>`, the seven loaded tables, `quarantine` and the reconciliation report
    `account`. For duplicate emails, the row with the lowest id is loaded. Nothing is published if any row is
    lost or altered in the round trip.
    """
    table_names = [table.name for table in CSV_TABLES]
    db = Database.open_in_small_tasks(spark, source, *table_names)
    spark, store = db.spark, Store(db.spark, output)
    with store.new_version() as version:
        for table in CSV_TABLES:
            version.write_files(
                f"csv/{table.name}", partial(write_csv, db[table.name], table)
            )
        staged_csv = version.flush()
        delivery = deliveries.read_files(
            spark, [staged_csv.folder(f"csv/{name}") for name in table_names]
        )
        result = loading.load_records(
            delivery.records, refuse_whole_files=False, order=records.row_id()
        )
        tables = {name: result.database[name] for name in table_names}
        for name, df in {
            "quarantine": result.bad_records,
            **delivery.left_out,
            **tables,
        }.items():
            version.write(name, df)
        staged_tables = version.flush()
        loaded_db = Database.of(
            spark, **{name: staged_tables.read(name) for name in table_names}
        )
        reconciliation_df = materialize(
            loading.build_load_reconciliation(
                loaded_db, staged_tables.read("quarantine")
            )
        )
        source_counts_df = union_all(
            db[name].selectExpr(f"'{name}' AS table_name", "count(*) AS n_records")
            for name in table_names
        )
        count_mismatches_df = source_counts_df.join(
            reconciliation_df, ["table_name", "n_records"], "left_anti"
        )
        if mismatch := union_all(
            [count_mismatches_df, loading.find_altered_rows(loaded_db, db)]
        ).first():
            raise RuntimeError(f"The files don't give back what was stored: {mismatch}")
        version.write("account", reconciliation_df)
    return store.read("account")


def load_flights_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the input flight records as CSV files and parse them into typed rows.

    Publishes `flights` and `refused_records`. Duplicate ids are kept and foreign keys are not checked. Malformed
    records are rejected before staging, because an unclosed quote would consume the valid records after it.
    """
    parsed_df = records.split_records(read_delivered_records(spark, source), [FLIGHTS])
    staging_dir = new_scratch_folder(spark)
    write_deliveries(parsed_df.where("fields IS NOT NULL"), FLIGHTS, staging_dir)
    valid_df, invalid_df = loading.cast_and_validate_rows(
        read_csv_text(spark, staging_dir, FLIGHTS, CRLF), FLIGHTS
    )
    malformed_df = parsed_df.where("fields IS NULL").selectExpr(
        "raw_text", "'*: malformed' AS reason"
    )
    store = Store(spark, output).publish(
        flights=valid_df, refused_records=malformed_df.unionByName(invalid_df)
    )
    return store.read("flights")


def rewrite_passenger_emails(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish new `passengers` CSV files, prefixing each email with two random letters to reduce duplicates."""
    rewritten_df = materialize(
        records.rewrite_passenger_emails(read_delivered_records(spark, source), seed)
    )
    with Store(spark, output).new_version() as version:
        version.write_files(
            "passengers", lambda path: write_csv(rewritten_df, PASSENGERS, path)
        )
    return rewritten_df


def _load_files_atomically(
    spark: SparkSession, source: str, output: str | None
) -> Store:
    delivery = deliveries.delivered(spark, source)
    result = loading.load_records(delivery.records, refuse_whole_files=True)
    file_statuses_df = loading.get_file_statuses(delivery.records, result.faults)
    tables = {name: result.database[name] for name in TABLES}
    return Store(spark, output).publish(
        files=file_statuses_df, **delivery.left_out, **tables
    )
