"""Tests for the tables published by the load jobs."""

from collections import Counter

import pytest

from skyledger import Database, Store
from skyledger.jobs import loading
from skyledger.jobs.datasets import make_dataset
from skyledger.jobs.loading import database_load, export_and_reload
from skyledger.operators.checks import check_columns, check_foreign_keys, check_unique
from skyledger.operators.loading import load_records
from skyledger.plans.frames import union_all
from skyledger.schema import CSV_TABLES, TABLES
from skyledger.session import clone_session
from skyledger.sources.csv_files import write_csv
from skyledger.sources.deliveries import read_records
from tests.harness import assert_same_rows, collect_rows, collect_stage_metrics


def count_published_rows(data, job: str) -> Counter:
    return Counter({name: len(data.published(job, name)) for name in TABLES})


@pytest.mark.parametrize("job", ["database_load", "database_load_quarantine"])
def test_loaded_tables_satisfy_all_constraints(awkward, job):
    db = Database.open(awkward.spark, awkward.output(job).root)
    violation_dfs = [
        check(db[table.name], table)
        for table in CSV_TABLES
        for check in (check_columns, check_unique)
    ]
    assert not db.baggage.isEmpty()
    assert collect_rows(union_all([*violation_dfs, check_foreign_keys(db)])) == []


def test_only_loaded_files_publish_rows_and_rejected_files_report_first_error(awkward):
    files = awkward.published("database_load", "files")
    loaded_counts = Counter(
        file.table_name
        for file in files
        if file.status == "LOADED"
        for _ in range(file.n_records)
    )
    assert count_published_rows(awkward, "database_load") == loaded_counts
    raw_text_by_line = {
        (row.delivery_id, row.table_name, row.line_no): row.raw_text
        for row in awkward.table("csv_records")
    }
    for file in files:
        assert (file.first_fault is None) == (file.status == "LOADED")
        assert file.first_bad_record == raw_text_by_line.get(
            (file.delivery_id, file.table_name, file.first_bad_line)
        )


def test_every_record_is_loaded_or_quarantined(awkward):
    job = "database_load_quarantine"
    load_results = awkward.run(job)
    raw_text_by_id = {
        row.record_id: row.raw_text for row in awkward.table("csv_records")
    }
    assert count_published_rows(awkward, job) == Counter(
        row.table_name for row in load_results if row.status == "LOADED"
    )
    assert_same_rows(
        [
            (row.record_id, row.status, row.raw_text)
            for row in awkward.published(job, "quarantine")
            if row.reason
        ],
        [
            (row.record_id, row.status, raw_text_by_id[row.record_id])
            for row in load_results
            if row.status != "LOADED"
        ],
    )


def test_every_flight_record_is_parsed_or_rejected_with_reason(awkward):
    input_records = awkward.sql(
        "FROM csv_records WHERE table_name = 'flights' AND line_no > 1"
    )
    rejected_records = [
        row
        for row in awkward.published("load_flights_csv", "refused_records")
        if row.reason
    ]
    assert len(awkward.run("load_flights_csv")) + len(rejected_records) == len(
        input_records
    )


def test_generated_dataset_loads_without_errors(spark, tmp_path):
    dataset_dir = str(tmp_path / "files")
    written_count = make_dataset(
        spark, dataset_dir, airports=3, airlines=2, planes=2, flights=4, passengers=50
    ).count()
    load_results = collect_rows(database_load(spark, dataset_dir))
    assert {file.status for file in load_results} == {"LOADED"}
    assert sum(file.n_records for file in load_results) == written_count


def test_load_into_populated_tables_publishes_rows_bad_records_and_skipped_files(
    awkward,
):
    files = awkward.run("csv_load")
    assert {file.status for file in files if file.table_name == "baggage"} == {
        "LOADED",
        "REFUSED",
    }
    for table in CSV_TABLES:
        rows = awkward.published("csv_load", table.name)
        assert len(rows) == max(
            file.table_rows for file in files if file.table_name == table.name
        )
        assert set(awkward.table(table.name)) < set(rows)
    bad_record_counts = Counter(
        row.file_id
        for row in awkward.published("csv_load", "bad_records")
        if row.reason and row.position
    )
    assert bad_record_counts == Counter({file.file_id: file.n_bad for file in files})
    assert (
        len(awkward.published("csv_load", "skipped_files"))
        == len(awkward.table("csv_files")) - len(files)
        == 2
    )


def test_round_trip_mismatch_publishes_nothing(tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(
        loading,
        "write_csv",
        lambda df, *args: write_csv(df.replace("Idle", "Busy"), *args),
    )
    with pytest.raises(RuntimeError, match="airports.*id=5"):
        export_and_reload(tiny.spark, tiny.source, str(tmp_path))
    assert Store(tiny.spark, str(tmp_path)).version == 0


def test_load_numbers_lines_across_partitions_without_shuffling_valid_records(
    spark, tmp_path
):
    # Synthetic data ending with one duplicate primary key and one orphaned foreign key.
    lines = [
        "id,ticket_id,weight",
        *(f"{baggage_id},,5" for baggage_id in range(30_000)),
        "7,,6",
        "-1,3,6",
    ]
    (tmp_path / "baggage.csv").write_bytes("\r\n".join(lines).encode())
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "50k"})

    def load_and_check() -> None:
        result = load_records(
            read_records(session, [str(tmp_path)]), refuse_whole_files=False
        )
        assert sorted(collect_rows(result.database.baggage)) == [
            (baggage_id, None, 5) for baggage_id in range(30_000)
        ]
        bad_records = collect_rows(
            result.bad_records.select("line_no", "raw_text", "reason")
        )
        assert sorted(bad_records) == [
            (30_002, "7,,6", "id: primary_key"),
            (30_003, "-1,3,6", "ticket_id: foreign_key"),
        ]

    assert (
        sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(session, load_and_check)
        )
        < 3000
    )
