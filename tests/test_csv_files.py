"""Round-trip tests for CSV export and import. The malformed files are synthetic."""

import string
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from skyledger import Store
from skyledger.jobs.loading import (
    database_load,
    database_load_quarantine,
    load_into_table,
)
from skyledger.operators.checks import ConstraintError
from skyledger.operators.records import split_records, typed_columns_sql
from skyledger.schema import AIRPORTS, CSV_TABLES, PASSENGERS
from skyledger.session import clone_session
from skyledger.sources.csv_files import read_csv_text, write_csv
from skyledger.sources.deliveries import read_delivered_records, read_records
from tests.harness import assert_same_rows, create_dataframe, collect_rows

CSV_EDGE_CASE_TEXT = st.none() | st.text(alphabet=' a",\r\n\\\t#\0\ufeff𠮷', max_size=5)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.tuples(CSV_EDGE_CASE_TEXT, CSV_EDGE_CASE_TEXT, CSV_EDGE_CASE_TEXT),
        min_size=100,
        max_size=100,
    )
)
def test_arbitrary_text_round_trips_through_both_readers(
    spark, tmp_path_factory, texts
):
    rows = [(row_id, *values) for row_id, values in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("csv") / "airports")
    write_csv(create_dataframe(spark, AIRPORTS.ddl, rows), AIRPORTS, folder)
    assert_same_rows(
        [
            (int(row.id), *row[1:])
            for row in collect_rows(read_csv_text(spark, folder, AIRPORTS))
        ],
        rows,
    )
    assert_same_rows(
        collect_rows(
            split_records(read_records(spark, [folder])).selectExpr(
                *typed_columns_sql(AIRPORTS)
            )
        ),
        rows,
    )


def test_exported_files_match_returned_records_and_source_rows(awkward):
    store = awkward.output("export_tables_csv")
    records = read_delivered_records(awkward.spark, store.root)
    written = collect_rows(
        records.where("line_no > 1").select("table_name", "raw_text")
    )
    assert_same_rows(
        written,
        [(row.table_name, row.record) for row in awkward.run("export_tables_csv")],
    )
    for table in CSV_TABLES:
        header = ",".join(field.name for field in table.csv_fields) + "\n"
        assert all(
            file.read_text("utf-8").startswith(header)
            for file in Path(store.folder(table.name)).glob("*.csv")
        )
        typed_df = split_records(records, [table]).selectExpr(*typed_columns_sql(table))
        assert_same_rows(collect_rows(typed_df), awkward.table(table.name))


def test_record_boundaries_are_preserved_across_input_splits(splitting_spark, tmp_path):
    records = [
        "id,name",
        *['1,"two\r\nlines"', '2,stray"\nquo"tes', "", '3,"a\n""\n",b,"\n"', "4,plain"]
        * 40,
    ]
    (tmp_path / "airlines.csv").write_bytes("\r\n".join(records).encode())
    session = clone_session(
        splitting_spark, {"spark.sql.files.maxPartitionBytes": "300"}
    )
    actual = sorted(collect_rows(read_records(session, [str(tmp_path)])))
    assert [row[1:] for row in actual] == [
        (1, "airlines", line_no, text) for line_no, text in enumerate(records, 1)
    ]


def test_long_record_gets_one_status_and_preserves_all_lines(spark, tmp_path):
    records = {
        f"unclosed {n}": '1,"open' + "".join(f"\n{i + 2},x" for i in range(n))
        for n in (999, 1000, 5000)
    }
    records["closed late"] = '1,"' + "text\n" * 3000 + '"'
    records["misquoted late"] = (
        '1,"' + "text\n" * 2000 + 'a "b" c\n' + "text\n" * 5 + '"'
    )
    for name, record in records.items():
        (tmp_path / "files" / name).mkdir(parents=True)
        (tmp_path / "files" / name / "airlines.csv").write_text(f"id,name\n{record}\n")
    load_results = collect_rows(
        database_load_quarantine(
            spark, str(tmp_path / "files"), str(tmp_path / "output")
        )
    )
    assert [row.status for row in sorted(load_results)] == [
        "BAD_VALUE",
        *["MALFORMED"] * 4,
    ]
    store = Store(spark, str(tmp_path / "output"))
    saved_lines = [
        line
        for row in collect_rows(store.read("quarantine"))
        for line in row.raw_text.split("\n")
    ]
    saved_lines += [row.text for row in collect_rows(store.read("overflow_lines"))]
    assert Counter(saved_lines) == Counter(
        line for record in records.values() for line in record.split("\n")
    )
    assert store.read("airlines").isEmpty()


def test_unclosed_header_quote_drops_no_rows_and_all_files_are_reported(
    spark, tmp_path
):
    files = {
        "airlines.csv": 'id,"name\n1,a\n2,b\n3,c',
        "airports.csv": "",
        "planes_2025.csv": "id\n",
        "notes.txt": "x",
    }
    (tmp_path / "files").mkdir()
    for name, text in files.items():
        (tmp_path / "files" / name).write_text(text)
    load_results = collect_rows(
        database_load(spark, str(tmp_path / "files"), str(tmp_path / "output"))
    )
    assert {row[1:] for row in load_results} == {
        ("airlines", 3, 0, None, "LOADED"),
        ("airports", 0, 0, None, "LOADED"),
    }
    skipped = collect_rows(Store(spark, str(tmp_path / "output")).read("skipped_files"))
    assert {Path(row.path).name for row in skipped} == {"planes_2025.csv", "notes.txt"}


def test_load_into_table_is_atomic(tiny, tmp_path):
    def write_and_load(name: str, record: str):
        (tmp_path / name).write_text(
            f'id,flight,passenger,seat,price\n20,1,,"",1.005\n{record}\n'
        )
        return collect_rows(
            load_into_table(tiny.spark, tiny.source, "tickets", str(tmp_path / name))
        )

    new_rows = [(20, 1, None, "", Decimal("1.01")), (21, 2, 3, "2,B", Decimal("7.00"))]
    assert_same_rows(
        write_and_load("good.csv", '21,2,3,"2,B",7'), tiny.table("tickets") + new_rows
    )
    with pytest.raises(ConstraintError) as exc_info:
        write_and_load("bad.csv", "x,2,3,ELEVEN CHAR,7")
    assert {row.rule for row in collect_rows(exc_info.value.violations)} == {
        "type",
        "length",
    }


def test_emails_get_two_letter_prefix_in_result_and_exported_files(awkward):
    rows = awkward.run("rewrite_passenger_emails")
    assert all((row.email and row.email[2:]) == row.old_email for row in rows)
    letter_counts = Counter(
        letter for row in rows if row.email for letter in row.email[:2]
    )
    assert set(letter_counts) <= set(string.ascii_lowercase) and len(letter_counts) > 20
    exported_df = read_csv_text(
        awkward.spark,
        awkward.output("rewrite_passenger_emails").folder("passengers"),
        PASSENGERS,
    )
    assert_same_rows(
        collect_rows(exported_df),
        [(row.id, row.first_name, row.last_name, row.email) for row in rows],
    )
