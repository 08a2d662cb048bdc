"""Tests for streaming exact deduplication: results, state recovery after restarts, and full-text verification."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.llm import queries
from skyledger.llm.exact_dedup import DuplicateStream
from skyledger.llm.statements import EXACT_DUPLICATES_SQL
from tests.harness import assert_same_rows, collect_rows, count_rows_read
from tests.llm.corpora import CORPORA, map_concurrently, write_documents


def expected_duplicates(path_glob: str) -> list[tuple]:
    return (
        duckdb.connect()
        .execute(f"CREATE VIEW documents AS FROM '{path_glob}'; {EXACT_DUPLICATES_SQL}")
        .fetchall()
    )


@pytest.fixture(scope="module")
def copies(spark, corpora):
    return map_concurrently(
        corpora,
        lambda corpus_dir: collect_rows(queries.exact_copies(spark, corpus_dir)),
    )


@pytest.mark.parametrize("name", CORPORA)
def test_result_matches_reference_sql(copies, corpora, name):
    assert_same_rows(
        copies[name], expected_duplicates(f"{corpora[name]}/documents.parquet")
    )


def test_handles_hash_collisions_late_lower_ids_and_crash_recovery(spark, tmp_path):
    class CrashAfterPublishStream(DuplicateStream):
        def _publish(self, *args):
            super()._publish(*args)
            raise RuntimeError("power cut")

    input_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()

    def write_input_file(name: str, doc_ids: range) -> None:
        staging_dir = write_documents(
            tmp_path / name, [(doc_id, f"text {doc_id % 40}") for doc_id in doc_ids]
        )
        (input_dir / f"{name}.parquet").write_bytes(
            (staging_dir / "documents.parquet").read_bytes()
        )

    write_input_file("first", range(100, 160))
    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashAfterPublishStream(spark, output_dir, digest_chars=1).catch_up(
            str(input_dir)
        )
    write_input_file("second", range(30))
    stream = DuplicateStream(spark, output_dir, digest_chars=1)
    assert_same_rows(
        collect_rows(stream.catch_up(str(input_dir))),
        expected_duplicates(f"{input_dir}/*.parquet"),
    )
    first_seen_rows = collect_rows(stream.store.read("sightings").where("is_first"))
    assert len(first_seen_rows) <= 16 and all(
        row.doc_id >= 100 for row in first_seen_rows
    )


def test_late_duplicate_rereads_only_file_containing_original(spark, tmp_path):
    def write_input_file(name: str, doc_ids: range, first_text_id: int) -> None:
        texts = [f"text {first_text_id + i}" for i in range(len(doc_ids))]
        pq.write_table(
            pa.table({"doc_id": list(doc_ids), "text": texts}),
            input_dir / f"{name}.parquet",
        )

    input_dir = tmp_path / "in box"
    stream = DuplicateStream(spark, str(tmp_path / "output"))
    input_dir.mkdir()
    for start_id in range(0, 10_000, 100):
        write_input_file(str(start_id), range(start_id, start_id + 100), start_id)
    stream.catch_up(str(input_dir))
    write_input_file("late", range(10_000, 10_001), 4321)
    assert count_rows_read(spark, lambda: stream.catch_up(str(input_dir))) < 1000
    assert [row[:2] for row in collect_rows(stream.result().where("NOT kept"))] == [
        (10_000, 4321)
    ]
