"""Streams match the batch results regardless of micro-batch boundaries, late duplicates or crashes."""

import os
import random
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skyledger import Database, Store
from skyledger.jobs.streams import booking_availability_stream
from skyledger.streaming.activity import (
    ConversionStream,
    HourlyRequestStream,
    SessionStream,
)
from skyledger.streaming.base import TableStream
from skyledger.streaming.booking import AvailabilityStream, ReservationStream
from skyledger.streaming.changes import AuditStream, TicketChangeStream
from skyledger.streaming.ingest import TicketCsvStream
from tests.harness import (
    Dataset,
    assert_same_rows,
    collect_rows,
    count_rows_read,
    write_rows,
)

ORDERED_STREAMS = {
    "reservation_stream": ReservationStream,
    "booking_availability_stream": AvailabilityStream,
    "audit_stream": AuditStream,
    "ticket_change_stream": TicketChangeStream,
    "ticket_csv_stream": TicketCsvStream,
}
STREAMS = {
    **ORDERED_STREAMS,
    "hourly_request_stream": HourlyRequestStream,
    "request_session_stream": SessionStream,
    "search_conversion_stream": ConversionStream,
}


def make_batches_with_duplicates(
    data: Dataset, stream: type[TableStream]
) -> list[list[tuple]]:
    """Split the feed into three uneven batches, each with duplicates sampled from that batch and earlier ones."""
    rng = random.Random(5)
    rows = data.sql(f"SELECT DISTINCT * FROM {stream.feed} ORDER BY {stream.sequence}")
    if stream not in ORDERED_STREAMS.values():
        rng.shuffle(rows)
    boundaries = [0, len(rows) * 2 // 5, len(rows) * 7 // 8, len(rows)]
    return [
        rows[start:end] + rng.choices(rows[:end], k=100)
        for start, end in pairwise(boundaries)
    ]


def run_with_crashes(
    db: Database, stream: type[TableStream], data: Dataset, folder: Path
) -> TableStream:
    """Process three batches, crashing and restarting before the second is published and just after the third is."""

    class CrashBeforePublishStream(stream):
        def apply(self, rows, version):
            super().apply(rows, version)
            version.writes[0]()
            raise RuntimeError("power cut")

    class CrashAfterPublishStream(stream):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise RuntimeError("power cut")

    input_dir = folder / "inbox"
    output_dir = str(folder / "output")
    batches = make_batches_with_duplicates(data, stream)
    for batch_index, crashing_stream in enumerate(
        [None, CrashBeforePublishStream, CrashAfterPublishStream]
    ):
        write_rows(
            input_dir / f"{batch_index}.parquet", stream.feed, batches[batch_index]
        )
        if crashing_stream:
            with pytest.raises(StreamingQueryException, match="power cut"):
                crashing_stream(db, output_dir).catch_up(str(input_dir))
        stream(db, output_dir).catch_up(str(input_dir))
    return stream(db, output_dir)


@pytest.fixture(scope="module")
def finished(spark, awkward, tmp_path_factory) -> dict[str, Future]:
    db = Database.open(spark, awkward.source)
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {
            job: pool.submit(
                run_with_crashes, db, stream, awkward, tmp_path_factory.mktemp(job)
            )
            for job, stream in STREAMS.items()
        }


@pytest.mark.parametrize(
    ("job", "batch_job", "table"),
    [
        ("reservation_stream", "reserve_seats", "tickets"),
        ("ticket_change_stream", "apply_ticket_changes", "tickets"),
        ("audit_stream", "audit_airport_changes", "airports"),
        ("audit_stream", "audit_airport_changes", "audit_log"),
    ],
)
def test_stream_output_matches_batch_job(finished, awkward, job, batch_job, table):
    stores = finished[job].result().store, awkward.output(batch_job)
    assert_same_rows(
        *(
            collect_rows(Database.open(awkward.spark, store.root)[table])
            for store in stores
        )
    )


def test_every_ticket_record_is_loaded_or_quarantined_exactly_once(finished, awkward):
    store = finished["ticket_csv_stream"].result().store
    processed_ids = [
        (row.record_id,)
        for name in ("tickets", "quarantine")
        for row in collect_rows(store.read(name))
    ]
    input_ids = awkward.sql(
        "SELECT record_id FROM csv_records WHERE table_name = 'tickets' AND line_no > 1"
    )
    assert_same_rows(processed_ids, input_ids)


def test_replay_into_same_output_is_idempotent(awkward):
    job = "booking_availability_stream"
    replayed_df = booking_availability_stream(
        awkward.spark, awkward.source, awkward.output(job).root
    )
    assert_same_rows(collect_rows(replayed_df), awkward.run(job))


def test_out_of_sequence_batch_id_is_rejected(finished, awkward):
    with pytest.raises(RuntimeError, match="don't belong together"):
        finished["reservation_stream"].result().process(
            awkward.db.app_requests, batch_id=0
        )


def test_running_stream_updates_table_as_files_arrive(tiny, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    query = AvailabilityStream(tiny.db, output_dir).start(str(input_dir))
    try:
        for seq, expected in [(1, (2, "Available", None)), (2, (3, "Full", 2))]:
            write_rows(
                tmp_path / "arriving", "app_requests", [(seq, None, "book", 3, 2)]
            )
            (tmp_path / "arriving").rename(input_dir / f"{seq}.parquet")
            query.processAllAvailable()
            (flight,) = collect_rows(
                Store(tiny.spark, output_dir)
                .read("availability")
                .where("flight_id = 2")
            )
            assert flight[3:] == expected
    finally:
        query.stop()


def test_out_of_order_request_fails_stream(tiny, tmp_path):
    stream = ReservationStream(tiny.db, str(tmp_path / "output"))
    input_dir = tmp_path / "inbox"
    write_rows(
        input_dir / "a.parquet",
        "app_requests",
        [(2, None, "reserve", 3, 2, "9Z", Decimal(1))],
    )
    stream.catch_up(str(input_dir))
    write_rows(
        input_dir / "b.parquet",
        "app_requests",
        [(1, None, "reserve", 2, 2, "9Z", Decimal(1))],
    )
    with pytest.raises(
        StreamingQueryException, match="request_seq 1 arrived out of order"
    ):
        stream.catch_up(str(input_dir))
    assert [row.request_seq for row in collect_rows(stream.result())] == [2]


@pytest.mark.parametrize(
    "stream", [ReservationStream, AvailabilityStream, TicketChangeStream]
)
def test_single_row_batch_avoids_full_table_scan(spark, tmp_path, stream):
    db = Database.open(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    ticket = db.tickets.dropna().first()
    input_dir = tmp_path / "inbox"
    row = {
        **ticket.asDict(),
        "ticket_id": ticket.id,
        "table_name": "tickets",
        "operation": "UPDATE",
    }
    row |= {
        "kind": "reserve" if stream is ReservationStream else "book",
        "requested_at": datetime(2025, 6, 2),
    }
    stream_instance = stream(db, str(tmp_path / "output"))
    write_rows(input_dir / "1.parquet", stream.feed, [{stream.sequence: 1, **row}])
    stream_instance.catch_up(str(input_dir))
    write_rows(input_dir / "2.parquet", stream.feed, [{stream.sequence: 2, **row}])
    assert (
        0
        < count_rows_read(spark, lambda: stream_instance.catch_up(str(input_dir)))
        < db.tickets.count() / 20
    )
