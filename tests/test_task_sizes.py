"""Larger inputs increase the number of tasks rather than the size of each task."""

from decimal import Decimal

from skyledger.jobs.passengers import passenger_travel_profiles
from skyledger.plans import sizes
from skyledger.session import clone_session
from tests.harness import collect_rows, collect_stage_metrics


def test_profile_aggregation_task_count_scales_with_ticket_table_size(
    dataset_of, monkeypatch
):
    monkeypatch.setattr(sizes, "SMALL_TASK_BYTES", 2**13)
    data = dataset_of(
        passengers=[
            (passenger_id, "A", "B", str(passenger_id))
            for passenger_id in range(20_000)
        ],
        tickets=[
            (ticket_id, 1, ticket_id // 2, "1A", Decimal(5))
            for ticket_id in range(40_000)
        ],
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    session = clone_session(data.spark, spark_conf)
    profiles = []
    stages = collect_stage_metrics(
        session,
        lambda: profiles.extend(
            collect_rows(passenger_travel_profiles(session, data.source))
        ),
    )
    assert sorted(row[:3] for row in profiles) == [
        (passenger_id, 2, 10) for passenger_id in range(20_000)
    ]
    assert max(stage.numTasks() for stage in stages if stage.shuffleReadRecords()) > 10
    assert (
        session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )
