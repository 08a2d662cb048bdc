"""Tests for physical plans: scan pruning, join strategies and skew handling."""

import inspect
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from skyledger import Database
from skyledger.jobs import flights, loading, passengers, sales, traffic
from skyledger.operators import network, search
from skyledger.plans import pruning
from skyledger.plans.joins import lookup_join, with_join_hint, tiled_join
from skyledger.session import clone_session
from tests.harness import (
    JOBS,
    assert_same_rows,
    collect_rows,
    count_rows_read,
    collect_stage_metrics,
)

READ_ONLY_REPORTS = [
    name
    for name, job in JOBS.items()
    if inspect.getmodule(job) in (flights, passengers, sales, traffic)
    and "output" not in inspect.signature(job).parameters
    and not name.startswith("find_")
]


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", READ_ONLY_REPORTS)
def test_plan_has_no_python_udfs_or_cartesian_joins(small, job, capsys):
    plan = get_query_plan(JOBS[job](small.spark, small.source), capsys)
    assert not [
        node
        for node in ("Python", "Pandas", "CartesianProduct", "NestedLoopJoin")
        if node in plan
    ]


def test_availability_prunes_ticket_scan_to_one_column(small, capsys):
    plan = get_query_plan(
        flights.flight_availability(small.spark, small.source), capsys
    )
    assert "ReadSchema: struct<flight_id:bigint>" in plan


def test_passenger_tickets_pushes_down_passenger_filter(small, capsys):
    tickets_df = passengers.passenger_tickets(small.spark, small.source, passenger_id=7)
    assert "EqualTo(passenger_id,7)" in get_query_plan(tickets_df, capsys)


def test_lookup_join_allows_aqe_skew_join_against_aggregate(spark, capsys):
    session = clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        },
    )
    skewed_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("k").count(), "k")
    assert len(collect_rows(joined_df)) == 100_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = spark.range(90).selectExpr(
        "id AS l", "if(id < 60, 0, nullif(id % 5, 4)) AS k"
    )
    right_df = spark.range(70).selectExpr(
        "id AS r", "if(id < 50, 0, nullif(id % 7, 1)) AS k"
    )
    joined_rows = collect_rows(
        tiled_join(left_df, right_df, "k", tile_side=8).withColumn(
            "task", spark_partition_id()
        )
    )
    assert_same_rows(
        [row[:3] for row in joined_rows], collect_rows(left_df.join(right_df, "k"))
    )
    assert len({row.task for row in joined_rows if row.k == 0}) > 4


@pytest.mark.parametrize(
    ("row_count", "join"), [(10, "BroadcastHashJoin"), (10**9, "SortMergeJoin")]
)
def test_join_hint_broadcasts_only_small_tables(spark, capsys, row_count, join):
    assert join in get_query_plan(
        spark.range(100).join(with_join_hint(spark.range(10), row_count), "id"), capsys
    )


def test_lookup_join_pushes_down_not_null_key_filter(small, capsys):
    assert "IsNotNull(flight_id)" in get_query_plan(
        sales.approx_price_quantiles(small.spark, small.source), capsys
    )


def test_occupied_capacity_scans_only_bookings_and_reservations(small, capsys):
    nodes = get_query_plan(
        flights.occupied_capacity(small.spark, small.source), capsys
    ).split("\n\n")
    scans = [node for node in nodes if "app_requests.parquet" in node]
    assert scans and all("In(kind" in scan for scan in scans)


def test_frequent_passengers_avoids_single_task_sketch_merge(small, capsys):
    plan = get_query_plan(
        sales.approx_frequent_passengers(small.spark, small.source), capsys
    )
    assert "frequent_items" not in plan and "tickets.parquet" not in plan


def test_searches_for_hot_route_are_distributed_across_partitions(tiny):
    session = clone_session(tiny.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    db = Database.open(session, tiny.source)
    ids_df = session.range(2000)
    flights_df = db.flights.where("id = 1").selectExpr(
        "explode(sequence(1L, 2000L)) AS id", "* EXCEPT (id)"
    )
    searches_df = ids_df.selectExpr(
        "string(id) AS asked_number",
        "'Alpha' AS asked_departure",
        "'Beta' AS asked_arrival",
    )
    results_df = search.search_flights(db.replace(flights=flights_df), searches_df)
    partition_sizes = [
        row[1] for row in collect_rows(results_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2000**2 and max(partition_sizes) < 2000**2 / 2


@pytest.mark.parametrize("count", [0, 1, 300, pruning.MAX_LISTED_KEYS + 1])
def test_batch_keys_select_exact_matches_for_any_key_count(spark, count):
    keys = pruning.BatchKeys(
        spark.range(-1, 2 * count), "if(id < 0, NULL, id div 2 * 3 - 6)"
    )
    assert sorted(collect_rows(keys.pick(spark.range(-10, 5000), "id"))) == [
        (3 * key - 6,) for key in range(count)
    ]


def test_earliest_arrivals_materializes_only_flights_from_start_time(medium):
    stages = collect_stage_metrics(
        medium.spark,
        lambda: network.earliest_arrivals(medium.db, datetime(2025, 11, 1)),
    )
    assert (
        0
        < sum(stage.outputRecords() for stage in stages)
        < medium.db.flights.count() / 5
    )


def test_database_load_has_bounded_read_amplification(medium, tmp_path):
    rows_read = count_rows_read(
        medium.spark,
        lambda: loading.database_load(medium.spark, medium.source, str(tmp_path)),
    )
    assert 0 < rows_read < 8 * medium.db.csv_records.count()
