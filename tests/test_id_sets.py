"""ID bitmaps are exact for any bigint and avoid shuffling the rows being checked."""

import pytest

from skyledger import Database
from skyledger.operators.checks import check_foreign_keys
from skyledger.plans.id_sets import IdFilter, difference, build_id_bitmaps
from skyledger.schema import BAGGAGE
from skyledger.session import clone_session
from tests.harness import (
    assert_same_rows,
    create_dataframe,
    collect_rows,
    collect_stage_metrics,
)

IDS = [
    -(2**63),
    -4097,
    -4096,
    -65,
    -64,
    -1,
    0,
    1,
    63,
    64,
    4095,
    4096,
    2**40 + 63,
    2**63 - 1,
]


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_id_filter_matches_exact_members_of_named_set(spark, max_broadcast_rows):
    rows = [(name, value) for name in "ab" for value in [*IDS, None]]
    all_df, excluded_df = (
        create_dataframe(spark, "name string, id bigint", records)
        for records in (rows * 2, rows[::2])
    )
    id_filter = IdFilter(
        difference(
            build_id_bitmaps(all_df, "id", "name"),
            build_id_bitmaps(excluded_df, "id", "name"),
        ),
        max_broadcast_rows,
    )
    members = [row for row in rows[1::2] if row[1] is not None]
    assert_same_rows(collect_rows(id_filter.inside(all_df, "id")), members * 2)
    assert_same_rows(
        collect_rows(id_filter.outside(all_df, "id")),
        [row for row in rows * 2 if row not in members],
    )


def test_foreign_key_check_avoids_shuffling_every_key(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids_df, violations = session.range(200_000), []
    db = Database.of(
        session, tickets=ids_df, baggage=ids_df.selectExpr("id", "id + 1 AS ticket_id")
    )
    stages = collect_stage_metrics(
        session,
        lambda: violations.extend(collect_rows(check_foreign_keys(db, [BAGGAGE]))),
    )
    assert violations == [("baggage", "ticket_id", "foreign_key", "200000", 1)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 20_000
