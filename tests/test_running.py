"""Running aggregates return the same results whether or not groups are split across partitions."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.plans.running import (
    preceding,
    following,
    with_row_numbers,
    with_running_aggregates,
)
from skyledger.session import clone_session
from tests.harness import assert_same_rows, create_dataframe, collect_rows


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_running_aggregates_match_python_reference(request, session):
    rng = random.Random(0)
    keys = [
        rng.choice([None, "hot", "hot", f"cold {position % 90}"])
        for position in range(600)
    ]
    rows = [
        (key, position or None, rng.choice([None, None, position % 7]))
        for position, key in enumerate(keys)
    ]
    first_aggs = {
        "total": preceding.sum("v"),
        "low": preceding.min("v"),
        "previous": preceding.nearest("v"),
    }
    second_aggs = {
        "following": following.nearest("v"),
        "high": following.max("total"),
        "remaining": following.count("v > 2"),
    }
    df = create_dataframe(
        request.getfixturevalue(session), "k string, position int, v int", rows
    )

    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        values = [row[2] for row in group]
        totals = [sum(filter(None, values[:index])) for index in range(len(group))]
        for index, row in enumerate(group):
            before, after = (
                [v for v in window if v is not None]
                for window in (values[:index], values[index + 1 :])
            )
            preceding_aggs = (
                totals[index],
                min(before, default=None),
                next(reversed(before), None),
            )
            following_aggs = (
                next(iter(after), None),
                max(totals[index + 1 :], default=None),
                sum(v > 2 for v in after),
            )
            expected.append((*row, *preceding_aggs, *following_aggs))
    assert_same_rows(
        collect_rows(
            with_running_aggregates(df, ["k"], ["position"], first_aggs, second_aggs)
        ),
        expected,
    )


def test_hot_key_is_split_across_partitions(splitting_spark):
    spark = clone_session(
        splitting_spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    skewed_df = (
        spark.range(60_000)
        .selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
        .repartition("k")
    )
    hot_key_df = (
        with_row_numbers(skewed_df, "n", ["id"], by=["k"], rescan=True)
        .withColumn("task", spark_partition_id())
        .where("k = 0")
    )
    assert (
        max(row.count for row in collect_rows(hot_key_df.groupBy("task").count()))
        < 20_000 / 2
    )
    assert hot_key_df.where("n <> id div 3 + 1").isEmpty()


def test_row_numbers_order_strings_by_code_point(splitting_spark):
    names = [
        "",
        " ",
        "'",
        '"',
        "\\",
        "${x}",
        "Z",
        "a",
        "é",
        "\ufffd",
        "𠮷",
        "a\nb",
        *map(str, range(50)),
    ]
    df = create_dataframe(splitting_spark, "name string", [(name,) for name in names])
    assert_same_rows(
        collect_rows(with_row_numbers(df, "n", ["name"])),
        [(name, n) for n, name in enumerate(sorted(names), 1)],
    )
