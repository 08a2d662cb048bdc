"""Shared helpers for the corpus operators: word matching, document normalisation and distributed prefix sums."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from skyledger.functions import exprs, quoted
from skyledger.plans.joins import with_join_hint
from skyledger.plans.scratch import materialize

# In Java, \s is exactly the space and the characters from tab to carriage return.
WORD = r"\S+"

# Whitespace other than a single space. Skipping single spaces avoids one replacement per word.
_IRREGULAR_WHITESPACE = r"\s(?:\s++|(?<! ))"


def collapse_whitespace(text: str) -> str:
    """Return a SQL expression that replaces each run of whitespace in `text` with a single space."""
    return f"regexp_replace({text}, {quoted(_IRREGULAR_WHITESPACE)}, ' ')"


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_columns` to avoid name collisions. Null text becomes empty."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text", *extra_columns
    )


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and deduplicate by id, keeping the row with the greatest `text`.

    Ids are usually unique. Checking that first reads only the id column and avoids shuffling the text.
    """
    docs = docs.where("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    grouped = docs.selectExpr("doc_id", "struct(*) AS row").groupBy("doc_id")
    return grouped.agg(
        F.expr("max_by(row, struct(row.text, to_json(row))) AS row")
    ).select("row.*")


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on `doc_id`. A small id list is broadcast to avoid shuffling the text."""
    excluded = materialize(excluded.select("doc_id"))
    return docs.join(
        with_join_hint(excluded, excluded.count()),
        docs["doc_id"] == excluded["doc_id"],
        "left_anti",
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Add an exclusive prefix sum column for each named expression in `sum_exprs`. `order_by` must be a unique key.

    Rows are range-partitioned and each partition is summed independently. Only one subtotal row per partition
    is shuffled to a single task and broadcast. `df` is read twice, so it should be cheap to compute.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )

    def sum_preceding(expr: str, window: str) -> str:
        return f"coalesce(sum({expr}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"

    subtotals = partitioned.groupBy("_range").agg(
        *exprs(*(f"sum({expr}) AS {name}" for name, expr in sum_exprs.items()))
    )
    offsets = subtotals.selectExpr(
        "_range",
        *(f"{sum_preceding(name, 'ORDER BY _range')} AS {name}" for name in sum_exprs),
    )
    partition_window = f"PARTITION BY _range ORDER BY {', '.join(order_by)}"
    prefix_sums = [
        f"{name} + {sum_preceding(expr, partition_window)} AS {name}"
        for name, expr in sum_exprs.items()
    ]
    return partitioned.join(broadcast(offsets), "_range").selectExpr(
        *df.columns, *prefix_sums
    )
