"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame with the schema `ddl` that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{ddl}>>)) LIMIT 0")


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind `df` to another session of the same application, so that it runs with that session's configuration."""
    return empty_frame(spark, df.schema.toNullable().toDDL()).unionByName(df)
