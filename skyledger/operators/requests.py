"""Helpers for reading the booking site's request feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def select_requests(
    requests: DataFrame, kinds: str | list[str], *columns: str
) -> DataFrame:
    """Select `request_seq` and `columns` from requests of the given kinds, dropping duplicates.

    The feed has at-least-once delivery. Duplicates are identical in every column, so `distinct` removes them,
    mostly before the shuffle.
    """
    return (
        requests.where(col("kind").isin(kinds))
        .selectExpr("request_seq", *columns)
        .distinct()
    )
