"""Sequential id assignment. New ids continue from the table's maximum id, which is only safe with a single writer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from skyledger.plans.running import preceding, with_running_aggregates


def largest_id(df: DataFrame) -> Column:
    """Return the maximum id as a scalar subquery that evaluates to 0 for an empty table."""
    return df.selectExpr("coalesce(max(id), 0)").scalar()


def read_largest_id(df: DataFrame) -> int:
    """Collect the maximum id to the driver, returning 0 for an empty table."""
    return df.selectExpr("coalesce(max(id), 0)").first()[0]


def with_new_ids(
    df: DataFrame,
    id_column: str,
    order_by: str,
    max_id: Column,
    condition: str = "true",
) -> DataFrame:
    """Add `id_column` with consecutive ids starting after `max_id`, ordered by the unique column `order_by`.

    Rows that don't match `condition` get null and do not consume an id.
    """
    numbered = with_running_aggregates(
        df, [], [order_by], {id_column: preceding.count(condition)}
    )
    return numbered.withColumn(
        id_column, max_id + expr(f"if({condition}, {id_column} + 1, NULL)")
    )
