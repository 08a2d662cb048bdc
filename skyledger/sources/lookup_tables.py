"""Tables laid out for index-like point lookups on a single column.

Rows are partitioned by a hash of the column and sorted within each partition. A lookup prunes to one partition,
then uses Parquet statistics to skip pages that cannot contain the value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from skyledger.sources.store import Version

NUM_BUCKETS = 16
BUCKET_COLUMN = "lookup_bucket"


def write_for_lookup(version: Version, name: str, df: DataFrame, column: str) -> None:
    """Write a table for lookups by `column`. Range partitioning keeps files balanced even with skewed keys."""
    sort_cols = [BUCKET_COLUMN, column, "id"]
    partitioned_df = df.withColumn(
        BUCKET_COLUMN, _hash_bucket(col(column))
    ).repartitionByRange(*sort_cols)
    version.write(
        name,
        partitioned_df.sortWithinPartitions(*sort_cols),
        partition_by=BUCKET_COLUMN,
    )


def lookup_by_value(df: DataFrame, column: str, value: str | int) -> DataFrame:
    """Return the rows where `column` equals `value` in a table written by `write_for_lookup`."""
    lookup_key = lit(value).cast(df.schema[column].dataType)
    return df.where(
        (col(BUCKET_COLUMN) == _hash_bucket(lookup_key)) & (col(column) == lookup_key)
    ).drop(BUCKET_COLUMN)


def _hash_bucket(value: Column) -> Column:
    return pmod(xxhash64(value), NUM_BUCKETS)
