"""Equi-joins that stay parallel when the join key is skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from skyledger.functions import exprs
from skyledger.plans.sizes import get_target_parallelism

TILE_SIDE = 1000

# Up to this row count, a table with a few numeric columns stays within tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. That fails when a side was just aggregated or joined on
    the same key. Joining on an equivalent expression instead of the bare column gives the join its own shuffles.
    A lookup table that Spark considers small enough is still broadcast. The expression prevents Spark from
    inferring that null keys never match, so they are filtered explicitly.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    df = df.where(keys_not_null) if how in ("inner", "left_semi") else df
    lookup_df = lookup_df.where(keys_not_null)
    key_aliases = {key: f"_{key}_in_table" for key in keys}
    join_condition = " AND ".join(
        f"{_optimizer_barrier_sql(key)} = {_optimizer_barrier_sql(alias)}"
        for key, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, column: str, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose `column` matches a `key` in `keys_df`. With few keys, `df` is not shuffled."""
    return lookup_join(
        df, keys_df.selectExpr(f"{key} AS {column}").distinct(), column, how="left_semi"
    )


def with_join_hint(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `max_rows`, and a sort-merge join hint otherwise.

    Use this where Spark's size estimates are unreliable. Spark ignores the rows added by `explode` and
    overestimates join output, so without a hint it may needlessly shuffle the large side, or even broadcast it.
    """
    return broadcast(df) if row_count <= max_rows else df.hint("merge")


def _optimizer_barrier_sql(column: str) -> str:
    return f"greatest({column}, {column})"


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, *, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Inner join with salting on both sides, for many-to-many joins whose output is far larger than their inputs.

    AQE detects skew from input sizes, so it misses output skew. Each key's matches are split into a grid of
    tiles with about `tile_side` rows from each side, and the tiles are distributed across all tasks.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").unionByName(
        right.selectExpr(key, "false AS is_left")
    )
    grid_sizes = (
        tagged_keys.groupBy(key)
        .agg(
            *exprs(
                f"ceil(count_if(is_left) / {tile_side}) AS _rows",
                f"ceil(count_if(NOT is_left) / {tile_side}) AS _columns",
            )
        )
        .where("_rows > 0 AND _columns > 0")
    )
    tile_keys = [key, "_row", "_column"]

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        salted_df = lookup_join(df, grid_sizes, key, how="inner").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), {salt_column}s) AS {salt_column}",
            f"explode(sequence(0, {replica_column}s - 1)) AS {replica_column}",
        )
        return salted_df.repartition(
            get_target_parallelism(df.sparkSession), *tile_keys
        )

    return (
        salt_and_replicate(left, "_row", "_column")
        .join(salt_and_replicate(right, "_column", "_row"), tile_keys)
        .drop("_row", "_column")
    )
