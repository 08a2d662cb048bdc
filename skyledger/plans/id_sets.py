"""Exact sets of bigint ids, stored as sparse bitmaps that are cheap to shuffle and broadcast.

A bitmap has one row per non-empty `word` of 64 consecutive ids, with one bit of `mask` per id. Any other columns
are grouping keys, so one DataFrame can hold several bitmaps. Widely spaced ids take one row each.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions import exprs
from skyledger.plans.joins import MAX_BROADCAST_ROWS, lookup_join, with_join_hint
from skyledger.plans.scratch import materialize

# Number of bitmap words that take as much space in a broadcast as one extra row.
_WORDS_PER_ROW = 8


def build_id_bitmaps(df: DataFrame, key: str, *group_columns: str) -> DataFrame:
    """Build a bitmap of the non-null values of `key` for each combination of `group_columns`."""
    return build_id_bitmaps_with_counts(df, key, *group_columns).drop("n_rows")


def build_id_bitmaps_with_counts(
    df: DataFrame, key: str, *group_columns: str
) -> DataFrame:
    """Build the same bitmaps as `build_id_bitmaps`, with the input row count per word as `n_rows`."""
    grouped_by_word = df.where(f"{key} IS NOT NULL").groupBy(
        *exprs(*group_columns, f"shiftright(bigint({key}), 6) AS word")
    )
    return grouped_by_word.agg(
        *exprs(f"bit_or({_bit_mask_sql(key)}) AS mask", "count(*) AS n_rows")
    )


def find_duplicate_candidates(bitmaps_with_counts: DataFrame) -> DataFrame:
    """Filter the output of `build_id_bitmaps_with_counts` to the words that contain at least one duplicate id."""
    return bitmaps_with_counts.where("n_rows > bit_count(mask)").drop("n_rows")


def difference(ids: DataFrame, other_ids: DataFrame) -> DataFrame:
    """Subtract from each bitmap in `ids` the bitmap with the same grouping keys in `other_ids`."""
    combined_bitmaps = ids.selectExpr("*", "0L AS other").unionByName(
        other_ids.selectExpr("* EXCEPT (mask)", "0L AS mask", "mask AS other")
    )
    remaining_mask = expr("bit_or(mask) & ~bit_or(other) AS mask")
    return (
        combined_bitmaps.groupBy(*ids.drop("mask").columns)
        .agg(remaining_mask)
        .where("mask <> 0")
    )


class IdFilter:
    """Filters rows against materialized id bitmaps. Rows are shuffled only if the bitmaps are too large to broadcast."""

    def __init__(self, ids: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS):
        group_columns = ids.drop("word", "mask").columns
        masks_by_word = expr(
            "map_from_entries(collect_list(struct(tinyint(word & 63), mask))) AS _masks"
        )
        blocks = materialize(
            ids.groupBy(*exprs(*group_columns, "shiftright(word, 6) AS _block")).agg(
                masks_by_word
            )
        )
        (effective_row_count,) = blocks.selectExpr(
            f"count(*) + coalesce(sum(size(_masks)), 0) div {_WORDS_PER_ROW}"
        ).first()
        self.is_empty = not effective_row_count
        self._blocks = with_join_hint(blocks, effective_row_count, max_broadcast_rows)
        self._keys = [*group_columns, "_block"]

    def inside(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` is in their group's bitmap."""
        if self.is_empty:
            return df.limit(0)
        return (
            self._beside(df, key, "inner").where(_is_member_sql(key)).select(df.columns)
        )

    def outside(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` is null or not in their group's bitmap."""
        if self.is_empty:
            return df
        return (
            self._beside(df, key, "left")
            .where(f"({_is_member_sql(key)}) IS NOT TRUE")
            .select(df.columns)
        )

    def _beside(self, df: DataFrame, key: str, how: str) -> DataFrame:
        keyed_df = df.selectExpr("*", f"shiftright(bigint({key}), 12) AS _block")
        return lookup_join(keyed_df, self._blocks, *self._keys, how=how)


def _bit_mask_sql(key: str) -> str:
    return f"shiftleft(1L, int({key} & 63))"


def _is_member_sql(key: str) -> str:
    return f"(try_element_at(_masks, tinyint(shiftright({key}, 6) & 63)) & {_bit_mask_sql(key)}) <> 0"
