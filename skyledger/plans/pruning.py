"""Data skipping for key lookups in tables that are stored sorted by that key."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.plans.joins import semi_join

MAX_LISTED_KEYS = 1024

# Parquet skips pages using the min and max of an IN list, so the keys are split into many short lists.
_NUM_KEY_LISTS = 64


class BatchKeys:
    """The distinct values of an integer key expression in a batch."""

    def __init__(self, batch_df: DataFrame, key_expression: str):
        self._keys = batch_df.selectExpr(f"{key_expression} AS key").where(
            "key IS NOT NULL"
        )
        self._listed = sorted(
            row.key
            for row in self._keys.distinct().limit(MAX_LISTED_KEYS + 1).collect()
        )

    def pick(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows of `df` whose `column` matches one of the batch's keys.

        A small key set is pushed down to the scan, which skips non-matching row groups and pages. A large one
        touches most pages anyway, so `df` is filtered to the min/max key range and then semi-joined to the keys.
        """
        if len(self._listed) > MAX_LISTED_KEYS:
            bounds = (
                self._keys.selectExpr(f"{aggregate}(key)").scalar()
                for aggregate in ("min", "max")
            )
            return semi_join(
                df.where(col(column).between(*bounds)), column, self._keys, "key"
            )
        key_chunks = batched(
            (f"{key}L" for key in self._listed), len(self._listed) // _NUM_KEY_LISTS + 1
        )
        return df.where(
            " OR ".join(f"{column} IN ({', '.join(chunk)})" for chunk in key_chunks)
            or "false"
        )
