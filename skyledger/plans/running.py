"""Skew-tolerant running aggregates over ordered groups of any size.

A window function sorts each group in a single task, so one hot passenger or flight key can stall a whole job.
`with_running_aggregates` produces the same results without that bottleneck:

1. A bounded sample identifies the skewed groups and the boundaries for range-partitioning them into slices.
2. A regular window function runs within each slice. Groups without skew are not split.
3. Each slice is aggregated to one row, and its offset from the other slices is merged in with a broadcast join.

The slice boundaries affect only how the work is distributed, never the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from skyledger.functions import exprs, evaluate_once, quoted
from skyledger.plans.scratch import materialize
from skyledger.plans.sizes import largest_input_bytes, get_target_parallelism

# Groups are split only if an input exceeds this size. The default is about a million rows, or one second of sorting.
SPLIT_BYTES_SETTING = "spark.skyledger.splitAboveBytes"
DEFAULT_SPLIT_BYTES = 8 * 2**20

SLICES_PER_TASK = 8
MAX_SLICES = 16384
SAMPLES_PER_SLICE = 16

_AGGREGATES = {
    "sum": "sum({})",
    "min": "min({})",
    "max": "max({})",
    "nearest": "last({}, true)",
}
_MERGES = {
    "sum": "{near} + coalesce({far}, 0)",
    "min": "least({near}, {far})",
    "max": "greatest({near}, {far})",
    "nearest": "coalesce({near}, {far})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression `value` over the rows preceding or following the current row."""

    kind: str
    value: str
    direction: str

    def over(self, value: str, by: Sequence[str], order_by: Sequence[str]) -> str:
        """Return the SQL window expression that applies this aggregate to `value`."""
        partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
        sort_order = ", ".join(f"{column} {self.direction}" for column in order_by)
        frame_clause = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window_sql = f"{_AGGREGATES[self.kind].format(value)} OVER ({partition_clause} ORDER BY {sort_order} {frame_clause})"
        return f"coalesce({window_sql}, 0)" if self.kind == "sum" else window_sql

    def of_slice(self, order_by: Sequence[str]) -> str:
        """Return the SQL for a slice's partial aggregate, which is carried over to subsequent slices."""
        if self.kind != "nearest":
            return _AGGREGATES[self.kind].format(self.value)
        function_name = "max_by" if self.direction == "ASC" else "min_by"
        return f"{function_name}({self.value}, struct({', '.join(order_by)})) FILTER (WHERE ({self.value}) IS NOT NULL)"


@dataclass(frozen=True)
class WindowFrame:
    """A window frame of the rows strictly before, or strictly after, the current row. Aggregates ignore nulls."""

    direction: str

    def sum(self, value: str) -> RunningAggregate:
        """Sum `value` over the frame, defaulting to 0 if there are no values."""
        return RunningAggregate("sum", value, self.direction)

    def count(self, condition: str = "true") -> RunningAggregate:
        """Count the rows in the frame that satisfy `condition`."""
        return self.sum(f"if({condition}, 1, 0)")

    def min(self, value: str) -> RunningAggregate:
        """Take the minimum of `value` over the frame."""
        return RunningAggregate("min", value, self.direction)

    def max(self, value: str) -> RunningAggregate:
        """Take the maximum of `value` over the frame."""
        return RunningAggregate("max", value, self.direction)

    def nearest(self, value: str) -> RunningAggregate:
        """Take the non-null `value` in the frame that is closest to the current row."""
        return RunningAggregate("nearest", value, self.direction)


preceding = WindowFrame("ASC")
following = WindowFrame("DESC")


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
    rescan: bool = False,
) -> DataFrame:
    """Add a column for each running aggregate, partitioned by `by` and sorted by `order_by` in ascending order.

    `order_by` must be unique within each group. A step may reference columns added by earlier steps, and
    all steps share one shuffle. Large inputs are read more than once, so they are materialized first unless
    `rescan` indicates that they are cheap to recompute.
    """
    if not rescan and _is_large(df, by):
        df = materialize(df)
    if _is_large(df, by) and (slice_plan := _plan_slices(df, by, order_by)):
        return _run_in_slices(df, by, order_by, steps, slice_plan)
    for step in steps:
        df = _add_windows(df, by, order_by, step)
    return df


def with_row_numbers(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    *,
    rescan: bool = False,
) -> DataFrame:
    """Add consecutive 1-based row numbers sorted by `order_by`, either globally or partitioned by `by`."""
    return with_running_aggregates(
        df, by, order_by, {name: preceding.count()}, rescan=rescan
    ).withColumn(name, expr(f"{name} + 1"))


@dataclass(frozen=True)
class _SlicePlan:
    """SQL for the skewed-group predicate (`is_hot`) and sort key (`place`), and the sorted boundaries as JSON (`cuts`)."""

    is_hot: str
    place: str
    place_type: str
    cuts: list[str]

    def number(self, df: DataFrame) -> DataFrame:
        """Add `_slice`: the number of boundaries at or before the row if its group is skewed, and 0 otherwise.

        The binary search is unrolled level by level because Spark has no code generation for loops over arrays.
        """
        sort_key = f"if({self.is_hot}, CAST({self.place} AS {self.place_type}), NULL)"
        df = df.selectExpr("*", evaluate_once(sort_key, "_place"), "0 AS _slice")
        for level in reversed(range(len(self.cuts).bit_length())):
            midpoints = ",".join(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            midpoint = f"get(from_json({quoted(f'[{midpoints}]')}, 'array<{self.place_type}>'), _slice)"
            df = df.withColumn(
                "_slice", expr(f"2 * _slice + if({midpoint} <= _place, 1, 0)")
            )
        return df.drop("_place")


def _is_large(df: DataFrame, by: Sequence[str]) -> bool:
    """Return whether a group could overload one task. Without keys the input is one group, so the threshold is lower."""
    threshold_bytes = int(
        df.sparkSession.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_SPLIT_BYTES))
    )
    return largest_input_bytes(df) > (threshold_bytes if by else threshold_bytes // 4)


def _plan_slices(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> _SlicePlan | None:
    """Place a boundary wherever one group spans a whole slice of the sorted sample. Return None if no group does."""
    num_slices = min(
        SLICES_PER_TASK * get_target_parallelism(df.sparkSession), MAX_SLICES
    )
    row_count = max(df.count(), 1)
    sample_size = min(num_slices * SAMPLES_PER_SLICE, row_count)
    stride = max(sample_size // num_slices, 2)
    group_hash = f"xxhash64({', '.join(by)})" if by else "0L"
    sort_key = f"struct({group_hash} AS _group, {', '.join(order_by)})"
    sample_df = df.selectExpr(f"{sort_key} AS place").sample(
        sample_size / row_count, seed=0
    )
    is_boundary = f"i % {stride} = 0 AND get(places, i - {stride})._group = p._group"
    skewed_groups, boundaries = (
        sample_df.selectExpr("sort_array(collect_list(place)) AS places")
        .selectExpr(
            f"slice(filter(places, (p, i) -> {is_boundary}), 1, {num_slices}) AS cuts"
        )
        .selectExpr(
            "array_distinct(cuts._group)", "transform(cuts, cut -> to_json(cut))"
        )
        .first()
    )
    is_skewed = f"{group_hash} IN ({', '.join(map(str, skewed_groups))})"
    return (
        _SlicePlan(is_skewed, sort_key, sample_df.dtypes[0][1], boundaries)
        if boundaries
        else None
    )


def _run_in_slices(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[Mapping[str, RunningAggregate]],
    slice_plan: _SlicePlan,
) -> DataFrame:
    slice_keys = [*by, "_slice"]
    df = slice_plan.number(df)
    skewed_df = df.where(slice_plan.is_hot)
    df = df.repartition(*slice_keys)
    for step in steps:
        offsets = materialize(_compute_slice_offsets(skewed_df, by, order_by, step))
        df = _merge_slice_offsets(
            _add_windows(df, slice_keys, order_by, step), offsets, slice_keys, step
        )
        skewed_df = _merge_slice_offsets(
            _add_windows(
                skewed_df.repartition(*slice_keys), slice_keys, order_by, step
            ),
            offsets,
            slice_keys,
            step,
        )
    return df.drop("_slice")


def _add_windows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    step: Mapping[str, RunningAggregate],
) -> DataFrame:
    window_exprs = [
        f"{aggregate.over(aggregate.value, by, order_by)} AS {name}"
        for name, aggregate in step.items()
    ]
    return df.selectExpr("*", *window_exprs)


def _compute_slice_offsets(
    skewed_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    step: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one offset row per slice of a skewed group: at most one per boundary plus one per group, or 2 * MAX_SLICES."""
    slice_keys = [*by, "_slice"]
    partial_aggregates = [
        f"{aggregate.of_slice(order_by)} AS {name}" for name, aggregate in step.items()
    ]
    offset_exprs = [
        f"{aggregate.over(name, by, ['_slice'])} AS {name}"
        for name, aggregate in step.items()
    ]
    return (
        skewed_df.groupBy(*slice_keys)
        .agg(*exprs(*partial_aggregates))
        .selectExpr(f"struct({', '.join(slice_keys + offset_exprs)}) AS _far")
    )


def _merge_slice_offsets(
    df: DataFrame,
    offsets: DataFrame,
    slice_keys: Sequence[str],
    step: Mapping[str, RunningAggregate],
) -> DataFrame:
    join_condition = expr(" AND ".join(f"{key} <=> _far.{key}" for key in slice_keys))
    merged_columns = {
        name: expr(_MERGES[step[name].kind].format(near=name, far=f"_far.{name}"))
        for name in step
    }
    return (
        df.join(broadcast(offsets), join_condition, "left")
        .withColumns(merged_columns)
        .drop("_far")
    )
