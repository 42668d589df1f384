"""Ranks and running aggregates over ordered groups of any size.

A window sorts each group in a single task, which does not scale to a hot shard. `scan`
range-partitions large groups into slices, evaluates the window on each slice independently, and
then combines it with the carry from the preceding slices. The result is identical to that of a
plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shardtide.functions.columns import ColumnOrName, as_column
from shardtide.operators.skew import (
    get_hot_group_threshold,
    materialize_if_needed,
    estimate_task_count,
)
from shardtide.options import require_at_least

_SLICES_PER_PARTITION = 128
# Caps the total boundaries across all groups, and so the size of both tables `scan` broadcasts.
_MAX_BOUNDARIES = 2**17 - 1
# Boundaries are sampled randomly, so aim for several in a group at the hot-group threshold.
_BOUNDARIES_PER_HOT_GROUP = 8


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's rows up to the current row.

    Attributes:
        within: Computes the aggregate over an ordered window.
        summary: Computes the partial aggregate of a whole slice, given each row's sort key.
        carried: Computes the carry from the preceding slices' summaries, over a window of slices.
        combine: Merges the slice-local value with the carry, which may be null.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum `value` up to and including the current row. `value` must not be null."""
    return RunningAggregate(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carried=lambda summary, slice_window: F.sum(summary).over(
            _preceding_frame(slice_window)
        ),
        combine=lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
    )


def running_count(condition: Column) -> RunningAggregate:
    """Count the rows that match `condition`, up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum non-null value up to and including the current row."""
    return RunningAggregate(
        within=lambda window: F.max(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.max(value),
        carried=lambda summary, slice_window: F.max(summary).over(
            _preceding_frame(slice_window)
        ),
        combine=F.greatest,
    )


def previous(value: ColumnOrName) -> RunningAggregate:
    """Lag `value` by one row. `value` must not be null; wrap nullable values in a struct."""
    return RunningAggregate(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        carried=lambda summary, slice_window: F.lag(summary).over(slice_window),
        combine=F.coalesce,
    )


def scan_in_one_task(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    **values: RunningAggregate,
) -> DataFrame:
    """Compute `scan` with a plain window, for groups that are known to be small."""
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumns(
        {name: aggregate.within(window) for name, aggregate in values.items()}
    )


def scan(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    **values: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each group's rows in ascending order.

    The group columns must not be null, and output names must not collide with existing columns.
    Ties in `order` are broken arbitrarily.
    """
    return _scan(rows, list(group), order, values).drop("_slice")


def scan_with_slices(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_col: str,
    **values: RunningAggregate,
) -> DataFrame:
    """Run `scan` and keep each row's slice id in `slice_col`.

    Grouping the result by keys that include the group and slice columns needs no shuffle.
    """
    return _scan(rows, list(group), order, values).withColumnRenamed(
        "_slice", slice_col
    )


def rank(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], rank_col: str
) -> DataFrame:
    """Number each group's rows from 1 in ascending order, in the bigint column `rank_col`."""
    return scan(rows, group, order, **{rank_col: running_sum(F.lit(1))})


def limit_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int | Column,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in the int column `rank_col`.

    Slices of a large group that start beyond the limit are pruned before the shuffle and sort.
    """
    require_at_least("limit", limit, 1)
    starts_within_limit = F.coalesce(F.col("_carried")[rank_col], F.lit(0)) < limit
    ranked = _scan(
        rows, list(group), order, {rank_col: running_sum(F.lit(1))}, starts_within_limit
    )
    top_rows = ranked.filter(F.col(rank_col) <= limit).drop("_slice")
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("int"))


def rank_distinct(
    rows: DataFrame, group: list[str], key: Column, rank_col: str
) -> DataFrame:
    """Deduplicate each group by `key`, number the rows like `rank` and sort within partitions.

    Full rows are shuffled once and never materialized. Two additional passes read only the keys.
    """
    keyed = rows.withColumn("_key", key)
    slice_key = [*group, "_slice"]
    keys = keyed.select(*group, "_key")
    boundaries = sample_slice_boundaries(keys, group, ["_key"])
    sliced_keys = assign_slices(
        keys, boundaries, ["_key"], "_slice", "inner"
    ).distinct()
    carries = _compute_slice_carries(
        sliced_keys, group, F.col("_key"), {rank_col: running_sum(F.lit(1))}
    )
    window = Window.partitionBy(*slice_key).orderBy("_key")
    rank_offset = F.coalesce(F.col("_carried")[rank_col], F.lit(0))
    return (
        assign_slices(keyed, boundaries, ["_key"], "_slice")
        .withColumns(
            {rank_col: F.dense_rank().over(window), "_last": F.lag("_key").over(window)}
        )
        .filter(~F.col("_key").eqNullSafe(F.col("_last")))
        .join(F.broadcast(carries), slice_key, "left")
        .sortWithinPartitions(*slice_key, "_key")
        .select(*rows.columns, (rank_offset + F.col(rank_col)).alias(rank_col))
    )


def _scan(
    rows: DataFrame,
    group: list[str],
    order: Sequence[ColumnOrName],
    values: Mapping[str, RunningAggregate],
    slice_filter: Column | None = None,
) -> DataFrame:
    rows = materialize_if_needed(rows)
    tasks = estimate_task_count(rows)
    boundaries = sample_slice_boundaries(rows, group, order, tasks)
    sliced = assign_slices(rows, boundaries, order, "_slice", tasks=tasks)
    split_groups = assign_slices(rows, boundaries, order, "_slice", "inner", tasks)
    carries = F.broadcast(
        _compute_slice_carries(split_groups, group, _position(order), values)
    )
    slice_key = [*group, "_slice"]

    def scan_slices(df: DataFrame) -> DataFrame:
        return scan_in_one_task(
            df.repartition(tasks, *slice_key), slice_key, order, **values
        )

    if slice_filter is None:
        scanned = scan_slices(sliced).join(carries, slice_key, "left")
    else:
        scanned = scan_slices(
            sliced.join(carries, slice_key, "left").filter(slice_filter)
        )
    combined_cols = (
        aggregate.combine(F.col(name), F.col("_carried")[name]).alias(name)
        for name, aggregate in values.items()
    )
    return scanned.select(*rows.columns, *combined_cols, "_slice")


def _compute_slice_carries(
    sliced: DataFrame,
    group: list[str],
    sort_key: Column,
    values: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row per slice, with the carry from the preceding slices in `_carried`."""
    summaries = sliced.groupBy(*group, "_slice").agg(
        *(aggregate.summary(sort_key).alias(name) for name, aggregate in values.items())
    )
    slice_window = Window.partitionBy(*group).orderBy("_slice")
    carry_cols = (
        aggregate.carried(F.col(name), slice_window).alias(name)
        for name, aggregate in values.items()
    )
    return summaries.select(*group, "_slice", F.struct(*carry_cols).alias("_carried"))


def _position(order: Sequence[ColumnOrName]) -> Column:
    return F.struct(
        *(as_column(column).alias(f"_{index}") for index, column in enumerate(order))
    )


def _get_max_boundaries(rows: DataFrame, tasks: int) -> int:
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        _SLICES_PER_PARTITION * max(shuffle_partitions, tasks) - 1, _MAX_BOUNDARIES
    )


def sample_slice_boundaries(
    rows: DataFrame, group: list[str], order: Sequence[ColumnOrName], tasks: int = 1
) -> DataFrame:
    """Sample slice boundaries for each large group into the sorted array `_cuts`.

    The number of boundaries is proportional to group size and capped across all groups. Sampling
    the rows with the lowest hashes takes a single pass and is deterministic across recomputations
    and input orderings. Setting `tasks` above the shuffle partition count allows more boundaries.
    """
    rows_per_boundary = max(
        get_hot_group_threshold(rows) // _BOUNDARIES_PER_HOT_GROUP, 2
    )
    return (
        rows.select(*group, _position(order).alias("_cut"))
        .withColumn("_draw", F.shiftrightunsigned(F.xxhash64(*group, "_cut"), 1))
        .filter(F.col("_draw") < 2**63 // rows_per_boundary)
        .orderBy("_draw", *group, "_cut")
        .limit(_get_max_boundaries(rows, tasks))
        .groupBy(*group)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
    )


def assign_slices(
    rows: DataFrame,
    boundaries: DataFrame,
    order: Sequence[ColumnOrName],
    slice_col: str,
    how: str = "left",
    tasks: int = 1,
) -> DataFrame:
    """Add a slice id that increases with `order`, using `boundaries` sampled with the same `tasks`.

    Groups without boundaries get a null slice id, or are dropped with `how="inner"`.
    """
    # Binary search for the number of boundaries at or below the row, one step per bit. The loop is
    # unrolled so it runs as generated code, which reads the broadcast array without copying it.
    sliced = rows.join(F.broadcast(boundaries), boundaries.columns[:-1], how)
    has_boundaries = F.col("_cuts").isNotNull()
    sliced = sliced.withColumns(
        {
            "_position": F.when(has_boundaries, _position(order)),
            slice_col: F.when(has_boundaries, 0),
        }
    )
    step_exprs, index_col = [], slice_col
    for bit in reversed(range(_get_max_boundaries(rows, tasks).bit_length())):
        candidate = f"{index_col} + {2**bit}"
        step_exprs.append(
            f"if(get(_cuts, {candidate} - 1) <= _position, {candidate}, {index_col}) _step{bit}"
        )
        index_col = f"_step{bit}"
    # The generator blocks predicate pushdown. Otherwise a filter on the slice id would be pushed
    # through the search steps, tripling in size at each one.
    slice_id = F.explode_outer(F.array(index_col)).alias(slice_col)
    return sliced.selectExpr("*", *step_exprs).select(*rows.columns, slice_id)
