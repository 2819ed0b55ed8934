"""Sliding-window aggregates per key, in linear time and without a range join.

Time is divided into blocks of one period each. The trailing period before any second is then a
suffix (tail) of the previous block plus a prefix (head) of the current one, and both are running
aggregates. Nothing is subtracted, so an extreme value only affects the periods that contain it.

Events are normally windowed directly, after one shuffle by key and span of blocks. For skewed keys
and probe lookups, events are first pre-aggregated to one row per key and second, so a window
partition has at most three rows per second of a block, regardless of how many events a key has.
The results are joined back on key and second, with salting for skewed seconds.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    regr_sxx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from millwright.operators.joins import lookup_join, union_by_name
from millwright.operators.spans import (
    SPAN_COLUMN,
    find_skewed_keys,
    partition_by_span,
    sample_for_tasks,
)

SECOND_COLUMN = "second"
BLOCKS_PER_SPAN = 4


class WindowAggregate(NamedTuple):
    """A per-event `value`, an `aggregate` that also combines partial results, and a `merge` for two such results.

    `running` overrides the aggregate over a window, when that needs a different expression.
    `single` converts one value to a partial result, when that differs from the value itself.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    running: Callable[[Column, WindowSpec], Column] | None = None
    single: Callable[[Column], Column] | None = None

    def of_event(self) -> Column:
        return self.single(self.value) if self.single else self.value

    def over(self, values: Column, window: WindowSpec) -> Column:
        return (
            self.running(values, window)
            if self.running
            else self.aggregate(values).over(window)
        )


def sum_of(value: Column) -> WindowAggregate:
    """Build an aggregate that sums the non-null values, returning 0 if there are none."""
    return WindowAggregate(
        value, F.sum, lambda head, tail: coalesce(head, lit(0)) + coalesce(tail, lit(0))
    )


def count_of(condition: Column) -> WindowAggregate:
    return sum_of(condition.cast("bigint"))


def min_of(value: Column) -> WindowAggregate:
    return WindowAggregate(value, F.min, least)


def moments_of(value: Column) -> WindowAggregate:
    """Build an aggregate for the `count`, `mean` and sum of squared deviations (`squares`) of non-null values.

    Intended for `with_trailing_aggregates`. Running sums are centred on the first second they include,
    to avoid catastrophic cancellation with large values.
    """

    def moments_struct(count: Column, mean: Column, squares: Column) -> Column:
        return struct(
            zeroifnull(count).alias("count"),
            mean.alias("mean"),
            zeroifnull(squares).alias("squares"),
        )

    def running(moments: Column, window: WindowSpec) -> Column:
        centre = first(moments["mean"], ignorenulls=True).over(
            window.rangeBetween(Window.unboundedPreceding, 0)
        )
        offset = moments["mean"] - centre
        terms = [
            moments["count"],
            moments["count"] * offset,
            moments["squares"] + moments["count"] * offset * offset,
        ]
        count, offset_sum, squares = (F.sum(term).over(window) for term in terms)
        return moments_struct(
            count,
            centre + offset_sum / count,
            squares - offset_sum * offset_sum / count,
        )

    def merge(head: Column, tail: Column) -> Column:
        count = head["count"] + tail["count"]
        delta = tail["mean"] - head["mean"]
        mean_shift = try_divide(delta * tail["count"], count)
        between_squares = zeroifnull(delta * mean_shift * head["count"])
        mean = coalesce(head["mean"] + mean_shift, head["mean"], tail["mean"])
        return moments_struct(
            count, mean, head["squares"] + tail["squares"] + between_squares
        )

    def aggregate(column: Column) -> Column:
        return moments_struct(F.count(column), avg(column), regr_sxx(column, column))

    def single(column: Column) -> Column:
        return moments_struct(
            column.isNotNull().cast("bigint"), column.cast("double"), lit(0.0)
        )

    return WindowAggregate(value, aggregate, merge, running, single)


def with_trailing_aggregates(
    events: DataFrame, key: str, period: int, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Add to each event the aggregates of its key over the preceding `period` seconds, excluding its own second.

    `events` must have a non-null key and the integer column SECOND_COLUMN. Each row is replicated one
    block later, so that the head and tail fall in the same window partition.
    """
    row_count = events.count()
    span_length = BLOCKS_PER_SPAN * period
    skewed_keys = find_skewed_keys(
        sample_for_tasks(events, row_count), key, col(SECOND_COLUMN), span_length
    )
    is_skewed = col(key).isin(skewed_keys)
    is_head = col("_is_head")
    merged_cols = [
        agg.merge(col(f"_head_{name}"), col(f"_tail_{name}")).alias(name)
        for name, agg in aggregates.items()
    ]

    def with_block_totals(df: DataFrame, *keys: str) -> DataFrame:
        replicated = df.withColumn("_is_head", explode(lit([True, False])))
        return _compute_block_totals(
            replicated, keys, period, aggregates, shift=period, in_tails=~is_head
        ).where(is_head)

    partitioned = partition_by_span(
        events.where(~is_skewed),
        key,
        col(SECOND_COLUMN),
        span_length,
        period,
        row_count,
    )
    block_totals = with_block_totals(
        partitioned.withColumns(
            {name: agg.of_event() for name, agg in aggregates.items()}
        ),
        key,
        SPAN_COLUMN,
    )
    unskewed_result = block_totals.where(
        floor(col("_block") / BLOCKS_PER_SPAN) == col(SPAN_COLUMN)
    ).select(*events.columns, *merged_cols)
    if not skewed_keys:
        return unskewed_result
    skewed_events = events.where(is_skewed)
    per_second = with_block_totals(
        _aggregate_per_second(skewed_events, key, aggregates), key
    ).select(key, SECOND_COLUMN, *merged_cols)
    return unskewed_result.unionByName(
        lookup_join(
            skewed_events, per_second, [key, SECOND_COLUMN], struct("*"), "inner"
        )
    )


def trailing_totals_for_probes(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    period: int,
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Like `with_trailing_aggregates`, but add the aggregates to `probes`, which also has `key` and SECOND_COLUMN.

    Probes are the smaller side, so they are replicated instead: one block earlier, to look up their tails.
    """
    is_head = col("_is_head")
    per_second = _aggregate_per_second(events, key, aggregates).withColumn(
        "_is_head", lit(True)
    )
    probe_flags = {"_is_probe": lit(True), "_is_head": explode(lit([True, False]))}
    probe_keys = probes.select(key, SECOND_COLUMN).distinct().withColumns(probe_flags)
    block_totals = _compute_block_totals(
        union_by_name([per_second, probe_keys]),
        [key],
        period,
        aggregates,
        shift=-period,
        in_tails=is_head,
    )

    def merge_head_and_tail(name: str, agg: WindowAggregate) -> Column:
        head = when(is_head, col(f"_head_{name}"))
        tail = when(~is_head, col(f"_tail_{name}"))
        return agg.merge(agg.aggregate(head), agg.aggregate(tail)).alias(name)

    probe_totals = (
        block_totals.where("_is_probe")
        .groupBy(key, SECOND_COLUMN)
        .agg(*starmap(merge_head_and_tail, aggregates.items()))
    )
    return lookup_join(probes, probe_totals, [key, SECOND_COLUMN], struct("*"), "inner")


def _aggregate_per_second(
    events: DataFrame, key: str, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    agg_exprs = [
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    ]
    return events.groupBy(key, SECOND_COLUMN).agg(*agg_exprs)


def _compute_block_totals(
    df: DataFrame,
    keys: Sequence[str],
    period: int,
    aggregates: Mapping[str, WindowAggregate],
    shift: int,
    in_tails: Column,
) -> DataFrame:
    """Offset non-head rows by `shift` seconds, then add running aggregates within each block.

    Head aggregates cover head rows before the current second; tail aggregates cover `in_tails` rows at or after it.
    """
    shifted_second = expr(f"IF(_is_head, {SECOND_COLUMN}, {SECOND_COLUMN} + {shift})")
    block_window = Window.partitionBy(*keys, "_block")
    head_window = block_window.orderBy("_place").rangeBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = block_window.orderBy(desc("_place")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    result = df.withColumns(
        {"_place": shifted_second, "_block": floor(shifted_second / period)}
    )
    for side, condition, window in (
        ("head", col("_is_head"), head_window),
        ("tail", in_tails, tail_window),
    ):
        running_cols = {
            f"_{side}_{name}": agg.over(when(condition, col(name)), window)
            for name, agg in aggregates.items()
        }
        result = result.withColumns(running_cols)
    return result
