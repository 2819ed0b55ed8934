"""Skew-resistant ordered window calculations per key.

A window partitioned by machine sends all of a machine's rows to a single task. `Series` first
samples the rows and range-partitions only the skewed keys into slices of roughly equal size. A
running calculation is then a window over each slice, combined with the carry-over from the key's
preceding slices. Slice boundaries use all ordering columns, so even rows with the same timestamp
can be split.

Sampling only affects the boundaries, never the results. There are at most about MAX_SLICES
boundaries regardless of input size, which bounds everything collected or broadcast here. With no
skewed keys, the plan is a plain window.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from millwright.session import parallelism

SLICES_PER_TASK = 4
MAX_SLICES = 100_000
SAMPLES_PER_SLICE = 32
MIN_SLICE_ROWS_SETTING = "spark.millwright.minSliceRows"
MIN_SLICE_ROWS = 10_000

_SLICE_COLUMN = "_slice"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}


@dataclass(frozen=True, eq=False)
class Series:
    """Rows sorted by `order` within each `key`, with no ties. Calculations return a new series with added columns.

    `is_heavy` matches the rows of the skewed keys that were sliced, and is None if there are none.
    `slice_count` is the total number of slices across those keys.
    """

    sliced: DataFrame
    key: str
    order: tuple[str, ...]
    is_heavy: Column | None = None
    slice_count: int = 0
    descending: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        min_slice_rows: int = MIN_SLICE_ROWS,
    ) -> "Series":
        """Build a series from `df`, slicing any skewed keys. `key` must be an integer or string column.

        The input is counted and sampled here and read again later, so it should be stored or staged.
        """
        boundaries = _sample_slice_boundaries(
            df.select(key, *order), key, order, min_slice_rows
        )
        if not boundaries:
            return cls(df, key, tuple(order))
        skewed_keys = {boundary.get(key) for boundary in boundaries}
        in_skewed_keys = col(key).isin(sorted(skewed_keys - {None}))
        is_heavy = (
            in_skewed_keys | isnull(key) if None in skewed_keys else in_skewed_keys
        )
        return cls(
            _with_slice(df, [key, *order], boundaries, is_heavy),
            key,
            tuple(order),
            is_heavy,
            len(boundaries),
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a single slice."""
        partition_cols = (
            [self.key] if self.is_heavy is None else [self.key, _SLICE_COLUMN]
        )
        return Window.partitionBy(*partition_cols).orderBy(
            *map(self._direction, self.order)
        )

    @property
    def so_far(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, 0)

    @property
    def before(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def whole_slice(self) -> WindowSpec:
        return self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def reversed(self) -> "Series":
        return replace(self, descending=not self.descending)

    def where(self, condition: Column | str) -> "Series":
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **columns: Column) -> "Series":
        return replace(self, sliced=self.sliced.withColumns(columns))

    def drop(self, *names: str) -> "Series":
        return replace(self, sliced=self.sliced.drop(*names))

    def running_sum(self, **values: Column) -> "Series":
        """Add the cumulative sum of each value, including the current row. Values must not be null."""
        slice_aggs = {f"_{name}": F.sum(value) for name, value in values.items()}
        sums = {
            name: F.sum(value).over(self.so_far) + zeroifnull(f"_{name}")
            for name, value in values.items()
        }
        return (
            self.carry(
                slice_aggs, partial(_aggregate_preceding_slices, F.sum, slice_aggs)
            )
            .with_columns(**sums)
            .drop(*slice_aggs)
        )

    def greatest_before(self, **values: Column) -> "Series":
        """Add the maximum of each value over the preceding rows."""
        slice_aggs = {f"_{name}": F.max(value) for name, value in values.items()}
        max_cols = {
            name: greatest(F.max(value).over(self.before), f"_{name}")
            for name, value in values.items()
        }
        return (
            self.carry(
                slice_aggs, partial(_aggregate_preceding_slices, F.max, slice_aggs)
            )
            .with_columns(**max_cols)
            .drop(*slice_aggs)
        )

    def previous(self, **values: Column) -> "Series":
        """Add the last non-null value of each expression over the preceding rows."""
        last = partial(F.last, ignorenulls=True)
        slice_aggs = {f"_{name}": self.final(value) for name, value in values.items()}
        prev_cols = {
            name: coalesce(last(value).over(self.before), f"_{name}")
            for name, value in values.items()
        }
        return (
            self.carry(
                slice_aggs, partial(_aggregate_preceding_slices, last, slice_aggs)
            )
            .with_columns(**prev_cols)
            .drop(*slice_aggs)
        )

    def overall(self, **aggregates: Column) -> "Series":
        """Add each aggregate, computed over all rows with the same key."""
        values = {
            name: aggregate.over(self.whole_slice)
            for name, aggregate in aggregates.items()
        }
        if self.is_heavy is None:
            return self.with_columns(**values)
        key_aggs = {f"_{name}": aggregate for name, aggregate in aggregates.items()}
        totals = self._summarise(
            self.key,
            {
                **key_aggs,
                _SLICE_COLUMN: sequence(F.min(_SLICE_COLUMN), F.max(_SLICE_COLUMN)),
            },
        )
        values = {name: coalesce(f"_{name}", value) for name, value in values.items()}
        return (
            self._attach(totals.withColumn(_SLICE_COLUMN, explode(_SLICE_COLUMN)))
            .with_columns(**values)
            .drop(*key_aggs)
        )

    def final(self, value: Column) -> Column:
        """Return an aggregate expression for the last non-null `value` in a slice."""
        last_by = min_by if self.descending else max_by
        return last_by(value, when(value.isNotNull(), struct(*self.order)))

    def carry(
        self,
        slice_aggs: Mapping[str, Column],
        propagate: Callable[["Series"], "Series"],
    ) -> "Series":
        """Add the carry-over from each key's preceding slices, in columns that are null for unsliced keys.

        Each slice is aggregated with `slice_aggs`. `propagate` receives the results as a series with
        one row per slice, and replaces each aggregate with the value carried into that slice.
        """
        if self.is_heavy is None:
            return self.with_columns(**dict.fromkeys(slice_aggs, lit(None)))
        # Grouping by the join key alone lets Spark eliminate the join when its columns are unused.
        slices = self._summarise(
            _SLICE_COLUMN, {self.key: any_value(self.key), **slice_aggs}
        )
        return self._attach(
            propagate(
                replace(self, sliced=slices, order=(_SLICE_COLUMN,), is_heavy=None)
            ).sliced
        )

    def _summarise(self, group_col: str, aggregates: Mapping[str, Column]) -> DataFrame:
        skewed_rows = self.sliced.where(self.is_heavy)
        return skewed_rows.groupBy(group_col).agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )

    def _attach(self, summaries: DataFrame) -> "Series":
        """Left-join `summaries`. With at most one row per slice of a skewed key, it is small enough to broadcast."""
        return replace(
            self,
            sliced=self.sliced.join(
                broadcast(summaries.drop(self.key)), _SLICE_COLUMN, "left"
            ),
        )

    def _direction(self, name: str) -> Column:
        return desc(name) if self.descending else asc(name)


def _aggregate_preceding_slices(
    aggregate: Callable[[str], Column], names: Iterable[str], slices: Series
) -> Series:
    return slices.with_columns(
        **{name: aggregate(name).over(slices.before) for name in names}
    )


def _sample_slice_boundaries(
    sort_keys: DataFrame, key: str, order: Sequence[str], min_slice_rows: int
) -> list[dict]:
    """Return the lower boundary of each slice, in ascending order. Only skewed keys get boundaries.

    A skewed key's first boundary contains only the key. Nulls sort first, so it precedes all of the key's rows.
    """
    spark = sort_keys.sparkSession
    row_count = sort_keys.count()
    target_slices = min(parallelism(spark) * SLICES_PER_TASK, MAX_SLICES)
    rows_per_slice = max(
        math.ceil(row_count / target_slices),
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(min_slice_rows))),
    )
    if row_count <= rows_per_slice:
        return []
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    boundaries = (
        sort_keys.sample(stride / rows_per_slice, seed=0)
        .withColumn("_rank", row_number().over(Window.partitionBy(key).orderBy(*order)))
        .where(col("_rank") % stride == 0)
        .agg(
            to_json(
                sort_array(collect_list(struct(*sort_keys.columns))),
                _LOSSLESS_JSON_OPTIONS,
            )
        )
    )
    by_key = groupby(
        json.loads(boundaries.first()[0]), lambda boundary: boundary.get(key)
    )
    return [
        boundary
        for value, key_boundaries in by_key
        for boundary in ({key: value}, *key_boundaries)
    ]


def _with_slice(
    df: DataFrame, sort_cols: list[str], boundaries: list[dict], is_heavy: Column
) -> DataFrame:
    """Add the slice id: the number of boundaries at or before the row for skewed keys, and 0 otherwise.

    The binary search is a single fold over its step sizes. Unrolling it would make optimiser time
    exponential in the number of steps.
    """
    boundary_array = from_json(
        lit(json.dumps(boundaries)),
        ArrayType(df.select(sort_cols).schema),
        _LOSSLESS_JSON_OPTIONS,
    )
    steps = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            col("_position") >= get(boundary_array, index + step - 1), index + step
        ).otherwise(index)

    slice_id = when(isnotnull("_position"), F.aggregate(steps, lit(0), advance))
    with_position = df.withColumn("_position", when(is_heavy, struct(*sort_cols)))
    return with_position.withColumn(_SLICE_COLUMN, coalesce(slice_id, lit(0))).drop(
        "_position"
    )
