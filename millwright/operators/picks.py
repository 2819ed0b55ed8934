"""Deterministic top-N, first and last row selection per key.

Both the window and aggregate variants discard rows map-side before the shuffle, so even a key
with billions of duplicates sends only a few rows per task to its reducer.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, min_by, struct


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in the column named by `rank`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(col(rank) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def first_by(value: Column, order_by: Iterable[str]) -> Column:
    """Return an aggregate that selects `value` from the first row by `order_by`, with nulls sorted last."""
    sort_keys = [
        sort_key for column in order_by for sort_key in (isnull(column), col(column))
    ]
    return min_by(value, struct(*sort_keys))


def last_by(value: Column, order_by: Iterable[str]) -> Column:
    """Return an aggregate that selects `value` from the last row by `order_by`, with nulls sorted first."""
    return max_by(value, struct(*order_by))
