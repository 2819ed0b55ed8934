"""As-of join implemented as a union and forward fill, avoiding a many-to-many range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from millwright.operators.joins import union_by_name
from millwright.operators.series import Series


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    row_order: tuple[Column | str, str],
    mark_order: tuple[Column | str, str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the `value` of the latest matching right row at or before each left row's time.

    `row_order` (left) and `mark_order` (right) are (time, unique id) pairs. Right rows with the
    same time are resolved by the highest id, and those with a null time sort first. `name` is null
    if there is no match or the join key is null.

    Both inputs are sorted into one series, so the work is linear in their combined size. Both are
    read more than once, so they should be stored or staged.
    """

    def build_sort_columns(
        order_by: tuple[Column | str, str], is_left: bool
    ) -> list[Column]:
        time, tiebreaker = (
            col(column) if isinstance(column, str) else column for column in order_by
        )
        return [
            time.alias("_time"),
            lit(is_left).alias("_is_row"),
            tiebreaker.alias("_tie"),
        ]

    # Wrap the value in a struct so that the forward fill does not skip null values.
    right_values_df = right_df.where(isnotnull(join_key)).select(
        join_key,
        struct(value.alias("value")).alias("_mark"),
        *build_sort_columns(mark_order, is_left=False)
    )
    combined_df = union_by_name(
        [
            left_df.select("*", *build_sort_columns(row_order, is_left=True)),
            right_values_df,
        ]
    )
    series = Series.of(combined_df, join_key, ["_time", "_is_row", "_tie"])
    filled_df = series.previous(latest_mark=col("_mark")).rows.where("_is_row")
    return filled_df.select(*left_df.columns, col("latest_mark.value").alias(name))
