"""Type inference on raw text and validation of declared types, showing why the schemas are explicit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
    trim,
    try_divide,
    when,
)

from millwright.fleet import Fleet
from millwright.functions.measures import total
from millwright.functions.parsing import ISO_DATE, ISO_TIMES, parse_number, parse_time
from millwright.operators.cleaning import PARSERS
from millwright.operators.joins import union_by_name
from millwright.plans.landing import (
    accepted_records,
    declared_column_names,
    split_records,
)
from millwright.schemas import FEEDS, Feed
from millwright.sources.archive import read_landing_files

# Ordered from narrowest to widest; a cell is assigned the first type that fits.
CANDIDATE_TYPES = ["bigint", "double", "date", "timestamp", "string"]


def infer_cell_type(text: Column) -> Column:
    """Return the narrowest of CANDIDATE_TYPES that can represent the text, or null for an empty cell.

    Dates are checked before doubles because they contain only characters valid in a number, and a failed cast is slow.
    """
    cell_type = (
        when(text.rlike(r"^ *+[-+]?[0-9]{1,18} *+\z"), "bigint")
        .when(parse_time(text, [ISO_DATE]).isNotNull(), "date")
        .when(parse_number(text).isNotNull(), "double")
        .when(parse_time(text, ISO_TIMES).isNotNull(), "timestamp")
        .otherwise("string")
    )
    return when(text != "", cell_type)


def infer_types(cells: DataFrame) -> DataFrame:
    """Infer the type that fits every `text` value and the most frequent type, grouped by all other columns."""
    group_keys = [name for name in cells.columns if name != "text"]
    typed_count = when(isnotnull("kind"), col("count"))
    frequency_order = struct(
        typed_count, -array_position(lit(CANDIDATE_TYPES), col("kind"))
    )
    inferred_type_sql = """
        CASE WHEN count(kind) = 1 THEN max(kind)
             WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
             WHEN bool_and(kind IN ('date', 'timestamp')) THEN 'timestamp'
             ELSE 'string' END"""
    return (
        cells.groupBy(*group_keys, infer_cell_type(col("text")).alias("kind"))
        .count()
        .groupBy(*group_keys)
        .agg(
            total(typed_count).alias("cells"),
            expr(inferred_type_sql).alias("inferred_type"),
            max_by("kind", frequency_order).alias("common_type"),
            coalesce(F.max(typed_count), lit(0)).alias("common_cells"),
        )
    )


def landing_schema_inference(spark: SparkSession, archive: str) -> DataFrame:
    """Infer column types from all landing files, showing where a few malformed cells widen a column to string."""
    records = accepted_records(split_records(read_landing_files(spark, archive)))
    cells = records.select(
        "feed",
        "cells",
        posexplode(declared_column_names()).alias("place", "column_name"),
    )
    return infer_types(cells.selectExpr("feed", "column_name", "cells[place] AS text"))


def schema_check(
    spark: SparkSession, folder: str, min_share: float = 0.99
) -> DataFrame:
    """Report each feed column's declared silver type and the share of non-blank cells that its parser accepts.

    `agrees` is true if that share is at least `min_share` or the column has no non-blank cells.
    """
    fleet = Fleet(spark, folder)

    def build_stats(feed: Feed, name: str) -> Column:
        non_blank = when(trim(col(name).cast("string")) != "", col(name))
        return struct(
            lit(name).alias("column_name"),
            lit(feed.clean[name].dataType.simpleString()).alias("declared_type"),
            count(non_blank).alias("cells"),
            count(
                PARSERS[feed][name](col(name)) if name in PARSERS[feed] else non_blank
            ).alias("readable_cells"),
        )

    def profile_feed(feed: Feed) -> DataFrame:
        stats = fleet.raw(feed).agg(
            array(*[build_stats(feed, name) for name in feed.source_columns]).alias(
                "columns"
            )
        )
        return stats.select(lit(feed.table).alias("table_name"), inline("columns"))

    parsed_share = try_divide("readable_cells", "cells")
    matches_type = coalesce(parsed_share >= min_share, lit(True))
    return union_by_name(map(profile_feed, FEEDS)).withColumns(
        {"readable_share": parsed_share, "agrees": matches_type}
    )
