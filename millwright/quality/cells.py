"""Cell-level data quality: missing values, timestamp formats, unparseable text and inconsistent labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    isnull,
    lit,
    lower,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from millwright.fleet import Fleet
from millwright.functions.parsing import (
    TIME_FORMATS,
    empty_to_null,
    matches_time_format,
    parse_time,
)
from millwright.operators.cleaning import PARSERS
from millwright.operators.joins import union_by_name
from millwright.operators.picks import first_per_key
from millwright.schemas import FEEDS, MACHINES, MAINTENANCE, SENSOR, TEXT, Feed

# Categorical columns used as grouping keys in reports.
LABEL_COLUMNS = {
    MACHINES: ["machine_type", "plant_location", "manufacturer"],
    MAINTENANCE: ["issue_type"],
}


def count_nulls(df: DataFrame) -> DataFrame:
    """Count the total rows and the null or empty-string values of every column in a single pass."""

    def build_null_count(field: StructField) -> Column:
        value_sql = (
            f"nullif(`{field.name}`, '')"
            if field.dataType == TEXT
            else f"`{field.name}`"
        )
        return expr(
            f"struct('{field.name}' AS column_name, count(*) - count({value_sql}) AS null_count)"
        )

    counts = df.agg(
        count("*").alias("row_count"),
        array(*map(build_null_count, df.schema)).alias("columns"),
    )
    return counts.select("row_count", inline("columns")).select(
        "column_name",
        "row_count",
        "null_count",
        try_divide("null_count", "row_count").alias("null_share"),
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values in every source column, before and after cleaning."""
    return union_by_name(
        count_nulls(df.select(feed.source_columns)).select(
            lit(stage_name).alias("stage"), lit(feed.table).alias("table_name"), "*"
        )
        for stage_name, feed, df in Fleet(spark, folder).stages()
    )


def timestamp_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw row count and time range per timestamp format, including missing and unparsed values."""
    fleet = Fleet(spark, folder)
    raw_timestamps = union_by_name(
        fleet.raw(feed).select(
            lit(feed.table).alias("table_name"), trim(feed.time_column).alias("text")
        )
        for feed in (SENSOR, MAINTENANCE)
    )
    text = col("text")
    time_format = coalesce(
        when(isnull(empty_to_null(text)), "missing").when(isnull("time"), "unparsed"),
        *[
            when(matches_time_format(text, pattern), name)
            for name, pattern in TIME_FORMATS.items()
        ],
    )
    return (
        raw_timestamps.withColumn("time", parse_time(text))
        .groupBy("table_name", time_format.alias("time_format"))
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def unparsed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """List the unparseable raw values that cleaning replaces with null or zero, so they can be fixed upstream."""
    fleet = Fleet(spark, folder)

    def find_parse_failures(feed: Feed) -> DataFrame:
        cells = [
            when((trim(name) != "") & isnull(parse(col(name))), col(name)).alias(name)
            for name, parse in PARSERS[feed].items()
        ]
        wide = fleet.raw(feed).select(
            lit(feed.table).alias("table_name"), col(feed.key).alias("row_id"), *cells
        )
        return wide.unpivot(
            ["table_name", "row_id"], None, "column_name", "raw_value"
        ).where("raw_value IS NOT NULL")

    return (
        union_by_name(map(find_parse_failures, FEEDS))
        .groupBy("table_name", "column_name", "raw_value")
        .agg(count("*").alias("cell_count"), F.min("row_id").alias("first_id"))
    )


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find labels that differ from the most common spelling only by case or padding, which splits report groups."""
    fleet = Fleet(spark, folder)
    labels = union_by_name(
        fleet.clean(feed).unpivot(
            [lit(feed.table).alias("table_name")], columns, "column_name", "label"
        )
        for feed, columns in LABEL_COLUMNS.items()
    )
    label_counts = (
        labels.where("label IS NOT NULL")
        .groupBy("table_name", "column_name", "label")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", lower(trim("label")))
    )
    join_keys = ["table_name", "column_name", "folded"]
    most_common = first_per_key(label_counts, join_keys, [desc("row_count"), "label"])
    canonical_labels = most_common.withColumnsRenamed(
        {"label": "usual_label", "row_count": "usual_row_count"}
    )
    return (
        label_counts.join(canonical_labels, join_keys)
        .where("label <> usual_label")
        .drop("folded")
    )
