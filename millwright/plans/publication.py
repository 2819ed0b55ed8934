"""Publish bronze, silver and gold as plain tables that dashboards can read without this library."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit

from millwright.fleet import Fleet
from millwright.functions.calendar import midnight
from millwright.functions.parsing import empty_to_null
from millwright.operators.joins import union_by_name
from millwright.plans.bronze import bronze_table
from millwright.plans.gold import build_gold
from millwright.plans.silver import build_silver, get_bronze_rows
from millwright.schemas import FACT_FEEDS, FEEDS, GOLD, LINEAGE, TEXT, Feed
from millwright.session import run_concurrently
from millwright.settings import LAST_WEEK_START
from millwright.sources.lake import PlainLake

PUBLISHED_COLUMNS = {
    **{("bronze", feed.table): [*feed.raw.names, *LINEAGE.names] for feed in FEEDS},
    **{("silver", feed.table): feed.clean.names for feed in FEEDS},
    **{("gold", name): columns.names for name, columns in GOLD.items()},
}


def publish_layers(
    fleet: Fleet, target: PlainLake, received_before: date | None = None
) -> None:
    """Overwrite all twelve tables in `target` from the fleet's data, optionally filtering facts by arrival date."""

    def write_bronze(feed: Feed) -> None:
        rows = get_bronze_rows(fleet, feed)
        if received_before and feed in FACT_FEEDS:
            rows = rows.where(col("received_at") < midnight(received_before))
        text_columns = {
            field.name: empty_to_null(col(field.name))
            for field in feed.raw
            if field.dataType == TEXT
        }
        bronze_table(target, feed).replace(rows.withColumns(text_columns))

    run_concurrently(fleet.spark, write_bronze, FEEDS)
    build_silver(target)
    build_gold(target)


def describe_publication(target: PlainLake) -> DataFrame:
    """Return each published column's data type, row count and null count, reading tables by path and format only."""

    def profile_table(table: tuple[str, str]) -> DataFrame:
        rows = target.spark.read.load(target.path(*table), target.table_format).select(
            PUBLISHED_COLUMNS[table]
        )
        metrics_sql = "count(*) AS row_count, count(*) - count(`{}`) AS null_count"
        column_stats = [
            expr(
                f"struct('{name}' AS column_name, '{data_type}' AS data_type, {metrics_sql.format(name)})"
            )
            for name, data_type in rows.dtypes
        ]
        labels = [
            lit(label).alias(name)
            for name, label in zip(("layer", "table_name"), table)
        ]
        return rows.agg(array(*column_stats).alias("columns")).select(
            *labels, inline("columns")
        )

    return union_by_name(
        run_concurrently(target.spark, profile_table, PUBLISHED_COLUMNS)
    )


def open_table_publish(
    spark: SparkSession,
    folder: str,
    base: str = "",
    table_format: str = "orc",
    cutoff: date = LAST_WEEK_START,
) -> DataFrame:
    """Publish all layers as plain tables, first as of `cutoff` and then in full, and return their column profile."""
    target = (
        PlainLake(spark, base, table_format)
        if base
        else PlainLake.temporary(spark, table_format)
    )
    for received_before in (cutoff, None):
        publish_layers(Fleet(spark, folder), target, received_before)
    return describe_publication(target)
