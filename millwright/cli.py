"""Command-line interface. Run with `python -m millwright <command>` or through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millwright.catalog import all_queries
from millwright.fleet import Fleet
from millwright.plans.bronze import run_bronze
from millwright.plans.compaction import TARGET_FILE_BYTES, compact
from millwright.plans.full_run import file_inventory, run_lake
from millwright.plans.gold import gold_summary, run_gold
from millwright.plans.landing import load_files
from millwright.plans.merges import merge_sensor_files
from millwright.plans.open_landing import load_as_delivered
from millwright.plans.publication import describe_publication, publish_layers
from millwright.plans.refresh import refresh_layers
from millwright.plans.silver import run_silver
from millwright.schemas import FEEDS
from millwright.session import build_session
from millwright.settings import THRESHOLD_CHANNELS, Limits
from millwright.sources.csv_feeds import CsvSource, read_landing_folder
from millwright.sources.lake import Lake, PlainLake
from millwright.sources.tables import Table
from millwright.streaming import alerts, ingest, monitors
from millwright.streaming.runner import Streams, await_queries

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# Parsers for `--set` values, keyed by query parameter type.
PARAMETER_TYPES = {int: int, float: float, str: str, date: date.fromisoformat}

STREAMING_JOBS = {
    "csv_ingest": lambda streams, fleet, limits: ingest.start_csv_ingest(streams),
    "bronze_ingest": lambda streams, fleet, limits: ingest.start_bronze_ingest(streams),
    "silver_sensor": lambda streams, fleet, limits: ingest.start_silver_sensor(streams),
    "sensor_alerts": lambda streams, fleet, limits: alerts.start_sensor_alerts(
        streams, fleet.machines, limits
    ),
    "alert_incidents": lambda streams, fleet, limits: alerts.start_alert_incidents(
        streams, limits
    ),
    "alert_repair_match": lambda streams, fleet, limits: alerts.start_alert_repair_match(
        streams, limits
    ),
    "plant_hourly": lambda streams, fleet, limits: monitors.start_plant_hourly(
        streams, fleet.machines, limits
    ),
    "machine_status": lambda streams, fleet, limits: monitors.start_machine_status(
        streams
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = options.run(spark, options)
    if result_df is not None:
        result_df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    lake_args = argparse.ArgumentParser(add_help=False)
    lake_args.add_argument(
        "--base",
        required=True,
        help="the lake's base folder, as any URI that Spark can write to",
    )
    lake_args.add_argument(
        "--format", default="parquet", help="the format of new tables"
    )
    lake_args.add_argument(
        "--plain",
        action="store_true",
        help="ordinary tables that any reader opens, without versions",
    )

    table_args = argparse.ArgumentParser(add_help=False, parents=[lake_args])
    table_args.add_argument("table", help="layer and name, such as gold/machine_health")

    version_args = argparse.ArgumentParser(add_help=False, parents=[table_args])
    version_args.add_argument(
        "--version", type=int, help="an earlier version instead of the latest"
    )

    landing_args = argparse.ArgumentParser(add_help=False, parents=[lake_args])
    landing_args.add_argument(
        "--files", required=True, help="the folder with <feed>/*.csv"
    )

    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument(
        "--source", required=True, help="the folder with the four CSV feeds"
    )
    source_args.add_argument(
        "--unstamped", action="store_true", help="the files have no received_at column"
    )

    limit_args = argparse.ArgumentParser(add_help=False)
    for channel, limit in Limits().by_channel().items():
        limit_args.add_argument(
            f"--{channel}",
            type=float,
            default=limit,
            help=f"flag readings above this {channel}",
        )

    parser = argparse.ArgumentParser(
        prog="millwright", description="A data lake for factory machine telemetry."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe every query.")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=list(parents),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("preview", _preview, source_args).add_argument(
        "feed", choices=FEEDS_BY_NAME
    )
    add_command("bronze", _bronze, lake_args, source_args)
    add_command("silver", _silver, lake_args)
    add_command("gold", _gold, lake_args, limit_args)
    run_parser = add_command("run", _run, lake_args, source_args, limit_args)
    run_parser.add_argument(
        "--resume", action="store_true", help="finish a stopped run"
    )
    land_parser = add_command("land", _land, landing_args)
    land_parser.add_argument(
        "--as-delivered",
        action="store_true",
        help="take any columns and ids, all as text",
    )
    add_command("refresh", _refresh, landing_args, limit_args)
    add_command("merge", _merge, landing_args)
    add_command("inventory", _inventory, lake_args)
    add_command("show", _show, version_args)
    add_command("compact", _compact, table_args).add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES
    )
    add_command("sql", _sql, lake_args).add_argument("statement")

    export_parser = add_command("export", _export, version_args)
    export_parser.add_argument(
        "--to", required=True, help="a folder that does not exist yet"
    )
    export_parser.add_argument(
        "--as",
        dest="export_format",
        default="parquet",
        help="any format that the cluster can write",
    )

    publish_parser = add_command("publish", _publish, lake_args)
    publish_parser.add_argument(
        "--to",
        required=True,
        help="the base folder of the ordinary tables, which are replaced",
    )
    publish_parser.add_argument(
        "--as",
        dest="export_format",
        default="parquet",
        help="any format that the cluster can write",
    )

    query_parser = add_command("query", _query, lake_args, limit_args)
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names that `list` prints",
    )
    query_parser.add_argument(
        "--data", help="the archive or lake to read, if not the lake at --base"
    )
    query_parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="such as as_of=2024-05-01",
    )

    stream_parser = add_command("stream", _stream, lake_args, limit_args)
    stream_parser.add_argument("jobs", nargs="+", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which <feed>/ deliveries appear"
    )
    stream_parser.add_argument(
        "--interval",
        help='keep running and take new deliveries this often, such as "1 minute"',
    )
    return parser


def _preview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Print a CSV feed's inferred schema and first rows."""
    df = _create_source(options).read_inferred(spark, FEEDS_BY_NAME[options.feed])
    df.printSchema()
    return df


def _bronze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the four CSV feeds into the bronze layer."""
    return run_bronze(_create_lake(spark, options), _create_source(options))


def _silver(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean the bronze data and write it to the silver layer."""
    return run_silver(_create_lake(spark, options))


def _gold(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the gold layer from the silver layer."""
    return run_gold(_create_lake(spark, options), _create_limits(options))


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the bronze, silver and gold jobs in order."""
    return run_lake(
        _create_lake(spark, options),
        _create_source(options),
        _create_limits(options),
        options.resume,
    )


def _inventory(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report row, file and byte counts for the tables in all three layers."""
    return file_inventory(_create_lake(spark, options))


def _land(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append newly arrived CSV files to bronze, quarantining malformed records."""
    lake = _create_lake(spark, options)
    loader, audit_table = (
        (load_as_delivered, "delivered_files")
        if options.as_delivered
        else (load_files, "loaded_files")
    )
    loader(lake, read_landing_folder(spark.read, options.files))
    return (
        lake.table("audit", audit_table)
        .read()
        .groupBy("feed", "status")
        .sum("accepted", "quarantined")
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refresh bronze, silver and gold with newly arrived CSV files from all feeds."""
    lake = _create_lake(spark, options)
    refresh_layers(
        lake, read_landing_folder(spark.read, options.files), _create_limits(options)
    )
    return gold_summary(lake)


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the lake's three layers as unversioned tables for dashboards."""
    target_lake = PlainLake(spark, options.to, options.export_format)
    publish_layers(Fleet(spark, _create_lake(spark, options)), target_lake)
    return describe_publication(target_lake)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally merge newly arrived sensor CSV files into silver."""
    merge_sensor_files(
        _create_lake(spark, options), read_landing_folder(spark.read, options.files)
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Print a stored table's schema and first rows."""
    df = _rows(spark, options)
    df.printSchema()
    return df


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact a table's small files into fewer, larger files."""
    return compact(_table(spark, options), options.file_bytes)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables, which are named like gold_machine_health."""
    _create_lake(spark, options).create_views()
    return spark.sql(options.statement)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a stored table to a directory that other tools can read."""
    _rows(spark, options).write.save(options.to, options.export_format, header=True)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a query and store its result as the table reports/<name>."""
    lake = _create_lake(spark, options)
    query = all_queries()[options.name]
    available_kwargs = {"lake": lake, "limits": _create_limits(options)}
    kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    source = options.data or (
        lake if "folder" in inspect.signature(query).parameters else lake.base
    )
    table = lake.table("reports", options.name)
    table.replace(
        query(spark, source, **kwargs, **_parse_query_params(query, options.set))
    )
    return table.read()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run streaming jobs on files arriving in the inbox directory."""
    streams = Streams(_create_lake(spark, options), options.inbox, options.interval)
    fleet = Fleet(spark, options.base)
    await_queries(
        [
            query
            for job in options.jobs
            for query in STREAMING_JOBS[job](streams, fleet, _create_limits(options))
        ]
    )


def _create_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return (PlainLake if options.plain else Lake)(spark, options.base, options.format)


def _table(spark: SparkSession, options: argparse.Namespace) -> Table:
    layer, _, name = options.table.partition("/")
    return _create_lake(spark, options).open(layer, name)


def _rows(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table = _table(spark, options)
    return table.read(options.version) if options.version else table.read()


def _parse_query_params(query: Callable, assignments: Sequence[str]) -> dict:
    """Parse `NAME=VALUE` strings into keyword arguments using the query's type annotations."""
    _, _, *params = inspect.signature(query).parameters.values()
    parsers = {
        param.name: PARAMETER_TYPES[param.annotation]
        for param in params
        if param.annotation in PARAMETER_TYPES
    }
    raw_values = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := raw_values.keys() - parsers.keys():
        raise SystemExit(
            f"{query.__name__} has no {', '.join(unknown)}; it takes: {', '.join(parsers) or 'nothing'}"
        )
    return {name: parsers[name](value) for name, value in raw_values.items()}


def _create_source(options: argparse.Namespace) -> CsvSource:
    return CsvSource(options.source, stamped=not options.unstamped)


def _create_limits(options: argparse.Namespace) -> Limits:
    return Limits(
        **{channel: getattr(options, channel) for channel in THRESHOLD_CHANNELS}
    )
