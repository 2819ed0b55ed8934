"""Plain and versioned table storage. Concurrent writers to the same table are not supported.

A `PlainTable` is standard Spark writer output in the table's folder, in any format the cluster supports.

A versioned `Table` also supports appends and merges, and publishes each write as a new version:

    <table>/data/write=<id>/...     immutable data files written by Spark
    <table>/versions/<n>.json       manifest listing the folders in version n

A write is committed only once its manifest exists. Readers therefore never see a partial write, a failed
job leaves the last version intact, and a job can overwrite the table it reads from. Both table types use
Spark's native partition layout, so partition pruning applies.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from millwright.schemas import schema
from millwright.sources.files import Folder, OwnFolder

logger = logging.getLogger(__name__)

RETAINED_VERSIONS = 8
# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Audit = Callable[[DataFrame], None]


class SchemaMismatch(ValueError):
    """Raised when a write does not match the target table's columns, types or layout."""


class Batch(NamedTuple):
    """An idempotency key for a write. Batch numbers must be strictly increasing per writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class Partitioning:
    """A partition column: either an existing column, or one derived by `rule` that filters can reference."""

    label: str
    rule: str

    @classmethod
    def by_column(cls, name: str) -> "Partitioning":
        return cls(name, f"`{name}`")

    @classmethod
    def by_day(cls, time_col: str) -> "Partitioning":
        return cls(f"day_of_{time_col}", f"CAST(`{time_col}` AS DATE)")

    @classmethod
    def by_week(cls, time_col: str) -> "Partitioning":
        return cls(f"week_of_{time_col}", f"trunc(`{time_col}`, 'week')")

    @classmethod
    def by_id_range(
        cls, key: str, ids_per_range: int, partitions: int = 1024
    ) -> "Partitioning":
        """Partition by id range to colocate sequential ids. Ranges wrap modulo `partitions`, so any id fits."""
        return cls(
            f"range_of_{key}_{ids_per_range}x{partitions}",
            f"pmod(`{key}` DIV {ids_per_range}, {partitions})",
        )

    def follows(self, column: str) -> bool:
        return f"`{column}`" in self.rule

    def ensure(self, df: DataFrame) -> DataFrame:
        """Add the partition column if it is missing, as it may be for new rows and empty tables."""
        return (
            df
            if self.label in df.columns
            else df.withColumn(self.label, expr(self.rule))
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files while splitting skewed partitions across tasks."""
        rebalanced_df = self.ensure(df).hint("rebalance", self.label)
        return (
            rebalanced_df
            if self.label in df.columns
            else rebalanced_df.drop(self.label)
        )

    def value(self) -> Column:
        """Return a row's partition value as it appears in the folder name."""
        return expr(f"coalesce(CAST({self.rule} AS STRING), '{NULL_PARTITION}')")

    def touched(self) -> Column:
        """Return an aggregate of the distinct partition values. Every rule here has bounded cardinality."""
        return collect_set(self.value())

    def among(self, partitions: Collection[str]) -> Column:
        """Return a predicate on the stored partition column that selects `partitions`."""
        return expr(
            f"coalesce(CAST(`{self.label}` AS STRING), '{NULL_PARTITION}')"
        ).isin(list(partitions))


@dataclass(eq=False)
class StoredTable:
    """Base class for tables. Writes must match the declared `schema`, if any; `widens` allows additional columns.

    `file_rows` caps the rows per file. Passing `arranged` to a write skips the shuffle for pre-partitioned input.
    """

    spark: SparkSession
    path: str
    table_format: str = "parquet"
    schema: StructType | None = None
    partitioning: Partitioning | None = None
    widens: bool = False
    file_rows: int | None = None

    def __post_init__(self) -> None:
        self._files = Folder(self.spark, self.path)

    def has_applied(self, batch: Batch | None) -> bool:
        return (
            batch is not None and self.batches().get(batch.writer, -1) >= batch.number
        )

    def batches(self) -> dict[str, int]:
        """Return the last committed batch number for each writer."""
        raise NotImplementedError

    def _check(
        self, actual: StructType, expected: StructType | None, kind: str
    ) -> None:
        required_schema = (
            schema(actual, expected) if expected and self.widens else expected or actual
        )
        if required_schema.simpleString() != actual.simpleString():
            raise SchemaMismatch(
                f"{self.path} is {kind} as {expected.simpleString()}, not {actual.simpleString()}"
            )

    def _writer(self, df: DataFrame, arranged: bool = False) -> DataFrameWriter:
        options = {"maxRecordsPerFile": self.file_rows} if self.file_rows else {}
        if not self.partitioning:
            return df.write.options(**options)
        df = self.partitioning.ensure(df)
        partition_col = self.partitioning.label
        return (
            (df if arranged else self.partitioning.gather(df))
            .write.options(**options)
            .partitionBy(partition_col)
        )


class PlainTable(StoredTable):
    """An unversioned table, overwritten in place. A marker file, which readers ignore, records the committed batch."""

    def exists(self) -> bool:
        return self._files.exists("")

    def batches(self) -> dict[str, int]:
        markers = [
            name.split(".")
            for name in self._files.children("")
            if name.startswith("_batch.")
        ]
        return {
            writer: int(number)
            for _, writer, number, *temp_suffix in markers
            if not temp_suffix
        }

    def read(self) -> DataFrame:
        df = self.spark.read.load(
            self.path, self.table_format, header=True, multiLine=True
        )
        df = self.partitioning.ensure(df) if self.partitioning else df
        return df.select(
            [col(column.name).cast(column.dataType) for column in self.schema or []]
            or "*"
        )

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        audit: Audit | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table with `df`. If `audit` raises, the batch is not marked as committed."""
        if self.has_applied(batch):
            return
        if Table(self.spark, self.path).exists():
            raise SchemaMismatch(f"{self.path} is a versioned table")
        self._check(df.schema, self.schema, "declared")
        options = {
            "format": self.table_format,
            "mode": "overwrite",
            "header": True,
            "partitionOverwriteMode": "static",
        }
        self._writer(df, arranged).save(self.path, **options)
        partition_values = {
            _parse_partition_value(name)
            for name in self._files.children("")
            if "=" in name
        }
        if self.partitioning and partition_values <= {NULL_PARTITION}:
            # Rewrite unpartitioned: with no partition values, readers cannot infer the schema or partition column type.
            df.write.save(self.path, **options)
        if audit:
            audit(self.read())
        if batch:
            self._files.create_text(f"_batch.{batch.writer}.{batch.number:06d}", "")


@dataclass(frozen=True)
class Version:
    number: int = 0
    table_format: str | None = None
    schema: dict | None = None
    partitioning: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)


class Table(StoredTable):
    """A versioned table. Its last RETAINED_VERSIONS versions stay readable."""

    def version(self, number: int | None = None) -> Version:
        """Return a published version, by default the latest. Version 0 is the table before its first write."""
        number = self._latest_number() if number is None else number
        return (
            Version(**json.loads(self._files.read_text(_version_file(number))))
            if number > 0
            else Version()
        )

    def exists(self) -> bool:
        return self._files.exists(_version_file(1))

    def batches(self) -> dict[str, int]:
        return self.version().batches

    def partitions(self, changed_since: int = 0) -> set[str]:
        """Return the partitions whose files differ from version `changed_since`; by default, all partitions."""
        return set(
            map(
                _parse_partition_value,
                set(self.version().folders) ^ set(self.version(changed_since).folders),
            )
        )

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of a version, isolated from later writes and optionally filtered to `partitions`."""
        snapshot = self.version(version)
        if not snapshot.number:
            raise FileNotFoundError(f"no version of {self.path} has been published")
        df = self._load(snapshot)
        return (
            df if partitions is None else df.where(self.partitioning.among(partitions))
        )

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        audit: Audit | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table with `df`. `audit` checks the written rows first and may raise to abort the commit."""
        self._publish(df, None, batch, audit, arranged)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self._publish(df, (), batch)

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame,
        batch: Batch | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite `partitions` with `df`. Set `arranged` to skip the shuffle for pre-partitioned input."""
        self._publish(df, partitions, batch, arranged=arranged)

    def expire(self, kept_versions: int = RETAINED_VERSIONS) -> None:
        """Delete data folders referenced only by expired versions. Folders written by other applications are kept."""
        oldest_kept = self._latest_number() - kept_versions + 1
        expired = (
            OwnFolder.named_before(self._files.uri, _version_data_folder(oldest_kept))
            if oldest_kept > 1
            else []
        )
        live_uris = (
            {
                f"{self._files.uri}/{folder}"
                for folder in self.version(oldest_kept).folders
            }
            if expired
            else ()
        )
        for folder in expired:
            folder.remove(but=live_uris)

    def _publish(
        self,
        df: DataFrame,
        replaced: Collection[str] | None,
        batch: Batch | None,
        audit: Audit | None = None,
        arranged: bool = False,
    ) -> None:
        if self.has_applied(batch):
            logger.info("%s already has %s", self.path, batch)
            return
        current = self.version()
        partition_spec = self.partitioning and asdict(self.partitioning)
        retained = (
            []
            if replaced is None
            else [
                name
                for name in current.folders
                if _parse_partition_value(name) not in replaced
            ]
        )
        if retained and partition_spec != current.partitioning:
            raise SchemaMismatch(
                f"{self.path} is partitioned by {current.partitioning}, not {partition_spec}"
            )
        stored_schema = StructType.fromJson(current.schema) if current.schema else None
        new_schema = (
            schema(stored_schema, df.schema)
            if stored_schema and self.widens
            else df.schema
        )
        self._check(df.schema, self.schema, "declared")
        self._check(new_schema, stored_schema, "stored")

        table_format = current.table_format or self.table_format
        written = self._write(
            df, _version_data_folder(current.number + 1), table_format, arranged
        )
        batches = (
            {**current.batches, batch.writer: batch.number}
            if batch
            else current.batches
        )
        new_version = Version(
            current.number + 1,
            table_format,
            new_schema.jsonValue(),
            partition_spec,
            retained + written,
            batches,
        )
        if audit:
            audit(self._load(new_version))
        self._files.create_text(
            _version_file(new_version.number), json.dumps(asdict(new_version))
        )
        logger.info("published version %d of %s", new_version.number, self.path)
        self.expire()

    def _write(
        self, df: DataFrame, prefix: str, table_format: str, arranged: bool
    ) -> list[str]:
        folder = OwnFolder(self.spark, self.path, prefix)
        self._writer(df, arranged).save(folder.uri, table_format)
        if not self.partitioning:
            return [folder.name]
        return [
            f"{folder.name}/{child}"
            for child in folder.children("")
            if child.startswith(self.partitioning.label)
        ]

    def _load(self, version: Version) -> DataFrame:
        read_schema = StructType.fromJson(version.schema)
        paths = [f"{self.path}/{folder}" for folder in version.folders]
        if not version.partitioning:
            return self.spark.read.load(paths, version.table_format, read_schema)
        df = self.spark.read.load(
            paths, version.table_format, read_schema, basePath=f"{self.path}/data"
        )
        return Partitioning(**version.partitioning).ensure(df).select(read_schema.names)

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
        upper_bound = 1
        while self._files.exists(_version_file(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._files.exists(_version_file(number)),
        )


def _version_file(number: int) -> str:
    return f"versions/{number:06d}.json"


def _version_data_folder(number: int) -> str:
    return f"data/write=v{number:09d}"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
