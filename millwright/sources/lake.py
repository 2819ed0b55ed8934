"""A data lake with tables at `<base>/<layer>/<table>`, on any file system that Spark can write to."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from millwright.session import parallelism, use_utc
from millwright.sources.files import Folder
from millwright.sources.scratch import create_scratch_folder
from millwright.sources.tables import Partitioning, PlainTable, Table

LAYERS = (
    "bronze",
    "silver",
    "gold",
    "reports",
    "models",
    "quarantine",
    "audit",
    "state",
)

# A new table's id range width is this value times the session's parallelism.
IDS_PER_TASK = 2**14


class Lake:
    """A lake of versioned tables, in a file format such as Parquet or ORC."""

    table_kind = Table

    def __init__(self, spark: SparkSession, base: str, table_format: str = "parquet"):
        use_utc(spark)
        self.spark = spark
        self.base = base.rstrip("/")
        self.table_format = table_format

    @classmethod
    def temporary(cls, spark: SparkSession, table_format: str = "parquet") -> "Lake":
        """Create an empty lake in scratch storage."""
        return cls(spark, create_scratch_folder(spark, "lake").uri, table_format)

    def path(self, layer: str, name: str) -> str:
        return f"{self.base}/{layer}/{name}"

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType | None = None,
        partitioning: Partitioning | None = None,
        widens: bool = False,
        file_rows: int | None = None,
    ) -> Table:
        path = self.path(layer, name)
        return self.table_kind(
            self.spark, path, self.table_format, schema, partitioning, widens, file_rows
        )

    def open(self, layer: str, name: str) -> Table:
        """Open a table with the partitioning of its latest version."""
        partition_spec = (
            Table(self.spark, self.path(layer, name)).version().partitioning
        )
        return self.table(
            layer, name, partitioning=partition_spec and Partitioning(**partition_spec)
        )

    def id_table(
        self, layer: str, name: str, key: str, schema: StructType | None = None
    ) -> Table:
        """Return a table range-partitioned by `key`, so a merge finds each id in a single partition.

        An existing table keeps its partitioning. For a new table, the range width scales with the cluster,
        as batch size does, so that recent ids span only a few partitions.
        """
        default_partitioning = Partitioning.by_id_range(
            key, IDS_PER_TASK * parallelism(self.spark)
        )
        return self.table(
            layer,
            name,
            schema,
            self.open(layer, name).partitioning or default_partitioning,
        )

    def tables(self) -> list[tuple[str, str]]:
        """List the layer and name of every published table."""
        root = Folder(self.spark, self.base)
        return [
            (layer, name)
            for layer in LAYERS
            for name in root.children(layer)
            if self.table(layer, name).exists()
        ]

    def create_views(self) -> None:
        """Register each table's latest version as the Spark SQL temporary view `<layer>_<name>`."""
        for layer, name in self.tables():
            self.table(layer, name).read().createOrReplaceTempView(f"{layer}_{name}")


class PlainLake(Lake):
    """A lake of unversioned tables in any format the cluster supports. Readers need only the path and format.

    It supports jobs that overwrite whole tables; merges and streaming require a versioned lake.
    """

    table_kind = PlainTable
