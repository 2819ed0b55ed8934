"""Schema definitions for all feeds and all bronze, silver and gold tables."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INTEGER = LongType()
NUMBER = DoubleType()
PERCENT = DecimalType(5, 2)
TEXT = StringType()
TIME = TimestampType()
DATE = DateType()
FLAG = BooleanType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from `bases` followed by `columns`. A repeated name keeps its position and takes the new type."""
    inherited = {column.name: column.dataType for base in bases for column in base}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in {**inherited, **columns}.items()
        ]
    )


LINEAGE = schema(ingestion_timestamp=TIME, source_file=TEXT)


@dataclass(frozen=True)
class Feed:
    """A source data feed from the plants.

    `name` is the source system's name for the feed and `table` is its table name in the lake. `raw` is the
    input schema: integer ids, string values and the arrival time. `clean` is the schema after type casting.
    """

    name: str
    table: str
    time_column: str
    raw: StructType = field(compare=False, repr=False)
    clean: StructType = field(compare=False, repr=False)

    @property
    def key(self) -> str:
        return self.raw.names[0]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def source_columns(self) -> list[str]:
        """The columns provided by the source. Excludes `received_at`, which is added on arrival."""
        return [name for name in self.raw.names if name != "received_at"]


MACHINES = Feed(
    name="machines",
    table="machines",
    time_column="install_date",
    raw=schema(
        machine_id=INTEGER,
        machine_type=TEXT,
        plant_location=TEXT,
        manufacturer=TEXT,
        install_date=TEXT,
    ),
    clean=schema(
        machine_id=INTEGER,
        machine_type=TEXT,
        plant_location=TEXT,
        manufacturer=TEXT,
        install_date=TIME,
    ),
)

SENSOR = Feed(
    name="sensor_readings",
    table="sensor",
    time_column="timestamp",
    raw=schema(
        reading_id=INTEGER,
        machine_id=INTEGER,
        timestamp=TEXT,
        temperature=TEXT,
        vibration=TEXT,
        pressure=TEXT,
        rpm=TEXT,
        received_at=TIME,
    ),
    clean=schema(
        reading_id=INTEGER,
        machine_id=INTEGER,
        timestamp=TIME,
        temperature=NUMBER,
        vibration=NUMBER,
        pressure=NUMBER,
        rpm=NUMBER,
        received_at=TIME,
    ),
)

MAINTENANCE = Feed(
    name="maintenance_logs",
    table="maintenance",
    time_column="maintenance_date",
    raw=schema(
        log_id=INTEGER,
        machine_id=INTEGER,
        maintenance_date=TEXT,
        issue_type=TEXT,
        downtime_hours=TEXT,
        notes=TEXT,
        received_at=TIME,
    ),
    clean=schema(
        log_id=INTEGER,
        machine_id=INTEGER,
        maintenance_date=TIME,
        issue_type=TEXT,
        downtime_hours=NUMBER,
        notes=TEXT,
        received_at=TIME,
    ),
)

PRODUCTION = Feed(
    name="production_output",
    table="production",
    time_column="date",
    raw=schema(
        record_id=INTEGER,
        machine_id=INTEGER,
        date=TEXT,
        units_produced=TEXT,
        defect_count=TEXT,
        received_at=TIME,
    ),
    clean=schema(
        record_id=INTEGER,
        machine_id=INTEGER,
        date=DATE,
        units_produced=INTEGER,
        defect_count=INTEGER,
        units_reported=FLAG,
        received_at=TIME,
    ),
)

FEEDS = (MACHINES, SENSOR, MAINTENANCE, PRODUCTION)
FACT_FEEDS = (SENSOR, MAINTENANCE, PRODUCTION)

# Change log for the machine register: each record holds the full row after the change.
MACHINE_UPDATES = schema(schema(update_id=INTEGER), MACHINES.raw, changed_at=TIME)

# Each machine's rated capacity (units per 24 hours at its ideal rate) and scheduled operating times.
MACHINE_RATINGS = schema(machine_id=INTEGER, rated_daily_units=INTEGER)
PLANNED_SHIFTS = schema(
    shift_id=INTEGER, machine_id=INTEGER, starts_at=TIME, ends_at=TIME
)

# CSV files as they arrive in the landing zone, one row per file.
LANDING_FILES = schema(
    file_id=INTEGER, feed=TEXT, file_name=TEXT, csv_text=TEXT, received_at=TIME
)

GOLD = {
    "machine_health": schema(
        machine_id=INTEGER,
        machine_type=TEXT,
        plant_location=TEXT,
        manufacturer=TEXT,
        last_maintenance_date=TIME,
        last_issue_type=TEXT,
        lifetime_units_produced=INTEGER,
        downtime_days=INTEGER,
        downtime_percentage=PERCENT,
        avg_temperature=NUMBER,
        avg_vibration=NUMBER,
        avg_pressure=NUMBER,
    ),
    "maintenance_analytics": schema(
        machine_id=INTEGER,
        machine_type=TEXT,
        plant_location=TEXT,
        total_maintenance_events=INTEGER,
        avg_downtime_per_event=NUMBER,
        last_maintenance_date=TIME,
    ),
    "production_analytics": schema(
        machine_id=INTEGER,
        date=DATE,
        units_produced=INTEGER,
        defect_count=INTEGER,
        defect_rate=PERCENT,
        machine_type=TEXT,
        plant_location=TEXT,
    ),
    "sensor_anomalies": schema(
        machine_id=INTEGER,
        reading_id=INTEGER,
        timestamp=TIME,
        temperature=NUMBER,
        vibration=NUMBER,
        pressure=NUMBER,
        anomaly_flag=TEXT,
        machine_type=TEXT,
    ),
}
