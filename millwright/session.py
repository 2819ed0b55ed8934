"""Spark session setup and concurrent job submission."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing text costs far more than opening a file, so smaller inputs are worth splitting too.
    "spark.sql.files.openCostInBytes": "256k",
    # Listing a few months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Unlike the default INT96, this encoding has the min/max statistics needed for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keeps the compiled cleaning code, which nearly every job and micro-batch runs, from being evicted.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by compressed bytes, and a reading takes ten times its stored size in memory.
# Each limit corresponds to about a million readings.
SMALL_TASK_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
}

CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# File writer buffers cannot spill, so this limit is kept low and is intended for small tasks.
MAX_CONCURRENT_WRITERS = 16

_task_size_lock = Lock()
_small_task_ref_counts: Counter[SparkSession] = Counter()
_task_size_restore_stacks: dict[SparkSession, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("millwright").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, since Spark uses it to parse the feeds' naive UTC times and derive dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks this session uses for a large job."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap task sizes at SMALL_TASK_SIZE_LIMITS, restoring the settings when the session's last such context exits."""
    with _task_size_lock:
        if not _small_task_ref_counts[spark]:
            _task_size_restore_stacks[spark] = _lower_task_sizes(spark)
        _small_task_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _task_size_lock:
            _small_task_ref_counts[spark] -= 1
            if not _small_task_ref_counts[spark]:
                del _small_task_ref_counts[spark]
                _task_size_restore_stacks.pop(spark).close()


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Return `df` with concurrent writers enabled, so a partitioned write skips the initial sort, which may spill.

    Each task keeps one file open per partition and falls back to sorting the remaining rows once it reaches
    MAX_CONCURRENT_WRITERS, or the session's own limit if set. The result is bound to a copy of the session,
    because any other write would fail if it were planned with this setting and run after it was reverted.
    """
    spark = df.sparkSession
    view = f"millwright_{uuid4().hex}"
    writer_session = spark.newSession()
    settings = {
        CONCURRENT_WRITERS_SETTING: str(MAX_CONCURRENT_WRITERS),
        **spark.conf.getAll,
    }
    for name, value in settings.items() - writer_session.conf.getAll.items():
        writer_session.conf.set(name, value)
    df.createGlobalTempView(view)
    try:
        return writer_session.table(
            f"{writer_session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent job per item concurrently, so that small tables do not queue behind large ones.

    All jobs finish before the first failure is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def _lower_task_sizes(spark: SparkSession) -> ExitStack:
    with ExitStack() as restore_stack:
        for name, max_bytes in SMALL_TASK_SIZE_LIMITS.items():
            original_value = spark.conf.get(name, None)
            if original_value is None:
                restore_stack.callback(spark.conf.unset, name)
            else:
                restore_stack.callback(spark.conf.set, name, original_value)
            spark.conf.set(
                name, min(max_bytes, _parse_byte_size(original_value or str(max_bytes)))
            )
        return restore_stack.pop_all()


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
