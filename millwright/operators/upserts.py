"""Upserts into partitioned lake tables, at a cost that scales with the batch rather than the table."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    first,
    isnotnull,
    isnull,
    struct,
    when,
)

from millwright.operators.joins import union_by_name
from millwright.operators.sifting import repeated_keys, split_by_candidate_keys
from millwright.sources.scratch import briefly_staged
from millwright.sources.tables import Batch, Table


def upsert(table: Table, incoming: DataFrame, key: str, merge_agg: Column) -> None:
    """Upsert `incoming`, keeping one row per key: the struct `merge_agg` computes from its existing and incoming rows.

    Keys are compared first, without the other columns. Full rows are only aggregated for conflicting keys,
    so `merge_agg` must return a single row unchanged. New keys are appended, and a partition is rewritten
    only if one of its rows actually changes, so replaying a batch rewrites nothing.
    """
    incoming = incoming.select(
        incoming.groupBy(key).agg(merge_agg.alias("row")).select("row.*").columns
    )
    if not table.exists():
        with briefly_staged(repeated_keys(incoming, key)) as (conflict_keys,):
            incoming_candidates, inserts = split_by_candidate_keys(
                incoming, conflict_keys, key
            )
            table.append(
                incoming_candidates.groupBy(key)
                .agg(merge_agg.alias("row"))
                .select("row.*")
                .unionByName(inserts)
            )
        return
    partitions, min_key, max_key = incoming.agg(
        *_key_range_aggregates(table, key)
    ).first()
    if not partitions:
        return
    existing_keys = _read_pruned(table, key, partitions, min_key, max_key).select(
        key, table.partitioning.value().alias("_home")
    )
    conflicts = union_by_name(
        [
            _null_safe_join(existing_keys, incoming, [key], "left_semi"),
            repeated_keys(incoming, key),
        ]
    )
    with briefly_staged(conflicts, count("*"), collect_set("_home")) as (
        conflict_keys,
        conflict_count,
        matched_partitions,
    ):
        if not conflict_count:
            table.append(incoming)
            return
        incoming_candidates, inserts = split_by_candidate_keys(
            incoming, conflict_keys, key
        )
        existing_candidates, _ = split_by_candidate_keys(
            table.read(partitions=matched_partitions), conflict_keys, key
        )
        changed_rows = _find_changed_rows(
            table, existing_candidates, incoming_candidates, key, merge_agg
        )
        with briefly_staged(changed_rows, count("*"), collect_set("_leaves")) as (
            changes,
            change_count,
            stale_partitions,
        ):
            if change_count or not inserts.isEmpty():
                merged = _merge_with_partitions(
                    table, stale_partitions, changes.drop("_leaves"), [key]
                )
                table.replace_partitions(stale_partitions, merged.unionByName(inserts))


def overwrite_keys(
    table: Table, df: DataFrame, keys: Sequence[str], batch: Batch | None = None
) -> None:
    """Write `df`, replacing any existing rows with the same keys. `df` must have one row per key."""
    if not table.exists():
        table.append(df, batch)
        return
    with briefly_staged(df, table.partitioning.touched()) as (staged, partitions):
        if partitions:
            table.replace_partitions(
                partitions,
                _merge_with_partitions(table, partitions, staged, keys),
                batch,
            )


def append_new_rows(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Append the distinct rows whose `keys` are not yet in the table. The first key column must be an id."""
    if not table.exists():
        table.append(df.distinct())
        return
    with briefly_staged(df.distinct(), *_key_range_aggregates(table, keys[0])) as (
        candidates,
        partitions,
        min_key,
        max_key,
    ):
        if partitions:
            existing = _null_safe_join(
                _read_pruned(table, keys[0], partitions, min_key, max_key),
                candidates,
                keys,
                "left_semi",
            )
            table.append(_null_safe_join(candidates, existing, keys, "left_anti"))


def read_key_range(table: Table, df: DataFrame, key: str) -> DataFrame:
    """Read the existing rows in the key range of `df`, which covers every row that could share a key with it."""
    return _read_pruned(table, key, *df.agg(*_key_range_aggregates(table, key)).first())


def _key_range_aggregates(table: Table, key: str) -> list[Column]:
    return [table.partitioning.touched(), F.min(key), F.max(key)]


def _read_pruned(
    table: Table,
    key: str,
    partitions: Collection[str],
    min_key: int | None,
    max_key: int | None,
) -> DataFrame:
    """Read the rows whose key is in range or null, pruning partitions if they are derived from the key.

    Ids mostly increase over time, so the range filter enables file skipping by statistics in any layout.
    """
    existing = table.read(
        partitions=partitions if table.partitioning.follows(key) else None
    )
    return existing.where(col(key).between(min_key, max_key) | isnull(key))


def _find_changed_rows(
    table: Table, existing: DataFrame, incoming: DataFrame, key: str, merge_agg: Column
) -> DataFrame:
    """Return the merged rows that are new or changed. `_leaves` is the partition of the replaced row, if any."""
    changed = (
        existing.withColumn("_stored", struct(*existing.columns))
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            merge_agg.alias("after"),
            first("_stored", ignorenulls=True).alias("before"),
            bool_or(isnull("_stored")).alias("arrives"),
        )
        .where("arrives AND NOT after <=> before")
    )
    return changed.select(
        "after", "before.*", isnotnull("before").alias("_replaces")
    ).select(
        "after.*", when(col("_replaces"), table.partitioning.value()).alias("_leaves")
    )


def _merge_with_partitions(
    table: Table, partitions: Collection[str], df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union `df` with the existing rows in `partitions` whose keys are not in `df`."""
    if not partitions:
        return df
    return _null_safe_join(
        table.read(partitions=partitions), df, keys, "left_anti"
    ).unionByName(df)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi- or anti-join on `keys` using null-safe equality."""
    right_keys = right.select(
        [col(key).alias(f"_other_{key}") for key in keys]
    ).distinct()
    return left.join(
        right_keys, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )
