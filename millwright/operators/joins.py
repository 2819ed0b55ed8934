"""Skew-tolerant lookup joins and union helpers."""

import json
import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    try_element_at,
)

from millwright.session import parallelism

SALTS_PER_TASK = 8
STREAM_SALTS = 32

# Fixed-size sketch with approximate counts of the 1,000 most frequent keys.
FREQUENT_KEYS = "approx_top_k(key, 1000)"


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join facts to a dimension with few rows per key and matching key types. `how` is left, inner or left_semi.

    The dimension is broadcast only if it is within the session's broadcast threshold. Otherwise
    its rows are replicated across several salts and each fact is salted by a hash of `salt_by`.
    This spreads a hot key over many partitions, which adaptive query execution can split further.
    """
    if fits_broadcast(dim_df):
        return fact_df.join(broadcast(dim_df), list(join_keys), how)
    num_salts = _salts_per_key(fact_df, join_keys, _estimated_bytes(dim_df))
    salted_fact_df = fact_df.withColumn("_salt", pmod(F.hash(salt_by), num_salts))
    salted_dim_df = dim_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_fact_df.join(salted_dim_df, [*join_keys, "_salt"], how).drop("_salt")


def with_machine(
    fact_df: DataFrame,
    machines: DataFrame,
    columns: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Add machine dimension columns to facts. With `how="inner"`, facts for unregistered machines are dropped."""
    return lookup_join(
        fact_df, machines.select("machine_id", *columns), ["machine_id"], salt_by, how
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return (
        _estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _salts_per_key(
    fact_df: DataFrame, join_keys: Sequence[str], dim_bytes: int
) -> Column:
    """Return the number of salts for each join key.

    Every key is salted if the facts are streaming or at least as large as the replicated dimension.
    Otherwise it is cheaper to scan for hot keys and salt only those.
    """
    num_salts = SALTS_PER_TASK * parallelism(fact_df.sparkSession)
    if fact_df.isStreaming:
        return lit(STREAM_SALTS)
    if _estimated_bytes(fact_df) >= num_salts * dim_bytes:
        return lit(num_salts)
    composite_key = concat_ws(",", *[col(key).cast("string") for key in join_keys])
    top_keys, num_rows = (
        fact_df.select(composite_key.alias("key"))
        .selectExpr(FREQUENT_KEYS, "count(*)")
        .first()
    )
    key_salts = {
        key: math.ceil(num_salts * count / num_rows)
        for key, count in top_keys
        if num_salts * count > num_rows
    }
    salt_map = from_json(lit(json.dumps(key_salts)), "map<string, int>")
    return coalesce(try_element_at(salt_map, composite_key), lit(1))


def _estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to choose join strategies, derived from input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
