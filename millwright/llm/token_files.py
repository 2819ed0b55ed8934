"""Huffman-coded token files.

A token directory contains three Parquet tables, so Spark's output committer can publish them on any file system:

- `code`: a single row defining the Huffman code: the tokens per block and the code length of each token id.
- `documents`: shards in ascending `doc_id` order. Each row holds a document's bitstream, the bit offset
  of each of its blocks, and its token offset within the shard. Blocks can be decoded independently.
- `shards`: the global token offset of each shard. It is written last and serves as the completion marker.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id, xxhash64

from millwright.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    slice_batches,
    to_bytes,
)
from millwright.llm.chunk_table import pack_ids, unpack_ids
from millwright.llm.huffman import CanonicalCode, code_lengths
from millwright.llm.workspace import workspace
from millwright.session import parallelism

ID_LIMIT = 1 << 22
SHARD_BYTES = 128 << 20
ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, bits binary"
STORAGE_SCHEMA = f"{ENCODED_SCHEMA}, shard int, ids_before long"


def write_token_files(
    encoded: DataFrame, folder: str, max_bits: int = 18, block_ids: int = 256
) -> None:
    """Write `doc_id` and packed `ids` to a new directory, using one Huffman code built from global token counts.

    Codewords are at most `max_bits` long. Token ids must be below `ID_LIMIT`, which bounds the counts
    collected to the driver. Documents are compressed before sorting, so only compressed bytes are shuffled.

    Rows are never truncated or deduplicated. Null `ids` are treated as empty. Rows with a null `doc_id`
    sort first, and ties on `doc_id` are broken by a hash of the compressed ids. Empty input produces an
    empty but readable dataset. Other columns are ignored.
    """
    spark = encoded.sparkSession
    with workspace(spark) as work:
        with workspace(spark) as input_work:
            uncompressed = input_work.stage(
                encoded.select(col("doc_id").cast("long"), "ids")
            )
            lengths = code_lengths(_count_token_ids(uncompressed), max_bits)
            compressed = uncompressed.mapInArrow(
                partial(_encode, lengths, block_ids), ENCODED_SCHEMA
            )
            compressed, n_bytes = work.measure(compressed, F.sum(length("bits")))
        sort_keys = ["doc_id", xxhash64("bits")]
        n_shards = max(math.ceil((n_bytes or 0) / SHARD_BYTES), parallelism(spark))
        shards = compressed.repartitionByRange(
            n_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        docs = shards.withColumn("shard", spark_partition_id()).mapInArrow(
            _add_token_offsets, STORAGE_SCHEMA
        )
        docs.write.parquet(f"{folder}/documents", compression="uncompressed")

    code_columns = [
        lit(block_ids).alias("block_ids"),
        lit(lengths.tobytes()).alias("lengths"),
    ]
    spark.range(1, numPartitions=1).select(*code_columns).write.parquet(
        f"{folder}/code"
    )
    shard_sizes = (
        _read_documents(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document as `doc_id`, `start` (its global token offset), `n_tokens` and packed `ids`."""
    block_ids, lengths = spark.read.parquet(f"{folder}/code").first()
    start = (col("shard_start") + col("ids_before")).alias("start")
    docs = _read_documents(spark, folder).join(
        spark.read.parquet(f"{folder}/shards"), "shard"
    )
    return docs.select("doc_id", start, "n_tokens", "checkpoints", "bits").mapInArrow(
        partial(_decode, np.frombuffer(lengths, np.uint8), block_ids),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STORAGE_SCHEMA).parquet(f"{folder}/documents")


def _count_token_ids(docs: DataFrame) -> np.ndarray:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", 8 << 20):
            ids, _ = unpack_ids(batch["ids"])
            if ids.max(initial=0) >= ID_LIMIT:
                raise ValueError(f"token id {ids.max()} is not below {ID_LIMIT}")
            frequencies = np.bincount(ids)
            yield pa.record_batch(
                [np.flatnonzero(frequencies), frequencies[frequencies > 0]],
                ["id", "uses"],
            )

    totals = (
        docs.select("ids")
        .mapInArrow(count_per_batch, "id long, uses long")
        .groupBy("id")
        .sum("uses")
        .toArrow()
    )
    ids, frequencies = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = frequencies
    return counts


def _encode(
    lengths: np.ndarray, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code = CanonicalCode(lengths, block_ids)
    for batch in slice_batches(batches, "ids"):
        ids, offsets = unpack_ids(batch["ids"])
        data, byte_offsets, checkpoints = code.encode(ids, offsets)
        n_tokens = np.diff(offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "checkpoints": pa.ListArray.from_arrays(
                    lengths_to_offsets(code.blocks(n_tokens)), checkpoints
                ),
                "bits": from_bytes(data, byte_offsets),
            }
        )


def _add_token_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        offsets = total + lengths_to_offsets(batch["n_tokens"].to_numpy())
        total = offsets[-1]
        yield batch.append_column("ids_before", pa.array(offsets[:-1]))


def _decode(
    lengths: np.ndarray, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code = CanonicalCode(lengths, block_ids)
    for batch in slice_batches(batches, "bits"):
        n_tokens = batch["n_tokens"].to_numpy()
        ids = code.decode(
            *to_bytes(batch["bits"]),
            batch["checkpoints"].flatten().to_numpy(),
            n_tokens,
        )
        yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
            "ids", pack_ids(ids, lengths_to_offsets(n_tokens))
        )
