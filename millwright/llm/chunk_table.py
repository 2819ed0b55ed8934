"""Chunk-level tokenisation. No token crosses a chunk boundary, so each distinct chunk is tokenised only once.

Token ids are passed around *packed*: one binary value per text, four little-endian bytes per id.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, log2

from millwright.llm.arrays import from_bytes, release_memory, slice_batches, to_bytes
from millwright.llm.workspace import workspace

ID_TYPE = np.dtype("<u4")
TABLE_CHUNKS = 1_000_000
MAX_TABLE_CHUNK_LENGTH = 48
ROWS_PER_BATCH = 1 << 16
TEXT_SLICE_BYTES = 6 << 20


class Segmenter(Protocol):
    def prepare(self, texts: pa.Array) -> pa.Array:
        """Normalise texts into the form the tokenizer's model expects."""

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return chunk boundaries: byte offsets in the prepared texts that no token crosses."""

    def segment(self, chunks: list[str]) -> list[list[int]]:
        """Return the token ids of each chunk."""


def build_chunk_table(
    texts: DataFrame,
    segmenter_factory: Callable[[], Segmenter],
    max_chunks: int,
    min_batch_uses: int = 1,
) -> Broadcast:
    """Count the distinct chunks in column `text`, tokenise each once and broadcast a chunk-to-ids lookup table.

    The table holds at most `max_chunks` short chunks: the most frequent of those that occur at least
    `min_batch_uses` times in a single batch. `encode_texts` tokenises all other chunks on demand, so
    neither setting affects the result.
    """

    def count_partition_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = segmenter_factory()
        for batch in filter(len, batches):
            parts = slice_batches([batch], "text", TEXT_SLICE_BYTES)
            parts = [
                _count_chunks(_split_into_chunks(part["text"], segmenter)[0])
                for part in parts
            ]
            totals = (
                pa.concat_tables(parts)
                .group_by("chunk", use_threads=False)
                .aggregate([("uses", "sum")])
            )
            frequent = totals.filter(
                pc.greater_equal(totals["uses_sum"], min_batch_uses)
            )
            yield from frequent.rename_columns(["chunk", "uses"]).to_batches(
                ROWS_PER_BATCH
            )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = segmenter_factory()
        for batch in batches:
            yield batch.append_column("ids", _encode_chunks(batch["chunk"], segmenter))

    chunk_counts = texts.select("text").mapInArrow(
        count_partition_chunks, "chunk binary, uses long"
    )
    by_chunk = chunk_counts.where(length("chunk") <= MAX_TABLE_CHUNK_LENGTH).groupBy(
        "chunk"
    )
    with workspace(texts.sparkSession) as work:
        chunks = work.stage(by_chunk.agg(floor(log2(F.sum("uses"))).alias("tier")))
        selected = chunks.where(
            col("tier").isin(_select_frequency_tiers(chunks, max_chunks))
        ).select("chunk")
        table = selected.mapInArrow(
            encode_partition, "chunk binary, ids binary"
        ).toArrow()
    return texts.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in table.columns]
    )


def encode_texts(
    texts: pa.Array,
    segmenter: Segmenter,
    table: Broadcast,
    prefix_ids: Sequence[int],
    suffix_ids: Sequence[int],
) -> pa.Array:
    """Encode each text as packed ids: `prefix_ids`, the ids of its chunks in order, then `suffix_ids`."""
    cached_chunks, cached_ids = table.value
    chunks, text_offsets = _split_into_chunks(texts, segmenter)
    chunks = chunks.dictionary_encode()
    # Hashing the batch's chunks and probing with the table is cheaper than hashing the table for every batch.
    matches = pc.index_in(cached_chunks, chunks.dictionary)
    hits = matches.drop_null().to_numpy()
    misses = np.delete(np.arange(len(chunks.dictionary)), hits)
    ids = pa.concat_arrays(
        [
            cached_ids.filter(matches.is_valid()),
            _encode_chunks(chunks.dictionary.take(misses), segmenter),
        ]
    )
    ids = ids.take(np.argsort(np.concatenate([hits, misses])))
    data, offsets = to_bytes(ids.take(chunks.indices))
    prefix, suffix = (
        np.array(token_ids, ID_TYPE).tobytes() for token_ids in (prefix_ids, suffix_ids)
    )
    return pc.binary_join_element_wise(
        prefix, from_bytes(data, offsets[text_offsets]), suffix, b""
    )


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and their row offsets."""
    data, offsets = to_bytes(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_bytes(
        ids.astype(ID_TYPE, copy=False), offsets.astype(np.int64) * ID_TYPE.itemsize
    )


def _count_chunks(chunks: pa.Array) -> pa.Table:
    groups = pa.table({"chunk": chunks}).group_by("chunk", use_threads=False)
    return groups.aggregate([([], "count_all")]).rename_columns(["chunk", "uses"])


def _select_frequency_tiers(chunks: DataFrame, max_chunks: int) -> list[int]:
    """Return the highest log2 frequency tiers that together fit in `max_chunks`. At most 64 tiers are collected."""
    tier_sizes = sorted(chunks.groupBy("tier").count().collect(), reverse=True)
    running_totals = np.cumsum([size for _, size in tier_sizes])
    return [
        tier
        for (tier, _), total in zip(tier_sizes, running_totals)
        if total <= max_chunks
    ]


def _split_into_chunks(
    texts: pa.Array, segmenter: Segmenter
) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts in order, and each text's offset into that array."""
    release_memory()
    data, offsets = to_bytes(segmenter.prepare(texts))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[segmenter.cuts(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode_chunks(chunks: pa.Array, segmenter: Segmenter) -> pa.Array:
    id_lists = (
        segmenter.segment(
            chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        if len(chunks)
        else []
    )
    ids = pa.array(id_lists, pa.list_(pa.uint32()))
    return pack_ids(ids.values.to_numpy(), ids.offsets.to_numpy())
