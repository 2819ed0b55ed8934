"""Near-duplicate document detection using locality-sensitive hashing (LSH) on SetSketch registers.

1. Sketch every text and collapse exact duplicates to their smallest id.
2. Assign texts that match on a band of registers to the same LSH bucket.
3. Within each bucket, use the joint likelihood estimate to link texts that may meet the Jaccard threshold.
4. Within each resulting cluster, verify the edges against the full shingle sets.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from millwright.llm.arrays import (
    TokenizedTexts,
    from_bytes,
    lengths_to_offsets,
    find_run_boundaries,
    slice_batches,
    split_words,
    to_bytes,
)
from millwright.llm.columns import fingerprint, coalesce_to_empty
from millwright.llm.components import connected_components
from millwright.llm.group_links import BLOCK_ROWS, build_group_edges
from millwright.llm.set_sketch import (
    REGISTER_TYPE,
    estimate_pairwise_jaccard,
    sketch_sets,
)
from millwright.llm.workspace import Workspace, workspace
from millwright.sources.scratch import stage

MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair remains a candidate if its Jaccard estimate is at most `tolerated_errors` standard errors below
    the threshold. With the defaults, banding and estimation have a combined false negative rate of less
    than one in a million for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_registers: int = 6
    tolerated_errors: float = 5.5
    block_rows: int = BLOCK_ROWS

    @property
    def n_registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def min_estimate(self) -> float:
        threshold = self.min_percent / 100
        return threshold - self.tolerated_errors * math.sqrt(
            max(threshold * (1 - threshold), 0.01) / self.n_registers
        )

    @property
    def sketch_type(self) -> np.dtype:
        return np.dtype(
            [("registers", REGISTER_TYPE, (self.n_registers,)), ("size", "<u4")]
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components and flag the ones to keep.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    component) and `kept`.

    Text is split on ASCII whitespace and A-Z is lowercased. Each text is represented by all of its distinct
    shingles, regardless of length; a text shorter than one shingle forms a single shingle. Two documents
    share an edge if the Jaccard similarity of their shingle sets is at least `min_percent` percent.

    Null texts and texts with no words have no edges. Neither do rows with a null id, which are kept and get
    a null component. Rows with the same id form one vertex with the edges of all their texts, and each gets
    an output row. Empty input gives empty output. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as ws:
        sketches = _build_sketches(ws, docs, similarity)
        components = _find_duplicate_components(
            ws, docs, sketches, similarity
        ).withColumnRenamed("node", "doc_id")
        shingle_counts = sketches.select("doc_id", "n_shingles")
        labelled_docs = shingle_counts.where("doc_id IS NOT NULL").join(
            components, "doc_id", "left"
        )
        labelled_docs = labelled_docs.unionByName(
            shingle_counts.where("doc_id IS NULL"), allowMissingColumns=True
        )
        component_id = coalesce("component", "doc_id")
        is_canonical = component_id.eqNullSafe(col("doc_id"))
        return stage(
            labelled_docs.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_canonical.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` flags as kept, preserving all columns.

    Rows with the same non-null id and text are deduplicated to a single row.
    """
    duplicate_ids = stage(
        find_near_duplicates(docs, similarity)
        .where("NOT kept")
        .select("doc_id")
        .distinct()
    )
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", struct("*").alias("row"))
    dedup_window = Window.partitionBy("doc_id", xxhash64("row.text")).orderBy(
        xxhash64(col("row").cast("string"))
    )
    retained_docs = (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("copy", row_number().over(dedup_window))
        .where("copy = 1")
    )
    return retained_docs.select("row.*").union(docs.where("doc_id IS NULL"))


def _build_sketches(
    ws: Workspace, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    text = coalesce_to_empty("text")
    texts = docs.select(
        col("doc_id").cast("long"), fingerprint(text).alias("print"), text.alias("text")
    )
    schema = "doc_id long, print binary, n_shingles long, sketch binary"
    return ws.stage(texts.mapInArrow(partial(_sketch_partition, similarity), schema))


def _find_duplicate_components(
    ws: Workspace, docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    text_groups = ws.summarise(
        sketches,
        "print",
        F.min("doc_id").alias("node"),
        first("sketch").alias("payload"),
    )
    exact_duplicates = text_groups.where(col("group_size") > 1).attach(
        sketches.select("print", "doc_id"), "doc_id"
    )
    exact_duplicates = exact_duplicates.where("doc_id > node").select("doc_id", "node")

    clusters = _find_candidate_clusters(
        ws, text_groups.table.select("node", "payload"), similarity
    )
    texts = docs.select(
        col("doc_id").cast("long").alias("node"),
        coalesce_to_empty("text").alias("payload"),
    )
    members = ws.stage(
        texts.join(clusters.withColumnRenamed("component", "group"), "node")
    )
    edges = build_group_edges(
        ws, members, partial(_build_exact_matcher, similarity), similarity.block_rows
    )
    return connected_components(ws, edges.union(exact_duplicates))


def _find_candidate_clusters(
    ws: Workspace, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster texts that share an LSH bucket and whose Jaccard estimate is at least `min_estimate`.

    To limit shuffle size, bucketing uses only band hashes; sketches are then joined to texts that share a bucket.
    """
    band_bytes = similarity.band_registers * REGISTER_TYPE.itemsize
    bands = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    bucket_key = xxhash64(
        "band", substring("payload", col("band") * band_bytes + 1, band_bytes)
    )
    buckets = bands.select("node", bucket_key.alias("group"))
    with workspace(sketches.sparkSession) as temp_ws:
        shared_buckets = temp_ws.summarise(buckets, "group", larger_than=1).attach(
            buckets, "node"
        )
        members = temp_ws.stage(
            shared_buckets.select("group", "node").join(sketches, "node")
        )
        edges = build_group_edges(
            temp_ws,
            members,
            partial(_build_sketch_matcher, similarity),
            similarity.block_rows,
        )
        return connected_components(ws, edges)


def _sketch_partition(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", 1 << 19):
        words = split_words(pc.ascii_lower(batch["text"]))
        _, starts = _distinct_shingles(words, similarity.shingle_words)
        hashes = words.windows(similarity.shingle_words)[0][starts]
        row_indices = words.owners[starts]
        sketches = np.empty(len(batch), similarity.sketch_type)
        sketches["registers"] = sketch_sets(
            hashes, row_indices, len(batch), similarity.n_registers
        )
        sketches["size"] = sizes = np.bincount(row_indices, minlength=len(batch))
        packed_sketches = from_bytes(
            sketches.view(np.uint8), np.arange(len(batch) + 1) * sketches.itemsize
        )
        columns = {
            "doc_id": batch["doc_id"],
            "print": batch["print"],
            "n_shingles": sizes,
            "sketch": packed_sketches,
        }
        yield pa.record_batch(columns)


def _distinct_shingles(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a collision-free id and a starting word index for each distinct shingle of each text, in text order."""
    remaining_words = np.cumsum(words.counts)[words.owners] - np.arange(
        len(words.codes)
    )
    starts = np.flatnonzero(
        remaining_words >= np.minimum(words.counts, shingle_words)[words.owners]
    )
    shingle_ids = words.codes[starts].astype(np.int64)
    remaining_words = remaining_words[starts]
    for offset in range(1, shingle_words):
        next_codes = np.where(
            remaining_words > offset,
            words.codes.take(starts + offset, mode="clip") + 1,
            0,
        )
        shingle_ids = (
            pa.array(shingle_ids << 32 | next_codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    keys = words.owners[starts] << 32 | shingle_ids
    order = np.argsort(keys)
    unique_indices = order[find_run_boundaries(keys[order])[:-1]]
    return shingle_ids[unique_indices], starts[unique_indices]


def _build_sketch_matcher(
    similarity: SimilarityConfig, payloads: pa.Array
) -> Callable[[int, int], np.ndarray]:
    sketches = to_bytes(payloads)[0].view(similarity.sketch_type)
    registers = sketches["registers"].copy()
    sizes = sketches["size"].astype(float)
    min_estimate = similarity.min_estimate
    return (
        lambda start, end: estimate_pairwise_jaccard(
            registers[start:end], sizes[start:end]
        )
        >= min_estimate
    )


def _build_exact_matcher(
    similarity: SimilarityConfig, payloads: pa.Array
) -> Callable[[int, int], np.ndarray]:
    words = split_words(pc.ascii_lower(payloads))
    shingle_ids, starts = _distinct_shingles(words, similarity.shingle_words)
    row_indices = words.owners[starts]
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(payloads)))

    def build_adjacency_matrix(start: int, end: int) -> np.ndarray:
        shingle_slice = slice(offsets[start], offsets[end])
        sizes = np.diff(offsets[start : end + 1])
        intersections = _intersection_sizes(
            shingle_ids[shingle_slice], row_indices[shingle_slice] - start, end - start
        )
        return (intersections > 0) & (
            100 * intersections
            >= similarity.min_percent * (sizes[:, None] + sizes - intersections)
        )

    return build_adjacency_matrix


def _intersection_sizes(
    elements: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying the incidence matrix by its transpose in column chunks.

    Elements that occur only once are skipped, so only the off-diagonal entries are valid.
    """
    order = np.argsort(elements)
    counts = np.diff(find_run_boundaries(elements[order]))
    set_indices = set_indices[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    offsets = lengths_to_offsets(counts)
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, len(counts), MATRIX_COLUMNS):
        chunk = counts[start : start + MATRIX_COLUMNS]
        incidence = np.zeros((n_sets, len(chunk)), np.float32)
        incidence[
            set_indices[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
