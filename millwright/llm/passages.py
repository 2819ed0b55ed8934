"""Exact substring deduplication using suffix arrays over size-bounded shards.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the smallest hash among
its substrings of a fixed shorter length, so identical windows have the same anchor regardless of position.
Consecutive windows with the same anchor form a *piece*. Pieces whose anchor occurs only once cannot contain
a repeat. The rest are deduplicated with an occurrence count and partitioned into shards by anchor, and each
shard is searched with its own suffix array. The result matches that of a single corpus-wide suffix array.

To handle skew, the pieces of an anchor that is too frequent for one shard are split again using anchors over
longer substrings. At the last level the anchor covers the whole window, so only identical pieces are grouped.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
)

from millwright.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    local_positions,
    splitmix64_mix,
    slice_batches,
    to_bytes,
    iter_group_batches,
)
from millwright.llm.columns import document_key, fingerprint, coalesce_to_empty
from millwright.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from millwright.llm.workspace import Groups, Workspace, workspace
from millwright.sources.scratch import stage

MIN_BYTES = 200
ANCHOR_PIECES = 2048
SHARD_BYTES = 1 << 20
REFINEMENT = 12
SEPARATOR = 1


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_pieces_per_anchor: int = ANCHOR_PIECES,
) -> DataFrame:
    """Remove every passage of at least `min_bytes` bytes that occurs more than once in the corpus.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, exclusive
    `end`) and the remaining bytes in `kept`.

    A byte of the UTF-8 text is removed if it is part of a `min_bytes` substring that also starts at another
    position in the input, including in the same document. All occurrences are removed, even overlapping
    ones, and matches never cross document boundaries. A span may end inside a multi-byte character.
    `max_pieces_per_anchor` only limits shard size and does not affect the result.

    Nothing is removed from null or short texts, and long texts are searched in full. Rows with a null or
    duplicate id are treated like any other document, so duplicate rows match each other. Empty input gives
    empty output. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        coalesce_to_empty("text").cast("binary").alias("content"),
    )
    with workspace(docs.sparkSession) as ws:
        ranges = _find_repeated_ranges(
            ws,
            texts.drop("doc_id"),
            min_bytes,
            max(3 * min_bytes // 4, 1),
            max_pieces_per_anchor,
        )
        ranges = stage(
            ranges.groupBy("key").agg(
                sort_array(collect_set(array("start", "end"))).alias("ranges")
            )
        )
    texts_with_ranges = texts.join(ranges, "key", "left").drop("key")
    return texts_with_ranges.mapInArrow(
        _remove_ranges,
        "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary",
    )


def _find_repeated_ranges(
    ws: Workspace, texts: DataFrame, width: int, reach: int, max_pieces_per_anchor: int
) -> DataFrame:
    """Return the (`key`, `start`, `end`) byte ranges that cover the repeated windows in `content`.

    `reach` is both the number of candidate anchor substrings per window and the maximum number of windows
    per piece. All windows in a piece overlap, so a single range covers its repeats.
    """
    pieces = _find_candidate_pieces(ws, texts, width, reach)
    distinct_pieces = pieces.groupBy("print", "anchor", "content").agg(
        count("*").alias("copies")
    )
    distinct_pieces, n_pieces = ws.measure(distinct_pieces, F.sum("copies"))
    skewed_anchors = ws.summarise(
        distinct_pieces, "anchor", larger_than=max_pieces_per_anchor
    )
    if skewed_anchors.total and reach > 1:
        skewed_pieces = ws.stage(skewed_anchors.attach(distinct_pieces, "print"))
        skewed_texts = skewed_pieces.select(col("print").alias("key"), "content")
        skewed_ranges = _find_repeated_ranges(
            ws, skewed_texts, width, max(reach // REFINEMENT, 1), max_pieces_per_anchor
        )
        skewed_ranges = skewed_ranges.union(
            skewed_pieces.where("copies > 1").select("print", lit(0), length("content"))
        )
        skewed_ranges = (
            skewed_ranges.groupBy("key")
            .agg(F.min("start"), F.max("end"))
            .toDF("print", "first", "last")
        )
        piece_ranges = _search_shards(
            skewed_anchors.attach(distinct_pieces, "print", "left_anti"), width
        )
        piece_ranges = piece_ranges.union(
            skewed_pieces.select("print", "copies").join(skewed_ranges, "print")
        )
    else:
        piece_ranges = _search_shards(distinct_pieces, width)
    repeats = Groups(
        ws.stage(piece_ranges.withColumnRenamed("copies", "group_size")),
        "print",
        n_pieces or 0,
    )
    occurrences = repeats.attach(
        pieces.select("key", "start", "print"), struct("key", "start")
    )
    return occurrences.selectExpr(
        "key", "start + first AS start", "start + last AS `end`"
    )


def _find_candidate_pieces(
    ws: Workspace, texts: DataFrame, width: int, reach: int
) -> DataFrame:
    """Return the pieces whose anchor occurs more than once.

    To limit shuffle size, candidates are found from anchors alone and their content is joined in afterwards.
    """
    with workspace(texts.sparkSession) as temp_ws:
        schema = f"key {texts.schema['key'].dataType.simpleString()}, start int, length int, anchor long"
        piece_spans = temp_ws.stage(
            texts.mapInArrow(partial(_split_into_pieces, width, reach), schema)
        )
        candidate_spans = temp_ws.summarise(
            piece_spans, "anchor", larger_than=1
        ).attach(piece_spans, struct("key", "start"))
        spans_by_key = ws.stage(
            candidate_spans.groupBy("key").agg(
                expr("collect_set(struct(start, length, anchor)) AS cuts")
            )
        )
    pieces = texts.join(spans_by_key, "key").select(
        "key", "content", inline(sort_array("cuts"))
    )
    pieces = pieces.withColumn(
        "content", substring("content", col("start") + 1, col("length"))
    )
    return ws.stage(
        pieces.select(
            "key", "start", "anchor", "content", fingerprint("content").alias("print")
        )
    )


def _search_shards(pieces: DataFrame, width: int) -> DataFrame:
    shards = (
        pieces.select("print", "copies", "anchor", "content")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return shards.mapInArrow(
        partial(_search_partition, width),
        "print binary, copies long, first int, last int",
    )


def _split_into_pieces(
    width: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    multipliers = splitmix64_mix(np.arange(1, width + 2, dtype=np.uint64)) | np.uint64(
        1
    )
    for batch in slice_batches(batches, "content", 1 << 17):
        data, offsets = to_bytes(batch["content"])
        if len(data) < width:
            continue
        hashes = _rolling_reduce(
            data * multipliers[0],
            width - reach + 1,
            lambda left, right, size: left * multipliers[size] + right,
        )
        anchors = _rolling_reduce(
            hashes.view(np.int64), reach, lambda left, right, _: np.minimum(left, right)
        )
        window_start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
        bounds = np.unique(
            np.concatenate(
                [
                    np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
                    offsets,
                    window_start_limits,
                ]
            )
        )
        pieces_per_run = -(-np.diff(bounds) // reach)
        bounds = np.append(
            np.repeat(bounds[:-1], pieces_per_run)
            + local_positions(pieces_per_run) * reach,
            len(data),
        )
        row_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        # A piece whose anchor recurs within it may contain an internal repeat, so emit it twice to make it a candidate.
        anchor_recurrences = (
            np.flatnonzero(hashes.view(np.int64)[reach:] == anchors[:-1]) + 1
        )
        piece_indices = np.r_[
            : len(row_indices),
            np.unique(np.searchsorted(bounds, anchor_recurrences, "right") - 1),
        ]
        piece_indices = piece_indices[
            bounds[piece_indices] < window_start_limits[row_indices[piece_indices]]
        ]
        starts = bounds[piece_indices]
        row_indices = row_indices[piece_indices]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "length": (np.diff(bounds)[piece_indices] + width - 1).astype(np.int32),
                "anchor": anchors[starts],
            }
        )


def _rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `window_size` values by repeated doubling. The final two halves may overlap."""
    size = 1
    while size < window_size:
        shift = min(size, window_size - size)
        values = combine(values[:-shift], values[shift:], size)
        size = size + shift
    return values


def _search_partition(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated byte range, if any, of each piece in a partition sorted by anchor.

    A piece that occurs more than once is repeated in full. It is still included in the suffix array if it
    shares an anchor with a unique piece, which may match against it.
    """
    for pieces, bounds in iter_group_batches(
        slice_batches(batches, "content", SHARD_BYTES), ["anchor"]
    ):
        is_unique = pieces["copies"].to_numpy() == 1
        in_shard = np.repeat(
            np.logical_or.reduceat(is_unique, bounds[:-1]), np.diff(bounds)
        )
        starts, ends = np.zeros((2, len(pieces)), np.int32)
        starts[in_shard], ends[in_shard] = _find_shard_repeats(
            pieces["content"].filter(in_shard), width
        )
        starts = starts * is_unique
        ends = np.where(is_unique, ends, pc.binary_length(pieces["content"]))
        piece_ranges = pa.record_batch(
            {
                "print": pieces["print"],
                "copies": pieces["copies"],
                "first": starts,
                "last": ends,
            }
        )
        yield piece_ranges.filter(starts < ends)


def _find_shard_repeats(pieces: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each piece's first repeated window and the end of its last, or 0 for both if it has none."""
    data, offsets = to_bytes(pieces)
    text = np.append(
        np.insert(data + np.int16(SEPARATOR + 1), offsets[1:], SEPARATOR), np.int16(0)
    )
    predecessors, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    is_repeat = lcp >= width
    is_repeat[predecessors[is_repeat]] = is_repeat[-1] = True
    repeat_starts = np.flatnonzero(is_repeat)
    piece_starts = offsets[:-1] + np.arange(len(pieces))
    low, high = np.searchsorted(
        repeat_starts, [piece_starts, piece_starts + np.diff(offsets) - width + 1]
    )
    return (repeat_starts[low] - piece_starts) * (low < high), (
        repeat_starts[high - 1] - piece_starts + width
    ) * (low < high)


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "content"):
        data, offsets = to_bytes(batch["content"])
        row_indices = batch["ranges"].value_parent_indices().to_numpy()
        starts, ends = (
            batch["ranges"].flatten().flatten().to_numpy().reshape(-1, 2).T
            + offsets[row_indices]
        )
        ends = np.maximum.accumulate(ends)
        is_span_start = np.ones(len(row_indices), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (
            row_indices[1:] != row_indices[:-1]
        )
        starts, ends, row_indices = (
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
            row_indices[is_span_start],
        )

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = lengths_to_offsets(
            np.bincount(row_indices, minlength=len(batch))
        )
        spans = [
            (positions - offsets[row_indices]).astype(np.int32)
            for positions in (starts, ends)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(
                    span_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
                ),
                "kept": from_bytes(
                    retained_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
