"""Arrow and NumPy helpers that run on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of `column` data each to limit memory usage."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries((np.cumsum(lengths) - lengths) // target_bytes)
        ):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow pool memory, which an idle worker would otherwise hold through later stages."""
    pa.default_memory_pool().release_unused()


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by `keys` so no group spans batches, yielding each batch with its group boundaries."""
    pending_group = None
    for batch in batches:
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        boundaries = find_run_boundaries(*[batch[key].to_numpy() for key in keys])
        last_group_start = boundaries[-2] if batch.num_rows else 0
        if last_group_start:
            yield batch.slice(0, last_group_start), boundaries[:-1]
        pending_group = batch.slice(last_group_start)
    if pending_group is not None and pending_group.num_rows:
        yield pending_group, np.array([0, pending_group.num_rows])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def local_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, e.g. lengths [2, 3] give [0, 1, 0, 1, 2]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers that decorrelates similar inputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order.

    For each word, `codes` holds its index in `vocabulary` and `owners` the index of its source text.
    `counts` holds the number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and length of the n-gram starting at each word, truncated at the end of its text."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest,
            self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        word_hashes = np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]
        remaining_words = np.cumsum(self.counts)[self.owners] - np.arange(
            len(word_hashes)
        )
        hashes = word_hashes
        for offset in range(1, ngram_size):
            hashes = np.where(
                remaining_words > offset,
                splitmix64_mix(hashes) + np.roll(word_hashes, -offset),
                hashes,
            )
        return hashes, np.minimum(remaining_words, ngram_size)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    words = word_lists.flatten().filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )
