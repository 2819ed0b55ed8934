"""Canonical, length-limited Huffman codes over token ids."""

import numpy as np

from millwright.llm.arrays import (
    lengths_to_offsets,
    local_positions,
    find_run_boundaries,
)

# A codeword must fit in the four-byte window starting at the byte that holds its first bit.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each id's optimal code length, limited to `max_bits`, using package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(used_ids)} codes"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """Canonical Huffman code built from code lengths. Codewords are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self._lengths = lengths
        self._block_ids = block_ids
        self._width = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        spans = 1 << (self._width - lengths[ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[ids] = lengths_to_offsets(spans)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        # Decoding table: maps each `_width`-bit pattern to its leading id (high bits) and code length (low byte).
        self._table = np.repeat((ids << 8 | lengths[ids]).astype(np.uint32), spans)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode documents most significant bit first, starting each on a byte boundary.

        Returns the encoded bytes, each document's byte offset, and each block's bit offset within its document.
        """
        sizes = np.diff(offsets)
        bit_offsets = lengths_to_offsets(self._lengths[ids])
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) // 8)
        local_bit_offsets = bit_offsets[:-1] - np.repeat(
            bit_offsets[offsets[:-1]], sizes
        )
        starts = local_bit_offsets + np.repeat(8 * byte_offsets[:-1], sizes)

        word_indices = starts >> 5
        run_starts = find_run_boundaries(word_indices)[:-1]
        word_pairs = np.bitwise_or.reduceat(
            self._left_aligned[ids] >> (starts & 31).view(np.uint64), run_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[run_starts]] = word_pairs >> np.uint64(32)
        words[word_indices[run_starts] + 1] |= word_pairs.astype(np.uint32)

        block_counts = self.blocks(sizes)
        block_starts = (
            np.repeat(offsets[:-1], block_counts)
            + local_positions(block_counts) * self._block_ids
        )
        return (
            words.astype(">u4").view(np.uint8),
            byte_offsets,
            local_bit_offsets[block_starts],
        )

    def decode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        checkpoints: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Decode documents of `sizes` ids each. Decoding is vectorised across blocks, with one table lookup per id."""
        block_counts = self.blocks(sizes)
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=1).astype(np.uint32)
        bit_offsets = checkpoints + np.repeat(8 * offsets[:-1], block_counts)
        entries = np.empty(
            (min(self._block_ids, sizes.max(initial=0)), len(bit_offsets)), np.uint32
        )
        for entry in entries:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") >> (
                32 - self._width - (bit_offsets & 7)
            )
            entry[:] = self._table[lookahead & ((1 << self._width) - 1)]
            bit_offsets += entry & 0xFF
        remaining = (
            np.repeat(sizes, block_counts)
            - local_positions(block_counts) * self._block_ids
        )
        return entries.T[np.arange(len(entries)) < remaining[:, None]] >> 8

    def blocks(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes // self._block_ids)
