"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and their permuted LCP arrays.

A text is an array of small non-negative integers terminated by a unique 0 sentinel.
"""

import numpy as np

from millwright.llm.arrays import (
    lengths_to_offsets,
    local_positions,
    find_run_boundaries,
)

EMPTY_SLOT = -1
MAX_SCAN_BATCH_SIZE = 1 << 14


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    lms_by_symbol = (
        np.sort(text[lms_positions].astype(np.int64) << 32 | lms_positions) & 0xFFFFFFFF
    )
    initial_order = _induced_sort(text, is_s_type, lms_by_symbol)
    sorted_lms = initial_order[is_lms[initial_order]]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[build_suffix_array(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in `suffix_array` and their longest common prefix (LCP) length, in text order.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous position.
    Only the remaining, irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.empty_like(suffix_array)
    prev_symbols = np.roll(text, 1)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    irreducible = np.flatnonzero(prev_symbols != prev_symbols[predecessors])
    ends = np.zeros_like(suffix_array)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible], len(text) - irreducible
    )
    return predecessors, np.maximum.accumulate(ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols shares its last position's type."""
    bounds = find_run_boundaries(text)
    symbols = text[bounds[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(bounds))


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the leftmost S-type (LMS) suffixes at their bucket tails, then induce the L-type and S-type suffixes."""
    type_counts = np.bincount(
        2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bucket_offsets = lengths_to_offsets(type_counts)[::2]
    is_s_slot = np.repeat(np.tile([False, True], len(type_counts) // 2), type_counts)
    lms_counts = np.bincount(text[lms_positions], minlength=len(bucket_offsets) - 1)
    suffix_array = np.where(is_s_slot, 0, EMPTY_SLOT)
    suffix_array[
        np.repeat(bucket_offsets[1:] - lms_counts, lms_counts)
        + local_positions(lms_counts)
    ] = lms_positions

    prev_symbols = np.append(text.dtype.type(-1), text[:-1])
    prev_is_s_type = np.roll(is_s_type, 1)
    _induce_pass(
        suffix_array,
        bucket_offsets[:-1].copy(),
        np.where(prev_is_s_type, -1, prev_symbols),
    )
    reversed_suffixes = np.where(is_s_slot, EMPTY_SLOT, suffix_array)[::-1].copy()
    reversed_suffixes[-1] = len(text) - 1
    _induce_pass(
        reversed_suffixes,
        len(text) - bucket_offsets[1:],
        np.where(prev_is_s_type, prev_symbols, -1),
    )
    return reversed_suffixes[::-1]


def _induce_pass(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan `suffix_array` once. For each suffix i, insert i - 1 at its bucket head unless `prev_symbols[i]` is -1.

    All suffixes up to the next empty slot are independent of each other and are processed as one batch.
    """
    indices = np.arange(MAX_SCAN_BATCH_SIZE)
    position = 0
    batch_size = 64
    while position < len(suffix_array):
        batch = suffix_array[position : position + batch_size]
        if batch[stop := batch.argmin()] == EMPTY_SLOT:
            batch = batch[:stop]
        position = position + len(batch)
        batch_size = min(4 * len(batch) + 256, MAX_SCAN_BATCH_SIZE)
        symbols = prev_symbols.take(batch)
        (active,) = (symbols >= 0).nonzero()
        if len(active):
            keys = symbols.take(active).astype(np.int64) * MAX_SCAN_BATCH_SIZE + active
            keys.sort()
            symbols = keys // MAX_SCAN_BATCH_SIZE
            slots = (
                bucket_heads.take(symbols)
                + indices[: len(keys)]
                - symbols.searchsorted(symbols)
            )
            suffix_array[slots] = batch.take(keys & (MAX_SCAN_BATCH_SIZE - 1)) - 1
            bucket_heads[symbols] = slots + 1


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its dense rank."""
    by_start = np.empty(len(text), np.int32)
    by_start[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_start[sorted_lms]
    limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
    by_start[sorted_lms] = lengths_to_offsets(
        _common_prefix_lengths(text, sorted_lms[:-1], sorted_lms[1:], limits)
        < lengths[1:]
    )
    return by_start[lms_positions]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, capped at `limits`. Compares eight bytes at a time."""
    step = 8 // text.itemsize
    padded = np.append(text, np.zeros(8, text.dtype))
    words = np.ndarray(len(text), "<u8", padded, strides=text.itemsize)
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits)
    offset = 0
    while len(active):
        difference = words[left[active] + offset] ^ words[right[active] + offset]
        equal_bits = np.bitwise_count(~difference & (difference - np.uint64(1)))
        lengths[active] += equal_bits // (8 * text.itemsize)
        offset += step
        active = active[(difference == 0) & (limits[active] > offset)]
    return np.minimum(lengths, limits)
