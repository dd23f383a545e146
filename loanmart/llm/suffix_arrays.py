"""Build suffix and longest common prefix (LCP) arrays for a text shard, and merge sorted runs."""

from collections.abc import Sequence

import numpy as np

from loanmart.llm.batches import lengths_to_offsets

# Two ranks and a position are packed into one 64-bit sort key, and symbols are 16 bits wide.
_SYMBOL_BITS = 21
MAX_SYMBOLS = 1 << _SYMBOL_BITS
MAX_TEXTS = (1 << 16) - 256
_LANE_LENGTH = 256


def texts_to_symbols(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into a symbol array and return it with the text boundary offsets.

    Each text ends with a unique sentinel above the byte range, so matches cannot cross texts.
    """
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    if offsets[-1] > MAX_SYMBOLS or len(texts) > MAX_TEXTS:
        raise ValueError("too much text for one suffix array")
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype("<u2")
    symbols[offsets[1:] - 1] = 256 + np.arange(len(texts))
    return symbols, offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be unique.

    Uses Larsson and Sadakane's prefix doubling ("Faster suffix sorting", 2007). Suffixes that share
    their first `depth` symbols form a group, ranked by its position in the array. Each pass sorts
    every group by the rank `depth` symbols ahead, doubling the depth. Singleton groups are already
    sorted and are skipped in later passes.
    """
    size = len(symbols)
    bit_width = int(symbols.max()).bit_length()
    depth = 2 * _SYMBOL_BITS // bit_width
    padded = np.concatenate([symbols, np.zeros(depth, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for step in range(depth):
        keys <<= bit_width
        keys |= padded[step : step + size]

    rank = np.empty(size, np.int32)
    positions = np.arange(size, dtype=np.int32)
    suffixes = np.arange(size)
    while len(positions):
        keys <<= _SYMBOL_BITS
        keys |= suffixes
        keys.sort()
        suffixes = keys & (MAX_SYMBOLS - 1)
        keys >>= _SYMBOL_BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(positions * is_group_start[:-1])
        rank[suffixes] = group_ranks
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions[unsorted]
        suffixes = suffixes[unsorted]
        keys = np.left_shift(group_ranks[unsorted], _SYMBOL_BITS, dtype=np.int64)
        keys |= rank[depth:][suffixes]
        depth *= 2

    suffix_array = np.empty(size, np.int64)
    suffix_array[rank] = np.arange(size)
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array` (0 for the first).

    Uses the algorithm of Kasai et al. (2001): in text order, the LCP drops by at most one between
    consecutive suffixes, so comparison resumes from there. The text is split into lanes for
    vectorized processing, and each step compares four symbols.
    """
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(4, "<u2")])
    packed = np.ndarray(size + 1, "<u8", padded, strides=2).copy()
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    # Compare the first suffix with a sentinel past the end that mismatches immediately.
    predecessors[suffix_array[0]], packed[size] = size, ~packed[suffix_array[0]]

    lcp = np.empty(size, np.int32)
    positions = np.arange(0, size, _LANE_LENGTH)
    ends = np.minimum(positions + _LANE_LENGTH, size)
    match_lengths = np.zeros(len(positions), np.int64)
    while len(positions):
        diff_bits = (
            packed[positions + match_lengths]
            ^ packed[predecessors[positions] + match_lengths]
        )
        match_lengths += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 4
        lcp[positions] = match_lengths
        has_mismatch = diff_bits != 0
        positions += has_mismatch
        match_lengths = np.maximum(match_lengths - has_mismatch, 0)
        if not (is_active := positions < ends).all():
            positions = positions[is_active]
            ends = ends[is_active]
            match_lengths = match_lengths[is_active]
    return lcp[suffix_array]


def merge_runs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two runs of records, each sorted by a unique `key`, using binary search.

    Return the merged run, with keys present in both inputs marked `repeated`, and the newly
    detected duplicate records from both sides.
    """
    positions = np.searchsorted(left["key"], right["key"])
    in_both = left["key"][np.minimum(positions, len(left) - 1)] == right["key"]
    duplicates = np.concatenate([left[positions[in_both]], right[in_both]])
    left = left.copy()
    left["repeated"][positions[in_both]] = True
    return (
        np.insert(left, positions[~in_both], right[~in_both]),
        duplicates[~duplicates["repeated"]],
    )
