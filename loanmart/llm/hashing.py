"""Vectorized 64-bit hashing of byte strings, words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanmart.llm.batches import flatten_text_bytes, lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_NOT_WHITE_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_LETTER_OR_DIGIT = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective avalanche mix, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(_MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(_MULTIPLIERS[1])
    values ^= values >> 31
    return values


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a polynomial hash of each `values[start:end]`, in O(1) per span via prefix sums."""
    terms = np.add(values, 1, dtype=np.uint64)
    terms *= _powers(GOLDEN_GAMMA, len(values))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(terms, out=prefix_sums[1:])
    hashes = prefix_sums[ends] - prefix_sums[starts]
    hashes *= _powers(pow(GOLDEN_GAMMA, -1, 1 << 64), len(prefix_sums))[starts]
    return mix64(hashes)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def word_hashes(
    texts: pa.Array, keep_punctuation: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of lowercased word hashes and the per-text offsets into it.

    With `keep_punctuation`, words are delimited by ASCII whitespace. Otherwise, they are runs of
    letters and digits.
    """
    texts = pc.utf8_lower(texts.cast(pa.string()))
    if not keep_punctuation:
        texts = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")
    data, offsets = flatten_text_bytes(pc.binary_join_element_wise(texts, "", " "))
    in_word = (_NOT_WHITE_SPACE if keep_punctuation else _LETTER_OR_DIGIT).take(data)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def ngram_hashes(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's word n-gram hashes and the per-text offsets into it.

    A text with fewer than `n` words, including an empty one, produces one hash of all its words.
    """
    counts = np.maximum(np.diff(offsets) - n + 1, 1)
    ngram_offsets = lengths_to_offsets(counts)
    starts = np.arange(ngram_offsets[-1]) + np.repeat(
        offsets[:-1] - ngram_offsets[:-1], counts
    )
    ends = np.minimum(starts + n, np.repeat(offsets[1:], counts))
    return span_hashes(words, starts, ends), ngram_offsets
