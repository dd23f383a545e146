"""Weighted shingling, probability Jaccard similarity and ProbMinHash signatures."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loanmart.llm.hashing import GOLDEN_GAMMA, mix64, ngram_hashes, word_hashes


class Shingles(NamedTuple):
    """The sorted hashes of a text's distinct shingles and their relative frequencies."""

    hashes: np.ndarray
    shares: np.ndarray


def extract_shingles(texts: pa.Array, shingle_words: int) -> list[Shingles]:
    """Extract lowercased word n-grams. A text shorter than `shingle_words` is a single shingle."""
    hashes, offsets = ngram_hashes(
        *word_hashes(texts, keep_punctuation=True), shingle_words
    )
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        unique_hashes, counts = np.unique(hashes[start:end], return_counts=True)
        shingle_sets.append(Shingles(unique_hashes, counts / (end - start)))
    return shingle_sets


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact similarity: the sum over shared shingles i of 1 / sum_j max(x_j/x_i, y_j/y_i).

    This measure (Moulton and Jiang, 2018) equals the standard Jaccard index if no shingle repeats.
    With shingles sorted by x/y, the maximum is the y term before i and the x term from i onward.
    """
    indices = np.minimum(
        np.searchsorted(right.hashes, left.hashes), len(right.hashes) - 1
    )
    is_shared = right.hashes[indices] == left.hashes
    x = left.shares[is_shared]
    y = right.shares[indices[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = 1 - x.cumsum() + x
    y_prefix_sum = 1 - y.sum() + y.cumsum() - y
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def compute_signatures(shingle_sets: Sequence[Shingles], size: int) -> np.ndarray:
    """Compute a signature of `size` shingle hashes per text, using ProbMinHash (Ertl, 2020).

    Two signatures match in a slot with probability equal to the texts' similarity. Each shingle
    seeds a Poisson process with its weight as the rate. Each arrival is assigned a random slot, and
    each slot keeps the earliest shingle. A process stops once it is later than all of its text's
    slots, which takes one arrival in a long text. Active processes double their draws on each pass.
    """
    hashes = np.concatenate([shingles.hashes for shingles in shingle_sets])
    rates = np.concatenate([shingles.shares for shingles in shingle_sets])
    text_indices = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    min_times = np.full(len(shingle_sets) * size, np.inf)
    signatures = np.zeros(len(shingle_sets) * size, np.uint64)
    last_times, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        steps = np.arange(n_drawn + 1, 2 * n_drawn + 2, dtype=np.uint64) * np.uint64(
            GOLDEN_GAMMA
        )
        random_bits = mix64(hashes + steps[:, None])
        uniform = ((random_bits >> 24).view(np.int64) + 0.5) / 2.0**40
        arrival_times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
        slots = text_indices * size + (
            (random_bits & 0xFFFFFF).view(np.int64) * size >> 24
        )
        np.minimum.at(min_times, slots.ravel(), arrival_times.ravel())
        min_indices = np.flatnonzero(min_times[slots] == arrival_times)
        signatures[slots.ravel()[min_indices]] = hashes[min_indices % len(hashes)]
        active = np.flatnonzero(
            arrival_times[-1] < min_times.reshape(-1, size).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_indices = text_indices[active]
        last_times = arrival_times[-1, active]
        n_drawn = n_drawn + len(steps)
    return signatures.reshape(-1, size)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Equal bands at different positions get different keys."""
    salted_hashes = mix64(signatures + np.arange(signatures.shape[1], dtype=np.uint64))
    return (
        salted_hashes.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
    )
