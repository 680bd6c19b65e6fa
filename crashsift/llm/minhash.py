"""Shingle sets and their one-permutation MinHash signatures, for a batch of texts."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from crashsift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from crashsift.llm.words import WHITESPACE, ngram_hashes, tokenize


@dataclass(frozen=True)
class MinHashConfig:
    """Texts are alike if the Jaccard similarity of their word shingles reaches ``threshold``.

    Signatures get as many bands of ``band_rows`` values as it takes for two texts right at the
    threshold to share no band with a probability of at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingles and bands must not be empty")
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    @property
    def bands(self) -> int:
        """The number of bands in a signature."""
        apart = 1 - self.threshold**self.band_rows
        return math.ceil(math.log(self.miss_rate, apart)) if apart else 1

    def reached(self, shared, union):
        """Whether ``shared / union`` reaches the threshold, in whole numbers, arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return shared * ratio.denominator >= union * ratio.numerator


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes, in a ragged array.

    A text of fewer than ``width`` words is one shingle, and one without words has none.
    """
    words = tokenize(texts, WHITESPACE)
    # Zeros after each text keep shingles within it and fill up those of short texts.
    firsts = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(firsts[-1], np.uint64)
    padded[concat_ranges(firsts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = ngram_hashes(padded, width)[concat_ranges(firsts[:-1], counts)]
    bounds = lengths_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct = run_start_mask(shingles)
    distinct[bounds[:-1][counts > 0]] = True
    return shingles[distinct], lengths_to_offsets(distinct)[bounds]


def compute_shingle_set_pairs(
    left: pa.Array, right: pa.Array, width: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """The `shingle_sets` of two columns of texts, row by row. A repeated text is read once."""
    distinct = pa.concat_arrays([left, right]).fill_null(b"").dictionary_encode()
    shingles, bounds = compute_shingle_sets(distinct.dictionary, width)
    sets = np.split(shingles, bounds[1:-1])
    return [(sets[a], sets[b]) for a, b in distinct.indices.to_numpy().reshape(2, -1).T]


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, bins: int
) -> np.ndarray:
    """One row of ``bins`` minima per set; zeros for an empty set.

    The one hash order is cut into equal bins, and each keeps its least shingle. An empty bin
    borrows from the first filled one on its own random probe sequence, which all sets share
    (optimal densification; Shrivastava, 2017).
    """
    rows = offsets_to_row_indices(bounds)
    columns = _hash_to_bin(shingles, bins)
    least = run_start_mask(rows * bins + columns)
    rows, filled = rows[least], columns[least]
    minima = np.zeros((len(bounds) - 1, bins), np.uint64)
    minima[rows, filled] = shingles[least]
    probes = _probe_sequences(bins)
    every_bin = np.arange(bins)
    turns = np.argsort(probes, axis=0).astype(np.min_scalar_type(bins))
    for row, (start, end) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(rows)).tolist())
    ):
        if 0 < end - start < bins:
            first_hits = turns.take(filled[start:end], axis=0).min(axis=0)
            minima[row] = minima[row].take(probes[first_hits, every_bin])
    return minima


def compute_band_keys(
    shingles: np.ndarray, bounds: np.ndarray, similarity: MinHashConfig
) -> np.ndarray:
    """One row of bucket keys per set, one key for each band of its signature."""
    minima = compute_signatures(
        shingles, bounds, similarity.bands * similarity.band_rows
    )
    keys = splitmix64(np.arange(similarity.bands, dtype=np.uint64))
    for values in np.split(minima, similarity.band_rows, axis=1):
        keys = splitmix64(keys ^ values)
    return keys.view(np.int64)


def _probe_sequences(bins: int) -> np.ndarray:
    """A column for each bin: itself, and then all others in a fixed random order."""
    lots = splitmix64(np.arange(bins * bins, dtype=np.uint64)).reshape(bins, bins)
    np.fill_diagonal(lots, 0)
    return np.argsort(lots, axis=0)


def _hash_to_bin(hashes: np.ndarray, bins: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)).view(np.int64) * bins) >> 32
