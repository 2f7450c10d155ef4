"""Shingling, MinHash signatures, LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap per MinHash sample.
Samples shared by two sets cancel in the XOR of their bitmaps, so its population count measures only
the symmetric difference. The estimate is most precise for highly similar sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ridetally.llm import arrays

Counts = np.ndarray | Column

_SHINGLE_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares text sketches. Sets match at a Jaccard similarity of at least `percent`.

    With the defaults, the LSH false-negative rate is about one in a million at the threshold and
    one in a billion at 80% similarity. The sketch filter rejects a pair only if its estimated
    similarity is `sigmas` standard deviations below the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 51
    band_rows: int = 5
    bits: int = 1024
    sigmas: float = 5.0

    @property
    def samples(self) -> int:
        """The number of samples in a MinHash signature."""
        return self.bands * self.band_rows

    def is_enough(
        self, overlap: Counts, left_size: Counts, right_size: Counts
    ) -> Counts:
        """Return whether two sets with `overlap` shingles in common meet the Jaccard threshold."""
        return (100 + self.percent) * overlap >= self.percent * (left_size + right_size)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets."""
        words, word_offsets = arrays.split_words(pc.ascii_lower(texts))
        n_words = np.diff(word_offsets)
        widths = np.minimum(n_words, self.shingle_words)
        counts = np.where(n_words > 0, n_words - widths + 1, 0)
        starts = arrays.concat_ranges(word_offsets[:-1], counts)
        lengths = np.repeat(widths, counts)
        rolling_hashes = arrays.rabin_karp(
            arrays.hash_words(words), starts, lengths, _SHINGLE_HASH_BASE
        )
        shingles = arrays.splitmix64_finalize(rolling_hashes)
        offsets = arrays.lengths_to_offsets(counts)
        for start, stop in zip(offsets[:-1], offsets[1:]):
            shingles[start:stop].sort()
        distinct_indices = arrays.run_starts(
            shingles, arrays.lengths_to_segment_ids(counts)
        )
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def minhash(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one MinHash signature per set, salting samples by index to keep them distinct."""
        salts = arrays.splitmix64_finalize(
            np.arange(1, self.samples + 1, dtype=np.uint64)
        )
        hashes = shingles.astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, self.samples), np.uint64)
        starts = offsets[non_empty]
        permuted = np.empty_like(hashes)
        for i, multiplier in enumerate(salts.astype(np.uint32) | 1):
            np.multiply(hashes, multiplier, out=permuted)
            min_hashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
        return arrays.splitmix64_finalize(min_hashes ^ salts)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band. Bands with identical samples get the same key."""
        return (
            signatures.reshape(-1, self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return the parity of the number of samples mapped to each bit, packed in 64-bit words."""
        bit_indices = (signatures % self.bits).astype(np.int64) + self.bits * np.arange(
            len(signatures)
        )[:, None]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=len(signatures) * self.bits) & 1
        )
        return (
            np.packbits(parity.astype(np.uint8))
            .view(np.uint64)
            .reshape(len(signatures), -1)
        )

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard similarity from pairs of odd sketches."""
        hamming_distance = np.bitwise_count(left ^ right).sum(axis=-1)
        parity_bias = np.maximum(1 - 2 * hamming_distance / self.bits, 1 / self.bits)
        return 1 + self.bits / (4 * self.samples) * np.log(parity_bias)

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity that qualifies a pair for exact comparison."""
        threshold = self.percent / 100
        load = 8 * self.samples * (1 - threshold) / self.bits
        sampling_variance = threshold * (1 - threshold) / self.samples
        collision_variance = (
            self.bits * (math.exp(load) - 1 - load) / (4 * self.samples) ** 2
        )
        return threshold - self.sigmas * math.sqrt(
            sampling_variance + collision_variance
        )
