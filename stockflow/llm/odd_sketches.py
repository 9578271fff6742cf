"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from them.

Each bit of an odd sketch stores the parity of the MinHash samples that hash to it. Shared samples
cancel when two sketches are XORed, so the popcount estimates how many differ. See Mitzenmacher,
Pagh and Pham, "Efficient estimation for high similarities using odd sketches" (2014).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from stockflow.llm.arrays import (
    lengths_to_bounds,
    mix64,
    concat_ranges,
    rolling_hashes,
    is_run_start,
)
from stockflow.llm.texts import Texts


def compute_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, and the per-text bounds.

    ASCII letters are lowercased. A text shorter than `width` words has one shingle, or none if it has no words.
    """
    words = texts.lowered().words()
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    shingles = rolling_hashes(padded, width)[
        concat_ranges(words.bounds[:-1] + np.arange(len(counts)) * (width - 1), counts)
    ]
    bounds = lengths_to_bounds(counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = is_run_start(shingles)
    distinct_mask[bounds[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_bounds(distinct_mask)[bounds]


@dataclass(frozen=True)
class Sketcher:
    """Builds MinHash signatures, LSH band keys and odd sketches tuned for high recall at `threshold`.

    For a pair at the similarity threshold, banding and the sketch filter each have a false negative
    rate of at most `miss`. The rate is far lower for more similar pairs.
    """

    threshold: float
    samples: int = 256
    bits: int = 1024
    miss: float = 1e-7

    @cached_property
    def banding(self) -> tuple[int, int]:
        """Return (band count, samples per band) for the widest bands that satisfy the `miss` bound."""
        for width in range(self.samples, 0, -1):
            for n_bands in range(1, self.samples // width + 1):
                if (1 - self.threshold**width) ** n_bands <= self.miss:
                    return n_bands, width
        raise ValueError(
            f"{self.samples} samples are too few for a similarity of {self.threshold}"
        )

    @cached_property
    def most_odd_bits(self) -> int:
        """Return the maximum XOR popcount that passes the filter. Each differing sample flips at most two bits."""
        tail_probability = 0.0
        for n_differing in range(self.samples, 0, -1):
            probability = (1 - self.threshold) ** n_differing * self.threshold ** (
                self.samples - n_differing
            )
            tail_probability += math.comb(self.samples, n_differing) * probability
            if tail_probability > self.miss:
                return 2 * n_differing
        return 0

    def similarity(self, odd_bits: np.ndarray | int) -> np.ndarray:
        """Estimate Jaccard similarity from the XOR popcount (Hamming distance) of two sketches."""
        parity_bias = np.maximum(1 - 2 * np.asarray(odd_bits) / self.bits, 1e-9)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)

    def minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature per set, hashing each sample together with its index."""
        sample_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        values = shingles.astype(np.uint32) | 1
        non_empty = np.diff(bounds) > 0
        starts = bounds[:-1][non_empty]
        permuted = np.empty(len(shingles), np.uint32)
        signatures = np.zeros((len(non_empty), self.samples), np.uint64)
        signatures[non_empty] = np.column_stack(
            [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
                for multiplier in mix64(sample_ids).astype(np.uint32) | 1
            ]
        )
        return mix64(signatures | sample_ids << 32)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one LSH key per set and band. Sets share a key if all samples in the band match."""
        n_bands, width = self.banding
        return (
            signatures[:, : n_bands * width]
            .reshape(-1, n_bands, width)
            .sum(axis=2)
            .view(np.int64)
        )

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each set's odd sketch, a parity bitmap packed into 64-bit words."""
        bit_indices = (signatures % self.bits).view(np.int64) + np.arange(
            len(signatures)
        )[:, None] * self.bits
        parities = (
            np.bincount(
                bit_indices.ravel(), minlength=len(signatures) * self.bits
            ).astype(np.uint8)
            & 1
        )
        return np.packbits(parities).view(np.int64).reshape(len(signatures), -1)
