"""Batched b-bit MinHash (Li and König, 2010) over word shingles.

Locality-sensitive hashing (LSH) bands are computed from the full MinHash values. Each value is then truncated to its
lowest bits and packed into bit planes, so comparing two signatures takes only a few XORs and popcounts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aerolens.llm.arrays import (
    hash_binary_values,
    lengths_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
    run_offsets,
    mix64,
    sorted_distinct,
    split_words,
)

_NUM_PERMUTATIONS = 256
_BITS_PER_MINHASH = 2

# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
_MAX_FALSE_NEGATIVE_RATE = 1e-5

# A pair is verified exactly unless its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5

_SHINGLE_CHUNK_SIZE = 2**16


@dataclass(frozen=True)
class MinHasher:
    """Builds MinHash sketches of ``shingle_words``-word shingles for a Jaccard similarity threshold of ``percent``."""

    shingle_words: int
    percent: int

    def __post_init__(self):
        if self.shingle_words < 1 or not 5 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 5 to 100 percent"
            )

    @property
    def band_rows(self) -> int:
        """The largest band size within the false negative limit. Larger bands produce fewer false positives."""
        similarity = self.percent / 100
        return max(
            rows
            for rows in range(1, 33)
            if (1 - similarity**rows) ** (_NUM_PERMUTATIONS // rows)
            <= _MAX_FALSE_NEGATIVE_RATE
        )

    @property
    def least_estimate(self) -> float:
        """The lower confidence bound on the estimated similarity of a pair at the threshold."""
        collision_prob = 0.5**_BITS_PER_MINHASH
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        return self.percent / 100 - _STANDARD_ERRORS * math.sqrt(
            match_prob * (1 - match_prob) / _NUM_PERMUTATIONS
        ) / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets.

        A text shorter than ``shingle_words`` yields a single shingle of all its words. A text with no words yields none.
        """
        words = split_words(texts, lower=True)
        hashes = hash_binary_values(words.distinct)[words.codes]
        text_ids = offsets_to_segment_ids(words.offsets)
        shingles = hashes.copy()
        for shift in range(1, self.shingle_words):
            extended = mix64(shingles[:-shift]) + hashes[shift:]
            np.copyto(
                shingles[:-shift], extended, where=text_ids[shift:] == text_ids[:-shift]
            )
        starts = words.offsets[:-1]
        lengths = np.diff(words.offsets)
        ends = starts + np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        sets = [
            sorted_distinct(shingles[start:end]) for start, end in zip(starts, ends)
        ]
        return np.concatenate(sets), lengths_to_offsets(
            [len(shingle_set) for shingle_set in sets]
        )

    def sketch(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band hashes and packed signature bytes, with one row per shingle set."""
        minhashes = _compute_minhashes(shingles, offsets)
        salted_hashes = mix64(
            minhashes.astype(np.uint64) << 32
            | np.arange(_NUM_PERMUTATIONS, dtype=np.uint64)
        )
        band_size = self.band_rows
        bands = (
            salted_hashes[:, : _NUM_PERMUTATIONS // band_size * band_size]
            .reshape(len(salted_hashes), -1, band_size)
            .sum(axis=2)
        )
        bit_planes = [
            np.packbits((salted_hashes >> bit & 1).astype(bool), axis=1)
            for bit in range(_BITS_PER_MINHASH)
        ]
        return bands.view(np.int64), np.concatenate(bit_planes, axis=1)


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate pairwise Jaccard similarity from the packed ``left`` (rows) and ``right`` (columns) signatures.

    The estimate is corrected for random collisions between truncated MinHash values.
    """
    left, right = (
        side.view(np.uint64).reshape(-1, _BITS_PER_MINHASH, _NUM_PERMUTATIONS // 64).T
        for side in (left, right)
    )
    mismatches = np.zeros((left.shape[2], right.shape[2]), np.uint16)
    for left_planes, right_planes in zip(left, right):
        mismatches += np.bitwise_count(
            np.bitwise_or.reduce(left_planes[:, :, None] ^ right_planes[:, None, :])
        )
    return 1 - mismatches / (_NUM_PERMUTATIONS * (1 - 0.5**_BITS_PER_MINHASH))


def _compute_minhashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash values. Each permutation is a multiplication by an odd number modulo 2**32."""
    values = (mix64(shingles) >> 32).astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, _NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    minhashes = np.empty((_NUM_PERMUTATIONS, len(offsets) - 1), np.uint32)
    # Process sets in chunks small enough to stay in the CPU cache across all permutations.
    chunk_bounds = run_offsets(offsets[:-1] // _SHINGLE_CHUNK_SIZE)
    for start, end in zip(chunk_bounds, chunk_bounds[1:]):
        chunk = values[offsets[start] : offsets[end]]
        chunk_offsets = offsets[start : end + 1] - offsets[start]
        for row, multiplier in zip(minhashes, multipliers):
            row[start:end] = reduce_segments(
                np.minimum, chunk * multiplier, chunk_offsets
            )
    return np.ascontiguousarray(minhashes.T)
