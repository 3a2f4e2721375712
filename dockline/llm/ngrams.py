"""Vectorized counting of hashed character n-grams over a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_BITS = 21
NUM_BUCKETS = 2**HASH_BITS
# Number of characters hashed at a time. Longer input is processed in blocks.
BLOCK_CHARS = 2**18

_FNV_PRIME = np.uint32(0x01000193)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramCounts:
    """A sparse COO matrix sorted by row: ``counts[i]`` is the count of feature ``features[i]`` in text ``rows[i]``."""

    rows: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    text_lengths: np.ndarray


def count_ngrams(
    texts: pa.Array, ngram_sizes: range, bucket_to_feature: np.ndarray | None = None
) -> NgramCounts:
    """Count the n-grams in each text after lowercasing, padding with spaces and mapping control characters to spaces.

    Features are hash buckets unless ``bucket_to_feature`` remaps them; buckets mapped to -1 are dropped.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_indices = np.repeat(np.arange(len(padded), dtype=np.int32), lengths)
    keys = counts = np.empty(0, np.int64)
    for start in range(0, len(code_points), BLOCK_CHARS):
        block = slice(start, start + BLOCK_CHARS + ngram_sizes[-1] - 1)
        new_keys, new_counts = np.unique(
            _ngram_keys(
                code_points[block], row_indices[block], ngram_sizes, bucket_to_feature
            ),
            return_counts=True,
        )
        if start:
            new_keys, inverse = np.unique(
                np.concatenate([keys, new_keys]), return_inverse=True
            )
            new_counts = np.bincount(
                inverse, np.concatenate([counts, new_counts])
            ).astype(np.int64)
        keys, counts = new_keys, new_counts
    return NgramCounts(keys >> HASH_BITS, keys & (NUM_BUCKETS - 1), counts, lengths)


def _ngram_keys(
    code_points: np.ndarray,
    row_indices: np.ndarray,
    ngram_sizes: range,
    bucket_to_feature: np.ndarray | None,
) -> np.ndarray:
    """Return a packed (row, feature) key for each n-gram that starts in the block and does not cross a text boundary."""
    code_points = np.maximum(code_points, ord(" "))
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for size in range(1, ngram_sizes[-1] + 1):
        hashes = hashes[:-1] * _FNV_PRIME + code_points[size - 1 :]
        if size in ngram_sizes:
            buckets = (hashes[:BLOCK_CHARS] * _HASH_MULTIPLIER) >> (32 - HASH_BITS)
            features = (
                buckets
                if bucket_to_feature is None
                else bucket_to_feature.take(buckets)
            )
            starts = np.flatnonzero(features >= 0)
            starts = starts[row_indices[starts] == row_indices[starts + size - 1]]
            keys.append(
                row_indices[starts].astype(np.int64) << HASH_BITS | features[starts]
            )
    return np.concatenate(keys)
