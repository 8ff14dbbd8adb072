"""Word shingle sets and MinHash signatures for text columns."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallyway.llm.batches import (
    hash_strings,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
)

# Number of two-byte MinHash values per signature.
SIGNATURE_LENGTH = 128

_SUMMARY_SCHEMA = "struct<n_shingles long, digest binary, signature binary>"
# Every permutation scans all the hashes of a slice, so they should fit in the CPU cache.
_SLICE_BYTES = 1 << 19


def shingle_set(text: Column, shingle_words: int) -> Column:
    """Return the 64-bit hashes of the distinct shingles of a non-null text, after ASCII lowercasing.

    A text with fewer than `shingle_words` words yields a single shingle, and a text with no words yields none.
    """

    def build_sets(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_shingles(texts, shingle_words)
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    return map_texts(build_sets, text, "array<long>", _SLICE_BYTES)


def shingle_set_summary(text: Column, shingle_words: int) -> Column:
    """Summarise a text's `shingle_set` as its size `n_shingles`, a 128-bit `digest` and a MinHash `signature`.

    Two signatures match at each position with probability equal to the Jaccard similarity of their sets.
    """

    def summarise(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_shingles(texts, shingle_words)
        sizes = np.diff(offsets)
        nonempty = np.flatnonzero(sizes)
        digests = np.zeros((len(texts), 2), np.uint64)
        signatures = np.zeros((len(texts), SIGNATURE_LENGTH), np.uint16)
        for i, addends in enumerate((hashes, mix64(hashes))):
            digests[nonempty, i] = np.add.reduceat(addends, offsets[nonempty])
        # The hashes are already uniformly distributed, so multiplying by an odd number is a sufficient permutation.
        hashes32 = hashes.astype(np.uint32)
        starts = offsets[nonempty]
        for i, multiplier in enumerate(
            mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        ):
            signatures[nonempty, i] = np.minimum.reduceat(hashes32 * multiplier, starts)
        fields = [sizes, _rows_as_binary(digests), _rows_as_binary(signatures)]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "signature"])

    return map_texts(summarise, text, _SUMMARY_SCHEMA, _SLICE_BYTES)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as one flat array, with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary, codes = words.distinct()
    n_words = np.diff(words.offsets)
    padding = shingle_words - 1
    # Zero-pad each text so that a short text still forms one full shingle.
    word_hashes = np.insert(
        hash_strings(vocabulary, 0)[codes], np.repeat(words.offsets[1:], padding), 0
    )
    window_hashes = np.zeros(max(len(word_hashes) - padding, 0), np.uint64)
    for shift in range(shingle_words):
        window_hashes = mix64(
            window_hashes + word_hashes[shift : shift + len(window_hashes)]
        )

    n_shingles = np.maximum(n_words - padding, n_words > 0)
    hashes = window_hashes[
        concat_ranges(words.offsets[:-1] + padding * np.arange(len(texts)), n_shingles)
    ]
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][n_shingles > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    width = matrix.shape[1] * matrix.itemsize
    return pa.Array.from_buffers(
        pa.binary(width), len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())
