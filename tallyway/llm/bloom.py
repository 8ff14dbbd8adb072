"""A log-frequency Bloom filter (Talbot and Osborne, 2007) for approximate counts of 64-bit keys.

Each count is quantized to a level on a logarithmic scale, and the key is inserted once per level up to
that one. A lookup probes successive levels until one is absent. Levels are never underestimated, and
are overestimated in about 1% of lookups.

The filter is sharded by key. Each shard is sized and built by the task that counts its keys, so the
error rate is independent of data size. Within a shard, a key is identified by a 32-bit tag, so only the
tag needs to be shuffled. Tag collisions add far less error than the filter's own false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyway.llm.batches import mix64

BITS_PER_ENTRY = 12
# For cache locality, all bits of an entry are in one 64-bit word and a key's next level is in the next
# word, so probing all levels of a key costs about one memory access.
_BITS_SET_PER_ENTRY = 5
# Odd multiplier that derives a key's hash for each level from that of the previous level.
_LEVEL_HASH_CONSTANT = 0xD1342543DE82EF95


@dataclass(frozen=True)
class CountCodebook:
    """Quantizes counts to log-scale levels. Level `j` (1-based) covers counts in `[floors[j - 1], floors[j])`."""

    base: float = 1.5

    @property
    def floors(self) -> np.ndarray:
        """The minimum count of each level."""
        return np.unique(np.ceil(self.base ** np.arange(63 / np.log2(self.base) + 1)))

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantize each count to its level. A count of 0 maps to level 0."""
        return np.searchsorted(self.floors, counts, side="right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Decode each level to an estimated count: the geometric mean of its range's bounds."""
        floors = self.floors
        return np.append(0, np.sqrt(floors[:-1] * (floors[1:] - 1))).take(
            levels, mode="clip"
        )


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID of each key. Keys are range-partitioned, so the ID is non-decreasing in the key."""
    return ((keys >> 32) * n_shards >> 32).astype(np.int64)


def get_key_tags(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the 32-bit tag of each key: its relative position in its shard's key range."""
    return (keys * n_shards >> 32).astype(np.uint32)


def build_shard(tags: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a shard containing `tags` at the given `levels`, and return its bit array as 64-bit words."""
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 64, np.uint64)
    hashes = mix64(tags.astype(np.uint64))
    patterns = _build_bit_patterns()
    word_idx = _first_word_index(hashes, len(words))
    for level in range(1, levels.max(initial=0) + 1):
        active = np.flatnonzero(levels >= level)
        word_idx = word_idx[active]
        hashes = hashes[active] * _LEVEL_HASH_CONSTANT
        levels = levels[active]
        np.bitwise_or.at(words, word_idx, patterns[hashes >> 48])
        word_idx = (word_idx + 1) % len(words)
    return words


def lookup_levels(
    keys: np.ndarray, words: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Look up the level of each key. `words` holds the concatenated shards, which start at `offsets`."""
    return _probe_levels(
        get_shard_ids(keys, len(offsets) - 1),
        get_key_tags(keys, len(offsets) - 1),
        words,
        offsets,
    )


def lookup_shard_levels(tags: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Look up the level of each tag in a single shard."""
    return _probe_levels(
        np.zeros(len(tags), np.int64), tags, words, np.array([0, len(words)])
    )


def _probe_levels(
    shard_ids: np.ndarray, tags: np.ndarray, words: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    active = np.flatnonzero(np.diff(offsets)[shard_ids])
    start = offsets[shard_ids]
    stop = offsets[shard_ids + 1]
    hashes = mix64(tags[active].astype(np.uint64))
    patterns = _build_bit_patterns()
    word_idx = start[active] + _first_word_index(
        hashes, (stop - start)[active].astype(np.uint64)
    )
    levels, level = np.zeros(len(tags), np.uint16), 0
    while len(active):
        level = level + 1
        hashes = hashes * _LEVEL_HASH_CONSTANT
        masks = patterns.take((hashes >> 48).view(np.int64))
        hits = np.flatnonzero(words.take(word_idx) & masks == masks)
        active = active.take(hits)
        hashes = hashes.take(hits)
        word_idx = word_idx.take(hits) + 1
        levels[active] = level
        at_end = word_idx == stop.take(active)
        word_idx[at_end] = start[active[at_end]]
    return levels


def _first_word_index(hashes: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
    return ((hashes >> 32) * n_words >> 32).astype(np.int64)


def _build_bit_patterns() -> np.ndarray:
    """Build the lookup table of 65,536 bit masks, indexed by the top 16 bits of an entry's hash."""
    hashes = mix64(np.arange(1, 2**16 + 1, dtype=np.uint64))
    return np.bitwise_or.reduce(
        [1 << (hashes >> 6 * i & 63) for i in range(_BITS_SET_PER_ENTRY)]
    )
