"""A compact hash table with vectorized lookups, for broadcast variables and worker caches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HashTable:
    """Open-addressing table from 64-bit hashes to non-negative integers. Empty slots have the value -1."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, capacity: int, value_dtype: type = np.int32) -> HashTable:
        """Create an empty table sized for `capacity` keys."""
        n_slots = capacity * 3 // 2 + 1
        return cls(np.zeros(n_slots, np.uint64), np.full(n_slots, -1, value_dtype))

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashTable:
        """Build a table from the given keys and values."""
        table = cls.empty(len(keys), values.dtype.type)
        table.put(keys, values)
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        return self.values[self._slots(keys)].astype(np.int64)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert or update the value for each key."""
        while len(keys):
            slots = self._slots(keys)
            self.keys[slots] = keys
            is_stored = self.keys[slots] == keys
            self.values[slots[is_stored]] = values[is_stored]
            keys = keys[~is_stored]
            values = values[~is_stored]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is missing."""
        slots = (keys % len(self.keys)).astype(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            pending = pending[
                (self.values[slots[pending]] >= 0)
                & (self.keys[slots[pending]] != keys[pending])
            ]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return slots
