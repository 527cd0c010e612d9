"""A hash table from 64-bit integer keys to integer values, with vectorized lookups."""

import numpy as np

from claimsift.llm.kernels.words import GOLDEN_RATIO_64


class HashTable:
    """Open addressing with linear probing and a load factor of at most 1/3. ``values`` must not contain ``missing``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self._bits = (3 * len(keys) + 1).bit_length()
        self._missing = missing
        self._keys = np.zeros(1 << self._bits, np.int64)
        self._values = np.full(1 << self._bits, missing, np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_free = self._values[slots] == missing
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._first_slots(keys)
        values = self._values[slots]
        pending = np.flatnonzero(
            (self._keys[slots] != keys) & (values != self._missing)
        )
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            values[pending] = slot_values = self._values[slots]
            is_collision = (self._keys[slots] != keys[pending]) & (
                slot_values != self._missing
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
