"""A byte-level double-array trie with vectorized prefix search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

_N_LABELS = 256


class DoubleArrayTrie:
    """Trie with transitions ``child = base[node] + byte``, valid if ``check[child] == node``."""

    def __init__(self, values: Mapping[bytes, int]):
        labels_by_prefix = defaultdict(set)
        for key in values:
            for length, label in enumerate(key):
                labels_by_prefix[key[:length]].add(label)

        slots, bases = {b"": 0}, {}
        # Reserve the first slots so that leaves, whose base is 0, have no valid transitions.
        occupied = bytearray([1] * _N_LABELS + [0] * _N_LABELS)
        for prefix, labels in sorted(labels_by_prefix.items()):
            bases[prefix] = base = _find_free_base(occupied, sorted(labels))
            occupied.extend(bytes(max(base + 2 * _N_LABELS - len(occupied), 0)))
            for label in labels:
                occupied[base + label] = 1
                slots[prefix + bytes([label])] = base + label

        self.base = np.zeros(len(occupied), np.int32)
        self.check = np.full(len(occupied), -1, np.int32)
        self.value = np.full(len(occupied), -1, np.int32)
        for prefix, slot in slots.items():
            self.base[slot] = bases.get(prefix, 0)
            self.check[slot] = slots[prefix[:-1]] if prefix else -1
            self.value[slot] = values.get(prefix, -1)

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield all key matches in ``data`` as ``(length, starts, values)``, shortest first.

        A match starting at position ``i`` is limited to ``max_lengths[i]`` bytes.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            length += 1
            valid = np.flatnonzero(self.check[children] == nodes)
            starts, nodes = starts[valid], children[valid]
            values = self.value[nodes]
            terminal = np.flatnonzero(values >= 0)
            yield length, starts[terminal], values[terminal]
            active = np.flatnonzero(max_lengths[starts] > length)
            starts, nodes = starts[active], nodes[active]


def _find_free_base(occupied: bytearray, labels: list[int]) -> int:
    """Return the smallest base that maps every label to a free slot."""
    slot = occupied.find(0)
    while any(occupied[slot - labels[0] + label] for label in labels):
        slot = occupied.find(0, slot + 1)
    return slot - labels[0]
