"""A double-array trie for byte strings (Aoe, 1989)."""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np

NO_KEY = -1
_ALPHABET_SIZE = 256


class DoubleArrayTrie:
    """A trie in which node ``n`` transitions on byte ``b`` to slot ``base[n] + b`` if ``check[slot] == n``."""

    def __init__(self, values: Mapping[bytes, int]):
        base, check, node_values = {}, {}, {}
        occupied = bytearray(1)
        queue = deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                node_values[node] = values[keys.pop(0)]
            children = {
                byte: list(group) for byte, group in groupby(keys, itemgetter(depth))
            }
            if children:
                base[node] = _allocate_slots(occupied, list(children))
            for byte, child_keys in children.items():
                check[base[node] + byte] = node
                queue.append((base[node] + byte, depth + 1, child_keys))
        size = len(occupied) + _ALPHABET_SIZE
        self._base = _to_dense_array(base, size, 0)
        self._check = _to_dense_array(check, size, -1)
        self._value = _to_dense_array(node_values, size, NO_KEY)

    def matches(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the trie from all offsets at once. ``data`` must end with a sentinel byte that appears in no key.

        For each length starting at 1, yields the end positions of matching prefixes and their values (or ``NO_KEY``).
        """
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        while len(positions):
            children = self._base[nodes] + data[positions]
            matched = np.flatnonzero(self._check[children] == nodes)
            positions = positions[matched] + 1
            nodes = children[matched]
            yield positions, self._value[nodes]


def _allocate_slots(occupied: bytearray, labels: Sequence[int]) -> int:
    """Reserve free slots for all labels and return their base. Searching only near the end keeps build time linear."""
    base = max(1, len(occupied) - 3 * _ALPHABET_SIZE)
    while True:
        occupied.extend(bytes(max(0, base + 2 * _ALPHABET_SIZE - len(occupied))))
        if not any(occupied[base + label] for label in labels):
            break
        base = max(base + 1, occupied.find(0, base + labels[0] + 1) - labels[0])
    for label in labels:
        occupied[base + label] = 1
    return base


def _to_dense_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
