"""A double-array trie (Aoe, 1989) with vectorized lookup from many start positions."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_BYTE_VALUES = 256
_NONE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A byte trie rooted at node 0.

    Node ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``.
    """

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from non-empty keys and non-negative values."""
        allocator = _SlotAllocator()
        base, check, values = {}, {}, {}
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            children: dict[int, list[bytes]] = {}
            for key in keys:
                if len(key) == depth:
                    values[node] = entries[key]
                else:
                    children.setdefault(key[depth], []).append(key)
            if children:
                base[node] = allocator.place(list(children))
                for label, child_keys in children.items():
                    check[base[node] + label] = node
                    queue.append((base[node] + label, depth + 1, child_keys))

        def to_dense(cells: dict[int, int], fill_value: int) -> np.ndarray:
            array = np.full(allocator.end + _BYTE_VALUES, fill_value, np.int32)
            array[list(cells)] = list(cells.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, _NONE), to_dense(values, _NONE))

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find every occurrence of a key in ``data`` that ends at or before ``limits[start]``.

        Yields ``(length, starts, values)`` in order of increasing key length.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            next_nodes = self.base[nodes] + data[starts + length]
            valid = np.flatnonzero(self.check[next_nodes] == nodes)
            starts = starts[valid]
            nodes = next_nodes[valid]
            length = length + 1
            values = self.values[nodes]
            terminal = np.flatnonzero(values != _NONE)
            yield length, starts[terminal], values[terminal]
            in_bounds = np.flatnonzero(starts + length < limits[starts])
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]


class _SlotAllocator:
    """Allocates slots for a node's children. Single-child nodes fill the gaps left by others."""

    def __init__(self) -> None:
        self.end = self._first_gap = _BYTE_VALUES
        self._used = bytearray(b"\x01" * _BYTE_VALUES)

    def place(self, labels: list[int]) -> int:
        used = self._used
        used.extend(bytes(self.end + 2 * _BYTE_VALUES - len(used)))
        self._first_gap = used.index(0, self._first_gap)
        slot = (
            self._first_gap
            if len(labels) == 1
            else used.index(0, self.end - _BYTE_VALUES)
        )
        while any(used[slot + label - labels[0]] for label in labels):
            slot = used.index(0, slot + 1)
        base = slot - labels[0]
        for label in labels:
            used[base + label] = 1
        self.end = max(self.end, base + labels[-1] + 1)
        return base
