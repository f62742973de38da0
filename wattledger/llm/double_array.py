"""A double-array trie over bytes (Aoe, 1989), with search vectorized over all text positions."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby

import numpy as np

_NONE = -1


class DoubleArrayTrie:
    """A trie that maps non-empty byte strings to non-negative integers.

    Byte ``b`` transitions from node ``n`` to node ``base[n] + b`` if ``check[base[n] + b] == n``.
    Node 0 is the root, and ``value[n]`` holds the value of the key that ends at node ``n``.
    """

    def __init__(self, keys: Mapping[bytes, int]) -> None:
        bases, parents, values = {}, {}, {}
        occupied = bytearray(b"\1")
        stack = [(0, 0, sorted(keys))]
        while stack:
            node, depth, node_keys = stack.pop()
            if node_keys and len(node_keys[0]) == depth:
                values[node] = keys[node_keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(node_keys, lambda key: key[depth])
            }
            if children:
                bases[node] = _allocate_slots(occupied, list(children))
            for byte, group in children.items():
                parents[bases[node] + byte] = node
                stack.append((bases[node] + byte, depth + 1, group))

        size = max(bases.values(), default=0) + 256
        self.base = _to_dense_array(bases, size, 0)
        self.check = _to_dense_array(parents, size, _NONE)
        self.value = _to_dense_array(values, size, _NONE)

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Find all key matches in ``data``, shortest first, as three rows: start, end and value.

        A key that starts at ``i`` must end at or before ``limits[i]``.
        """
        matches = [np.empty((3, 0), np.int32)]
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            valid = np.flatnonzero(self.check[children] == nodes)
            starts = starts[valid]
            nodes = children[valid]
            length = length + 1
            values = self.value[nodes]
            terminal = np.flatnonzero(values != _NONE)
            matches.append(
                np.stack(
                    (starts[terminal], starts[terminal] + length, values[terminal])
                )
            )
            in_bounds = np.flatnonzero(starts + length < limits[starts])
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return np.concatenate(matches, axis=1)


def _allocate_slots(occupied: bytearray, labels: list[int]) -> int:
    """Reserve slots for ascending ``labels`` at the first base that fits, and return that base."""
    occupied.extend(bytes(max(occupied.rindex(1) + 513 - len(occupied), 0)))
    base = occupied.index(0, labels[0]) - labels[0]
    while any(occupied[base + label] for label in labels):
        base = occupied.index(0, base + labels[0] + 1) - labels[0]
    for label in labels:
        occupied[base + label] = 1
    return base


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    values = np.full(size, default, np.int32)
    values[list(entries)] = list(entries.values())
    return values
