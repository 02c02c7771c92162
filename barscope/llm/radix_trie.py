"""A compressed radix (Patricia) trie with byte-string keys that can spill entire subtrees."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

# Approximate Python memory overhead per key: up to two nodes, a dict and the value.
BYTES_PER_STRING = 600


class _Node:
    """A trie node with its incoming edge ``label`` and estimated subtree ``size`` in bytes."""

    __slots__ = ("children", "label", "size", "value")

    def __init__(self, label: bytes, size: int = 0) -> None:
        self.label = label
        self.size = size
        self.value = None
        # Keyed by the first byte of each child's label. None marks a spilled subtree.
        self.children: dict[int, _Node | None] = {}

    def split(self, other: bytes) -> _Node:
        """Split the edge at its longest common prefix with ``other`` and return the new parent."""
        length = min(len(self.label), len(other))
        diff_bits = int.from_bytes(self.label[:length]) ^ int.from_bytes(other[:length])
        prefix_length = length - (diff_bits.bit_length() + 7) // 8
        parent = _Node(self.label[:prefix_length], self.size)
        self.label = self.label[prefix_length:]
        parent.children[self.label[0]] = self
        return parent


class RadixTrie:
    """A trie with one value per distinct key; ``merge`` combines the values of duplicate keys."""

    def __init__(self, merge: Callable[[Any, Any], Any]) -> None:
        self._root = _Node(b"")
        self._merge = merge

    def insert(self, key: bytes, value: Any) -> bool:
        """Insert or merge the value and return True, or False if the key's subtree was spilled."""
        node, depth, path = self._root, 0, [self._root]
        while depth < len(key):
            first_byte = key[depth]
            if first_byte not in node.children:
                node.children[first_byte] = _Node(key[depth:])
            child = node.children[first_byte]
            if child is None:
                return False
            if not key.startswith(child.label, depth):
                child = node.children[first_byte] = child.split(
                    key[depth : depth + len(child.label)]
                )
            node, depth = child, depth + len(child.label)
            path.append(node)

        if node.value is not None:
            node.value = self._merge(node.value, value)
            return True
        node.value = value
        for ancestor in path:
            ancestor.size += len(key) + BYTES_PER_STRING
        return True

    def spill_down_to(self, size: int) -> Iterator[tuple[bytes, Any]]:
        """Evict subtrees and yield their items until at most ``size`` bytes or one key remain.

        Later inserts under a spilled prefix are rejected, so the duplicates of a key are either
        all in memory or all spilled.
        """
        while self._root.size > size:
            parent, node, prefix = None, self._root, b""
            while 2 * node.size > self._root.size:
                non_empty_children = [
                    child for child in node.children.values() if child and child.size
                ]
                if not non_empty_children:
                    break
                parent, prefix = node, prefix + node.label
                node = max(non_empty_children, key=lambda child: child.size)
            if node.size == self._root.size:
                return
            parent.children[node.label[0]] = None
            self._discharge(prefix, node.size)
            yield from _iter_items(node, prefix)

    def items(self) -> Iterator[tuple[bytes, Any]]:
        return _iter_items(self._root, b"")

    def _discharge(self, prefix: bytes, size: int) -> None:
        node, depth = self._root, 0
        node.size -= size
        while depth < len(prefix):
            node = node.children[prefix[depth]]
            node.size -= size
            depth += len(node.label)


def _iter_items(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, Any]]:
    stack = [(root, prefix)]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.value is not None:
            yield key, node.value
        stack += [(child, key) for child in node.children.values() if child]
