"""Patricia trie of byte strings that tracks memory use (weight) per subtree and can spill."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

# Keys are length-prefixed so that no key is a prefix of another.
_LENGTH_BYTES = 4

# Estimated memory overhead per terminal and per member, excluding the key.
_TERMINAL_BYTES = 400
_MEMBER_BYTES = 40


def encode_key(content: bytes) -> bytes:
    return len(content).to_bytes(_LENGTH_BYTES) + content


@dataclass
class Terminal:
    """Leaf node for one distinct string, with its smallest identifier and occurrence count."""

    key: bytes
    smallest: int | None = None
    copies: int = 0
    members: list = field(default_factory=list)
    weight: int = 0

    @property
    def content(self) -> bytes:
        return self.key[_LENGTH_BYTES:]


@dataclass
class _Branch:
    """Internal node at the first byte where keys differ. The common prefix is not stored."""

    position: int
    children: dict[int, _Branch | Terminal]
    weight: int = 0


class PatriciaTrie:
    def __init__(self) -> None:
        self._root = _Branch(0, {})

    def insert(
        self, key: bytes, identifier: int | None, copies: int, member: object
    ) -> None:
        """Upsert a key, updating its count and smallest identifier and appending ``member``."""
        terminal = self._nearest(key)
        added_bytes = _MEMBER_BYTES
        if terminal is None or terminal.key != key:
            terminal = self._attach(key, terminal)
            added_bytes += len(key) + _TERMINAL_BYTES
        if (
            terminal.smallest is None
            or identifier is not None
            and identifier < terminal.smallest
        ):
            terminal.smallest = identifier
        terminal.copies += copies
        terminal.members.append(member)
        for node in self._path(key):
            node.weight += added_bytes

    def spill(self, budget: int) -> Iterator[tuple[bytes, Iterator[Terminal]]]:
        """Evict subtrees until the trie fits within ``budget`` or has only one key.

        Each step evicts the first subtree on the heaviest path with at most half the total weight,
        and yields its prefix and terminals.
        """
        while self._root.weight > budget:
            path: list = [self._root]
            while (
                isinstance(path[-1], _Branch)
                and 2 * path[-1].weight > self._root.weight
            ):
                path.append(
                    max(path[-1].children.values(), key=lambda child: child.weight)
                )
            subtree, parent = path.pop(), path[-1]
            if subtree.weight == self._root.weight:
                return
            prefix = next(_iter_terminals(subtree)).key[: parent.position + 1]
            del parent.children[prefix[-1]]
            for node in path:
                node.weight -= subtree.weight
            if len(parent.children) == 1 and parent is not self._root:
                (path[-2].children[prefix[path[-2].position]],) = (
                    parent.children.values()
                )
            yield prefix, _iter_terminals(subtree)

    def terminals(self) -> Iterator[Terminal]:
        return _iter_terminals(self._root)

    def _path(self, key: bytes) -> Iterator[_Branch | Terminal]:
        node = self._root
        while node:
            yield node
            can_descend = isinstance(node, _Branch) and node.position < len(key)
            node = node.children.get(key[node.position]) if can_descend else None

    def _nearest(self, key: bytes) -> Terminal | None:
        """Return a terminal that has the longest common prefix with ``key``."""
        *_, last_node = self._path(key)
        return next(_iter_terminals(last_node), None)

    def _attach(self, key: bytes, nearest: Terminal | None) -> Terminal:
        position = _first_difference(key, nearest.key) if nearest else 0
        branches = (node for node in self._path(key) if isinstance(node, _Branch))
        *_, parent = (branch for branch in branches if branch.position <= position)
        if parent.position < position:
            child = parent.children[key[parent.position]]
            new_branch = _Branch(position, {nearest.key[position]: child}, child.weight)
            parent.children[key[parent.position]] = new_branch
            parent = new_branch
        terminal = parent.children[key[position]] = Terminal(key)
        return terminal


def _iter_terminals(node: _Branch | Terminal) -> Iterator[Terminal]:
    stack = [node]
    while stack:
        node = stack.pop()
        if isinstance(node, Terminal):
            yield node
        else:
            stack += node.children.values()


def _first_difference(left: bytes, right: bytes) -> int:
    min_len = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, min_len) != np.frombuffer(
        right, np.uint8, min_len
    )
    return int(mismatches.argmax())
