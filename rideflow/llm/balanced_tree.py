"""An immutable AVL tree of comparable keys. ``None`` is the empty tree."""

from __future__ import annotations

from typing import Any, NamedTuple


class Node(NamedTuple):
    left: Node | None
    key: Any
    right: Node | None
    height: int


def ceiling_key(tree: Node | None, key: Any) -> Any:
    """Return the smallest key greater than or equal to ``key``, or ``None`` if there is none."""
    candidate = None
    while tree:
        if tree.key < key:
            tree = tree.right
        else:
            candidate, tree = tree.key, tree.left
    return candidate


def max_key(tree: Node) -> Any:
    return max_key(tree.right) if tree.right else tree.key


def insert(tree: Node | None, key: Any) -> Node:
    if not tree:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, insert(tree.right, key))


def remove(tree: Node, key: Any) -> Node | None:
    if key < tree.key:
        return _rebalance(remove(tree.left, key), tree.key, tree.right)
    if key > tree.key:
        return _rebalance(tree.left, tree.key, remove(tree.right, key))
    if not tree.left:
        return tree.right
    predecessor = max_key(tree.left)
    return _rebalance(remove(tree.left, predecessor), predecessor, tree.right)


def _height(tree: Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: Node | None, key: Any, right: Node | None) -> Node:
    return Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: Node | None, key: Any, right: Node | None) -> Node:
    """Build a balanced node, rotating if needed. Subtree heights must differ by at most two."""
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(left.left) >= _height(inner):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        new_left = _make_node(left.left, left.key, inner.left)
        return _make_node(new_left, inner.key, _make_node(inner.right, key, right))
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(right.right) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        new_right = _make_node(inner.right, right.key, right.right)
        return _make_node(_make_node(left, key, inner.left), inner.key, new_right)
    return _make_node(left, key, right)
