"""A sorted set backed by an AVL tree, with O(log n) ``add`` and ``pop_ceiling``."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


class OrderedSet:
    """A sorted set. Keys must be distinct and mutually comparable."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Any) -> None:
        self._root = _insert(self._root, key)

    def pop_ceiling(self, bound: Any) -> Any | None:
        """Remove and return the smallest key that is at least ``bound``; None if there is none."""
        self._root, key = _pop_ceiling(self._root, bound)
        return key


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Build a node from two subtrees, rotating if their heights differ by two."""
    if _height(left) > _height(right) + 1:
        outer, child_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, child_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, child_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, child_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), child_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, child_key, outer),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_ceiling(node: _Node | None, bound: Any) -> tuple[_Node | None, Any | None]:
    if node is None:
        return None, None
    if node.key < bound:
        right, ceiling_key = _pop_ceiling(node.right, bound)
        return _rebalance(node.left, node.key, right), ceiling_key
    left, ceiling_key = _pop_ceiling(node.left, bound)
    if ceiling_key is not None:
        return _rebalance(left, node.key, node.right), ceiling_key
    right, successor = _pop_ceiling(node.right, bound)
    return (left if successor is None else _rebalance(left, successor, right)), node.key
