"""A minimal AVL tree for best-fit bin packing."""

from dataclasses import dataclass
from typing import Optional

Key = tuple[int, ...]


@dataclass(slots=True)
class _Node:
    key: Key
    left: Optional["_Node"] = None
    right: Optional["_Node"] = None
    height: int = 1


class BalancedTree:
    """A sorted collection of keys with O(log n) insertion and removal."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Key) -> None:
        self._root = _add(self._root, key)

    def pop_at_least(self, lower_bound: Key) -> Key | None:
        """Remove and return the smallest key >= ``lower_bound``, or return None if there is no such key."""
        self._root, key = _pop_at_least(self._root, lower_bound)
        return key

    def pop_greatest(self) -> Key | None:
        node = self._root
        while node and node.right:
            node = node.right
        return node and self.pop_at_least(node.key)


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _rebalance(left: _Node | None, node: _Node, right: _Node | None) -> _Node:
    """Attach two subtrees to ``node``, rebalance and return the new root. Their heights may differ by at most two."""
    left_height = _height(left)
    right_height = _height(right)
    if left_height > right_height + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _rebalance(outer, left, _rebalance(inner, node, right))
        return _rebalance(
            _rebalance(outer, left, inner.left),
            inner,
            _rebalance(inner.right, node, right),
        )
    if right_height > left_height + 1:
        outer, inner = right.right, right.left
        if _height(outer) >= _height(inner):
            return _rebalance(_rebalance(left, node, inner), right, outer)
        return _rebalance(
            _rebalance(left, node, inner.left),
            inner,
            _rebalance(inner.right, right, outer),
        )
    node.left, node.right, node.height = left, right, max(left_height, right_height) + 1
    return node


def _add(node: _Node | None, key: Key) -> _Node:
    if not node:
        return _Node(key)
    if key < node.key:
        return _rebalance(_add(node.left, key), node, node.right)
    return _rebalance(node.left, node, _add(node.right, key))


def _pop_at_least(
    node: _Node | None, lower_bound: Key
) -> tuple[_Node | None, Key | None]:
    if not node:
        return None, None
    if node.key < lower_bound:
        right, key = _pop_at_least(node.right, lower_bound)
        return _rebalance(node.left, node, right), key
    left, key = _pop_at_least(node.left, lower_bound)
    if key is not None:
        return _rebalance(left, node, node.right), key
    if not node.right:
        return left, node.key
    right, successor_key = _pop_at_least(node.right, lower_bound)
    return _rebalance(left, _Node(successor_key), right), node.key
