"""An ordered set backed by an AVL tree."""

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    key: Any
    right: "_Node | None"
    height: int


class BalancedTree:
    """An ordered set with O(log n) insertion and removal."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest root-to-leaf path."""
        return _height(self._root)

    def add(self, key: Any) -> None:
        """Insert a key, which must not already be in the tree."""
        self._root = _insert(self._root, key)

    def pop_at_least(self, lower_bound: Any) -> Any:
        """Remove and return the smallest key >= ``lower_bound``, or None if there is none."""
        node, found = self._root, None
        while node:
            node, found = (
                (node.right, found) if node.key < lower_bound else (node.left, node.key)
            )
        if found is not None:
            self._root = _delete(self._root, found)
        return found


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _joined(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _delete(node: _Node, key: Any) -> _Node | None:
    if key < node.key:
        return _rebalance(_delete(node.left, key), node.key, node.right)
    if key > node.key:
        return _rebalance(node.left, node.key, _delete(node.right, key))
    if (successor := node.right) is None:
        return node.left
    while successor.left:
        successor = successor.left
    return _rebalance(node.left, successor.key, _delete(node.right, successor.key))


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _joined(outer, pivot, _joined(inner, key, right))
        return _joined(
            _joined(outer, pivot, inner.left),
            inner.key,
            _joined(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _joined(_joined(left, key, inner), pivot, outer)
        return _joined(
            _joined(left, key, inner.left),
            inner.key,
            _joined(inner.right, pivot, outer),
        )
    return _joined(left, key, right)


def _joined(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
