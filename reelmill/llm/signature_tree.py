"""Set similarity join within one tile, using dual traversal of signature trees.

Each token shared by at least two of the tile's sets is assigned a bit. A node stores the OR of its
sets' bitmaps and the range of their sizes, so the number of bits two nodes share is an upper bound
on the overlap of any two sets in their subtrees. For two leaves, the bound is exact.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain
from typing import NamedTuple


class ShingleSet(NamedTuple):
    """A set of ``size`` tokens, with shared tokens grouped in ``bundles`` sized by ``weights``."""

    node: int
    label: int
    size: int
    bundles: list[int]
    weights: list[int]


@dataclass(slots=True)
class _Node:
    bitmap: int
    smallest: int
    largest: int
    count: int
    # The label of any set in this subtree, or None until all are known to be connected.
    label: int | None
    member: ShingleSet | None = None
    children: tuple["_Node", ...] = ()


def _build_leaves(members: Sequence[ShingleSet]) -> list[_Node]:
    bundle_frequencies = Counter(
        chain.from_iterable(member.bundles for member in members)
    )
    bit_offsets: dict[int, int] = {}
    next_bit, leaves = 0, []
    for member in members:
        bitmap = 0
        for bundle, weight in zip(member.bundles, member.weights):
            if bundle_frequencies[bundle] > 1:
                if bundle not in bit_offsets:
                    bit_offsets[bundle], next_bit = next_bit, next_bit + weight
                bitmap |= ((1 << weight) - 1) << bit_offsets[bundle]
        leaves.append(_Node(bitmap, member.size, member.size, 1, member.label, member))
    return leaves


def _build_tree(leaves: list[_Node]) -> _Node:
    """Build a binary tree bottom-up, keeping sets of similar content and size adjacent."""
    level = sorted(leaves, key=lambda leaf: (min(leaf.member.bundles), leaf.smallest))
    while len(level) > 1:
        parents = [
            _Node(
                bitmap=a.bitmap | b.bitmap,
                smallest=min(a.smallest, b.smallest),
                largest=max(a.largest, b.largest),
                count=a.count + b.count,
                label=None,
                children=(a, b),
            )
            for a, b in zip(level[::2], level[1::2])
        ]
        level = parents + level[2 * len(parents) :]
    return level[0]


class TileJoin:
    """Finds the pairs in one tile whose Jaccard similarity is at least ``threshold``.

    With ``spanning``, subtrees that are already connected, by their labels or by edges found here,
    are pruned. A cluster of near duplicates then costs about one step per member.
    """

    def __init__(self, threshold: Fraction, spanning: bool):
        self._part, self._whole = threshold.as_integer_ratio()
        self._spanning = spanning
        self._merged_into: dict[int, int] = {}
        self.visited = 0

    def links(
        self, left: Sequence[ShingleSet], right: Sequence[ShingleSet] | None = None
    ) -> Iterator[tuple[ShingleSet, ShingleSet, int]]:
        """Yield matching pairs and their overlap, within ``left`` or between it and ``right``."""
        leaves = _build_leaves([*left, *(right or ())])
        left_root = _build_tree(leaves[: len(left)])
        stack = [
            (
                left_root,
                left_root if right is None else _build_tree(leaves[len(left) :]),
            )
        ]
        while stack:
            a, b = stack.pop()
            self.visited += 1
            overlap = min((a.bitmap & b.bitmap).bit_count(), a.largest, b.largest)
            min_union = max(a.smallest, overlap) + max(b.smallest, overlap) - overlap
            if overlap * self._whole < min_union * self._part or self._are_connected(
                a, b
            ):
                continue
            if a is b:
                if a.children:
                    stack += [a.children, *((child, child) for child in a.children)]
            elif a.children or b.children:
                larger, other = (a, b) if a.count >= b.count else (b, a)
                stack += [(child, other) for child in larger.children]
            else:
                if self._spanning:
                    self._merged_into[self._component(a)] = self._component(b)
                yield a.member, b.member, overlap

    def _are_connected(self, a: _Node, b: _Node) -> bool:
        if not self._spanning:
            return False
        component = self._component(a)
        return component is not None and component == self._component(b)

    def _component(self, node: _Node) -> int | None:
        """Return the connected component containing all sets under ``node``, or None."""
        if node.label is None:
            if not self._are_connected(*node.children):
                return None
            node.label = node.children[0].label
        path = []
        while node.label in self._merged_into:
            path.append(node.label)
            node.label = self._merged_into[node.label]
        for label in path:
            self._merged_into[label] = node.label
        return node.label
