"""Page layout alignment and merging using simple tree matching (Yang, 1991).

A layout is a pair of a label and a tuple of child layouts. Its nodes are indexed in preorder from 0.
"""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import reduce
from itertools import groupby

from fillbook.llm.dom import PROSE_TAGS, Element

Layout = tuple[str, tuple["Layout", ...]]
# The size of a maximum matching between two trees, and the index pairs of their matched children.
_Matching = tuple[int, list[tuple[int, int]]]

# Minimum consecutive identical containers to treat as a record list. Fewer may be unrelated page columns.
_LIST_LENGTH = 3
# Minimum to treat as records when interleaved with other containers, e.g. alternating questions and answers.
_MIXED_LIST_LENGTH = 8


def extract_layout(root: Element) -> tuple[Layout, dict[Element, int]]:
    """Return a page's layout and a mapping from each element to its node index.

    Repeated paragraphs, items and records collapse into one node to keep the number of layouts per host
    small. Descendants of elements flagged as boilerplate (``furniture``) are skipped.
    """
    subtrees = (
        []
        if root.furniture
        else [(child, *extract_layout(child)) for child in root.children]
    )
    children: list[Layout] = []
    node_indices, size = {root: 0}, 1
    layout_counts = Counter(layout for _, layout, _ in subtrees)
    recurring_offsets: dict[Layout, int] = {}
    for layout, run in groupby(subtrees, key=lambda entry: entry[1]):
        run = list(run)
        is_recurring = (
            run[0][0].tag in PROSE_TAGS or layout_counts[layout] >= _MIXED_LIST_LENGTH
        )
        shared_offset = recurring_offsets.get(layout)
        for _, _, subtree_indices in run:
            offset = shared_offset or size
            if not shared_offset:
                children.append(layout)
                size += size_of(layout)
            if is_recurring or len(run) >= _LIST_LENGTH:
                shared_offset = offset
            for element, index in subtree_indices.items():
                node_indices[element] = offset + index
        if is_recurring:
            recurring_offsets[layout] = shared_offset
    return (root.label, tuple(children)), node_indices


def size_of(layout: Layout) -> int:
    """Return the number of nodes in a layout."""
    return 1 + sum(map(size_of, layout[1]))


def to_json(layout: Layout) -> str:
    """Serialize a layout to compact JSON."""
    return json.dumps(layout, separators=(",", ":"))


def from_json(text: str) -> Layout:
    """Deserialize a layout produced by ``to_json``."""

    def to_layout(node: list) -> Layout:
        return node[0], tuple(map(to_layout, node[1]))

    return to_layout(json.loads(text))


def align(layout: Layout, template: Layout) -> dict[int, int]:
    """Map layout node indices to template node indices for the pairs in a maximum top-down, order-preserving matching."""
    matcher, alignment = _TreeMatcher(), {}

    def align_subtrees(
        left: Layout, left_index: int, right: Layout, right_index: int
    ) -> None:
        alignment[left_index] = right_index
        left_indices = _child_nodes(left, left_index)
        right_indices = _child_nodes(right, right_index)
        for a, b in matcher.match(left, right)[1]:
            align_subtrees(left[1][a], left_indices[a], right[1][b], right_indices[b])

    align_subtrees(layout, 0, template, 0)
    return alignment


def merge_layouts(layouts: Iterable[Layout]) -> Layout:
    """Merge layouts into one template by matching each against it in turn and inserting the unmatched nodes."""
    matcher = _TreeMatcher()

    def merge(template: Layout, layout: Layout) -> Layout:
        left = template[1]
        right = layout[1]
        children = []
        next_a = 0
        next_b = 0
        for a, b in matcher.match(template, layout)[1]:
            children += [*left[next_a:a], *right[next_b:b], merge(left[a], right[b])]
            next_a, next_b = a + 1, b + 1
        return template[0], (*children, *left[next_a:], *right[next_b:])

    return reduce(merge, layouts)


def _child_nodes(layout: Layout, parent_index: int) -> list[int]:
    indices = [parent_index + 1]
    for child in layout[1]:
        indices.append(indices[-1] + size_of(child))
    return indices


class _TreeMatcher:
    def __init__(self) -> None:
        self._known: dict[tuple[Layout, Layout], _Matching] = {}

    def match(self, left: Layout, right: Layout) -> _Matching:
        if left[0] != right[0]:
            return 0, []
        if left == right:
            return size_of(left), [(index, index) for index in range(len(left[1]))]
        if (left, right) not in self._known:
            self._known[left, right] = self._match_children(left[1], right[1])
        return self._known[left, right]

    def _match_children(
        self, left: tuple[Layout, ...], right: tuple[Layout, ...]
    ) -> _Matching:
        """Find the heaviest increasing subsequence of child pairs with equal labels (Jacobson and Vo, 1992).

        ``ends[n]`` is the smallest index in ``right`` that can end a subsequence of ``weights[n]``. Both lists are ascending.
        """
        indices_by_label = defaultdict(list)
        for b, (label, _) in enumerate(right):
            indices_by_label[label].append(b)

        ends, weights, chains = [-1], [0], [()]
        for a, child in enumerate(left):
            for b in reversed(indices_by_label[child[0]]):
                predecessor = bisect_left(ends, b) - 1
                weight = weights[predecessor] + self.match(child, right[b])[0]
                if weight > weights[bisect_right(ends, b) - 1]:
                    dominated = slice(predecessor + 1, bisect_right(weights, weight))
                    ends[dominated], weights[dominated], chains[dominated] = (
                        [b],
                        [weight],
                        [((a, b), chains[predecessor])],
                    )

        pairs, chain = [], chains[-1]
        while chain:
            pair, chain = chain
            pairs.append(pair)
        return weights[-1] + 1, pairs[::-1]
