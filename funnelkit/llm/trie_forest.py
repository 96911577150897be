"""Find a trie's branching nodes using union-find over the common prefixes of sorted paths.

Adjacent paths are connected by an edge whose depth is the length of their longest common prefix.
Edges are processed deepest first, and each merge of two components creates or updates the node
where they branch. A contiguous range of sorted paths can finalise only the nodes fully contained in
it. The remainder is its *contracted forest*: a short list of partial nodes, which is merged with
those of the adjacent ranges by the same algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from math import inf

# Size in bytes of each turn's digest within a path.
TURN_BYTES = 16


@dataclass(slots=True)
class Branch:
    """A trie node where conversations diverge or end, with running totals for its subtree.

    ``tokens`` holds the token count of each turn in ``path``. Once the node is finalised, ``top``
    is the depth of its nearest branching ancestor, and ``savings`` holds the tokens saved at each
    node in between.
    """

    path: bytes
    tokens: list[int]
    depth: int
    conv_id: int
    n_convs: int
    n_children: int = 0
    n_leaves: int = 0
    saved_below: int = 0
    top: int | None = None
    savings: list[int] = field(default_factory=list)

    def settle(self, parent_depth: int) -> Branch:
        """Finalise this node and return its ancestor at ``parent_depth``."""
        ancestor = Branch(
            self.path[: parent_depth * TURN_BYTES],
            self.tokens[:parent_depth],
            parent_depth,
            self.conv_id,
            self.n_convs,
            1,
        )
        if self.n_convs > 1:
            reversed_tokens = reversed([0, *self.tokens][parent_depth + 1 :])
            turn_savings = (tokens * (self.n_convs - 1) for tokens in reversed_tokens)
            self.savings = list(accumulate(turn_savings, initial=self.saved_below))[
                :0:-1
            ]
            ancestor.saved_below = self.savings[0]
        self.top, self.tokens = parent_depth, []
        ancestor.n_leaves = self.n_leaves = max(self.n_leaves, 1)
        return ancestor

    def absorb(self, other: Branch) -> None:
        """Merge another partial aggregate of the same node into this one."""
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_below += other.saved_below


def contract(
    branches: list[Branch], is_whole: bool
) -> tuple[list[Branch], list[Branch]]:
    """Return the finalised nodes and the contracted forest for a contiguous range of branches.

    Unless ``is_whole`` is set, the two boundary edges may have any depth. An edge is deferred if
    either of its components has a deeper deferred edge, so at most two edges remain per depth.
    """
    boundary = -1 if is_whole else inf
    # Edge i connects branches i - 1 and i.
    depths = [
        boundary,
        *(_common_prefix_length(a.path, b.path) for a, b in pairwise(branches)),
        boundary,
    ]
    # A component is a run of branches. Its endpoints point to each other; the first keys its node.
    other_end = list(range(len(branches)))
    nodes = dict(enumerate(branches))
    finalised = []

    def lift_to_depth(node: Branch, depth: int) -> Branch:
        if node.depth == depth:
            return node
        finalised.append(node)
        return node.settle(depth)

    for edge in sorted(range(1, len(branches)), key=depths.__getitem__, reverse=True):
        first, last, depth = other_end[edge - 1], other_end[edge], depths[edge]
        if max(depths[first], depths[last + 1]) <= depth:
            nodes[first] = lift_to_depth(nodes[first], depth)
            nodes[first].absorb(lift_to_depth(nodes.pop(edge), depth))
            other_end[first], other_end[last] = last, first
    if is_whole and nodes:
        lift_to_depth(lift_to_depth(nodes.pop(0), 0), -1)
    return finalised, list(nodes.values())


def _common_prefix_length(first: bytes, second: bytes) -> int:
    size = min(len(first), len(second))
    difference = int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])
    return (8 * size - difference.bit_length()) // (8 * TURN_BYTES)
