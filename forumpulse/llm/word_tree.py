"""The class tree of a hierarchical softmax, with one leaf per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from forumpulse.llm.arrays import run_start_mask

WIDTH = 32


@dataclass(frozen=True)
class WordTree:
    """An array-backed tree. ``priors`` has one row per node, with the log-probabilities of its :data:`WIDTH` branches.

    Branch ``b`` of node ``n`` has ID ``n * WIDTH + b``. ``to_leaf`` and ``to_node`` hold the incoming branch of each
    leaf and internal node, or -1 for the root. ``salt`` distinguishes trees that share weights.
    """

    priors: np.ndarray
    to_leaf: np.ndarray
    to_node: np.ndarray
    salt: int

    @classmethod
    def of(
        cls, frequencies: np.ndarray, symbols: np.ndarray | None = None, salt: int = 0
    ) -> WordTree:
        """Build a Huffman tree over each symbol's leaves, then group symbols of similar frequency into classes."""
        symbols = np.zeros(len(frequencies), int) if symbols is None else symbols
        order = np.lexsort((frequencies, symbols))
        groups = np.split(order, np.flatnonzero(run_start_mask(symbols[order]))[1:])
        forest = _Forest(frequencies)
        roots = np.array([forest.huffman(group) for group in groups])
        roots = roots[np.argsort(-forest.masses[roots], kind="stable")]
        while len(roots) > 1:
            roots = np.array(
                [
                    forest.join(roots[start : start + WIDTH])
                    for start in range(0, len(roots), WIDTH)
                ]
            )
        return cls(
            forest.priors(),
            *np.split(forest.branches[: forest.size], [len(frequencies)]),
            salt,
        )

    def paths(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``leaves`` and the branch ID for every branch on each leaf's path to the root."""
        indices = np.arange(len(leaves))
        branches = self.to_leaf[leaves]
        steps = [(indices[:0], branches[:0])]
        while len(active := np.flatnonzero(branches >= 0)):
            indices = indices[active]
            branches = branches[active]
            steps.append((indices, branches))
            branches = self.to_node[branches // WIDTH]
        return tuple(map(np.concatenate, zip(*steps)))


class _Forest:
    """A bottom-up tree builder. Internal node IDs start after the leaf IDs."""

    def __init__(self, frequencies: np.ndarray):
        self.leaves = self.size = len(frequencies)
        self.masses = np.concatenate([frequencies, np.zeros(self.leaves)])
        self.branches = np.full(len(self.masses), -1, np.int32)

    def join(self, children: np.ndarray) -> int:
        return children[0] if len(children) == 1 else self.join_rows(children[None])[0]

    def join_rows(self, children: np.ndarray) -> np.ndarray:
        """Create a parent node for each row of ``children`` and return the new node IDs."""
        parents = np.arange(self.size, self.size + len(children))
        self.branches[children] = (parents[:, None] - self.leaves) * WIDTH + np.arange(
            children.shape[1]
        )
        self.masses[parents] = self.masses[children].sum(axis=1)
        self.size += len(parents)
        return parents

    def huffman(self, leaves: np.ndarray) -> int:
        """Build a Huffman tree from leaves sorted by ascending mass, and return its root.

        New nodes are created in nondecreasing order of mass. Queued nodes whose mass does not exceed that of the next
        new node therefore precede all future nodes, and can be merged in a single pass.
        """
        queue = leaves
        width = (len(leaves) - 2) % (WIDTH - 1) + 2
        while len(queue) > 1:
            masses = self.masses[queue]
            num_ready = (
                width
                if width < WIDTH
                else masses.searchsorted(masses[:WIDTH].sum(), "right") // WIDTH * WIDTH
            )
            queue = np.concatenate(
                [
                    queue[num_ready:],
                    self.join_rows(queue[:num_ready].reshape(-1, width)),
                ]
            )
            queue = queue[self.masses[queue].argsort(kind="stable")]
            width = WIDTH
        return queue[0]

    def priors(self) -> np.ndarray:
        children = np.flatnonzero(self.branches >= 0)
        parents, branch_indices = np.divmod(self.branches[children], WIDTH)
        priors = np.full((self.size - self.leaves, WIDTH), -np.inf, np.float32)
        priors[parents, branch_indices] = np.log(
            self.masses[children] / self.masses[self.leaves + parents]
        )
        return priors
