"""A forest of random-projection trees over the distinct vectors of one shard (Dasgupta and Freund, 2008).

Each node projects its points onto the line through two of them, sampled at random, and splits at the median.
Search is best-first: the unexplored branches of all trees share one priority queue, so the next leaf comes from
whichever tree has the lowest-cost branch.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from heapq import heappop, heappush
from io import BytesIO

import numpy as np

# Number of indexed points sampled as queries to estimate recall.
PROBES = 64


@dataclass
class Forest:
    """Array-backed complete binary trees: node n has children 2n and 2n + 1, and node 1 is the root.

    ``members[t]`` lists the points in the order of tree t's leaves, which start at ``leaf_bounds``. The IDs of
    the rows whose vector equals point p are ``ids[id_bounds[p]:id_bounds[p + 1]]``, in ascending order.
    """

    points: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    normals: np.ndarray
    cuts: np.ndarray
    members: np.ndarray
    leaf_bounds: np.ndarray
    leaf_budget: int = 1

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> "Forest":
        """Build an index over all rows. Duplicate vectors share one point, and row order does not affect the result."""
        points, point_indices = np.unique(vectors, axis=0, return_inverse=True)
        point_id_pairs = np.unique(
            np.column_stack([point_indices.ravel(), ids]), axis=0
        )
        n_leaves = 1 << ((len(points) - 1) // leaf_size).bit_length()
        leaf_bounds = np.arange(n_leaves + 1) * len(points) // n_leaves
        normals = np.zeros((trees, n_leaves, points.shape[1]), np.float32)
        thresholds = np.zeros((trees, n_leaves))
        members = np.tile(np.arange(len(points), dtype=np.int32), (trees, 1))
        rng = np.random.default_rng(seed)
        for tree, node in np.ndindex(trees, n_leaves):
            if node:
                span = n_leaves >> node.bit_length() - 1
                start, mid, end = leaf_bounds[
                    node * span - n_leaves + np.array([0, span // 2, span])
                ]
                node_members = members[tree, start:end]
                direction = np.subtract(
                    *points[
                        node_members[rng.choice(len(node_members), 2, replace=False)]
                    ],
                    dtype=np.float64,
                )
                direction /= np.abs(direction).max()
                normals[tree, node] = direction / np.linalg.norm(direction)
                projections = points[node_members] @ normals[tree, node]
                order = np.argsort(projections)
                thresholds[tree, node] = projections[
                    order[mid - start - 1 : mid - start + 1]
                ].mean()
                members[tree, start:end] = node_members[order]
        id_bounds = np.searchsorted(point_id_pairs[:, 0], np.arange(len(points) + 1))
        return cls(
            points,
            point_id_pairs[:, 1],
            id_bounds,
            normals,
            thresholds,
            members,
            leaf_bounds,
        )

    def to_bytes(self) -> bytes:
        np.savez(buffer := BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Forest":
        arrays = np.load(BytesIO(content))
        return cls(*(arrays[field.name] for field in fields(cls)))

    def leaves_by_promise(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each leaf's points across all trees, ordered by the summed squared margins of the splits crossed."""
        n_leaves = len(self.leaf_bounds) - 1
        queue = [(0.0, tree, 1) for tree in range(len(self.members))]
        while queue:
            cost, tree, node = heappop(queue)
            while node < n_leaves:
                margin = float(self.normals[tree, node] @ query - self.cuts[tree, node])
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield self.members[
                tree,
                self.leaf_bounds[node - n_leaves] : self.leaf_bounds[
                    node - n_leaves + 1
                ],
            ]

    def candidates(self, query: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return the points in the best ``leaf_budget`` leaves, visiting more if needed to reach ``min_candidates``."""
        seen = np.zeros(len(self.points), bool)
        for n_visited, leaf in enumerate(self.leaves_by_promise(query), 1):
            seen[leaf] = True
            if n_visited >= self.leaf_budget and np.count_nonzero(seen) >= min(
                min_candidates, len(seen)
            ):
                break
        return np.flatnonzero(seen)

    def distances(self, query: np.ndarray, point_indices: np.ndarray) -> np.ndarray:
        differences = np.subtract(self.points[point_indices], query, dtype=np.float64)
        return np.sqrt(np.einsum("ij,ij->i", differences, differences))

    def calibrate(self, neighbours: int, recall: float, seed: int) -> None:
        """Tune ``leaf_budget`` to reach the target ``recall`` of exact neighbours on a sample of the indexed points."""
        all_indices = np.arange(len(self.points))
        required_budgets = [len(self.members)]
        for probe in np.random.default_rng(seed).permutation(all_indices)[:PROBES]:
            nearest = np.argsort(self.distances(self.points[probe], all_indices))[
                1 : neighbours + 1
            ]
            is_missing = np.isin(all_indices, nearest)
            n_missing = len(nearest)
            for n_visited, leaf in enumerate(
                self.leaves_by_promise(self.points[probe]), 1
            ):
                n_found = np.count_nonzero(is_missing[leaf])
                is_missing[leaf] = False
                required_budgets += [n_visited] * n_found
                if not (n_missing := n_missing - n_found):
                    break
        self.leaf_budget = max(
            len(self.members),
            int(np.quantile(required_budgets, recall, method="higher")),
        )

    def rerank(
        self, query: np.ndarray, query_id: int, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and exact distances of the ``k`` nearest candidate rows, breaking ties by smaller ID."""
        distances = self.distances(query, candidates)
        kth = min(k, len(candidates) - 1)
        is_near = distances <= np.partition(distances, kth)[kth]
        # Among rows with the same vector, only the k + 1 smallest IDs are needed (one may be the query itself).
        id_groups = [
            self.ids[self.id_bounds[point] : self.id_bounds[point + 1]][: k + 1]
            for point in candidates[is_near]
        ]
        ids, distances = np.concatenate(id_groups), np.repeat(
            distances[is_near], [len(ids) for ids in id_groups]
        )
        order = np.lexsort((ids, distances))
        order = order[ids[order] != query_id][:k]
        return ids[order], distances[order]
