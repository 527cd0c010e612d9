"""Isolation trees (Liu, Ting and Zhou, 2008), built and evaluated level by level, vectorized across all trees."""

from collections.abc import Iterator, Mapping

import numpy as np

MAX_DEPTH = 8
MAX_SAMPLE_SIZE = 2**MAX_DEPTH
NODE_IDS_PER_TREE = 2 * MAX_SAMPLE_SIZE

# Rows are scored in blocks whose bitsets fit in the CPU cache.
_BLOCK_ROWS = 1024


def expected_path_length(n_rows) -> np.ndarray:
    """Return the average number of random splits needed to isolate one of ``n_rows`` rows."""
    n = np.maximum(n_rows, 2).astype(np.float64)
    path_length = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(n > 2, path_length, np.equal(n_rows, 2))


def build_trees(
    sample_pool: np.ndarray,
    population_size: int,
    n_trees: int,
    rng: np.random.Generator,
) -> Iterator[dict]:
    """Build isolation trees, yielding the nodes of each level as a dict of columns.

    ``sample_pool`` holds the first rows of a random permutation of the population. Each tree samples its own
    indices from the whole population, and the distinct sampled indices are then mapped to rows of the pool. This
    has exactly the same distribution as sampling each tree from all rows.
    """
    sample_size = min(MAX_SAMPLE_SIZE, population_size)
    max_depth = int(np.ceil(np.log2(sample_size)))
    sampled_indices = np.concatenate(
        [
            rng.choice(population_size, sample_size, replace=False)
            for _ in range(n_trees)
        ]
    )
    rows = sample_pool.T[np.unique(sampled_indices, return_inverse=True)[1]]
    tree_idx = np.arange(n_trees)
    heap_idx = np.ones(n_trees, np.int64)
    sizes = np.full(n_trees, sample_size)
    for depth in range(max_depth + 1):
        starts = np.cumsum(sizes) - sizes
        nodes = np.arange(len(sizes))
        feature_mins = np.minimum.reduceat(rows, starts)
        feature_maxs = np.maximum.reduceat(rows, starts)
        feature = np.where(
            feature_mins < feature_maxs, rng.random(feature_mins.shape), -1
        ).argmax(axis=1)
        low = feature_mins[nodes, feature]
        high = feature_maxs[nodes, feature]
        threshold = np.minimum(
            low + rng.random(len(nodes)) * (high - low), np.nextafter(high, low)
        )
        is_leaf = (low == high) | (depth == max_depth)
        node_id = tree_idx * NODE_IDS_PER_TREE + heap_idx
        yield {
            "node_id": node_id,
            "tree_no": tree_idx,
            "node_depth": np.full(len(nodes), depth),
            "is_leaf": is_leaf,
            "feature_no": np.where(is_leaf, -1, feature),
            "split_value": np.where(is_leaf, 0.0, threshold),
            "left_id": np.where(is_leaf, node_id, node_id + heap_idx),
            "right_id": np.where(is_leaf, node_id, node_id + heap_idx + 1),
            "n_samples": sizes,
        }
        if is_leaf.all():
            return
        row_to_node = np.repeat(nodes, sizes)
        rows = rows[~is_leaf[row_to_node]]
        row_to_node = row_to_node[~is_leaf[row_to_node]]
        row_to_child = 2 * row_to_node + (
            rows[np.arange(len(rows)), feature[row_to_node]] > threshold[row_to_node]
        )
        rows = rows[np.argsort(row_to_child, kind="stable")]
        children, sizes = np.unique(row_to_child, return_counts=True)
        tree_idx = tree_idx[children // 2]
        heap_idx = 2 * heap_idx[children // 2] + children % 2


class Forest:
    """An isolation forest laid out for vectorized scoring.

    Instead of traversing each tree row by row, the rows that reach a node are propagated as a bitset, so one
    machine word evaluates a split for 64 rows. A row's left/right decisions form the bits of its leaf index.
    """

    def __init__(
        self, nodes: Mapping[str, np.ndarray], sample_size: int, n_features: int
    ):
        node_order = np.argsort(nodes["node_id"])
        nodes = {name: column[node_order] for name, column in nodes.items()}
        if nodes["node_depth"].max() > MAX_DEPTH:
            raise ValueError(f"Trees may be {MAX_DEPTH} levels deep at most")
        children = np.searchsorted(
            nodes["node_id"], [nodes["left_id"], nodes["right_id"]]
        )
        roots = np.flatnonzero(nodes["node_depth"] == 0)
        self.sample_size = sample_size

        # Each feature has a range of slots: one per split threshold in descending order, then one for smaller values.
        feature_masks = [
            ~nodes["is_leaf"] & (nodes["feature_no"] == feature)
            for feature in range(n_features)
        ]
        self._negated_cuts = [
            np.unique(-nodes["split_value"][mask]) for mask in feature_masks
        ]
        self._first_slots = np.cumsum(
            [0, *(len(thresholds) + 1 for thresholds in self._negated_cuts)]
        )
        slots = np.zeros(len(node_order), np.intp)
        for feature, mask in enumerate(feature_masks):
            slots[mask] = self._slots(feature, nodes["split_value"][mask], "left")

        self._levels = []
        tree_idx = np.flatnonzero(~nodes["is_leaf"][roots])
        internal_nodes = roots[tree_idx]
        while len(internal_nodes):
            parent, side = np.nonzero(~nodes["is_leaf"][children[:, internal_nodes].T])
            self._levels.append(
                (
                    slots[internal_nodes],
                    *np.unique(tree_idx, return_index=True),
                    side * len(internal_nodes) + parent,
                )
            )
            internal_nodes = children[side, internal_nodes[parent]]
            tree_idx = tree_idx[parent]

        leaves = roots[np.newaxis]
        for _ in range(MAX_DEPTH):
            leaves = np.concatenate(children[:, leaves])
        path_lengths = nodes["node_depth"] + expected_path_length(nodes["n_samples"])
        self._path_lengths = np.ascontiguousarray(path_lengths[leaves].T)
        self._arrange_more(nodes, roots, children)

    def raw_scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. A shorter average path length gives a higher score."""
        leaves = self._leaves(points)
        total = sum(
            path_lengths.take(tree_leaves)
            for path_lengths, tree_leaves in zip(self._path_lengths, leaves)
        )
        return np.exp2(
            -total
            / len(self._path_lengths)
            / max(expected_path_length(self.sample_size), 1)
        )

    def _arrange_more(
        self, nodes: Mapping[str, np.ndarray], roots: np.ndarray, children: np.ndarray
    ) -> None:
        """Hook for subclasses to precompute additional per-leaf data."""

    def _leaves(self, points: np.ndarray) -> np.ndarray:
        row_slots = np.array(
            [
                self._slots(feature, values, "right")
                for feature, values in enumerate(points)
            ]
        )
        leaves = np.empty((len(self._path_lengths), points.shape[1]), np.uint8)
        for start in range(0, points.shape[1], _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            leaves[:, block] = self._leaf_numbers(row_slots[:, block])
        return leaves

    def _slots(self, feature: int, values: np.ndarray, side: str) -> np.ndarray:
        return self._first_slots[feature] + np.searchsorted(
            self._negated_cuts[feature], -values, side
        )

    def _rows_above_cuts(self, row_slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct bitsets of rows that exceed a split threshold, and the bitset index for each slot.

        A row's bit is set at the highest threshold it exceeds and propagated to lower ones by a cumulative sum.
        """
        starts_new_bitset = np.zeros(self._first_slots[-1], bool)
        starts_new_bitset[row_slots] = starts_new_bitset[self._first_slots[:-1]] = True
        slot_to_bitset = np.cumsum(starts_new_bitset) - 1
        word, bit = np.divmod(np.arange(row_slots.shape[1]), 64)
        bitsets = np.zeros((slot_to_bitset[-1] + 1, word[-1] + 1), np.uint64)
        bit_masks = np.tile(np.uint64(1) << bit.astype(np.uint64), len(row_slots))
        np.add.at(
            bitsets.reshape(-1),
            (slot_to_bitset[row_slots] * bitsets.shape[1] + word).reshape(-1),
            bit_masks,
        )
        for feature_bitsets in np.split(
            bitsets, slot_to_bitset[self._first_slots[1:-1]]
        ):
            np.cumsum(feature_bitsets, axis=0, out=feature_bitsets)
        return bitsets, slot_to_bitset

    def _leaf_numbers(self, row_slots: np.ndarray) -> np.ndarray:
        """Return the leaf index per tree and row, as a byte whose bit d is set if the row went right at depth d."""
        bitsets, slot_to_bitset = self._rows_above_cuts(row_slots)
        leaves = np.zeros((len(self._path_lengths), 8 * bitsets.shape[1]), np.uint64)
        node_bitsets = ~np.uint64(0)
        for depth, (slots, trees, tree_starts, internal_children) in enumerate(
            self._levels
        ):
            child_bitsets = np.empty((2, len(slots), bitsets.shape[1]), np.uint64)
            right_bitsets = np.bitwise_and(
                node_bitsets,
                bitsets.take(slot_to_bitset[slots], axis=0),
                out=child_bitsets[1],
            )
            np.bitwise_xor(node_bitsets, right_bitsets, out=child_bitsets[0])
            branch_bits = np.bitwise_or.reduceat(right_bitsets, tree_starts).view(
                np.uint8
            )
            leaves[trees] |= np.unpackbits(branch_bits, axis=1, bitorder="little").view(
                np.uint64
            ) << np.uint64(depth)
            node_bitsets = child_bitsets.reshape(-1, bitsets.shape[1]).take(
                internal_children, axis=0
            )
        return leaves.view(np.uint8)[:, : row_slots.shape[1]]


class ExplainableForest(Forest):
    """An isolation forest that also computes per-row feature attributions.

    Each split on a row's path contributes log(parent size / child size) to its feature, where size is the number of
    training rows in the node.
    """

    def feature_shares(self, points: np.ndarray) -> np.ndarray:
        """Return one row per point with each feature's share of the total contribution, or zeros if the total is 0."""
        contributions = sum(
            leaf_contributions[leaves]
            for leaf_contributions, leaves in zip(self._credits, self._leaves(points))
        )
        totals = contributions.sum(axis=1, keepdims=True)
        return np.divide(
            contributions, totals, out=np.zeros_like(contributions), where=totals != 0
        )

    def _arrange_more(
        self, nodes: Mapping[str, np.ndarray], roots: np.ndarray, children: np.ndarray
    ) -> None:
        log_sizes = np.log(np.maximum(nodes["n_samples"], 1))
        is_split_feature = nodes["feature_no"][:, np.newaxis] == np.arange(
            len(self._negated_cuts)
        )
        level_nodes = roots[np.newaxis]
        contributions = np.zeros((1, len(roots), is_split_feature.shape[1]))
        for _ in range(MAX_DEPTH):
            log_size_ratios = (
                log_sizes[level_nodes] - log_sizes[children[:, level_nodes]]
            )
            contributions = np.concatenate(
                contributions
                + log_size_ratios[..., np.newaxis] * is_split_feature[level_nodes]
            )
            level_nodes = np.concatenate(children[:, level_nodes])
        self._credits = np.ascontiguousarray(contributions.transpose(1, 0, 2))
