"""Flat-array representation of a random forest for vectorized inference on Arrow batches."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Floating-point tolerance for comparing probabilities and contributions.
TOLERANCE = 1e-12


class TreeArrays:
    """A forest built from forest_nodes rows and a per-feature ``is_category`` flag.

    Each feature is binned by the forest's split values, so a traversal step is a single lookup
    by node and bin for both numeric and categorical features.
    """

    def __init__(self, nodes: Sequence, is_category: Sequence[bool]):
        node_index = {(node.tree_no, node.node_no): i for i, node in enumerate(nodes)}
        split_values = [set() for _ in is_category]
        for node in nodes:
            split_values[node.feature_no].update(node.split_values)
        self.edges = [
            (
                np.arange(max(values, default=-1) + 1)
                if categorical
                else np.array(sorted(values))
            )
            for values, categorical in zip(split_values, is_category, strict=True)
        ]
        self.roots = [i for i, node in enumerate(nodes) if node.node_no == 0]
        self.inputs = np.array([max(node.feature_no, 0) for node in nodes])
        counts = np.array([node.class_counts for node in nodes])
        self.shares = counts / counts.sum(axis=1, keepdims=True)

        # A leaf transitions to itself, and a root is its own parent.
        self.parents = np.arange(len(nodes))
        self.n_bins = max(map(len, self.edges)) + 1
        self.steps = np.repeat(self.parents[:, None], self.n_bins, axis=1).astype(
            np.int32
        )
        for i, node in enumerate(nodes):
            if node.left_no >= 0:
                left = node_index[node.tree_no, node.left_no]
                right = node_index[node.tree_no, node.right_no]
                edges = self.edges[node.feature_no]
                if is_category[node.feature_no]:
                    goes_left = np.isin(edges, node.split_values)
                else:
                    goes_left = edges <= node.split_values[0]
                self.steps[i] = right
                self.steps[i, np.flatnonzero(goes_left)] = left
                self.parents[[left, right]] = i
        self.depth = sum(1 for _ in self._climb())

    def predict(self, vectors: pa.ListArray) -> pa.StructArray:
        """Return the predicted class and class probabilities for each feature vector."""
        predictions, probabilities = self._vote(self._leaves(vectors))
        return _as_struct(prediction=predictions, probability=probabilities)

    def explain(self, vectors: pa.ListArray) -> pa.StructArray:
        """Return each prediction with its root and leaf probabilities and feature contributions."""
        leaves = self._leaves(vectors)
        predictions, probabilities = self._vote(leaves)
        node_ids = np.arange(len(self.shares))
        path_contributions = np.zeros((*self.shares.shape, len(self.edges)))
        for child, parent in self._climb():
            path_contributions[node_ids, :, self.inputs[parent]] += (
                self.shares[child] - self.shares[parent]
            )
        contributions = sum(
            path_contributions[leaf_ids, predictions] for leaf_ids in leaves
        ) / len(leaves)
        contributions[np.abs(contributions) <= TOLERANCE] = 0.0
        return _as_struct(
            prediction=predictions,
            base_share=self.shares[self.roots].mean(axis=0)[predictions],
            contributions=contributions,
            final_share=probabilities[np.arange(len(predictions)), predictions],
        )

    def _leaves(self, vectors: pa.ListArray) -> list[np.ndarray]:
        """Return the leaf index of every feature vector, as one array per tree."""
        values = vectors.flatten().to_numpy().reshape(-1, len(self.edges))
        bins = np.concatenate(list(map(np.searchsorted, self.edges, values.T)))
        rows = np.arange(len(values))
        feature_offsets = self.inputs * len(values)
        leaves = []
        for root in self.roots:
            node_ids = np.full(len(values), root)
            for _ in range(self.depth):
                node_ids = self.steps.take(
                    node_ids * self.n_bins
                    + bins.take(feature_offsets.take(node_ids) + rows)
                )
            leaves.append(node_ids)
        return leaves

    def _vote(self, leaves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        probabilities = sum(
            self.shares.take(leaf_ids, axis=0) for leaf_ids in leaves
        ) / len(leaves)
        is_max = probabilities >= probabilities.max(axis=1, keepdims=True) - TOLERANCE
        return is_max.argmax(axis=1).astype(np.int32), probabilities

    def _climb(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse from all nodes up to their roots, yielding (children, parents) at each step."""
        node_ids = np.arange(len(self.parents))
        while (self.parents[node_ids] != node_ids).any():
            yield node_ids, self.parents[node_ids]
            node_ids = self.parents[node_ids]


def _as_struct(**fields: np.ndarray) -> pa.StructArray:
    def to_arrow(values: np.ndarray) -> pa.Array:
        if values.ndim == 1:
            return pa.array(values)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return pa.StructArray.from_arrays(
        [to_arrow(v) for v in fields.values()], list(fields)
    )
