"""A conditional random field on trees, with exact inference by sum-product message passing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Protocol, Self

import numpy as np

_MINIBATCH_SIZE = 32
_LEARNING_RATE = 0.3
_SHRINKAGE = 0.02


class Tree(Protocol):
    """A tree where each node has a parent index (an earlier node, or -1) and at least one feature."""

    parents: Sequence[int]
    features: Sequence[Sequence[str]]


@dataclass
class TreeModel:
    """A tree CRF whose potentials link each node's state to its features and its parent's state.

    Attributes:
        rows: Maps each feature to its row in `weights`. Row 0 stays zero, for unknown features.
        weights: Log-potentials indexed by feature and state.
        transitions: Log-potentials indexed by parent state and child state.
    """

    rows: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        trees: Sequence[Tree],
        labels: Sequence[Sequence[int]],
        num_states: int,
        epochs: int = 10,
    ) -> Self:
        """Fit the model by maximising the conditional likelihood of the labels with AdaGrad."""
        feature_names = sorted(
            {name for tree in trees for node in tree.features for name in node}
        )
        rows = {name: row for row, name in enumerate(feature_names, 1)}
        model = cls(
            rows,
            np.zeros((len(rows) + 1, num_states)),
            np.zeros((num_states, num_states)),
        )
        batches = [
            np.s_[i : i + _MINIBATCH_SIZE]
            for i in range(0, len(trees), _MINIBATCH_SIZE)
        ]
        forests = [_Forest(trees[batch], rows) for batch in batches]
        batch_targets = [
            np.eye(num_states)[list(chain(*labels[batch]))] for batch in batches
        ]
        params = (model.weights, model.transitions)
        grad_sq_sums = [np.ones_like(param) for param in params]
        for forest, targets in list(zip(forests, batch_targets, strict=True)) * epochs:
            for param, grad_sq_sum, grad in zip(
                params, grad_sq_sums, model._slopes(forest, targets)
            ):
                grad -= _SHRINKAGE * param
                grad_sq_sum += grad**2
                param += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
        return model

    def marginals(self, trees: Sequence[Tree]) -> list[np.ndarray]:
        """Return the marginal state probabilities of each node, as one array per tree."""
        node_marginals, _ = self._sum_product(_Forest(trees, self.rows))
        return np.split(
            node_marginals, np.cumsum([len(tree.parents) for tree in trees])
        )[:-1]

    def _sum_product(self, forest: "_Forest") -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals, and the parent-child marginals summed over all edges."""
        subtree_scores = np.add.reduceat(
            self.weights[forest.features], forest.feature_starts
        )
        conditionals = []
        for level in reversed(forest.levels[1:]):
            joint = self.transitions + subtree_scores[level][:, None, :]
            message = np.logaddexp.reduce(joint, axis=2)
            np.add.at(subtree_scores, forest.parents[level], message)
            conditionals.append(np.exp(joint - message[:, :, None]))

        # A root's subtree holds all the evidence. The downward pass overwrites the other nodes.
        marginals = np.exp(
            subtree_scores - np.logaddexp.reduce(subtree_scores, axis=1, keepdims=True)
        )
        expected_transitions = np.zeros_like(self.transitions)
        for level in forest.levels[1:]:
            edge_marginals = (
                marginals[forest.parents[level]][:, :, None] * conditionals.pop()
            )
            marginals[level] = edge_marginals.sum(axis=1)
            expected_transitions += edge_marginals.sum(axis=0)
        return marginals, expected_transitions

    def _slopes(
        self, forest: "_Forest", targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients as observed counts minus expected counts."""
        marginals, expected_transitions = self._sum_product(forest)
        weight_grad = np.zeros_like(self.weights)
        feature_counts = np.diff(forest.feature_starts, append=len(forest.features))
        np.add.at(
            weight_grad,
            forest.features,
            (targets - marginals).repeat(feature_counts, axis=0),
        )
        children = np.flatnonzero(forest.parents >= 0)
        return (
            weight_grad,
            targets[forest.parents[children]].T @ targets[children]
            - expected_transitions,
        )


class _Forest:
    """A batch of trees flattened into arrays, to vectorise message passing by depth level."""

    def __init__(self, trees: Sequence[Tree], rows: Mapping[str, int]):
        parents = []
        depths = []
        features = []
        feature_starts = []
        for tree in trees:
            node_offset = len(parents)
            for parent, feature_names in zip(tree.parents, tree.features, strict=True):
                parents.append(node_offset + parent if parent >= 0 else -1)
                depths.append(depths[node_offset + parent] + 1 if parent >= 0 else 0)
                feature_starts.append(len(features))
                features += [rows.get(name, 0) for name in feature_names]
        self.parents = np.array(parents, np.int64)
        self.features = np.array(features, np.int64)
        self.feature_starts = np.array(feature_starts, np.int64)
        depth_order = np.argsort(depths, kind="stable")
        self.levels = np.split(
            depth_order, np.cumsum(np.bincount(np.array(depths, np.int64)))[:-1]
        )
