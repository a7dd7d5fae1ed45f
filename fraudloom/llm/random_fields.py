"""Conditional random fields with sparse node features, typed edges and sum-product inference.

Document graphs are batched into one graph so that numpy can vectorise message passing. They remain disconnected, so
each document's result is independent of the rest of the batch.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

# Features that occur in fewer graphs are dropped to avoid overfitting.
_MIN_GRAPHS_PER_FEATURE = 4
_CONVERGENCE_TOLERANCE = 0.02
_DAMPING = 0.2


class Graph(NamedTuple):
    """A document graph with at least one feature per node, and edges as (first node, second node, kind)."""

    features: list[list[str]]
    edges: list[tuple[int, int, int]]


class Edges(NamedTuple):
    first: np.ndarray
    second: np.ndarray
    kind: np.ndarray

    def only(self, indices: np.ndarray) -> "Edges":
        return Edges(self.first[indices], self.second[indices], self.kind[indices])


class Messages(NamedTuple):
    """Node beliefs and each edge's messages to its first and second node, all in log space."""

    beliefs: np.ndarray
    to_first: np.ndarray
    to_second: np.ndarray


# Takes node scores, edges and the pairwise potentials for each edge kind.
Inference = Callable[[np.ndarray, Edges, np.ndarray], Messages]


class ConditionalRandomField(NamedTuple):
    """A trained model. Row 0 of ``node_weights`` is reserved for unknown features and is all zeros."""

    feature_rows: Mapping[str, int]
    node_weights: np.ndarray
    edge_weights: np.ndarray
    infer: Inference

    def marginals(self, graphs: Sequence[Graph]) -> list[np.ndarray]:
        """Return the marginal label probabilities of every node, as one array per graph."""
        batch = _GraphBatch(graphs, self.feature_rows)
        messages = self.infer(
            batch.scores(self.node_weights), batch.edges, np.exp(self.edge_weights)
        )
        return np.split(_softmax(messages.beliefs), batch.first_nodes[1:-1])


def on_trees(scores: np.ndarray, edges: Edges, potentials: np.ndarray) -> Messages:
    """Run exact sum-product inference in one upward and one downward pass. Edges must point from parent to child."""
    beliefs = scores.copy()
    upward, downward = np.zeros((2, len(edges.kind), scores.shape[1]))
    depths = _depths(len(scores), edges)[edges.second]
    depth_order = np.argsort(depths, kind="stable")
    levels = np.split(depth_order, np.flatnonzero(np.diff(depths[depth_order])) + 1)
    for level in reversed(levels):
        upward[level] = _compute_message(
            beliefs[edges.second[level]], potentials.mT[edges.kind[level]]
        )
        np.add.at(beliefs, edges.first[level], upward[level])
    for level in levels:
        downward[level] = _compute_message(
            beliefs[edges.first[level]] - upward[level], potentials[edges.kind[level]]
        )
        beliefs[edges.second[level]] += downward[level]
    return Messages(beliefs, upward, downward)


def with_loops(
    scores: np.ndarray, edges: Edges, potentials: np.ndarray, max_sweeps: int = 200
) -> Messages:
    """Run damped loopy belief propagation. An edge is active while messages to either of its nodes have not converged.

    Messages on a cycle can oscillate indefinitely. After ``max_sweeps``, their latest values are returned.
    """
    beliefs = scores.copy()
    to_first, to_second = np.zeros((2, len(edges.kind), scores.shape[1]))
    active = np.arange(len(edges.kind))
    for sweep in range(max_sweeps):
        first, second, kind = edges.only(active)
        backward = _compute_message(
            beliefs[second] - to_second[active], potentials.mT[kind]
        )
        forward = _compute_message(beliefs[first] - to_first[active], potentials[kind])
        has_changed = np.zeros(len(scores), bool)
        for messages, new_messages, nodes in (
            (to_first, backward, first),
            (to_second, forward, second),
        ):
            delta = (new_messages - messages[active]) * (1 - _DAMPING if sweep else 1)
            messages[active] += delta
            np.add.at(beliefs, nodes, delta)
            has_changed[nodes[np.abs(delta).max(axis=1) > _CONVERGENCE_TOLERANCE]] = (
                True
            )
        active = np.flatnonzero(has_changed[edges.first] | has_changed[edges.second])
        if not len(active):
            break
    return Messages(beliefs, to_first, to_second)


def fit(
    examples: Sequence[tuple[Graph, Sequence[int]]],
    num_labels: int,
    num_edge_kinds: int,
    infer: Inference,
    penalty: float = 0.1,
    steps: int = 60,
) -> ConditionalRandomField:
    """Maximise the L2-penalised likelihood of each graph's node labels with Adam. Without examples, all weights are 0.

    The gradient is the observed feature counts minus the expected counts under the model.
    """
    graphs = [graph for graph, _ in examples]
    doc_frequencies = Counter(
        feature for graph in graphs for feature in set().union(*graph.features)
    )
    vocabulary = sorted(
        feature
        for feature, count in doc_frequencies.items()
        if count >= _MIN_GRAPHS_PER_FEATURE
    )
    feature_rows = {feature: row for row, feature in enumerate(vocabulary, 1)}
    batch = _GraphBatch(graphs, feature_rows)
    first, second, kind = batch.edges
    observed = np.eye(num_labels)[[label for _, labels in examples for label in labels]]
    node_weights = np.zeros((len(vocabulary) + 1, num_labels))
    edge_weights = np.zeros((num_edge_kinds, num_labels, num_labels))

    def count_label_pairs(
        first_probs: np.ndarray, second_probs: np.ndarray
    ) -> np.ndarray:
        return np.array(
            [
                first_probs[kind == k].T @ second_probs[kind == k]
                for k in range(num_edge_kinds)
            ]
        )

    optimisers = _Adam(node_weights, penalty), _Adam(edge_weights, penalty)
    observed_pairs = count_label_pairs(observed[first], observed[second])
    for step in range(steps):
        potentials = np.exp(edge_weights)
        beliefs, to_first, to_second = infer(
            batch.scores(node_weights), batch.edges, potentials
        )
        first_probs, second_probs = _softmax(beliefs[first] - to_first), _softmax(
            beliefs[second] - to_second
        )
        first_probs /= np.einsum(
            "ek,ekl,el->e", first_probs, potentials[kind], second_probs
        )[:, None]
        learning_rate = 0.4 * (1 - step / steps)
        optimisers[0].ascend(
            batch.feature_totals(observed - _softmax(beliefs), len(node_weights)),
            learning_rate,
        )
        optimisers[1].ascend(
            observed_pairs - count_label_pairs(first_probs, second_probs) * potentials,
            learning_rate,
        )
    return ConditionalRandomField(feature_rows, node_weights, edge_weights, infer)


class _GraphBatch:
    """A batch of graphs flattened into arrays, with nodes numbered consecutively across graphs."""

    def __init__(
        self, graphs: Sequence[Graph], feature_rows: Mapping[str, int]
    ) -> None:
        nodes = [node for graph in graphs for node in graph.features]
        self.first_nodes = np.cumsum([0, *(len(graph.features) for graph in graphs)])
        self._counts = np.fromiter(map(len, nodes), np.int64)
        self._rows = np.fromiter(
            map(feature_rows.get, chain.from_iterable(nodes), repeat(0)), np.int64
        )
        flat_edges = chain.from_iterable(
            edge for graph in graphs for edge in graph.edges
        )
        first, second, kind = np.fromiter(flat_edges, np.int64).reshape(-1, 3).T
        node_offsets = self.first_nodes[:-1].repeat(
            [len(graph.edges) for graph in graphs]
        )
        self.edges = Edges(first + node_offsets, second + node_offsets, kind)

    def scores(self, node_weights: np.ndarray) -> np.ndarray:
        starts = self._counts.cumsum() - self._counts
        return np.column_stack(
            [np.add.reduceat(weights[self._rows], starts) for weights in node_weights.T]
        )

    def feature_totals(self, node_values: np.ndarray, num_rows: int) -> np.ndarray:
        """Sum ``node_values`` over the nodes that have each known feature."""
        totals = np.column_stack(
            [
                np.bincount(self._rows, values.repeat(self._counts), num_rows)
                for values in node_values.T
            ]
        )
        totals[0] = 0
        return totals


class _Adam:
    def __init__(self, weights: np.ndarray, penalty: float) -> None:
        self._weights, self._penalty = weights, penalty
        self._mean = self._square = 0.0
        self._steps = 0

    def ascend(self, likelihood_gradient: np.ndarray, learning_rate: float) -> None:
        gradient = likelihood_gradient - self._penalty * self._weights
        self._steps += 1
        self._mean = 0.7 * self._mean + 0.3 * gradient
        self._square = 0.8 * self._square + 0.2 * gradient**2
        first_moment = self._mean / (1 - 0.7**self._steps)
        second_moment = self._square / (1 - 0.8**self._steps)
        self._weights += learning_rate * first_moment / (np.sqrt(second_moment) + 1e-3)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _compute_message(sender_beliefs: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    return np.log(np.einsum("ek,ekl->el", _softmax(sender_beliefs), potentials))


def _depths(num_nodes: int, edges: Edges) -> np.ndarray:
    """Compute each node's distance from its root using pointer doubling."""
    ancestors = np.arange(num_nodes)
    depths = np.zeros(num_nodes, np.int64)
    ancestors[edges.second], depths[edges.second] = edges.first, 1
    while depths[ancestors].any():
        depths = depths + depths[ancestors]
        ancestors = ancestors[ancestors]
    return depths
