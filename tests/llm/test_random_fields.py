import itertools

import numpy as np
import pytest

from fraudloom.llm.random_fields import Edges, Graph, fit, on_trees, with_loops

TREE = [(0, 1, 0), (0, 2, 1), (2, 3, 0), (2, 4, 1), (4, 5, 0)]
WIDE_TREE = [*((0, child, child % 2) for child in range(1, 9)), (8, 9, 0)]


def brute_force_marginals(
    scores: np.ndarray, edges: list[tuple], potentials: np.ndarray
) -> np.ndarray:
    n_nodes, n_labels = scores.shape
    totals = np.zeros_like(scores)
    for state in itertools.product(range(n_labels), repeat=n_nodes):
        pairwise_product = np.prod(
            [potentials[kind, state[src], state[dst]] for src, dst, kind in edges]
        )
        totals[range(n_nodes), state] += (
            np.exp(scores[range(n_nodes), state].sum()) * pairwise_product
        )
    return totals / totals.sum(axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("infer", "edges", "tolerance"),
    [
        (on_trees, TREE, 1e-12),
        (on_trees, WIDE_TREE, 1e-12),
        (with_loops, TREE, 0.01),
        (with_loops, [*TREE, (1, 5, 1), (1, 3, 0)], 0.03),
    ],
)
def test_belief_propagation_matches_brute_force_marginals(infer, edges, tolerance):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(max(7, edges[-1][1] + 1), 3))
    potentials = np.exp(rng.normal(size=(2, 3, 3)))
    beliefs = np.exp(infer(scores, Edges(*np.array(edges).T), potentials).beliefs)
    expected = brute_force_marginals(scores, edges, potentials)
    assert beliefs / beliefs.sum(axis=1, keepdims=True) == pytest.approx(
        expected, abs=tolerance
    )


@pytest.mark.parametrize("infer", [on_trees, with_loops])
def test_training_learns_that_child_label_matches_parent(infer):
    graphs = [Graph([[cue], ["blank"]], [(0, 1, 0)]) for cue in ("no", "yes")]
    model = fit([(graphs[0], [0, 0]), (graphs[1], [1, 1])] * 20, 2, 1, infer)
    negative, empty, positive = model.marginals([graphs[0], Graph([], []), graphs[1]])
    assert negative[1, 0] > 0.95 and positive[1, 1] > 0.95 and len(empty) == 0


@pytest.mark.parametrize("infer", [on_trees, with_loops])
def test_marginals_are_uniform_without_training_examples(infer):
    [marginals] = fit([], 2, 1, infer).marginals([Graph([["a"], ["b"]], [(0, 1, 0)])])
    assert marginals == pytest.approx(np.full((2, 2), 0.5))
