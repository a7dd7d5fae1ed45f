"""A generative label model that combines noisy labeling function votes into the probability of a latent binary label.

Each labeling function (LF) fires or abstains. Its firing probability depends on the label and on at most one parent
LF with which it is conditionally correlated. These dependencies form the forest that maximises conditional mutual
information (Chow and Liu, 1968), so redundant LFs are not double counted. Expectation-maximisation (EM) learns the
structure and parameters from LF agreement (as in Ratner et al., "Data Programming", 2016). Known labels, if any, anchor
the model. They are treated as a representative sample of all rows with the same vote pattern. Otherwise a large
unlabelled corpus would outweigh them wherever few LFs agree, as in a language that only one lexicon covers.

Spark aggregates the rows into counts per vote pattern, and the model is fitted on those counts alone.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds the number of vote patterns, and therefore the data collected to the driver.
MAX_LABELING_FUNCTIONS = 22

# Prior firing rates of an LF on the label it votes for and on the opposite label.
_ASSUMED_HIT_RATE, _ASSUMED_ERROR_RATE = 0.2, 0.01
# Weight of the prior firing rates, in rows.
_SMOOTHING_PSEUDOCOUNT = 2.0
# Weight of the model's posterior, in rows, when blended with the known labels of a vote pattern.
_PRIOR_PSEUDOCOUNT = 10.0
# EM can mistake a group of correlated LFs for the label itself, so it is restarted once per threshold, with
# initial dependencies between the LFs whose correlation exceeds that threshold.
_CORRELATION_THRESHOLDS = (np.inf, 0.8, 0.6)
_TOLERANCE = 1e-6


class LabelModel(NamedTuple):
    """Fitted parameters. ``chances[label, lf, vote]`` is an LF's firing probability given the label and parent vote.

    An LF with no dependency is its own parent and has the same probability for both parent votes.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    precisions: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the label is 1 for each row of a boolean vote matrix."""
        negative, positive = self.log_chances(votes)
        return sigmoid(positive - negative)

    def log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and each row of votes."""
        fire_probs = self.chances[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(int)
        ]
        return np.log(np.where(votes, fire_probs, 1 - fire_probs)).sum(axis=2) + np.log(
            [[1 - self.prior], [self.prior]]
        )


def pack_votes(votes: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean vote matrix into an integer bitmask, with the first LF in the lowest bit."""
    return votes @ (1 << np.arange(votes.shape[1]))


def fit(
    df: DataFrame, polarities: Sequence[int], max_iterations: int = 200
) -> LabelModel:
    """Fit the model on the columns ``votes`` (see ``pack_votes``) and ``label``, which is null where unknown.

    ``polarities`` gives the label each LF votes for when it fires. The model's ``precisions`` estimate how often those
    votes are correct, and ``correlations`` holds the pairwise LF correlations given the label. Each restart runs EM
    first with a fixed forest and then with structure learning, each until convergence or ``max_iterations``. The model
    with the best Bayesian information criterion (BIC) is returned.
    """
    if len(polarities) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"there may be at most {MAX_LABELING_FUNCTIONS} voters; unite some of them"
        )
    counts_df = (
        df.groupBy("votes", F.col("label").cast("double").alias("label"))
        .count()
        .orderBy("votes", "label")
    )
    patterns, labels, counts = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    lf_indices, polarities, is_labelled = (
        np.arange(len(polarities)),
        np.array(polarities),
        ~np.isnan(labels),
    )
    votes = (patterns[:, None] >> lf_indices & 1).astype(bool)
    edge_penalty = np.log(counts.sum() + 2)
    _, pattern_ids = np.unique(patterns, return_inverse=True)
    labelled_counts, positive_counts = (
        np.bincount(pattern_ids, counts * mask)[pattern_ids]
        for mask in (is_labelled, labels == 1)
    )

    def apply_known_labels(probs: np.ndarray) -> np.ndarray:
        return np.where(
            is_labelled,
            labels,
            (positive_counts + _PRIOR_PSEUDOCOUNT * probs)
            / (labelled_counts + _PRIOR_PSEUDOCOUNT),
        )

    def run_em(initial_parents: np.ndarray) -> LabelModel:
        # Initialise the posteriors by majority vote, counting only the root of each dependency tree.
        posteriors = apply_known_labels(
            votes @ ((2 * polarities - 1) * (initial_parents == lf_indices)) > 0
        )
        for learn_structure in (False, True):
            for _ in range(max_iterations):
                joint_counts = _count_joint_votes(
                    votes, counts * np.array([1 - posteriors, posteriors])
                )
                parents = (
                    _maximum_spanning_forest(
                        _conditional_mutual_information(joint_counts), edge_penalty
                    )
                    if learn_structure
                    else initial_parents
                )
                model = _estimate_parameters(joint_counts, parents, polarities)
                previous = posteriors
                posteriors = apply_known_labels(model.posterior(votes))
                if counts @ np.abs(posteriors - previous) <= _TOLERANCE * counts.sum():
                    break
        return model

    def score_model(model: LabelModel) -> float:
        negative, positive = model.log_chances(votes)
        log_likelihoods = np.select(
            [labels == 0, labels == 1],
            [negative, positive],
            np.logaddexp(negative, positive),
        )
        return counts @ log_likelihoods - edge_penalty * np.count_nonzero(
            model.parents != lf_indices
        )

    correlations = _correlations(_count_joint_votes(votes, counts[None]))
    return max(
        (
            run_em(_maximum_spanning_forest(correlations, threshold))
            for threshold in _CORRELATION_THRESHOLDS
        ),
        key=score_model,
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _count_joint_votes(votes: np.ndarray, label_weights: np.ndarray) -> np.ndarray:
    """Return weighted pairwise vote counts, indexed by ``[label, lf, vote, other_lf, other_vote]``."""
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([~votes, votes], axis=2).reshape(len(votes), 2 * num_lfs).astype(float)
    )
    return np.array(
        [(one_hot.T * weights) @ one_hot for weights in label_weights]
    ).reshape(len(label_weights), num_lfs, 2, num_lfs, 2)


def _estimate_parameters(
    joint_counts: np.ndarray, parents: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    lf_indices = np.arange(len(polarities))
    abstained, fired = (
        joint_counts[:, :, vote][:, lf_indices, parents] for vote in (0, 1)
    )
    fire_counts = fired.sum(axis=2)
    label_counts = (abstained + fired)[:, 0].sum(axis=1)
    is_root = (parents == lf_indices)[:, None]
    abstained, fired = (
        np.where(is_root, counts.sum(axis=2, keepdims=True), counts)
        for counts in (abstained, fired)
    )
    prior_rates = np.where(
        polarities == np.arange(2)[:, None], _ASSUMED_HIT_RATE, _ASSUMED_ERROR_RATE
    )[:, :, None]
    # When the parent fired, use a prior under which the child's vote carries no information about the label.
    prior_rates = np.where(~is_root & [False, True], 0.5, prior_rates)
    return LabelModel(
        prior=float((label_counts[1] + 1) / (label_counts.sum() + 2)),
        parents=parents,
        chances=(fired + _SMOOTHING_PSEUDOCOUNT * prior_rates)
        / (fired + abstained + _SMOOTHING_PSEUDOCOUNT),
        precisions=(fire_counts[polarities, lf_indices] + 1)
        / (fire_counts.sum(axis=0) + 2),
        correlations=_correlations(joint_counts),
    )


def _expected_counts_if_independent(joint_counts: np.ndarray) -> np.ndarray:
    row_totals = joint_counts.sum(axis=4, keepdims=True)
    column_totals = joint_counts.sum(axis=2, keepdims=True)
    return (
        row_totals
        * column_totals
        / (row_totals.sum(axis=2, keepdims=True) + _TOLERANCE)
    )


def _correlations(joint_counts: np.ndarray) -> np.ndarray:
    scatter_matrix = (joint_counts - _expected_counts_if_independent(joint_counts))[
        :, :, 1, :, 1
    ].sum(axis=0)
    norms = np.sqrt(np.maximum(scatter_matrix.diagonal(), _TOLERANCE))
    return scatter_matrix / np.outer(norms, norms)


def _conditional_mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain of linking each LF pair: conditional mutual information times the row count."""
    return (
        joint_counts
        * np.log(
            (joint_counts + _TOLERANCE)
            / (_expected_counts_if_independent(joint_counts) + _TOLERANCE)
        )
    ).sum(axis=(0, 2, 4))


def _maximum_spanning_forest(weights: np.ndarray, threshold: float) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of edges above ``threshold`` (Prim's algorithm)."""
    parents = np.arange(len(weights))
    unvisited = np.ones(len(weights), bool)
    best_weights = np.full(len(weights), threshold)
    while unvisited.any():
        node = np.where(unvisited, best_weights, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, weights[node, improved]
    return parents
