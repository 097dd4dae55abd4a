"""A generative model of noisy voters, fitted by expectation-maximisation (Dawid and Skene, 1979; Ratner et al., 2016).

Each voter (labelling function) fires with its own probability given a latent label. Conditionally dependent voters are
linked in a Chow-Liu forest to avoid double-counting shared evidence. The model needs only the document count for each
vote pattern.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tastemill.llm.linear import log_odds, logistic

MAX_ITERATIONS = 200
CONVERGENCE_TOLERANCE = 1e-7
SMOOTHING = 0.25
# Voters that always fire together fit the data equally well if they are all wrong. To resolve this ambiguity, the
# prior adds this many pseudo-documents with label 0 and no votes.
NO_VOTE_PSEUDOCOUNT = 100
NO_PARENT = -1


class LabelModel(NamedTuple):
    """A fitted label model. ``fires[label, voter, parent_fired]`` is the probability that the voter fires.

    ``accuracies`` holds the fraction of each voter's votes that are correct, and ``correlations`` holds the pairwise
    voter correlations conditional on the label.
    """

    prior: float
    parents: np.ndarray
    fires: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a Boolean matrix indicating which voters fired."""
        parent_fired = (votes[:, self.parents] & (self.parents != NO_PARENT)).astype(
            np.int8
        )
        fire_probs = self.fires[:, np.arange(len(self.parents)), parent_fired]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, fire_probs, 1 - fire_probs)
        ).sum(axis=2)
        return logistic(log_odds(self.prior) + log_likelihood_1 - log_likelihood_0)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray,
    voter_labels: np.ndarray,
) -> LabelModel:
    """Fit a label model to the vote patterns in ``votes``, each observed ``counts`` times.

    ``voter_labels`` holds the label (0 or 1) that each voter emits when it fires. ``known_labels`` holds each
    pattern's label, or NaN if it is unlabelled. Labels are optional. Any that are given anchor the meaning of the
    latent label: their rows are weighted to total at least as much as all unlabelled rows.
    """
    labelled = ~np.isnan(known_labels)
    weights = counts.astype(float)
    if labelled.any():
        weights[labelled] *= max(
            1.0, weights[~labelled].sum() / weights[labelled].sum()
        )
        weights *= counts.sum() / weights.sum()
    posterior = np.where(
        labelled, known_labels, logistic(2 * (votes @ (2.0 * voter_labels - 1)) - 3)
    )
    for _ in range(MAX_ITERATIONS):
        model = _maximisation_step(
            votes,
            np.stack([weights * (1 - posterior), weights * posterior]),
            voter_labels,
        )
        previous_posterior = posterior
        posterior = np.where(labelled, known_labels, model.posterior(votes))
        if (
            weights @ np.abs(posterior - previous_posterior)
            <= CONVERGENCE_TOLERANCE * weights.sum()
        ):
            break
    return model


def _maximisation_step(
    votes: np.ndarray, expected_counts: np.ndarray, voter_labels: np.ndarray
) -> LabelModel:
    """Estimate the model parameters from the document counts in ``expected_counts[label, pattern]`` (the M-step)."""
    states = np.stack([~votes, votes]).astype(float)
    # joint[label, state of i, state of j, i, j]
    joint = np.array(
        [
            [[(state_i.T * n) @ state_j for state_j in states] for state_i in states]
            for n in expected_counts
        ]
    )
    joint += SMOOTHING
    joint[0, 0, 0] += NO_VOTE_PSEUDOCOUNT
    totals = joint[:, :, :, 0, 0].sum(axis=(1, 2))
    independent_joint = (
        joint.sum(axis=2, keepdims=True)
        * joint.sum(axis=1, keepdims=True)
        / totals.reshape(2, 1, 1, 1, 1)
    )
    gains = (joint * np.log(joint / independent_joint)).sum(axis=(0, 1, 2))
    # Each edge adds one parameter per label, so subtract the Bayesian information criterion (BIC) penalty.
    parents = _maximum_spanning_forest(gains - np.log(totals.sum()))

    fire_counts = expected_counts @ states[1] + 2 * SMOOTHING
    parent_joint = joint[:, :, :, np.arange(len(parents)), parents]
    probs_given_parent = (parent_joint[:, 1] / parent_joint.sum(axis=1)).transpose(
        0, 2, 1
    )
    fire_probs = np.where(
        (parents == NO_PARENT)[:, None],
        (fire_counts / totals[:, None])[:, :, None],
        probs_given_parent,
    )

    covariances = (joint - independent_joint)[:, 1, 1].sum(axis=0)
    std_devs = np.sqrt((fire_counts * (1 - fire_counts / totals[:, None])).sum(axis=0))
    correlations = covariances / np.outer(std_devs, std_devs)
    np.fill_diagonal(correlations, 1.0)
    accuracies = fire_counts[
        voter_labels, np.arange(len(voter_labels))
    ] / fire_counts.sum(axis=0)
    return LabelModel(
        totals[1] / (totals.sum() - NO_VOTE_PSEUDOCOUNT),
        parents,
        fire_probs,
        accuracies,
        correlations,
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of the positive gains, using Prim's algorithm."""
    parents = np.full(len(gains), NO_PARENT)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
