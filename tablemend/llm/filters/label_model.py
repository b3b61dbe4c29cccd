"""A generative label model that estimates the probability of a latent label from noisy votes.

Given the label, each voter (labelling function) depends on at most one other, following the tree
that maximizes mutual information (Friedman et al., "Bayesian Network Classifiers", 1997). This
avoids double-counting highly correlated voters. The tree and its probability tables are fitted
with expectation-maximization.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablemend.llm.linear import sigmoid

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-4

# Smoothing prior: one pseudo-observation per label, with voters firing independently at this rate.
_PRIOR_FIRING_RATES = (0.01, 0.2)


@dataclass(frozen=True)
class LabelModel:
    """A tree-augmented naive Bayes model over binary votes.

    ``joint[y, i, a, j, b]`` is P(label = y, vote i = a, vote j = b). Voter i depends on voter
    ``parents[i]``. Voter 0 is the root and depends on no other voter.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        initial_probs: np.ndarray,
        is_labelled: np.ndarray,
    ) -> LabelModel:
        """Fit to rows of 0/1 ``votes`` weighted by ``counts``, starting from ``initial_probs``.

        Where ``is_labelled`` is true, the initial probability is the true label and stays fixed.
        """
        probs = initial_probs
        for _ in range(_MAX_ITERATIONS):
            joint = _pairwise_probabilities(votes, counts, probs)
            model = cls(joint, _maximum_spanning_tree(_mutual_information(joint)))
            prev_probs = probs
            probs = np.where(is_labelled, initial_probs, model.posterior(votes))
            if np.allclose(probs, prev_probs, atol=_TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        voters = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents]
        pair_probs = self.joint[:, voters, votes, self.parents, parent_votes]
        parent_probs = self._marginals[:, self.parents[1:], parent_votes[:, 1:]]
        log_likelihoods = np.log(pair_probs).sum(axis=2) - np.log(parent_probs).sum(
            axis=2
        )
        return sigmoid(log_likelihoods[1] - log_likelihoods[0])

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each voter agrees with the label."""
        return self._marginals[0, :, 0] + self._marginals[1, :, 1]

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between voters, controlling for the label."""
        firing_probs = self._marginals[:, :, 1]
        label_probs = self._marginals[:, 0].sum(axis=1)
        expected = np.einsum("yi,yj,y->ij", firing_probs, firing_probs, 1 / label_probs)
        covariances = self.joint[:, :, 1, :, 1].sum(axis=0) - expected
        return covariances / np.sqrt(
            np.outer(covariances.diagonal(), covariances.diagonal())
        )

    @property
    def _marginals(self) -> np.ndarray:
        return np.einsum("yiaia->yia", self.joint)


def _pairwise_probabilities(
    votes: np.ndarray, counts: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    num_voters = votes.shape[1]
    one_hot = np.eye(2)[votes].reshape(-1, 2 * num_voters)
    joint = np.empty((2, num_voters, 2, num_voters, 2))
    for label, (weights, firing_rate) in enumerate(
        zip((1 - probs, probs), _PRIOR_FIRING_RATES)
    ):
        vote_prior = np.array([1 - firing_rate, firing_rate])
        pseudocounts = np.kron(1 - np.eye(num_voters), np.outer(vote_prior, vote_prior))
        pseudocounts += np.kron(np.eye(num_voters), np.diag(vote_prior))
        observed = one_hot.T @ (one_hot * (counts * weights)[:, None])
        joint[label] = (observed + pseudocounts).reshape(joint.shape[1:])
    return joint / (counts.sum() + len(_PRIOR_FIRING_RATES))


def _mutual_information(joint: np.ndarray) -> np.ndarray:
    """Compute the mutual information of each pair of voters, conditional on the label."""
    marginals = np.einsum("yiaia->yia", joint)
    independent = np.einsum(
        "yia,yjb,y->yiajb", marginals, marginals, 1 / marginals[:, 0].sum(axis=1)
    )
    return (joint * np.log(np.where(joint > 0, joint / independent, 1))).sum(
        axis=(0, 2, 4)
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree (Prim's algorithm from node 0)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = divmod(cut_weights.argmax(), len(weights))
        parents[child], in_tree[child] = parent, True
    return parents
