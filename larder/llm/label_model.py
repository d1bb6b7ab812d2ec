"""A generative label model for noisy, correlated labeling functions (LFs).

Given the latent label, the votes form a forest: each LF depends on at most one other. The model is
fit by expectation-maximization, and each M-step reselects the dependencies by conditional mutual
information (Friedman et al., "Bayesian Network Classifiers", 1997). This avoids double-counting
redundant LFs. Training needs only the number of texts per distinct vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 1000
TOLERANCE = 1e-5

# Recall an LF must exceed to count as a view of the label.
_MIN_RECALL = 0.05

# Pseudocounts indexed by label, parent vote and own vote. They make an LF better than chance in the
# absence of data, which also determines which of the two classes is positive.
_PSEUDO_COUNTS = np.array([[[2.0, 0.02]], [[1.5, 0.5]]])


@dataclass(frozen=True)
class LabelModel:
    """A class ``prior`` and conditional probabilities ``chances[lf, label, parent_vote, vote]``.

    An LF with no dependency is its own parent, with the same probabilities for either parent vote.
    """

    prior: np.ndarray
    parents: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit on rows of 0/1 votes, given each row's text count and label (NaN if unlabeled)."""
        posterior = 1 - 0.5 ** votes.sum(axis=1)
        for _ in range(MAX_ITERATIONS):
            soft_labels = np.where(np.isnan(labels), posterior, labels)
            model = cls._maximize(
                votes, counts * np.stack([1 - soft_labels, soft_labels])
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.allclose(previous, posterior, atol=TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive label for each row of votes."""
        lf_indices = np.arange(votes.shape[1])
        log_odds = self.prior_log_odds + self.evidence[
            lf_indices, votes[:, self.parents], votes
        ].sum(1)
        return 1 / (1 + np.exp(-log_odds))

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.prior[1] / self.prior[0]))

    @property
    def evidence(self) -> np.ndarray:
        """Log-likelihood ratios, indexed by LF, parent vote and own vote."""
        return np.log(self.chances[:, 1] / self.chances[:, 0])

    def firing_rates(self, lf_index: int) -> np.ndarray:
        """Return the LF's false positive rate and true positive rate."""
        parent = self.parents[lf_index]
        parent_rates = 0.0 if parent == lf_index else self.firing_rates(parent)
        rates_given_0, rates_given_1 = self.chances[lf_index, :, :, 1].T
        return rates_given_0 * (1 - parent_rates) + rates_given_1 * parent_rates

    @classmethod
    def _maximize(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        """Run the M-step, where ``weights[label]`` is each row's expected count for that label."""
        lf_indices = np.arange(votes.shape[1])
        one_hot = np.stack([1 - votes, votes], axis=-1).astype(float)
        joint = np.einsum("yn,nia,njb->ijyab", weights, one_hot, one_hot, optimize=True)
        parents = _fit_dependency_forest(joint)

        observed = joint[parents, lf_indices]
        is_root = parents == lf_indices
        observed[is_root] = observed[is_root].sum(axis=2, keepdims=True)
        smoothed = observed + _PSEUDO_COUNTS
        class_counts = weights.sum(axis=1) + 1
        return cls(
            class_counts / class_counts.sum(),
            parents,
            smoothed / smoothed.sum(-1, keepdims=True),
        )


def _fit_dependency_forest(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the forest that maximizes the likelihood gain.

    ``joint[i, j, label, vote_i, vote_j]`` holds text counts. Each dependency adds two parameters
    and is included only if it improves the Bayesian information criterion.

    A latent label is identifiable only from three independent views (Allman et al., 2009). With
    fewer, the dependencies would explain the LFs' agreement instead of the label. So only the
    strongest dependencies are kept, capped to leave three trees of LFs with sufficient recall.
    """
    counts = joint + 1e-9
    label_totals = counts.sum(axis=(3, 4), keepdims=True)
    expected = (
        counts.sum(axis=3, keepdims=True)
        * counts.sum(axis=4, keepdims=True)
        / label_totals
    )
    bic_penalty = np.log(2 + label_totals.sum(axis=(2, 3, 4)))
    gains = (counts * np.log(counts / expected)).sum(axis=(2, 3, 4)) - bic_penalty

    parents = np.arange(len(joint))
    best_gain = np.zeros(len(joint))
    unvisited = np.ones(len(joint), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gain, -1))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gain)
        parents[improved], best_gain[improved] = node, gains[node, improved]

    false_neg, true_pos = np.einsum("iiaa->ai", joint[:, :, 1])
    max_edges = max(
        np.count_nonzero(true_pos > _MIN_RECALL * (false_neg + true_pos)) - 3, 0
    )
    pruned = np.argsort(-best_gain, kind="stable")[max_edges:]
    parents[pruned] = pruned
    return parents
