"""Generative label model that estimates the accuracy of noisy labeling functions (LFs) from their agreement.

Each LF either fires or abstains. Conditioned on the latent label, it depends on at most one other LF. These
dependencies form a Chow-Liu tree (Chow and Liu, 1968), which avoids double-counting correlated LFs. Firing rates
are fitted by expectation-maximization (EM), with known labels held fixed to anchor the estimates.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 500
TOLERANCE = 1e-6
PSEUDO_COUNT = 1.0

# The number of positives on which all LFs abstain is not identifiable from votes alone. Each EM step discounts it
# by this fraction so that it converges to the smallest value consistent with the votes instead of drifting.
ABSTAIN_DISCOUNT = 0.1

# Maps a vote matrix to the probability of label 1 for each row.
Posterior = Callable[[np.ndarray], np.ndarray]


def pair_counts(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, posterior: Posterior
) -> np.ndarray:
    """Compute expected pairwise counts, indexed by (label, first LF, second LF, first vote, second vote).

    Each row of `votes` is weighted by `counts` and has a label, or NaN if unlabeled. Results can be summed across
    partitions.
    """
    votes, p_positive = votes.astype(float), np.where(
        np.isnan(labels), posterior(votes), labels
    )
    weights = np.stack([counts * (1 - p_positive), counts * p_positive])
    both = np.stack([(votes.T * weight) @ votes for weight in weights])
    fired = np.einsum("yii->yi", both)
    only_first = fired[:, :, None] - both
    only_second = fired[:, None, :] - both
    neither = weights.sum(axis=1)[:, None, None] - both - only_first - only_second
    return (
        np.stack([neither, only_second, only_first, both], axis=-1)
        .reshape(*both.shape, 2, 2)
        .clip(0)
    )


def _dependency_tree(joint_counts: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree of conditional mutual information, or -1 for a root."""
    marginal_product = joint_counts.sum(axis=4, keepdims=True) * joint_counts.sum(
        axis=3, keepdims=True
    )
    ratio = np.ones_like(joint_counts)
    np.divide(
        joint_counts * joint_counts.sum(axis=(3, 4), keepdims=True),
        marginal_product,
        out=ratio,
        where=joint_counts > 1e-9,
    )
    mutual_info = (joint_counts * np.log(ratio)).sum(axis=(0, 3, 4))

    # Each edge adds two parameters, so its gain must exceed the Bayesian information criterion (BIC) penalty.
    best_gain = np.full(len(mutual_info), np.log(joint_counts[:, 0, 0].sum() + 1))
    parents = np.full(len(mutual_info), -1)
    unvisited = np.ones(len(mutual_info), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_gain[unvisited].argmax()]
        unvisited[node] = False
        # Round so that floating-point summation order cannot affect tie-breaking.
        improved = unvisited & (mutual_info[node].round(6) > best_gain)
        parents[improved], best_gain[improved] = node, mutual_info[
            node, improved
        ].round(6)
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the `prior` of label 1, LF `parents` (-1 if none), and `rates` by label, LF and parent vote."""

    prior: float
    parents: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        count_pairs: Callable[[Posterior], np.ndarray],
        initial_posterior: Posterior,
    ) -> "LabelModel":
        """Fit the model with EM, using `count_pairs` to compute `pair_counts` over local or distributed data.

        Without labels, several models may fit the votes equally well, and `initial_posterior` determines which is
        found. It also sets the initial dependency tree, which is re-estimated once the rates have converged.
        """
        joint_counts = count_pairs(initial_posterior)
        for _ in range(2):
            parents = _dependency_tree(joint_counts)
            for _ in range(MAX_ITERATIONS):
                model = cls._maximize(joint_counts, parents)
                prev_counts = joint_counts
                joint_counts = count_pairs(model._discounted_posterior)
                if (
                    np.abs(joint_counts - prev_counts).max()
                    <= TOLERANCE * joint_counts[:, 0, 0].sum()
                ):
                    break
        return model

    @classmethod
    def _maximize(cls, joint_counts: np.ndarray, parents: np.ndarray) -> "LabelModel":
        edge_counts = joint_counts[:, parents, np.arange(len(parents))]
        table = np.where(
            parents[:, None, None] >= 0,
            edge_counts,
            edge_counts.sum(axis=2, keepdims=True),
        )
        fired, totals = table[..., 1], table.sum(axis=3)
        # Smooth toward the rate pooled over both classes so that an LF with no evidence is uninformative.
        pooled = (fired.sum(axis=0) + 0.5) / (totals.sum(axis=0) + 1)
        negative, positive = joint_counts[:, 0, 0].sum(axis=(1, 2)) + 0.5
        rates = ((fired + PSEUDO_COUNT * pooled) / (totals + PSEUDO_COUNT)).clip(
            1e-12, 1 - 1e-12
        )
        return cls(positive / (negative + positive), parents, rates)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        rates = self.rates[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(int)
        ]
        negative, positive = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return (
            1
            + np.tanh((positive - negative + np.log(self.prior / (1 - self.prior))) / 2)
        ) / 2

    def _discounted_posterior(self, votes: np.ndarray) -> np.ndarray:
        return self.posterior(votes) * np.where(
            votes.any(axis=1), 1, 1 - ABSTAIN_DISCOUNT
        )

    def firing_rates(self, lf_index: int) -> np.ndarray:
        """Return the LF's marginal firing rates for label 0 and label 1."""
        parent_rates = (
            self.firing_rates(self.parents[lf_index])
            if self.parents[lf_index] >= 0
            else 0
        )
        return (1 - parent_rates) * self.rates[
            :, lf_index, 0
        ] + parent_rates * self.rates[:, lf_index, 1]

    def precision(self, lf_index: int) -> float:
        """Return the probability of label 1 given that the LF fires."""
        negative, positive = self.firing_rates(lf_index) * [1 - self.prior, self.prior]
        return float(positive / (negative + positive))
