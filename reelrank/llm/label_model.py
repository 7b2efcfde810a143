"""A generative label model that turns noisy labeling function (LF) votes into class probabilities.

Given the latent class, each LF depends on at most one other LF. The dependency tree is learned
(Chow and Liu, 1968), so highly correlated LFs are not double-counted. The model is fitted by
expectation maximization on the counts of distinct vote patterns. Ground-truth labels are optional
and are held fixed where provided.
"""

from dataclasses import dataclass

import numpy as np

from reelrank.llm.logistic import sigmoid

# Per-class prior probability that an LF abstains or fires, weighted as one pseudo-observation.
_PRIOR_VOTE_PROBS = np.array([[0.99, 0.01], [0.7, 0.3]])
_NO_PARENT = -1
# A weaker dependency would only absorb agreement that is actually explained by the class.
_MIN_CORRELATION = 0.1


@dataclass(frozen=True)
class LabelModel:
    prevalence: float
    parents: np.ndarray  # each LF's parent in the dependency tree, or -1
    chances: (
        np.ndarray
    )  # conditional probabilities, indexed by [LF, class, parent vote, vote]
    accuracies: np.ndarray  # precision of each LF
    correlations: np.ndarray  # within-class correlations between LFs

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of 0/1 votes."""
        lf_idx = np.arange(len(self.parents))
        parent_votes = np.where(self.parents == _NO_PARENT, 0, votes[:, self.parents])
        log_ratios = np.log(self.chances[:, 1] / self.chances[:, 0])[
            lf_idx, parent_votes, votes
        ]
        return sigmoid(
            np.log(self.prevalence / (1 - self.prevalence)) + log_ratios.sum(axis=1)
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, max_iterations: int = 500
) -> LabelModel:
    """Fit the model to rows of 0/1 ``votes`` weighted by ``counts``. Unknown ``labels`` are NaN."""
    posterior = 1 - 0.5 ** votes.sum(axis=1)
    for _ in range(max_iterations):
        soft_labels = np.where(np.isnan(labels), posterior, labels)
        model = _m_step(votes, counts * np.stack([1 - soft_labels, soft_labels]))
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.allclose(prev_posterior, posterior, atol=1e-5):
            break
    return model


def _m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the most likely model given each row's per-class weights (the EM M-step)."""
    n_lfs = votes.shape[1]
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * n_lfs)
    # Indexed by [class, first LF, its vote, second LF, its vote].
    joint_counts = np.stack(
        [(one_hot.T * row_weights) @ one_hot for row_weights in weights]
    )
    joint_counts = joint_counts.reshape(2, n_lfs, 2, n_lfs, 2)
    marginals = (weights @ one_hot).reshape(2, n_lfs, 2)
    totals = weights.sum(axis=1)

    expected = np.einsum(
        "cia,cjb,c->ciajb", marginals, marginals, 1 / np.maximum(totals, 1e-12)
    )
    gains = (joint_counts * np.log((joint_counts + 1e-12) / (expected + 1e-12))).sum(
        axis=(0, 2, 4)
    )
    covariances = (joint_counts - expected)[:, :, 1, :, 1].sum(axis=0)
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 1e-12))
    correlations = covariances / np.outer(std_devs, std_devs)
    # Bayesian information criterion (BIC) penalty for the two parameters each dependency adds.
    gains -= np.log(totals.sum() + 2)
    parents = _max_spanning_forest(gains * (np.abs(correlations) >= _MIN_CORRELATION))

    vote_counts = np.stack(
        [
            (
                marginals[:, [lf, lf]]
                if parent == _NO_PARENT
                else joint_counts[:, parent, :, lf]
            )
            for lf, parent in enumerate(parents)
        ]
    )
    vote_counts = vote_counts + _PRIOR_VOTE_PROBS[:, None, :]
    return LabelModel(
        prevalence=float((totals[1] + 0.1) / (totals.sum() + 1)),
        parents=parents,
        chances=vote_counts / vote_counts.sum(axis=3, keepdims=True),
        accuracies=(marginals[1, :, 1] + 0.5) / (marginals[:, :, 1].sum(axis=0) + 1),
        correlations=correlations,
    )


def _max_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of positive edges (Prim's algorithm)."""
    parents = np.full(len(edge_weights), _NO_PARENT)
    best_weights = np.zeros(len(edge_weights))
    unvisited = np.ones(len(edge_weights), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_weights[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (edge_weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, edge_weights[node, improved]
    return parents
