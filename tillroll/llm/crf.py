"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Sequences are concatenated into one feature array, and ``bounds`` holds their offsets. With binary
labels, each forward-backward message is a single log-odds value.
"""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.fitting import minimise, sigmoid


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    ``weights`` has three columns, applied to the features of the current, previous and next item
    to give the emission score for label 1. ``transitions[a, b]`` scores label b after label a.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        emissions, prev_scores, next_scores = (features @ self.weights).T
        indices = _indices_with_predecessor(bounds)
        emissions[indices] += prev_scores[indices - 1]
        emissions[indices - 1] += next_scores[indices]
        return emissions

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each item, given its whole sequence."""
        emissions = self.evidence(features, bounds)
        return sigmoid(emissions + sum(self.messages(emissions, bounds)))

    def messages(
        self, emissions: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward messages for each item, as log-odds."""
        lengths = np.diff(bounds)
        return (
            _pass_messages(emissions, self.transitions, bounds[:-1], lengths, 1),
            _pass_messages(emissions, self.transitions.T, bounds[1:] - 1, lengths, -1),
        )


def fit_crf(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, ridge: float = 0.1
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with an L2 penalty of ``ridge * ||params||^2 / 2``."""
    features = features.astype(np.float64)

    def unpack(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4].reshape(-1, 3), params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            unpack(params), features, labels, bounds
        )
        return loss + ridge * (params @ params) / 2, gradient + ridge * params

    return unpack(minimise(objective, np.zeros(3 * features.shape[1] + 4)))


def negative_log_likelihood(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its flattened gradient (weights, then transitions)."""
    emissions = model.evidence(features, bounds)
    indices = _indices_with_predecessor(bounds)
    forward, backward = model.messages(emissions, bounds)
    log_odds = emissions + forward + backward

    pair_logp = np.tile(model.transitions, (len(indices), 1, 1))
    pair_logp[:, 1, :] += (emissions + forward)[indices - 1, None]
    pair_logp[:, :, 1] += (emissions + backward)[indices, None]
    pair_logp = pair_logp.reshape(-1, 4)
    pair_logp -= np.logaddexp.reduce(pair_logp, axis=1, keepdims=True)
    observed_pairs = 2 * labels[indices - 1] + labels[indices]

    # Chain rule: P(sequence) is P(first label) times each P(label | previous label).
    unary_logp = -np.logaddexp(0, np.where(labels == 1, -log_odds, log_odds))
    conditional_logp = (
        pair_logp[np.arange(len(indices)), observed_pairs] - unary_logp[indices - 1]
    )
    log_likelihood = (
        unary_logp.sum() - unary_logp[indices].sum() + conditional_logp.sum()
    )

    errors = np.zeros((len(labels), 3))
    errors[:, 0] = sigmoid(log_odds) - labels
    errors[indices - 1, 1], errors[indices, 2] = (
        errors[indices, 0],
        errors[indices - 1, 0],
    )
    transition_gradient = np.exp(pair_logp).sum(axis=0) - np.bincount(
        observed_pairs, minlength=4
    )
    return -log_likelihood, np.r_[(features.T @ errors).ravel(), transition_gradient]


def _indices_with_predecessor(bounds: np.ndarray) -> np.ndarray:
    is_first = np.zeros(bounds[-1] + 1, bool)
    is_first[bounds] = True
    return np.flatnonzero(~is_first)


def _pass_messages(
    emissions: np.ndarray,
    scores: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Pass messages one position at a time, vectorised across all sequences."""
    messages = np.zeros(len(emissions))
    for offset in range(1, lengths.max(initial=0)):
        starts = starts[lengths > offset]
        lengths = lengths[lengths > offset]
        senders = starts + step * (offset - 1)
        belief = emissions[senders] + messages[senders]
        label1_score = np.logaddexp(scores[0, 1], belief + scores[1, 1])
        messages[senders + step] = label1_score - np.logaddexp(
            scores[0, 0], belief + scores[1, 0]
        )
    return messages
