"""A linear-chain conditional random field that labels lines as boilerplate (0) or content (1)."""

from typing import NamedTuple

import numpy as np

from kelpline.llm.optimize import minimize

# Training lines are split into chains of this length so that forward-backward can be vectorised across chains.
CHAIN_LINES = 64


class LineCrf(NamedTuple):
    """A CRF that scores ``features @ weights`` per content line and ``transitions[a, b]`` per a-to-b transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the most likely labels for a document's lines using Viterbi decoding; ties resolve to content."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        emissions = (features @ self.weights).tolist()
        if not emissions:
            return []
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (
                    score_1 + trans_10 >= score_0 + trans_00,
                    score_1 + trans_11 >= score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_0 + trans_00, score_1 + trans_10),
                max(score_0 + trans_01, score_1 + trans_11) + emission,
            )
        labels = [score_1 >= score_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward on emission scores indexed by (line, chain).

    Return the total log normaliser, each line's marginal content probability and the expected transition counts.
    """
    scores = np.stack([np.zeros_like(emissions), emissions], axis=-1)
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for line in range(1, len(scores)):
        step_scores = forward[line - 1, :, :, None] + transitions
        forward[line] += np.logaddexp(step_scores[:, 0], step_scores[:, 1])
        step_scores = (scores[-line] + backward[-line])[:, None, :] + transitions
        backward[-line - 1] = np.logaddexp(step_scores[..., 0], step_scores[..., 1])
    log_z = np.logaddexp(*forward[-1].T)
    pair_scores = (
        forward[:-1, :, :, None] + transitions + (scores + backward)[1:, :, None, :]
    )
    content_probs = np.exp(forward[..., 1] + backward[..., 1] - log_z)
    return (
        log_z.sum(),
        content_probs,
        np.exp(pair_scores - log_z[:, None, None]).sum(axis=(0, 1)),
    )


def fit_crf(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1e-4
) -> LineCrf:
    """Fit a CRF to consecutive lines by L2-regularised maximum likelihood.

    If either class is missing from ``labels``, the model predicts content for every line.
    """
    n_features = features.shape[1]
    if labels.all() or not labels.any():
        return LineCrf(np.zeros(n_features), np.zeros((2, 2)))
    remainder_start = len(labels) - len(labels) % CHAIN_LINES
    batches = [
        np.arange(remainder_start).reshape(-1, CHAIN_LINES).T,
        np.arange(remainder_start, len(labels))[:, None],
    ]
    batches = [indices for indices in batches if indices.size]
    transition_counts = sum(
        np.bincount(
            (2 * labels[indices[:-1]] + labels[indices[1:]]).ravel(), minlength=4
        )
        for indices in batches
    )
    observed = np.concatenate([labels @ features, transition_counts])

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ params[:n_features]
        transitions = params[n_features:].reshape(2, 2)
        total_log_z = 0.0
        content_probs = np.empty(len(labels))
        expected_transitions = np.zeros((2, 2))
        for indices in batches:
            log_z, content_probs[indices], counts = _forward_backward(
                emissions[indices], transitions
            )
            total_log_z = total_log_z + log_z
            expected_transitions = expected_transitions + counts
        gradient = (
            np.concatenate([content_probs @ features, expected_transitions.ravel()])
            - observed
        )
        value = (total_log_z - observed @ params) / len(
            labels
        ) + l2_penalty / 2 * params @ params
        return value, gradient / len(labels) + l2_penalty * params

    fitted = minimize(loss, n_features + 4)
    return LineCrf(fitted[:n_features], fitted[n_features:].reshape(2, 2))
