"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1
_PRIOR_VARIANCE = 4.0


@dataclass(frozen=True)
class ChainModel:
    """A CRF with emission ``weights`` for label 1 and ``transition[a, b]`` scores from a to b."""

    weights: np.ndarray
    transition: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties go to label 1."""
        if not len(features):
            return []
        (t00, t01), (t10, t11) = self.transition.tolist()
        score_1, *emissions = (features @ self.weights).tolist()
        score_0, backpointers = 0.0, []
        for emission in emissions:
            to_0 = (score_0 + t00, score_1 + t10)
            to_1 = (score_0 + t01, score_1 + t11)
            backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
            score_0, score_1 = max(to_0), max(to_1) + emission
        labels = [score_1 >= score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute label 1 marginals and expected transition counts using forward-backward.

        ``features`` has shape (sequences, items, features).
        """
        emissions = (features @ self.weights).T[:, :, None] * np.array([0.0, 1.0])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for i in range(1, len(emissions)):
            forward[i] += np.logaddexp.reduce(
                forward[i - 1][:, :, None] + self.transition, axis=1
            )
            next_scores = (emissions[-i] + backward[-i])[:, None, :]
            backward[-i - 1] = np.logaddexp.reduce(
                self.transition + next_scores, axis=2
            )
        log_z = np.logaddexp.reduce(forward[-1], axis=1)
        pairs = (
            forward[:-1, :, :, None]
            + self.transition
            + (emissions + backward)[1:, :, None, :]
        )
        transitions = np.exp(pairs - log_z[:, None, None]).sum(axis=(0, 1))
        return np.exp((forward + backward)[:, :, 1] - log_z).T, transitions


def fit_chain(features: np.ndarray, labels: np.ndarray) -> ChainModel:
    """Fit a CRF to binary ``labels`` (sequences x items) by MAP with a Gaussian prior and Adam."""
    observed = np.bincount((2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4)
    params, moment1, moment2 = np.zeros((3, features.shape[-1] + 4))
    model = ChainModel(params[:-4], params[-4:].reshape(2, 2))
    for step in range(1, _TRAINING_STEPS + 1):
        probs, expected = model.marginals(features)
        weight_grad = np.tensordot(labels - probs, features, axes=2)
        grad = (
            np.append(weight_grad, observed - expected.ravel())
            - params / _PRIOR_VARIANCE
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.9 * moment2 + 0.1 * grad**2
        params += (
            _LEARNING_RATE
            * min(1, 4 * (1 - step / _TRAINING_STEPS))
            * moment1
            / (np.sqrt(moment2) + 1e-9)
        )
    return model
