"""A linear-chain conditional random field (CRF) with binary labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

Features = Sequence[Sequence[str]]

_NUM_ITERATIONS = 150
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class Crf:
    """A binary linear-chain CRF.

    The score of a label sequence is the sum of the feature weights at positions labelled true,
    plus ``transitions[previous][current]`` for each pair of adjacent labels.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]] = ((0.0, 0.0), (0.0, 0.0))

    def decode(self, features: Features) -> list[bool]:
        """Return the highest-scoring label sequence by Viterbi decoding. Ties resolve to false."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        scores = [
            sum(self.weights.get(name, 0.0) for name in names) for names in features
        ]
        if not scores:
            return []
        best_false = 0.0
        best_true = scores[0]
        backpointers = []
        for score in scores[1:]:
            to_false = (best_false + false_to_false, best_true + true_to_false)
            to_true = (best_false + false_to_true, best_true + true_to_true)
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            best_false = max(to_false)
            best_true = max(to_true) + score
        labels = [best_true > best_false]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]

    def fit(
        self, examples: Sequence[tuple[Features, Sequence[bool]]], penalty: float
    ) -> "Crf":
        """Fit a new model by MAP estimation, with a Gaussian prior centred on this model."""
        examples = sorted((e for e in examples if len(e[1])), key=lambda e: -len(e[1]))
        if not examples:
            return self
        positions = [names for features, _ in examples for names in features]
        names = sorted(
            {*self.weights, *(name for active in positions for name in active)}
        )
        name_to_id = {name: index for index, name in enumerate(names)}
        feature_ids = np.array(
            [name_to_id[name] for active in positions for name in active], int
        )
        position_ids = np.repeat(
            np.arange(len(positions)), [len(active) for active in positions]
        )
        y_true = np.concatenate([labels for _, labels in examples]).astype(int)
        lengths = np.array([len(labels) for _, labels in examples])
        starts = np.cumsum(lengths) - lengths
        timestep_indices = [starts[lengths > t] + t for t in range(lengths[0])]
        non_starts = np.setdiff1d(np.arange(len(y_true)), starts)
        observed_counts = np.bincount(
            2 * y_true[non_starts - 1] + y_true[non_starts], minlength=4
        )

        prior = np.array(
            [*(self.weights.get(n, 0.0) for n in names), *np.ravel(self.transitions)]
        )
        params = prior.copy()
        squared_grads = np.full(len(prior), 1e-8)
        for step in range(_NUM_ITERATIONS):
            scores = np.bincount(position_ids, params[feature_ids], len(y_true))
            marginals, expected_counts = _compute_marginals(
                scores, params[-4:].reshape(2, 2), timestep_indices
            )
            feature_grad = np.bincount(
                feature_ids, (y_true - marginals)[position_ids], len(names)
            )
            grad = np.concatenate(
                [feature_grad, observed_counts - expected_counts]
            ) - penalty * (params - prior)
            squared_grads = 0.9 * squared_grads + grad**2
            params += (
                _LEARNING_RATE
                * (1 - step / _NUM_ITERATIONS)
                * grad
                / np.sqrt(squared_grads)
            )
        return Crf(
            dict(zip(names, params.tolist())), params[-4:].reshape(2, 2).tolist()
        )


def _compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, timestep_indices: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's probability of being true and the four expected transition counts.

    Runs the forward-backward algorithm, vectorized over all sequences. ``timestep_indices[k]``
    holds the index of the k-th position of every sequence that is long enough.
    """

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    factors = np.exp(transitions)
    emissions = np.exp(np.stack([-scores, scores], axis=1).clip(-200, 200) / 2)
    forward = normalize(emissions)
    backward = np.ones_like(emissions)
    expected_counts = np.zeros(4)
    for indices in timestep_indices[1:]:
        forward[indices] = normalize(
            forward[indices - 1] @ factors * emissions[indices]
        )
    for indices in reversed(timestep_indices[1:]):
        weighted_backward = emissions[indices] * backward[indices]
        backward[indices - 1] = normalize(weighted_backward @ factors.T)
        joint = forward[indices - 1, :, None] * factors * weighted_backward[:, None, :]
        expected_counts += normalize(joint.reshape(-1, 4)).sum(axis=0)
    return normalize(forward * backward)[:, 1], expected_counts
