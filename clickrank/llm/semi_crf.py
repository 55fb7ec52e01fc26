"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling segments a token sequence into typed entities of at most ``MAX_TOKENS`` tokens and single non-entity
tokens. Its score is the sum of the entities' span-level feature weights and the label transition weights.

A lattice stores each entity's score at ``[last token, length - 1, kind]``, with negative infinity where there is no
candidate. Label 0 is the "outside" label, followed by the entity kinds.
"""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_TOKENS = 8

_MIN_FEATURE_COUNT = 4
_EPOCHS = 5
_EXAMPLES_PER_STEP = 32
_LEARNING_RATE = 0.5
_L2_PER_STEP = 0.002


class Candidate(NamedTuple):
    """A candidate segment covering tokens ``[start, end)``, with its span-level features."""

    start: int
    end: int
    features: list[str]


class Example(NamedTuple):
    """A labelled token sequence. ``entities`` maps each entity's ``(start, end)`` to its kind."""

    length: int
    candidates: list[Candidate]
    entities: dict[tuple[int, int], str]


@dataclass(frozen=True)
class SemiCrf:
    kinds: tuple[str, ...]
    feature_rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(
        self, length: int, candidates: Iterable[Candidate]
    ) -> list[tuple[int, int, str]]:
        """Jointly decode boundaries and kinds with Viterbi, returning ``(start, end, kind)`` for each entity."""
        lattice = self.lattice(length, candidates)
        num_labels = len(self.transitions)
        end_scores = np.full((length + 1, num_labels), -np.inf)
        start_scores = np.empty((length + 1, num_labels))
        best_lengths = np.ones((length + 1, num_labels), np.int64)
        end_scores[0, 0], start_scores[0] = 0, self.transitions[0]
        for end in range(1, length + 1):
            candidate_scores = (
                start_scores[end - 1 :: -1][:MAX_TOKENS, 1:] + lattice[end - 1, :end]
            )
            end_scores[end, 0], end_scores[end, 1:] = start_scores[
                end - 1, 0
            ], candidate_scores.max(axis=0)
            best_lengths[end, 1:] += candidate_scores.argmax(axis=0)
            start_scores[end] = (end_scores[end, :, None] + self.transitions).max(
                axis=0
            )

        entities, end, label = [], length, 0
        while end:
            label = int((end_scores[end] + self.transitions[:, label]).argmax())
            start = end - int(best_lengths[end, label])
            if label:
                entities.append((start, end, self.kinds[label - 1]))
            end = start
        return entities[::-1]

    def lattice(self, length: int, candidates: Iterable[Candidate]) -> np.ndarray:
        lattice = np.full((length, MAX_TOKENS, len(self.kinds)), -np.inf)
        for start, end, features in candidates:
            lattice[end - 1, end - start - 1] = self.weights[
                self.rows_of(features)
            ].sum(axis=0)
        return lattice

    def rows_of(self, features: Iterable[str]) -> list[int]:
        """Return each feature's row index in the weight matrix, skipping unknown features."""
        return [
            self.feature_rows[name] for name in features if name in self.feature_rows
        ]


def fit_semi_crf(
    examples: Sequence[Example], kinds: Sequence[str], seed: int = 0
) -> SemiCrf:
    """Maximise the L2-regularised conditional likelihood with AdaGrad. Very rare features are dropped."""
    counts = Counter(
        name
        for example in examples
        for candidate in example.candidates
        for name in candidate.features
    )
    feature_names = sorted(
        name for name, count in counts.items() if count >= _MIN_FEATURE_COUNT
    )
    weights = np.zeros((len(feature_names), len(kinds)))
    transitions = np.zeros((len(kinds) + 1, len(kinds) + 1))
    model = SemiCrf(
        tuple(kinds),
        {name: row for row, name in enumerate(feature_names)},
        weights,
        transitions,
    )

    sorted_examples = sorted(examples, key=lambda example: example.length)
    batch_starts = range(0, len(examples), _EXAMPLES_PER_STEP)
    batches = [
        Batch(model, sorted_examples[start : start + _EXAMPLES_PER_STEP])
        for start in batch_starts
    ]
    sq_grad_sums = [np.full_like(weights, 0.1), np.full_like(transitions, 0.1)]
    rng = random.Random(seed)
    for _ in range(_EPOCHS):
        for batch in rng.sample(batches, len(batches)):
            for params, grad, sq_sum in zip(
                (weights, transitions),
                batch.gradient(weights, transitions),
                sq_grad_sums,
            ):
                grad -= _L2_PER_STEP * params
                sq_sum += grad**2
                params += _LEARNING_RATE * grad / np.sqrt(sq_sum)
    return model


class Batch:
    """A mini-batch of examples, precomputed as stacked lattices. Shorter examples are padded with outside tokens."""

    def __init__(self, model: SemiCrf, examples: Sequence[Example]):
        max_length = max(example.length for example in examples)
        self._blank = np.full(
            (len(examples), max_length, MAX_TOKENS, len(model.kinds)), -np.inf
        )
        self._entities = np.zeros(self._blank.shape, bool)
        self._transitions = np.zeros_like(model.transitions)
        feature_indices = []
        for i, example in enumerate(examples):
            for start, end, features in example.candidates:
                self._blank[i, end - 1, end - start - 1] = 0
                feature_indices += [
                    (i, end - 1, end - start - 1, row)
                    for row in model.rows_of(features)
                ]
            labels, prev_end = [0], 0
            for (start, end), kind in sorted(example.entities.items()):
                self._entities[i, end - 1, end - start - 1, model.kinds.index(kind)] = (
                    True
                )
                labels += [0] * (start - prev_end) + [model.kinds.index(kind) + 1]
                prev_end = end
            labels += [0] * (max_length - prev_end + 1)
            np.add.at(self._transitions, (labels[:-1], labels[1:]), 1)
        *self._cells, self._rows = np.array(feature_indices, np.int64).reshape(-1, 4).T

    def gradient(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients (observed minus expected counts) for ``weights`` and ``transitions``."""
        lattices = self._blank.copy()
        weight_grad = np.zeros_like(weights)
        np.add.at(lattices, tuple(self._cells), weights[self._rows])
        expected_entities, expected_transitions = _compute_marginals(
            lattices, transitions
        )
        np.add.at(
            weight_grad,
            self._rows,
            (self._entities - expected_entities)[tuple(self._cells)],
        )
        return weight_grad, self._transitions - expected_transitions


def _compute_marginals(
    lattices: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on a batch of lattices, returning entity marginals and expected transition counts."""
    batch_size, length = lattices.shape[:2]
    logsumexp = np.logaddexp.reduce
    alpha, alpha_in, beta = (
        np.full((batch_size, length + 1, len(transitions)), -np.inf) for _ in range(3)
    )
    alpha[:, 0, 0], alpha_in[:, 0] = 0, transitions[0]
    alpha_entity = np.full_like(lattices, -np.inf)
    for end in range(1, length + 1):
        alpha_entity[:, end - 1, :end] = (
            alpha_in[:, end - 1 :: -1][:, :MAX_TOKENS, 1:] + lattices[:, end - 1, :end]
        )
        alpha[:, end, 0], alpha[:, end, 1:] = alpha_in[:, end - 1, 0], logsumexp(
            alpha_entity[:, end - 1], axis=1
        )
        alpha_in[:, end] = logsumexp(alpha[:, end, :, None] + transitions, axis=1)

    # Initialise the backward pass with the negative log partition function, so the products below are probabilities.
    beta[:, length, 0] = -alpha_in[:, length, 0]
    entity_marginals = np.empty_like(lattices)
    for end in range(length, 0, -1):
        beta_end = logsumexp(transitions + beta[:, end, None, :], axis=2)
        entity_marginals[:, end - 1] = np.exp(
            alpha_entity[:, end - 1] + beta_end[:, None, 1:]
        )
        beta[:, end - 1, 0] = beta_end[:, 0]
        beta_starts = beta[:, end - 1 :: -1][:, :MAX_TOKENS, 1:]
        np.logaddexp(
            beta_starts,
            lattices[:, end - 1, :end] + beta_end[:, None, 1:],
            out=beta_starts,
        )
    return entity_marginals, np.exp(
        alpha[..., None] + transitions + beta[..., None, :]
    ).sum(axis=(0, 1))
