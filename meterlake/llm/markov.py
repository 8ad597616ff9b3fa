"""Hidden Markov model scoring and training, vectorised over batches of sequences (Rabiner, 1989)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from meterlake.llm.batches import counts_to_offsets

# Weight of the unigram frequencies interpolated into each state's emissions, so no symbol has zero probability.
_BACKOFF = 0.02
_INITIAL_SELF_TRANSITION_PROB = 0.98
# Approximate capacity of the forward table and the overhead of each time step, both measured in symbols.
TABLE_SYMBOLS = 1 << 19
_STEP_SYMBOLS = 8


def _normalise_probabilities(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


class _PackedSequences:
    """A time-major view of a batch of non-empty sequences. ``order`` sorts them by descending length."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        self.order = np.argsort(-lengths, kind="stable")
        self._symbols, self._starts = symbols, counts_to_offsets(lengths)[self.order]
        self._running = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]

    def steps(self, time_steps: range) -> Iterator[np.ndarray]:
        """Yield the symbols of the sequences still active at each time step."""
        return (
            self._symbols[t:].take(self._starts[: self._running[t]]) for t in time_steps
        )

    def stretches(self, symbols: int) -> list[range]:
        """Split the time steps into chunks of approximately ``symbols`` symbols each."""
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(self._running + _STEP_SYMBOLS) // symbols))
            + 1
        )
        return list(
            starmap(range, pairwise([0, *boundaries.tolist(), len(self._running)]))
        )


class HiddenMarkovModel(NamedTuple):
    """An HMM defined by its initial, transition and emission probabilities.

    These are indexed as ``starts[state]``, ``moves[state, next_state]`` and ``emissions[state, symbol]``.
    """

    starts: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, n_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model with high self-transition probabilities and randomly perturbed emissions.

        Sticky states pool evidence across consecutive symbols, so they separate within a few iterations.
        """
        emissions = frequencies * np.random.default_rng(seed).gamma(
            2.0, size=(n_states, len(frequencies))
        )
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            _normalise_probabilities(emissions),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> HiddenMarkovModel:
        """Estimate a model from summed :meth:`expected_counts` with light smoothing (the M-step)."""
        n_states = len(counts)
        starts, transitions, emissions = np.split(counts, [1, 1 + n_states], axis=1)
        emissions = (1 - _BACKOFF) * _normalise_probabilities(
            emissions + frequencies
        ) + _BACKOFF * frequencies
        return cls(
            _normalise_probabilities(starts.ravel() + 1 / n_states),
            _normalise_probabilities(transitions + 1 / n_states),
            emissions,
        )

    def _forward(
        self, steps: Iterable[np.ndarray], prior: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per time step, each active sequence's prior and filtered state probabilities and symbol likelihood."""
        for symbols in steps:
            alpha = self.emissions.take(symbols, axis=1, mode="clip")
            prior = prior[:, : len(symbols)]
            alpha *= prior
            scale = np.add.reduce(alpha)
            alpha /= scale
            yield prior, alpha, scale
            prior = self.moves.T @ alpha

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence. Per-step scaling prevents underflow at any length."""
        sequences = _PackedSequences(symbols, lengths)
        totals = np.zeros(len(lengths))
        for _, _, scale in self._forward(
            sequences.steps(range(lengths.max(initial=0))), self.starts[:, None]
        ):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(sequences.order)]

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, chunk_size: int = TABLE_SYMBOLS
    ) -> np.ndarray:
        """Return Baum-Welch counts over whole sequences, one row per state: initial, transition, then emission counts.

        The forward pass checkpoints its vectors only between chunks of about ``chunk_size`` symbols, and the backward
        pass recomputes each chunk from its checkpoint. This bounds memory use without affecting the counts.
        """
        # Single precision is sufficient for expected counts and halves the memory traffic per step.
        model = HiddenMarkovModel(*(values.astype(np.float32) for values in self))
        sequences = _PackedSequences(symbols, lengths)
        chunks = sequences.stretches(chunk_size)
        checkpoints = [model.starts[:, None]]
        for time_steps in chunks[:-1]:
            ((_, alpha, _),) = deque(
                model._forward(sequences.steps(time_steps), checkpoints[-1]), maxlen=1
            )
            checkpoints.append(model.moves.T @ alpha)

        transitions, emissions = np.zeros_like(self.moves), np.zeros_like(
            self.emissions
        )
        posterior_ratio = np.empty((len(self.starts), 0), np.float32)
        for time_steps in reversed(chunks):
            steps = list(sequences.steps(time_steps))
            forward = list(model._forward(steps, checkpoints.pop()))
            for prior, alpha, _ in reversed(forward):
                # Turn ``alpha`` into smoothed posteriors in place. Sequences that end at this step need no update.
                continuing_alpha = alpha[:, : posterior_ratio.shape[1]]
                transitions += continuing_alpha @ posterior_ratio.T
                continuing_alpha *= model.moves @ posterior_ratio
                posterior_ratio = alpha / prior
            observed, posteriors = np.concatenate(steps, dtype=np.intp), np.hstack(
                [alpha for _, alpha, _ in forward]
            )
            emissions += [
                np.bincount(observed, weights, emissions.shape[1])
                for weights in posteriors
            ]
        return np.column_stack(
            [
                posteriors[:, : len(lengths)].sum(axis=1),
                transitions * self.moves,
                emissions,
            ]
        )
