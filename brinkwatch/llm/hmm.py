"""Forward-backward algorithm for hidden Markov models (Rabiner 1989), vectorized across sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from brinkwatch.llm.words import concat_ranges

SEGMENT_LENGTH = 256
_RESCALE_EVERY = 8


class Hmm(NamedTuple):
    """HMM probabilities or expected counts, indexed as start[state], transition[state, next], emission[symbol, state]."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def _active_sequence_counts(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield (time step, number of active sequences). `lengths` must be sorted in descending order."""
    return enumerate(np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))))


def _forward(
    hmm: Hmm, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple]:
    """Yield each step's observations, scaled forward probabilities and scale factors for active sequences, longest first."""
    ones = np.ones(len(hmm.transition))
    prior = np.broadcast_to(hmm.start, (len(starts), len(ones)))
    for step, n_active in _active_sequence_counts(lengths):
        observations = symbols[starts[:n_active] + step]
        alpha = prior[:n_active] * hmm.emission.take(observations, axis=0)
        scale = alpha @ ones
        alpha /= scale[:, None]
        prior = alpha @ hmm.transition
        yield observations, alpha, scale


def log10_likelihoods(hmm: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence `symbols[offsets[n]:offsets[n + 1]]`, over all state paths."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    log_likelihoods = np.zeros(len(order))
    for _, _, scale in _forward(hmm, symbols, offsets[order], lengths[order]):
        log_likelihoods[: len(scale)] += np.log10(scale)
    return log_likelihoods[np.argsort(order)]


def _segment_transfer_matrices(
    hmm: Hmm, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each segment's transfer matrix, P(symbols, state after the segment | first state), up to a scale factor."""
    n_states = len(hmm.start)
    order = np.argsort(-lengths)
    products = np.repeat(np.eye(n_states)[:, None], len(order), axis=1)
    starts = starts[order]
    buffer = np.empty_like(products)
    for step, n_active in _active_sequence_counts(lengths[order]):
        emissions = hmm.emission.take(symbols[starts[:n_active] + step], axis=0)
        weighted = np.multiply(
            products[:, :n_active], emissions, out=buffer[:, :n_active]
        )
        if step % _RESCALE_EVERY == 0:
            weighted /= weighted.sum(axis=0) @ np.ones((n_states, n_states))
        np.matmul(weighted, hmm.transition, out=products[:, :n_active])
    return products.transpose(1, 0, 2)[np.argsort(order)]


def _segment_boundary_vectors(
    hmm: Hmm, transfer_matrices: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the incoming forward and backward vectors of ordered segments, given each one's position in its sequence."""
    priors = np.tile(hmm.start, (len(positions), 1))
    backward = np.ones((len(positions), len(hmm.start)))
    segments_by_position = np.split(
        np.argsort(positions), np.cumsum(np.bincount(positions))
    )[1:-1]
    for segments in segments_by_position:
        raw_priors = np.einsum(
            "ni,nij->nj", priors[segments - 1], transfer_matrices[segments - 1]
        )
        priors[segments] = raw_priors / raw_priors.sum(axis=1, keepdims=True)
    for segments in reversed(segments_by_position):
        raw_backward = np.einsum(
            "nij,nj->ni", transfer_matrices[segments], backward[segments]
        )
        backward[segments - 1] = raw_backward / (priors[segments] * raw_backward).sum(
            axis=1, keepdims=True
        )
    return priors, backward


def expected_counts(
    hmm: Hmm,
    symbols: np.ndarray,
    offsets: np.ndarray,
    segment_length: int = SEGMENT_LENGTH,
) -> Hmm:
    """Run the Baum-Welch E-step on complete, non-empty sequences. Counts are additive across sequences.

    Long sequences are split into segments that are processed as a batch. The forward and backward vectors at segment
    boundaries come from products of the transfer matrices, so the counts equal those of the unsplit sequences.
    """
    n_segments = -(-np.diff(offsets) // segment_length)
    positions = concat_ranges(np.zeros_like(n_segments), n_segments)
    sequence_ends = np.repeat(offsets[1:], n_segments)
    starts = np.repeat(offsets[:-1], n_segments) + positions * segment_length
    lengths = np.minimum(sequence_ends - starts, segment_length)
    is_split = np.repeat(n_segments > 1, n_segments)
    priors = np.tile(hmm.start, (len(starts), 1))
    backward = np.ones((len(starts), len(hmm.start)))
    transfer_matrices = _segment_transfer_matrices(
        hmm, symbols, starts[is_split], lengths[is_split]
    )
    priors[is_split], backward[is_split] = _segment_boundary_vectors(
        hmm, transfer_matrices, positions[is_split]
    )

    order = np.argsort(-lengths)
    steps = list(
        _forward(
            hmm._replace(start=priors[order]), symbols, starts[order], lengths[order]
        )
    )
    is_last = (starts + lengths == sequence_ends)[order, None]
    transition_sums = np.zeros_like(hmm.transition)
    backward = backward[order] * ~is_last
    n_continuing = 0
    for observations, alpha, scale in reversed(steps):
        n_active = len(observations)
        beta = backward[:n_active] @ hmm.transition.T
        beta[n_continuing:] += is_last[n_continuing:n_active]
        transition_sums += alpha.T @ backward[:n_active]
        backward[:n_active], n_continuing = (
            hmm.emission.take(observations, axis=0) * beta / scale[:, None],
            n_active,
        )
        alpha *= beta
    observations = np.concatenate([step[0] for step in steps]).astype(np.intp)
    posteriors = np.concatenate([step[1].T for step in steps], axis=1)
    emission_counts = [
        np.bincount(observations, posterior, len(hmm.emission))
        for posterior in posteriors
    ]
    return Hmm(
        steps[0][1][positions[order] == 0].sum(axis=0),
        transition_sums * hmm.transition,
        np.column_stack(emission_counts),
    )


def normalize_counts(counts: Hmm) -> Hmm:
    """Run the Baum-Welch M-step: normalize positive counts into probabilities."""
    start, transition, emission = counts
    return Hmm(
        start / start.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )
