"""Viterbi decoding of sequences with a fixed penalty for every label change."""

import numpy as np

LANE_STEPS = 128


def viterbi_decode(scores: np.ndarray, starts: np.ndarray, penalty: int) -> np.ndarray:
    """Return the labels that maximise the sum of integer ``scores`` (n_items, n_labels) minus ``penalty`` per change.

    The input is a concatenation of sequences that begin at ``starts``. Changes at sequence boundaries have no penalty.
    """
    transition_scores = np.full(len(scores), -penalty, scores.dtype)
    transition_scores[starts] = 0
    lattice = _forward_pass(scores, transition_scores)

    # The best path to each state keeps its label unless that label trailed by more than the penalty one item earlier.
    is_segment_start = np.ones(lattice.shape, bool)
    is_segment_start[1:] = lattice[:-1] < -penalty
    is_segment_start[starts] = True
    segment_starts = np.maximum.accumulate(
        is_segment_start.T * np.arange(len(scores), dtype=np.int32), axis=1
    )

    labels = np.full(len(scores), -1)
    first = starts
    last = np.append(starts[1:], len(scores)) - 1
    while len(last):
        label = lattice[last].argmax(axis=1)
        segment_start = segment_starts[label, last]
        labels[segment_start] = label
        first, last = (
            first[segment_start > first],
            segment_start[segment_start > first] - 1,
        )
    boundaries = np.flatnonzero(labels >= 0)
    return np.repeat(labels[boundaries], np.diff(boundaries, append=len(scores)))


def _forward_pass(scores: np.ndarray, transition_scores: np.ndarray) -> np.ndarray:
    """Compute the best path score for each item and label, relative to the best score at that item.

    Items are split into lanes that are processed in parallel, each starting from an estimate of the previous lane's
    final state. Passes repeat until the estimates reach a fixed point, so the result is exact. The initial state's
    influence decays quickly, so convergence takes about two passes regardless of sequence length.
    """
    n_items, n_labels = scores.shape
    padding = -n_items % LANE_STEPS
    scores = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, LANE_STEPS, n_labels)
        .transpose(1, 2, 0)
        .copy()
    )
    transition_scores = (
        np.pad(transition_scores, (0, padding)).reshape(-1, LANE_STEPS).T.copy()
    )
    lattice = np.empty_like(scores)
    initial_state = np.zeros_like(scores[0])
    while True:
        state = initial_state
        for step in range(LANE_STEPS):
            state = np.maximum(state, transition_scores[step]) + scores[step]
            state -= state.max(axis=0)
            lattice[step] = state
        if np.array_equal(initial_state[:, 1:], state[:, :-1]):
            return lattice.transpose(2, 0, 1).reshape(-1, n_labels)[:n_items]
        initial_state[:, 1:] = state[:, :-1]
