"""Forward-backward algorithm for a linear-chain conditional random field, batched over variable-length sequences."""

from dataclasses import dataclass

import numpy as np

from riskframe.llm.ragged import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class Posterior:
    """Per-position label probabilities (``marginals``) and expected transition counts between labels (``steps``)."""

    marginals: np.ndarray
    steps: np.ndarray


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the posterior from a position-by-label matrix of log ``scores``, split into sequences by ``offsets``.

    Positions are packed in time-major order, longest sequence first, so each step of either pass is a single matrix
    product over a slice. Every step is normalised to prevent underflow on long sequences.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    packed_indices = offsets[longest_first[concat_ranges(0, batch_sizes)]] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    starts, batch_sizes = lengths_to_offsets(batch_sizes).tolist(), batch_sizes.tolist()

    weights = scores[packed_indices]
    weights = np.exp(weights - weights.max(axis=1, keepdims=True))
    transition_weights = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones((len(transition_weights), 1), scores.dtype)
    forward = weights.copy()
    backward = np.ones_like(weights)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        """Return the slices for this step's positions and for their predecessors."""
        return slice(starts[step], starts[step + 1]), slice(
            starts[step - 1], starts[step - 1] + batch_sizes[step]
        )

    forward /= forward @ ones
    for step in range(1, len(batch_sizes)):
        curr, prev = get_step_slices(step)
        unscaled = (forward[prev] @ transition_weights) * weights[curr]
        scale = unscaled @ ones
        forward[curr] = unscaled / scale
        weights[curr] /= scale
    transition_counts = np.zeros_like(transition_weights)
    for step in reversed(range(1, len(batch_sizes))):
        curr, prev = get_step_slices(step)
        weighted_backward = weights[curr] * backward[curr]
        backward[prev] = weighted_backward @ transition_weights.T
        transition_counts += forward[prev].T @ weighted_backward

    marginals = np.empty_like(forward)
    marginals[packed_indices] = forward * backward
    return Posterior(
        marginals / (marginals @ ones), transition_counts * transition_weights
    )
