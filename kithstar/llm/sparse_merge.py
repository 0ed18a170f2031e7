"""Chi-squared divergence between two sparse term distributions, computed in both directions from a single merge.

For a group with N term occurrences and a vocabulary of V terms, a term's Laplace-smoothed share is
``1 + floor(10^9 * (count + 1) / (N + V))``. The denominator ``N + V`` is the group's *mass*. All arithmetic is exact.
"""

from typing import NamedTuple

import numpy as np

SHARE_UNITS = 10**9

# Every STRIDE-th target is located first, and its position is the starting point for the targets that follow it.
STRIDE = 8


class TermDistribution(NamedTuple):
    """Sorted term ``ids`` and ``counts`` for all or some of a group's terms, with the ``mass`` of the whole group."""

    ids: np.ndarray
    counts: np.ndarray
    mass: int


def smoothed_shares(counts, mass: int):
    """Compute smoothed shares, using base-1000 long division to avoid 64-bit overflow."""
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits = remainder * 1000 // mass
        quotient = quotient * 1000 + digits
        remainder = remainder * 1000 - digits * mass
    return quotient + 1


def galloping_search(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of the first value not less than each target. Both arrays must be sorted in ascending order.

    Each search starts from a known lower bound, doubles its step and then halves it again, so its cost is logarithmic
    in the distance covered. Searching a long array for a few targets therefore never requires a full scan.
    """
    if len(targets) > STRIDE:
        positions = np.repeat(galloping_search(values, targets[::STRIDE]), STRIDE)[
            : len(targets)
        ]
    else:
        positions = np.zeros(len(targets), np.int64)

    def advance(active: np.ndarray, step: int) -> np.ndarray:
        probes = positions[active] + (step - 1)
        advanced = active[
            (probes < len(values))
            & (values.take(probes, mode="clip") < targets[active])
        ]
        positions[advanced] += step
        return advanced

    active, active_by_level = np.arange(len(targets) if len(values) else 0), []
    while active.size:
        active = advance(active, 1 << len(active_by_level))
        active_by_level.append(active)
    for level, active in reversed(list(enumerate(active_by_level[:-1]))):
        advance(active, 1 << level)
    return positions


def intersect_sorted(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``left`` and ``right`` of the ids present in both ascending arrays."""
    if len(left) > len(right):
        return intersect_sorted(right, left)[::-1]
    positions = galloping_search(right, left)
    matched = np.flatnonzero(right.take(positions, mode="clip") == left)
    return matched, positions[matched]


def chi_squared_divergences(
    left: TermDistribution, right: TermDistribution, term_count: int
) -> tuple[int, int]:
    """Sum ``floor((p - q)^2 / q)`` over ``term_count`` terms, first with p from ``left`` and then with p from ``right``.

    Terms present in both groups use both counts, and terms present in only one use a count of 0 for the other. Terms
    absent from both all contribute the same amount, so only their number is needed.
    """
    if not term_count:
        return 0, 0
    left_indices, right_indices = intersect_sorted(left.ids, right.ids)
    left_only_counts, left_multiplicity = np.unique(
        np.delete(left.counts, left_indices), return_counts=True
    )
    right_only_counts, right_multiplicity = np.unique(
        np.delete(right.counts, right_indices), return_counts=True
    )
    num_absent = term_count - len(left.ids) - len(right.ids) + len(left_indices)
    forward = reverse = 0
    for left_counts, right_counts, multiplicity in (
        (left.counts[left_indices], right.counts[right_indices], 1),
        (left_only_counts, 0, left_multiplicity),
        (0, right_only_counts, right_multiplicity),
        (0, 0, num_absent),
    ):
        p = smoothed_shares(left_counts, left.mass)
        q = smoothed_shares(right_counts, right.mass)
        squared_diffs = (p - q) ** 2
        forward = forward + int(np.sum(squared_diffs // q * multiplicity))
        reverse = reverse + int(np.sum(squared_diffs // p * multiplicity))
    return forward, reverse


def pack(values: np.ndarray) -> bytes:
    """Encode non-negative integers as a width byte followed by their byte planes, which compress well in a shuffle."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return (
        bytes([width])
        + values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the integers encoded by :func:`pack`."""
    planes = np.frombuffer(packed, np.uint8)[1:].reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()
