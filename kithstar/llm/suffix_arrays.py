"""Build suffix arrays and longest common prefix (LCP) arrays for a shard's bytes, and merge sorted runs of suffixes."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kithstar.llm.arrays import run_offsets, run_start_mask

KEY_BITS = 63

KASAI_STEPS = 64


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order (Larsson and Sadakane, "Faster suffix sorting", 2007).

    Uses prefix doubling. Suffixes with the same first ``depth`` bytes form a group and share a rank. Each pass sorts the
    unsorted groups by the rank of the suffix ``depth`` bytes later, which doubles the depth. Singleton groups are final
    and are skipped in later passes.
    """
    size = len(text)
    index_bits = len(text).bit_length()
    keys, depth = _prefix_sort_keys(text, KEY_BITS - index_bits)
    suffix_array = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    unsorted = suffixes = np.arange(size)
    while unsorted.size:
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        is_group_start = run_start_mask(keys)
        suffix_array[unsorted] = suffixes
        ranks[suffixes] = (
            np.maximum.accumulate(unsorted.astype(np.int32) * is_group_start) + 1
        )
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        unsorted = unsorted.take(tied)
        suffixes = suffixes.take(tied)
        keys = np.cumsum(is_group_start.take(tied)) << index_bits | ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return suffix_array


def _prefix_sort_keys(text: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading bytes of each suffix as fit in ``key_bits``. Return the sort keys and that prefix length."""
    ranks = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = max(1, int(ranks[-1]).bit_length())
    depth = key_bits // symbol_bits
    keys = np.append(ranks.take(text), np.zeros(depth - 1, np.int64))
    num_packed = 1
    while num_packed < depth:
        step = min(num_packed, depth - num_packed)
        keys = keys[:-step] << step * symbol_bits | keys[step:]
        num_packed = num_packed + step
    return keys, depth


def _sort_by_key(
    keys: np.ndarray, suffixes: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``keys``. Pairs are packed into one integer when they fit, which is several times faster."""
    if int(keys.max()).bit_length() + index_bits > KEY_BITS:
        sort_order = np.argsort(keys)
        return keys[sort_order], suffixes[sort_order]
    packed = keys << index_bits
    packed |= suffixes
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def eight_byte_words(text: np.ndarray) -> np.ndarray:
    """Return the zero-padded, little-endian 64-bit word at every offset from 0 to ``len(text)`` inclusive."""
    padded = np.append(text, np.zeros(8, np.uint8))
    return np.ndarray(len(text) + 1, "<u8", padded, strides=(1,)).copy()


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's LCP with its predecessor in ``suffix_array``, capped at ``max_length`` (Kasai et al., 2001).

    In text order, the LCP drops by at most one from each suffix to the next, so comparison resumes from that length.
    To vectorise this, the text is split into short blocks that are processed in lockstep, eight bytes per comparison.
    """
    size, words = len(text), eight_byte_words(text)
    num_blocks = -(-size // KASAI_STEPS)
    predecessors = np.full(num_blocks * KASAI_STEPS, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.empty((KASAI_STEPS, num_blocks), np.int32)
    matched = np.zeros(num_blocks, np.int64)
    for step, previous in enumerate(
        predecessors.reshape(num_blocks, KASAI_STEPS).T.astype(np.int64, order="C")
    ):
        current = np.minimum(np.arange(step, len(predecessors), KASAI_STEPS), size)
        max_match = np.minimum(max_length, size - np.maximum(current, previous))
        matched -= matched > 0
        equal_bytes = _count_matching_bytes(
            words, current + matched, previous + matched
        )
        matched += equal_bytes
        active = np.flatnonzero((equal_bytes == 8) & (matched < max_match))
        while active.size:
            equal_bytes = _count_matching_bytes(
                words,
                current[active] + matched[active],
                previous[active] + matched[active],
            )
            matched[active] += equal_bytes
            active = active[(equal_bytes == 8) & (matched[active] < max_match[active])]
        lcp[step] = matched = np.minimum(matched, max_match)
    return lcp.T.ravel().take(suffix_array)


def _count_matching_bytes(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, up to eight bytes, at each pair of ``left`` and ``right`` offsets."""
    diff_bits = words.take(left, mode="clip") ^ words.take(right, mode="clip")
    return np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3


def merge_runs(
    text: np.ndarray,
    starts: np.ndarray,
    group_ids: np.ndarray,
    run_ids: np.ndarray,
    length: int,
) -> np.ndarray:
    """Merge and deduplicate each group's sorted runs by binary search.

    Returns the indices of the windows that appear in no earlier run of their group, sorted by group and then content.

    Window ``i`` is the ``length`` bytes of ``text`` at ``starts[i]``. Windows must be ordered by ``group_ids`` and then
    by ``run_ids``, which start at 0 in each group, and must be sorted and distinct within a run. Each merge pass looks
    up every odd run in the preceding even run, for all groups in a single call.
    """
    windows = sliding_window_view(text, length)

    def build_sort_keys(indices: np.ndarray, pair_ids: np.ndarray) -> np.ndarray:
        keys = np.hstack(
            [
                pair_ids.astype(">u4").view(np.uint8).reshape(-1, 4),
                windows[starts[indices]],
            ]
        )
        return keys.view(f"S{4 + length}").ravel()

    pending = np.arange(len(starts))
    finished = []
    run_ids = run_ids.copy()
    while True:
        group_offsets = run_offsets(group_ids[pending])
        is_merged = np.repeat(
            run_ids[pending[group_offsets[1:] - 1]] == 0, np.diff(group_offsets)
        )
        finished.append(pending[is_merged])
        pending = pending[~is_merged]
        if not pending.size:
            unique_indices = np.concatenate(finished)
            return unique_indices[np.argsort(group_ids[unique_indices], kind="stable")]
        is_odd = run_ids[pending] % 2 == 1
        run_ids >>= 1
        pair_ids = np.cumsum(run_start_mask(group_ids[pending], run_ids[pending]))
        left, right = pending[~is_odd], pending[is_odd]
        left_keys = build_sort_keys(left, pair_ids[~is_odd])
        right_keys = build_sort_keys(right, pair_ids[is_odd])
        insertion_points = np.searchsorted(left_keys, right_keys)
        is_new = left_keys.take(insertion_points, mode="clip") != right_keys
        pending = np.insert(left, insertion_points[is_new], right[is_new])
