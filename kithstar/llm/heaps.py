"""Vectorised bounded min-heaps, each of which retains its top-k entries."""

import numpy as np

from kithstar.llm.arrays import owners, run_offsets


class TopKHeaps:
    """Row ``i`` of ``merits`` (the scores) and ``keys`` is a binary heap with its lowest-ranked entry at the root.

    Entries rank by descending score, with ties broken by ascending key. Scores are positive; 0 marks an empty slot.
    """

    def __init__(self, count: int, size: int):
        self.merits = np.zeros((count, size), np.int64)
        self.keys = np.zeros((count, size), np.int64)

    @property
    def floors(self) -> np.ndarray:
        """Return each heap's root score. Entries that score lower are rejected."""
        return self.merits[:, 0]

    def offer(self, heap_ids: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        """Insert each entry that ranks in its heap's top k. Each round inserts one entry per heap, best first."""
        sort_order = np.lexsort((keys, -scores, heap_ids))
        offsets = run_offsets(heap_ids[sort_order])
        ranks = np.arange(len(heap_ids)) - offsets[owners(offsets)]
        for rank in range(self.merits.shape[1]):
            candidates = sort_order[ranks == rank]
            candidates = candidates[
                self._beats(
                    scores[candidates], keys[candidates], heap_ids[candidates], 0
                )
            ]
            if not candidates.size:
                return
            self._replace_roots(
                heap_ids[candidates], scores[candidates], keys[candidates]
            )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap index, score and key of every stored entry."""
        occupied = np.nonzero(self.merits)
        return occupied[0], self.merits[occupied], self.keys[occupied]

    def _beats(
        self, scores: np.ndarray, keys: np.ndarray, heap_ids: np.ndarray, slots
    ) -> np.ndarray:
        stored_scores = self.merits[heap_ids, slots]
        return (scores > stored_scores) | (
            (scores == stored_scores) & (keys < self.keys[heap_ids, slots])
        )

    def _replace_roots(
        self, heap_ids: np.ndarray, scores: np.ndarray, keys: np.ndarray
    ) -> None:
        last_slot = self.merits.shape[1] - 1
        slots = np.zeros(len(heap_ids), np.int64)
        while heap_ids.size:
            left = np.minimum(2 * slots + 1, last_slot)
            right = np.minimum(2 * slots + 2, last_slot)
            min_child = np.where(
                self._beats(
                    self.merits[heap_ids, left],
                    self.keys[heap_ids, left],
                    heap_ids,
                    right,
                ),
                right,
                left,
            )
            sift_down = (2 * slots < last_slot) & self._beats(
                scores, keys, heap_ids, min_child
            )
            self.merits[heap_ids, slots] = np.where(
                sift_down, self.merits[heap_ids, min_child], scores
            )
            self.keys[heap_ids, slots] = np.where(
                sift_down, self.keys[heap_ids, min_child], keys
            )
            heap_ids = heap_ids[sift_down]
            scores = scores[sift_down]
            keys = keys[sift_down]
            slots = min_child[sift_down]
