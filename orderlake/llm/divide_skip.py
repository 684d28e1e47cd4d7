"""T-occurrence search using DivideSkip (Li, Lu and Lu, ICDE 2008) over the inverted lists of one block of sets."""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of probing a long list relative to one merge step. Determines how many lists are probed instead of merged.
PROBE_COST = 0.0085
NEVER = np.iinfo(np.int64).max


class InvertedLists:
    """Inverted index mapping each token to the sorted ids (input positions) of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        tokens = np.concatenate(sets)
        self._count = len(sets)
        self._tokens, list_ids = np.unique(tokens, return_inverse=True)
        # Flatten postings as ``list_id * count + set_id``, so one binary search can probe any number of lists.
        self._postings = np.sort(
            list_ids * self._count
            + np.repeat(np.arange(self._count), [len(s) for s in sets])
        )
        self._starts = np.searchsorted(
            self._postings, np.arange(len(self._tokens) + 1) * self._count
        )
        self._members = (self._postings % self._count).tolist()

    def search(
        self, tokens: np.ndarray, min_overlaps: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``set_id, overlap`` for each set with at least ``min_overlaps[set_id]`` of the tokens, by ascending id.

        Sets whose minimum overlap is ``NEVER`` are skipped. The caller may exclude more sets between results.
        """
        positions = np.searchsorted(self._tokens, tokens)
        list_ids = positions[self._tokens.take(positions, mode="clip") == tokens]
        threshold = int(min_overlaps.min())
        if threshold > len(list_ids):
            return
        lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        longest_first = list_ids[np.argsort(-lengths)]
        n_long = min(
            threshold - 1, int(threshold / (PROBE_COST * math.log2(lengths.max()) + 1))
        )
        long_list_bases = np.sort(longest_first[:n_long]) * self._count

        for set_id, overlap in self._merge_skip(
            longest_first[n_long:], threshold - n_long, min_overlaps
        ):
            if overlap + n_long >= min_overlaps[set_id]:
                probe_keys = long_list_bases + set_id
                found_keys = self._postings.take(
                    np.searchsorted(self._postings, probe_keys), mode="clip"
                )
                overlap += int(np.count_nonzero(found_keys == probe_keys))
                if overlap >= min_overlaps[set_id]:
                    yield set_id, overlap

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, min_overlaps: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``set_id, count`` for each set that appears in at least ``threshold`` of the posting lists."""
        members = self._members
        bounds = zip(
            self._starts[list_ids].tolist(),
            self._starts[list_ids + 1].tolist(),
            strict=True,
        )
        heap = [(members[start], start, end) for start, end in bounds]
        heapify(heap)
        while len(heap) >= threshold:
            set_id, popped = heap[0][0], []
            while heap and heap[0][0] == set_id:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                yield set_id, len(popped)
                target = set_id + 1
            else:
                # Any id below the smallest head of the remaining lists is in too few lists to meet the threshold.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target = heap[0][0]
            is_eligible = min_overlaps[target:] != NEVER
            if not is_eligible.any():
                return
            target += int(is_eligible.argmax())
            for _, position, end in popped:
                if (position := bisect_left(members, target, position, end)) < end:
                    heappush(heap, (members[position], position, end))
