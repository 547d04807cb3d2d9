"""T-occurrence search over an inverted index of one block of sets.

DivideSkip (Li, Lu and Lu, 2008) finds the set IDs that occur in at least T of a query's posting
lists. It excludes the L longest lists, merges the rest with a heap that skips IDs which cannot
reach T - L occurrences, and probes the long lists for each candidate by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

# Cost of merging relative to probing, as measured in the DivideSkip paper.
_MU = 0.0085


class InvertedIndex:
    """Index from each element to a sorted posting list of the IDs of the sets containing it."""

    def __init__(self, sets: list[np.ndarray]):
        self._count = len(sets)
        set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
        self._elements, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._keys = np.sort(list_ids * len(sets) + set_ids)
        self._bounds = np.searchsorted(
            self._keys, np.arange(len(self._elements) + 1) * len(sets)
        )
        self._members = memoryview(self._keys % len(sets))

    def search(
        self, query: np.ndarray, min_overlap: int, candidates: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, overlap) for sets sharing at least ``min_overlap`` elements of ``query``.

        Only IDs in the sorted ``candidates`` are searched; the caller may shrink it between yields.
        """
        list_ids = np.searchsorted(self._elements, query).clip(
            max=len(self._elements) - 1
        )
        list_ids = list_ids[self._elements[list_ids] == query]
        if len(list_ids) < min_overlap:
            return
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        list_ids = list_ids[np.argsort(-lengths, kind="stable")]
        n_long = min(
            min_overlap - 1, int(min_overlap / (_MU * math.log2(lengths.max()) + 1))
        )
        long_base_keys = list_ids[:n_long] * self._count
        short_ids = list_ids[n_long:]
        cursors = zip(
            self._bounds[short_ids].tolist(), self._bounds[short_ids + 1].tolist()
        )
        for set_id, short_overlap in _merge_skip(
            self._members, cursors, min_overlap - n_long, candidates
        ):
            probes = np.searchsorted(self._keys, long_base_keys + set_id)
            overlap = short_overlap + np.count_nonzero(
                self._keys.take(probes, mode="clip") == long_base_keys + set_id
            )
            if overlap >= min_overlap:
                yield set_id, overlap


def find_similar_pairs(
    sets: list[np.ndarray],
    sizes: np.ndarray,
    n_indexed: int,
    threshold: Fraction,
    labels: np.ndarray | None,
) -> Iterator[tuple[int, int, float]]:
    """Yield (query ID, match ID, Jaccard similarity) for pairs at or above ``threshold``.

    Each set is compared with the earlier sets among the first ``n_indexed``. ``sizes`` includes
    elements pruned from ``sets`` for occurring in only one set. With component ``labels``, only
    pairs that connect two components are yielded, merging them in place under the smaller label.
    """
    index, (numerator, denominator) = (
        InvertedIndex(sets[:n_indexed]),
        threshold.as_integer_ratio(),
    )
    for query_id, size in enumerate(sizes.tolist()):
        other_sizes = sizes[: min(query_id, n_indexed)]
        is_candidate = (other_sizes * denominator >= size * numerator) & (
            size * denominator >= other_sizes * numerator
        )
        if labels is not None:
            is_candidate &= labels[: len(other_sizes)] != labels[query_id]
        if not is_candidate.any():
            continue
        min_overlap = -(
            -numerator
            * (size + int(other_sizes[is_candidate].min()))
            // (numerator + denominator)
        )
        candidates = np.flatnonzero(is_candidate).tolist()
        for match_id, overlap in index.search(sets[query_id], min_overlap, candidates):
            union_size = size + sizes[match_id] - overlap
            if overlap * denominator >= union_size * numerator:
                yield query_id, match_id, overlap / union_size
                if labels is not None:
                    min_label, max_label = sorted(labels[[query_id, match_id]])
                    labels[labels == max_label] = min_label
                    is_candidate &= labels[: len(other_sizes)] != labels[query_id]
                    candidates[:] = np.flatnonzero(is_candidate).tolist()


def _merge_skip(
    postings: memoryview,
    cursors: Iterator[tuple[int, int]],
    min_count: int,
    candidates: list[int],
) -> Iterator[tuple[int, int]]:
    heap = sorted((postings[pos], pos, end) for pos, end in cursors)
    while len(heap) >= min_count:
        set_id, popped = heap[0][0], []
        while heap and heap[0][0] == set_id:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            if set_id in candidates:
                yield set_id, len(popped)
            next_index = bisect_left(candidates, set_id + 1)
        else:
            # IDs below the `min_count`-th smallest list head occur in fewer than `min_count` lists.
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            next_index = bisect_left(candidates, heap[0][0])
        if next_index == len(candidates):
            return
        for _, pos, end in popped:
            pos = bisect_left(postings, candidates[next_index], pos, end)
            if pos < end:
                heapq.heappush(heap, (postings[pos], pos, end))
