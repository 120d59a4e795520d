"""In-memory suffix array construction using the two-stage sort of Itoh and Tanaka (1999).

Only S-type suffixes (those smaller than their successor) are sorted by comparison. Each remaining
L-type suffix starts one byte before a smaller suffix, so its position is induced by scanning the
first-byte buckets in order.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WORD_BYTES = 8
_PAIRS_PER_BATCH = 1 << 13


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` bytes.

    `data` must not be empty, and is treated as if padded at the end with the byte 255.
    """
    is_s_type = _is_smaller_than_successor(data)
    sorted_s_suffixes = _sort_directly(data, np.flatnonzero(is_s_type), depth)
    return _induced_sort(data, is_s_type, sorted_s_suffixes)


def adjacent_common_prefixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair in `starts`, up to `depth`.

    Every suffix must be at least `depth` bytes long.
    """
    prefixes = sliding_window_view(data, depth)
    lcp = np.empty(max(len(starts) - 1, 0), np.int64)
    for offset in range(0, len(lcp), _PAIRS_PER_BATCH):
        batch = prefixes[starts[offset : offset + _PAIRS_PER_BATCH + 1]]
        mismatches = batch[1:] != batch[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(first_mismatch)), first_mismatch]
        lcp[offset : offset + _PAIRS_PER_BATCH] = np.where(
            has_mismatch, first_mismatch, depth
        )
    return lcp


def _is_smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. All suffixes in a run of equal bytes share the last one's type."""
    run_ends = np.append(np.flatnonzero(data[:-1] != data[1:]), len(data) - 1)
    run_is_s_type = np.append(data[run_ends[:-1]] < data[run_ends[:-1] + 1], True)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1))


def _sort_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as integers, then break ties on all `depth` bytes."""
    depth = max(depth, _WORD_BYTES)
    padded = np.append(data, np.full(depth, 255, np.uint8))
    words = (
        sliding_window_view(padded, _WORD_BYTES)[starts]
        .view(">u8")
        .ravel()
        .astype(np.uint64)
    )
    order = np.argsort(words)
    starts, words = starts[order], words[order]
    equals_next = words[1:] == words[:-1]
    tied = np.flatnonzero(np.append(equals_next, False) | np.append(False, equals_next))
    prefixes = (
        sliding_window_view(padded, depth)[starts[tied]].view(f"S{depth}").ravel()
    )
    starts[tied] = starts[tied][np.argsort(prefixes, kind="stable")]
    return starts


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the full suffix order. L-type suffixes come first in each bucket, ordered by successor."""
    bucket_bounds = np.searchsorted(data[sorted_s_suffixes], np.arange(257))
    pending = [[] for _ in range(256)]
    sorted_parts = []

    def emit_and_induce(suffixes: np.ndarray) -> None:
        sorted_parts.append(suffixes)
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        sizes = np.bincount(data[predecessors], minlength=256)
        ends = np.cumsum(sizes)
        for byte in np.flatnonzero(sizes).tolist():
            pending[byte].append(predecessors[ends[byte] - sizes[byte] : ends[byte]])

    for byte in range(256):
        while pending[byte]:
            induced, pending[byte] = np.concatenate(pending[byte]), []
            emit_and_induce(induced)
        if bucket_bounds[byte] < bucket_bounds[byte + 1]:
            emit_and_induce(
                sorted_s_suffixes[bucket_bounds[byte] : bucket_bounds[byte + 1]]
            )
    return np.concatenate(sorted_parts)
