"""Blocked Bloom filters, one per word length, for finding words one edit apart.

A word sets one bit in each of the eight lanes of a single block, so a probe touches one cache line
(Putze, Sanders and Singler, 2007). A word's hash is a sum of one term per position. The hashes of
all its edits are derived from those terms, so only edits that pass a filter are built as strings.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

LANES = 8
BIT_INDEX_WIDTH = 6
BLOCK_BITS = LANES << BIT_INDEX_WIDTH

_MAX_CHARS_PER_BATCH = 1 << 16


def batch_by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small batches of equal-length words as their indices and one row of code points each."""
    indices_by_length = defaultdict(list)
    for index, word in enumerate(words):
        indices_by_length[len(word)].append(index)
    for length, indices in indices_by_length.items():
        batch_size = max(_MAX_CHARS_PER_BATCH // length, 1)
        for start in range(0, len(indices), batch_size):
            batch_indices = indices[start : start + batch_size]
            utf32_bytes = "".join(words[index] for index in batch_indices).encode(
                "utf-32-le"
            )
            code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
            yield np.array(batch_indices), code_points.reshape(-1, length)


def hash_words(code_points: np.ndarray) -> np.ndarray:
    """Hash each row of code points."""
    return (code_points * _position_weights(code_points.shape[1])).sum(axis=1)


def compute_bit_positions(
    hashes: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index, and an integer whose 6-bit fields select one bit per lane."""
    mixed = _mix_bits(hashes)
    return ((mixed >> 32) * np.uint64(num_blocks) >> 32).view(np.int64), _mix_bits(
        mixed
    ).view(np.int64)


@dataclass(frozen=True)
class EditBloomFilters:
    """Bloom filter `shards` keyed by word length (one row of lanes per block), and the full alphabet."""

    shards: Mapping[int, np.ndarray]
    alphabet: Sequence[int]

    def probable_edits(self, words: Sequence[str]) -> Iterator[tuple[int, str]]:
        """Yield (word index, edited word) for each distinct edit that passes the filters.

        An insertion is a deletion from the other word, and replacements are symmetric. Generating
        only deletions and replacements with a higher code point therefore yields each pair once.
        """
        for word_indices, code_points in batch_by_length(words):
            for generate_edits in (self._deletions, self._replacements):
                for rows, positions, replacement in generate_edits(code_points):
                    for index, position in zip(
                        word_indices[rows].tolist(), positions.tolist()
                    ):
                        word = words[index]
                        yield index, word[:position] + replacement + word[
                            position + 1 :
                        ]

    def _deletions(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
        edited_length = code_points.shape[1] - 1
        if edited_length not in self.shards:
            return
        hashes = np.zeros_like(code_points)
        weights = _position_weights(edited_length)
        hashes[:, 1:] += np.cumsum(code_points[:, :-1] * weights, axis=1)
        hashes[:, :-1] += np.cumsum((code_points[:, 1:] * weights)[:, ::-1], axis=1)[
            :, ::-1
        ]
        # Skip duplicates: deleting either of two equal adjacent characters gives the same word.
        is_distinct = np.ones(code_points.shape, bool)
        is_distinct[:, 1:] = code_points[:, 1:] != code_points[:, :-1]
        rows, positions = np.nonzero(is_distinct)
        hit_indices = _probe_shard(self.shards[edited_length], hashes[is_distinct])
        yield rows[hit_indices], positions[hit_indices], ""

    def _replacements(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
        length = code_points.shape[1]
        if length not in self.shards:
            return
        weights = np.broadcast_to(_position_weights(length), code_points.shape)
        partial_hashes = (
            hash_words(code_points)[:, None] - code_points * weights
        ).ravel()
        code_points = code_points.ravel()
        weights = weights.ravel()
        for replacement in self.alphabet:
            flat_indices = np.flatnonzero(code_points < replacement)
            hashes = partial_hashes[flat_indices] + weights[flat_indices] * np.uint64(
                replacement
            )
            yield *np.divmod(
                flat_indices[_probe_shard(self.shards[length], hashes)], length
            ), chr(replacement)


def _probe_shard(shard: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes whose bit is set in every lane."""
    block_indices, bit_selectors = compute_bit_positions(hashes, len(shard))
    candidates = np.arange(len(hashes))
    for lane in range(LANES):
        bit_indices = (bit_selectors[candidates] >> (BIT_INDEX_WIDTH * lane)) & 63
        candidates = candidates[
            (shard[block_indices[candidates], lane] >> bit_indices) & 1 == 1
        ]
    return candidates


def _position_weights(length: int) -> np.ndarray:
    return _mix_bits(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    # The shifts and multipliers of the SplitMix64 finalizer.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
