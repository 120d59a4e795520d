"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Among the tokens
that are suffixes of a prefix, exactly one can therefore follow the last token of the bytes before
it. A table of these last tokens represents the encodings of all prefixes, and appending bytes never
changes an existing entry.
"""

import base64
import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

_NO_MERGE_RANK = math.inf
_PAIR_CACHE_SIZE = 1 << 18
_SINGLE_BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one Base64-encoded token and its rank per line."""
    entries = (line.split() for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if len(set(ranks.values())) < len(ranks) or min(ranks.values(), default=0) < 0:
        raise ValueError("every token needs a rank of its own, from 0 on")
    if any(byte not in ranks for byte in _SINGLE_BYTE_TOKENS):
        raise ValueError(
            "a byte-level vocabulary has a token for each of the 256 bytes"
        )
    return ranks


class Vocabulary:
    """BPE token ranks, with a cached check for which tokens can be adjacent.

    Encoding repeatedly merges the adjacent pair whose concatenation has the lowest rank, leftmost
    first on ties, until no pair forms a token. A token's rank is also its id.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._can_follow)
        self._merges = lru_cache(None)(self._merges_of)
        # Maps each token prefix to the tokens that are suffixes of it, longest first.
        self.endings: dict[bytes, tuple[bytes, ...]] = {b"": ()}
        prefixes = {token[: end + 1] for token in ranks for end in range(len(token))}
        for prefix in sorted(prefixes, key=len):
            suffix = prefix[1:]
            while suffix not in self.endings:
                suffix = suffix[1:]
            self.endings[prefix] = (prefix,) * (prefix in ranks) + self.endings[suffix]

    def _can_follow(self, left: bytes, right: bytes) -> bool:
        """Return whether `left + right` encodes to exactly these two tokens.

        An empty `left` marks the start of the input. Each token's merges are replayed in rank
        order, and the pair is rejected if a merge across the boundary would ever take priority.
        """
        if not left or not self._merges(right):
            return bool(self._merges(right))
        left_steps = iter(self._merges(left))
        right_steps = iter(self._merges(right))
        (left_rank, _, left_part), (right_rank, right_part, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self.ranks.get(left_part + right_part, _NO_MERGE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == _NO_MERGE_RANK:
                return True
            if left_rank <= right_rank:
                left_rank, _, left_part = next(left_steps)
            else:
                right_rank, right_part, _ = next(right_steps)

    def _merges_of(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return (next merge rank, first part, last part) per step, or [] if unreachable by BPE."""
        parts = [_SINGLE_BYTE_TOKENS[byte] for byte in token]
        steps = []
        while len(parts) > 1:
            ranks = [
                self.ranks.get(first + second, _NO_MERGE_RANK)
                for first, second in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == _NO_MERGE_RANK:
                return []
            steps.append((min_rank, parts[0], parts[-1]))
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return [*steps, (_NO_MERGE_RANK, token, token)]


class PrefixTable:
    """Incremental BPE encoder that stores the last token of each prefix's encoding."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self._last = [b""]
        # For each input prefix, its longest suffix that is a token prefix, as in Aho-Corasick.
        self._suffixes = [b""]
        self.append(data)

    def __len__(self) -> int:
        return len(self._last) - 1

    def append(self, data: bytes) -> None:
        """Append bytes. The cost is independent of the current table size."""
        last_tokens = self._last
        suffixes = self._suffixes
        suffix = self._suffixes[-1]
        endings = self._vocabulary.endings
        can_follow = self._vocabulary.can_follow
        for byte in data:
            suffix += _SINGLE_BYTE_TOKENS[byte]
            while (candidates := endings.get(suffix)) is None:
                suffix = suffix[1:]
            suffixes.append(suffix)
            for token in candidates:
                if can_follow(last_tokens[-len(token)], token):
                    last_tokens.append(token)
                    break

    def truncate(self, end: int) -> None:
        """Keep only the first `end` bytes."""
        del self._last[end + 1 :], self._suffixes[end + 1 :]

    def accepts(self, token: bytes) -> bool:
        """Return whether appending the token's bytes would extend the encoding by just `token`."""
        return self._vocabulary.can_follow(self._last[-1], token)

    def tokens(self, end: int | None = None) -> list[bytes]:
        """Return the encoding of the first `end` bytes, or of all bytes by default."""
        tokens, last_tokens = [], self._last
        end = len(last_tokens) - 1 if end is None else end
        while end:
            tokens.append(token := last_tokens[end])
            end -= len(token)
        return tokens[::-1]


def splice_encodings(
    vocabulary: Vocabulary, head: list[bytes], middle: bytes, tail: list[bytes]
) -> list[bytes]:
    """Encode `middle` between two existing encodings, reusing their tokens where still valid.

    Tail tokens are appended to a prefix table of `middle` until the next one is a valid successor.
    If the result cannot follow the head, retry with twice as many head tokens re-encoded.
    """
    num_backtracked = 0
    while True:
        reused_head = head[: max(len(head) - num_backtracked, 0)]
        table = PrefixTable(vocabulary, b"".join(head[len(reused_head) :]) + middle)
        tail_idx = 0
        while tail_idx < len(tail) and not (
            len(table) and table.accepts(tail[tail_idx])
        ):
            table.append(tail[tail_idx])
            tail_idx += 1
        new_tokens = table.tokens()
        if (
            not reused_head
            or not new_tokens
            or vocabulary.can_follow(reused_head[-1], new_tokens[0])
        ):
            return [*reused_head, *new_tokens, *tail[tail_idx:]]
        num_backtracked = 2 * num_backtracked + 1
