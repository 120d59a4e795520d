"""Detect and collapse periodic runs (consecutive word-level repeats) in text.

Squares (a sequence immediately followed by itself) are detected online, following Kosolobov,
"Online Square Detection" (2014). Whenever the input completes an aligned block whose size is a
power of two, a "catcher" is registered to detect that block recurring as the suffix. The first half
of a square contains a full block longer than a quarter of that half, so a catcher expires after
four block lengths and only a few of each size are active. A match gives a candidate period. Once
the suffix forms a full square with that period, a run opens and is extended by subsequent words
until one breaks the period.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from contrail.llm.common import null_to_empty, values_of

# Longer spans are compared by Karp-Rabin hash; only candidate squares are verified in full.
_LONGEST_READ = 64
_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003
# Interval, in words, for evicting catchers that expired without a match.
_SWEEP_WORDS = 4096


class PeriodicRun(NamedTuple):
    """A span of `length` words from index `start` in which words `period` apart are equal."""

    start: int
    length: int
    period: int


def _has_active_catcher(block_end: int, size: int) -> bool:
    """Return whether the largest block ending at `block_end` is still active after `size` words."""
    return size - block_end < 4 * (block_end & -block_end)


class RunFinder:
    """Online detector that updates the periodic runs of a text after each word."""

    def __init__(self, min_length: int):
        self.words: list[Hashable] = []
        self._min_length = min_length
        self._smallest_block = self._block_size(min_length // 2)
        # Blocks with the same end position share a catcher. Catchers are keyed by their trailing
        # words, so a new word triggers only those whose comparison it can advance.
        self._catchers: dict[tuple, list[int]] = {}
        self._periods_due: dict[int, set[int]] = defaultdict(set)
        self._open_starts: dict[int, int] = {}
        self._closed: list[PeriodicRun] = []
        self._prefix_hashes, self._powers = [0], [1]

    def extend(self, more: Iterable[Hashable]) -> None:
        """Append words, fully processing each one before consuming the next."""
        words = self.words
        catchers = self._catchers
        periods_due = self._periods_due
        open_starts = self._open_starts
        block_size = self._smallest_block
        for size, word in enumerate(more, len(words) + 1):
            if open_starts:
                self._close_runs_broken_by(word)
            words.append(word)
            suffix = tuple(words[-block_size:])
            if suffix in catchers:
                catchers[suffix] = [
                    end for end in catchers[suffix] if _has_active_catcher(end, size)
                ]
                for end in catchers[suffix]:
                    periods_due[size].add(size - end)
            if size in periods_due:
                for period in sorted(periods_due.pop(size)):
                    self._compare_suffix(period)
            if not size % block_size:
                catchers.setdefault(suffix, []).append(size)
                if not size % _SWEEP_WORDS:
                    self._sweep()

    def runs(self) -> list[PeriodicRun]:
        """Return runs sorted by start, then period. Runs ending at the last word may still grow."""
        open_runs = map(self._run_so_far, self._open_starts)
        return sorted(
            [*self._closed, *open_runs], key=lambda run: (run.start, run.period)
        )

    def _repeats_needed(self, period: int) -> int:
        return max(period, self._min_length - period)

    def _block_size(self, period: int) -> int:
        """Return the largest power-of-two aligned block size that always fits a required match."""
        return 1 << ((self._repeats_needed(period) + 1).bit_length() - 2)

    def _run_so_far(self, period: int) -> PeriodicRun:
        start = self._open_starts[period]
        return PeriodicRun(start, len(self.words) - start, period)

    def _close_runs_broken_by(self, word: Hashable) -> None:
        for period in [
            period for period in self._open_starts if self.words[-period] != word
        ]:
            self._closed.append(self._run_so_far(period))
            del self._open_starts[period]

    def _compare_suffix(self, period: int) -> None:
        """Open a run if the suffix is a new square, or schedule a recheck for when it could be."""
        size = len(self.words)
        for open_period, start in self._open_starts.items():
            if not period % open_period and start <= size - period:
                return
        required_length = self._repeats_needed(period)
        block_size = self._block_size(period)
        if block_size > size - period or not self._may_be_equal(period, block_size):
            return
        match_length = self._repeats(period, self._may_be_equal, block_size)
        if match_length >= required_length:
            match_length = self._repeats(period, self._are_equal, 0)
        if match_length >= required_length:
            self._open_starts[period] = size - period - match_length
        elif match_length >= block_size:
            self._periods_due[size + required_length - match_length].add(period)

    def _repeats(
        self, period: int, is_equal: Callable[[int, int], bool], lower_bound: int
    ) -> int:
        """Count the trailing words, at least `lower_bound`, that match those a period earlier."""
        size = len(self.words)

        def differs(length: int) -> bool:
            return length > size - period or not is_equal(period, length)

        # Fast path: two runs of the same words usually diverge at the start of the later run.
        for start in self._open_starts.values():
            if (
                size - start >= lower_bound
                and differs(size - start + 1)
                and not differs(size - start)
            ):
                return size - start
        while not differs(upper_bound := 2 * lower_bound + 1):
            lower_bound = upper_bound
        return (
            bisect_left(range(upper_bound), True, lo=lower_bound + 1, key=differs) - 1
        )

    def _are_equal(self, period: int, length: int) -> bool:
        return self.words[-length:] == self.words[-length - period : -period]

    def _may_be_equal(self, period: int, length: int) -> bool:
        if length <= _LONGEST_READ:
            return self._are_equal(period, length)
        hashes, powers = self._prefix_hashes, self._powers
        while len(hashes) <= len(self.words):
            hashes.append(
                (hashes[-1] * _HASH_BASE + hash(self.words[len(hashes) - 1])) % _MODULUS
            )
            powers.append(powers[-1] * _HASH_BASE % _MODULUS)
        end_diff = hashes[-1] - hashes[-1 - period]
        start_diff = hashes[-1 - length] - hashes[-1 - length - period]
        return not (end_diff - start_diff * powers[length]) % _MODULUS

    def _sweep(self) -> None:
        size = len(self.words)
        for suffix, block_ends in list(self._catchers.items()):
            if not any(_has_active_catcher(end, size) for end in block_ends):
                del self._catchers[suffix]


def find_runs(words: Iterable[Hashable], min_length: int) -> list[PeriodicRun]:
    """Return all runs of at least `min_length` words, sorted by start, then period."""
    finder = RunFinder(min_length)
    finder.extend(words)
    return finder.runs()


def collapse_repeats(words: Sequence, runs: Iterable[PeriodicRun]) -> list:
    """Remove every word that falls within a run after that run's first period."""
    collapsed, cursor = [], 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        collapsed += words[cursor:start]
        cursor = max(cursor, end)
    return [*collapsed, *words[cursor:]]


def with_periodic_runs(documents: DataFrame, min_length: int = 12) -> DataFrame:
    """Add `runs`, the periodic runs in `text`, and `collapsed`, the text with repeats removed.

    Words are split on ASCII whitespace and indexed from 0. A run has a `start`, a `length` and its
    smallest `period`. It spans at least two periods and `min_length` words, and cannot be extended
    in either direction. Runs may overlap and are sorted by start, then period. The collapsed text
    drops the words after each run's first period and joins the rest with single spaces.

    Null or blank text has no runs and collapses to an empty string. Every row is processed,
    including duplicates and rows without an id. Existing `runs` and `collapsed` columns are
    overwritten; other columns are unchanged. No shuffle is required. Text is never truncated.
    Memory is linear and time is near-linear in the word count, even for highly repetitive text.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")
    run_type = pa.struct([(name, pa.int64()) for name in PeriodicRun._fields])
    result_type = pa.struct([("runs", pa.list_(run_type)), ("collapsed", pa.binary())])

    def analyse_text(text: bytes) -> tuple[list[PeriodicRun], bytes]:
        words = text.split()
        runs = find_runs(words, min_length)
        return runs, b" ".join(collapse_repeats(words, runs))

    @arrow_udf(from_arrow_type(result_type))
    def periodic_runs(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in text_batches:
            yield pa.array(map(analyse_text, values_of(batch)), result_type)

    result_col = periodic_runs(null_to_empty("text").cast("binary"))
    return documents.withColumns(
        {
            "runs": result_col["runs"],
            "collapsed": result_col["collapsed"].cast("string"),
        }
    )
