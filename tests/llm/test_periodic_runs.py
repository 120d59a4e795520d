"""Compare periodic run detection with a brute-force search over all periods and positions."""

import hashlib
import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm import periodic_runs
from contrail.llm.periodic_runs import RunFinder, find_runs, with_periodic_runs
from contrail.llm.queries import compute_periodic_run_digests
from tests.llm.texts import documents, random_text, with_conflicting_columns
from tests.rows import collect_sorted


def brute_force_runs(words, min_length=12):
    smallest_periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in itertools.groupby(
            a == b for a, b in zip(words, words[period:])
        ):
            group_size = len(list(group))
            if is_match and group_size + period >= max(min_length, 2 * period):
                smallest_periods.setdefault((start, group_size + period), period)
            start += group_size
    runs = [(*span, period) for span, period in smallest_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def expected_digests(doc_id, words):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    runs = brute_force_runs(words)
    dropped_indices = {
        i for start, size, period in runs for i in range(start + period, start + size)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        digest(serialized_runs),
        digest(collapsed_text),
    )


def make_nested_repeats(seed, size):
    """Generate a word list with nested periodic runs by repeating random-length suffixes."""
    rng, words = random.Random(seed), ["a"]
    while len(words) < size:
        period = rng.randint(1, min(len(words), rng.choice([3, 20, 200])))
        words += itertools.islice(
            itertools.cycle(words[-period:]), rng.randint(0, 2 * period + 9)
        )
        words += rng.choices("abé", k=rng.randint(0, 2))
    return words


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_matches_brute_force_on_short_binary_sequences(min_length):
    for words in itertools.product("ab", repeat=13):
        assert find_runs(words, min_length) == brute_force_runs(words, min_length)


@settings(max_examples=150, deadline=None)
@given(st.integers(), st.integers(1, 500), st.integers(2, 40))
def test_finds_nested_runs(seed, size, min_length):
    words = make_nested_repeats(seed, size)
    assert find_runs(words, min_length) == brute_force_runs(words, min_length)


def test_detects_tandem_repeat_on_last_word_for_every_period_and_offset():
    for period, offset in itertools.product(range(6, 70), range(33)):
        finder = RunFinder(12)
        finder.extend([*range(-offset, period), *range(period - 1)])
        assert finder.runs() == []
        finder.extend([period - 1])
        assert finder.runs() == [(offset, 2 * period, period)]


def test_incremental_results_match_brute_force():
    finder = RunFinder(6)
    words = make_nested_repeats(1, 200)
    for size, word in enumerate(words, 1):
        finder.extend([word])
        assert finder.runs() == brute_force_runs(words[:size], 6)


def test_finds_long_runs_of_same_pattern_split_by_separators():
    rng = random.Random(2)
    for pattern in [["a"], ["a", "b"], ["a", "b", "a"]] * 10:
        repeat_counts = rng.choices([rng.randint(20, 120) for _ in range(2)], k=5)
        words = [word for count in repeat_counts for word in [*pattern * count, "stop"]]
        assert find_runs(words, 12) == brute_force_runs(words)


def test_hash_collisions_and_frequent_sweeps_do_not_affect_results(monkeypatch):
    for name, value in {"_MODULUS": 2, "_LONGEST_READ": 1, "_SWEEP_WORDS": 2}.items():
        monkeypatch.setattr(periodic_runs, name, value)
    for seed in range(30):
        words = make_nested_repeats(seed, 300)
        assert find_runs(words, 12) == brute_force_runs(words)


def test_digests_match_reference_for_edge_cases_and_repetitive_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "x " * 11,
        "x\v" * 12,
        "a " * 30,
        "A a " * 6,
        random_text(1, 300),
    ]
    texts += [f"{'a b ' * 6} stop {'c d e ' * 4}"]
    texts += [" ".join(make_nested_repeats(seed, 400)) for seed in (1, 2)]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[6])]
    expected = [
        expected_digests(
            doc_id, [word.decode() for word in (text or "").encode().split()]
        )
        for doc_id, text in rows
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "runs", "collapsed", "longest", "period"
    )
    assert sorted(
        collect_sorted(compute_periodic_run_digests(docs_df)), key=str
    ) == sorted(expected, key=str)
    assert collect_sorted(compute_periodic_run_digests(documents(spark, []))) == []


def test_collapses_long_texts_and_preserves_other_columns(spark):
    passage = " ".join(map(str, range(50_000)))
    rows = [(1, "la " * 100_000), (2, f"go {passage} {passage} {passage} end")]
    result_df = with_periodic_runs(documents(spark, rows))
    assert collect_sorted(result_df, "doc_id", "runs", "collapsed", "start") == [
        (1, [(0, 100_000, 1)], "la", "in the way"),
        (2, [(1, 150_000, 50_000)], f"go {passage} end", "in the way"),
    ]
