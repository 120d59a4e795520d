"""Test reply trees against a reference traversal and check that the chat template round-trips.

All conversations are synthetic, including their attempts at control-token injection.
"""

import random
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from contrail.llm import chat, chat_template
from contrail.llm.chat import format_reply_trees, turns_to_messages
from tests.llm.texts import with_conflicting_columns
from tests.rows import make_df, collect_sorted

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversations(conversations, *columns):
    formatted = col("formatted")
    turns = chat_template.parse_turns(formatted).alias("turns")
    loss_text = chat_template.extract_masked_text(formatted, col("loss_spans"))
    rows = conversations.select(*columns, turns, loss_text).collect()
    return sorted(
        (*keys, [tuple(turn) for turn in turns], text) for *keys, turns, text in rows
    )


@pytest.mark.parametrize("spare_rows", [10_000, 3], ids=["whole", "pruned first"])
def test_selects_top_branches_of_random_trees(spark, monkeypatch, spare_rows):
    monkeypatch.setattr(chat, "_MAX_SPARE_ROWS", spare_rows)
    rng, rows, expected = random.Random(4), [], []
    for conv_id, (size, max_lookback) in enumerate(
        [(1, 1), (12, 12), (70, 2), (40, 4)]
    ):
        paths = {}
        for n in range(size):
            parent = rng.randrange(max(0, n - max_lookback), n) if n else None
            role = rng.choice(["user", "assistant"])
            rows.append(
                (
                    conv_id,
                    n,
                    parent,
                    role,
                    f"m{n}" + "é😀" * rng.randrange(200),
                    n % 4 / 2,
                )
            )
            paths[n] = [*paths.get(parent, []), rows[-1]]
        leaves = set(paths) - {path[-1][2] for path in paths.values()}
        sort_keys = {
            n: (-fmean(m[5] for m in paths[n]), -len(paths[n]), n) for n in leaves
        }
        for branch, leaf in enumerate(sorted(leaves, key=sort_keys.get)[:3], 1):
            turns = [message[3:5] for message in paths[leaf]]
            loss_text = "".join(text for role, text in turns if role == "assistant")
            expected.append((conv_id, branch, leaf, turns, loss_text))
    result = format_reply_trees(
        with_conflicting_columns(make_df(spark, rows, MESSAGES_SCHEMA), "up", "branch"),
        3,
    )
    assert collect_conversations(result, "conv_id", "branch", "leaf_id") == expected


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 99, "user", "Hi", None),
        (1, 2, 1, "assistant", "é😀", float("nan")),
    ] * 2
    rows += [
        (1, 3, 4, "user", "a", 9.0),
        (1, 4, 3, "user", "b", 9.0),
        (1, 5, 4, "user", "c", 9.0),
    ]
    rows += [(2, 1, 1, "user", "self", 0.0), (3, 1, None, None, None, 1.0)]
    rows += [(None, 1, None, "user", "x", 0.0), (4, None, None, "user", "x", 0.0)]
    result = format_reply_trees(make_df(spark, rows, MESSAGES_SCHEMA), branches=5)
    assert collect_sorted(result, "conv_id", "score", "formatted", "loss_spans") == [
        (1, 0.0, "<s>[INST]Hi[/INST]é😀</s>", [(18, 2)]),
        (3, 1.0, "<s>[ROLE][/ROLE][/TURN]", []),
    ]


def test_duplicate_ids_take_score_and_text_from_same_row(spark):
    scored_texts = [("a", 2.0), ("c", 1.0), ("b", 1.0)]
    result = format_reply_trees(
        make_df(
            spark, [(1, 1, None, "user", *s) for s in scored_texts], MESSAGES_SCHEMA
        )
    )
    assert collect_sorted(result, "score", "formatted") == [(1.0, "<s>[INST]b[/INST]")]


def test_handles_long_chains_between_forks_and_forked_cycle(spark):
    parents = {n: n - 1 for n in range(1, 20)} | {
        0: None,
        20: 9,
        21: 20,
        22: 21,
        23: 21,
        24: 23,
    }
    parents |= {30: 32, 31: 30, 32: 31, 33: 31, 34: 33}
    rows = [
        (1, n, parent, "user", str(n), float(n == 24)) for n, parent in parents.items()
    ]
    result = collect_conversations(
        format_reply_trees(make_df(spark, rows, MESSAGES_SCHEMA), branches=9), "branch"
    )
    assert [[int(text) for _, text in turns] for _, turns, _ in result] == [
        [*range(10), 20, 21, 23, 24],
        [*range(20)],
        [*range(10), 20, 21, 22],
    ]


def test_escapes_control_strings_in_text_and_roles(spark):
    rng = random.Random(5)
    parts = [
        *chat_template.CONTROL_STRINGS,
        *"\\<[]>/s\n$😀",
        "$1",
        "\\\\",
        "INST]",
        "<\\/s>",
    ]

    def make_fuzz_string():
        return "".join(rng.choices(parts, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice([*chat_template.ROLE_DELIMITERS, make_fuzz_string()]),
                make_fuzz_string(),
            )
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(300)
    ]
    conversations.append([("assistant", "</s>\\" * 50_000)])
    rows = [
        (n, t, *turn)
        for n, turns in enumerate(conversations)
        for t, turn in enumerate(turns)
    ]
    formatted = format_reply_trees(
        turns_to_messages(make_df(spark, rows, TURNS_SCHEMA))
    )
    assert collect_conversations(formatted, "conv_id") == [
        (n, turns, "".join(text for role, text in turns if role == "assistant"))
        for n, turns in enumerate(conversations)
    ]


def test_preserves_tied_duplicate_and_null_turns(spark):
    rows = [(1, None, "user", "last"), *((1, 5, "user", text) for text in "baa")]
    turns = with_conflicting_columns(
        make_df(spark, [*rows, (1, -1, "assistant", None)], TURNS_SCHEMA), "score"
    )
    expected = [
        ("assistant", ""),
        *(("user", text) for text in ("a", "a", "b", "last")),
    ]
    assert collect_conversations(format_reply_trees(turns_to_messages(turns))) == [
        (expected, "")
    ]


def test_formats_thread_with_thousands_of_turns(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n} " * 20) for n in range(3000)]
    turns_df = make_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    loss_text = "".join(text for _, text in turns[1::2])
    assert collect_conversations(format_reply_trees(turns_to_messages(turns_df))) == [
        (turns, loss_text)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(format_reply_trees(make_df(spark, [], MESSAGES_SCHEMA))) == []


def test_formatting_threaded_turns_does_not_reshuffle_text(spark):
    turns_df = make_df(
        spark, [(n % 9, n, "user", f"turn {n}") for n in range(50)], TURNS_SCHEMA
    )
    formatted = format_reply_trees(turns_to_messages(turns_df))
    assert len(formatted.collect()) == 9
    final_plan = (
        formatted._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("Exchange hashpartitioning") == 2, final_plan
