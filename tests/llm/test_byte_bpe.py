"""Test prefix tables against a reference BPE implementation and full texts against tiktoken."""

import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from contrail.llm import queries
from contrail.llm.byte_bpe import (
    Encoder,
    with_decoded,
    with_edited_text,
    with_token_ids,
)
from contrail.llm.pieces import SPLIT_PATTERN, PreTokenizer
from contrail.llm.prefix_table import (
    PrefixTable,
    Vocabulary,
    parse_ranks,
    splice_encodings,
)
from contrail.sources.tables import read_table
from tests.llm.texts import documents, random_text, with_conflicting_columns
from tests.rows import make_df, collect_sorted

RANK_FILES = [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's  they'LL 'll\t\n\n  x \r\n",
    "<|endoftext|>",
    "naïve 字字 слово 🙂🙂 é ٣² \x00\x1c\x85  ",
    "=" * 1000 + " " * 300 + "0" * 500,
]


def ranks_path(name=queries.RANKS_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoder(name=queries.RANKS_FILE):
    ranks = parse_ranks(Path(ranks_path(name)).read_bytes())
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding(name, **options).encode_ordinary


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(ranks_path()).read_bytes())


def reference_bpe_merge(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while True:
        pairs = enumerate(left + right for left, right in zip(parts, parts[1:]))
        candidates = [(ranks[pair], pos, pair) for pos, pair in pairs if pair in ranks]
        if not candidates:
            return parts
        _, pos, pair = min(candidates)
        parts[pos : pos + 2] = [pair]


def token_strategy(**size_bounds):
    return st.text("abc", **size_bounds).map(str.encode)


# Arbitrary rank orders, including unreachable tokens and tokens ranked ahead of their parts.
RANKS_STRATEGY = st.lists(
    token_strategy(min_size=2, max_size=5), max_size=60, unique=True
).map(
    lambda tokens: {
        token: rank for rank, token in enumerate([b"a", b"b", b"c", *tokens])
    }
)


@settings(max_examples=300, deadline=None)
@given(RANKS_STRATEGY, token_strategy(max_size=30), token_strategy(max_size=30))
def test_prefix_table_encodes_every_prefix_after_append(ranks, data, suffix):
    table = PrefixTable(Vocabulary(ranks), data)
    table.append(suffix)
    for end in range(len(data + suffix) + 1):
        assert table.tokens(end) == reference_bpe_merge((data + suffix)[:end], ranks)


@settings(max_examples=300, deadline=None)
@given(
    RANKS_STRATEGY,
    token_strategy(max_size=30),
    token_strategy(max_size=3),
    token_strategy(max_size=30),
)
def test_splice_matches_full_encoding(ranks, head, middle, tail):
    tokens = splice_encodings(
        Vocabulary(ranks),
        reference_bpe_merge(head, ranks),
        middle,
        reference_bpe_merge(tail, ranks),
    )
    assert tokens == reference_bpe_merge(head + middle + tail, ranks)


def test_re_encode_matches_tiktoken_for_random_edits(encoder):
    rng = random.Random(1)
    encode = load_tiktoken_encoder()
    parts = [
        "a",
        "the",
        "ing",
        " ",
        "  ",
        "'",
        "ll",
        "\n",
        "é",
        "字",
        "7",
        "=",
        "aaaaaaaa",
    ]
    for _ in range(3000):
        prefix, old, new, suffix = (
            "".join(rng.choices(parts, k=rng.randint(0, 4))) for _ in "1234"
        )
        text = prefix + old + suffix
        edited = prefix + new + suffix
        assert encoder.re_encode(text, encode(text), edited) == encode(edited)


def test_re_encode_of_long_piece_only_processes_bytes_near_edit(encoder, monkeypatch):
    text = random_text(1, 4000).replace(" ", "")
    original_append = PrefixTable.append
    appended = []
    ids = load_tiktoken_encoder()(text)
    edited = f"{text[:9000]}xyz{text[9005:]}"
    monkeypatch.setattr(
        PrefixTable,
        "append",
        lambda table, data: appended.extend(data) or original_append(table, data),
    )
    assert encoder.re_encode(text, ids, edited) == load_tiktoken_encoder()(edited)
    assert 3 <= len(appended) < 100


@pytest.mark.parametrize("name", RANK_FILES)
def test_edge_case_and_long_texts_round_trip(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 2000) * 100,
        random_text(2, 3000).replace(" ", ""),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encode = load_tiktoken_encoder(name)
    corpus = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    result = with_decoded(
        with_token_ids(corpus, ranks_path(name)), ranks_path(name)
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.token_ids == encode(row.text or "")
        assert (row.decoded, row.rank) == ((row.text or "").encode(), "in the way")


def test_with_edited_text_updates_text_and_token_ids(spark):
    rows = [
        (1, "One test", "One tests it"),
        (2, None, "new"),
        (3, "old", None),
        (4, "a b", "a c"),
    ]
    encoded = with_token_ids(documents(spark, rows), ranks_path())
    encoded = encoded.withColumn(
        "token_ids", when(col("doc_id") != 4, col("token_ids"))
    )
    edited = with_edited_text(encoded, col("lang"), ranks_path())
    encode = load_tiktoken_encoder()
    expected = [(doc_id, text, encode(text or "")) for doc_id, _, text in rows]
    assert collect_sorted(edited, "doc_id", "text", "token_ids") == expected


def test_decode_handles_unknown_ids_and_partial_characters(spark):
    first_id, *_ = load_tiktoken_encoder()("字")
    rows = enumerate([None, [], [64, None], [64, 50256], [-1], [2**40], [64, first_id]])
    decoded = with_decoded(
        make_df(spark, rows, "n int, token_ids array<long>"), ranks_path()
    )
    *other_rows, (_, partial_bytes) = collect_sorted(decoded, "n", "decoded")
    assert [data for _, data in other_rows] == [None, b"", None, None, None, None]
    assert "a字".encode().startswith(partial_bytes) and 1 < len(partial_bytes) < 4


def test_empty_input_and_invalid_config(spark, tmp_path):
    empty_df = documents(spark, [])
    assert (
        with_decoded(with_token_ids(empty_df, ranks_path()), ranks_path()).collect()
        == []
    )
    with pytest.raises(ValueError, match="whole match"):
        with_token_ids(empty_df, ranks_path(), r"(\w)+")
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        with_token_ids(empty_df, str(tmp_path / "short.tiktoken"))


def test_sample_document_digests_match_tiktoken(spark, data_root):
    def compute_digests(doc_id, text):
        ids = encode(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    sample_dir = f"{data_root}/sf0.001"
    encode = load_tiktoken_encoder()
    rows = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert collect_sorted(queries.compute_token_round_trips(spark, sample_dir)) == [
        compute_digests(*row) for row in rows
    ]


def test_character_classes_match_tiktoken_for_all_code_points():
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    options = {
        "mergeable_ranks": {bytes([n]): n for n in range(256)},
        "special_tokens": {},
    }
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        matched = tiktoken.Encoding(
            "bytes", pat_str=char_class, **options
        ).encode_ordinary(all_chars)
        assert set(PreTokenizer(char_class).split(all_chars)) == set(
            bytes(matched).decode()
        )


def test_encoding_matches_tiktoken_for_newer_unicode_characters(spark):
    texts = ["\U000323b0's", "12\U00011de0'll 🙂", "a\u088f'd b \ua7ce."]
    encoded = with_token_ids(documents(spark, list(enumerate(texts))), ranks_path())
    assert collect_sorted(encoded, "doc_id", "token_ids") == list(
        enumerate(map(load_tiktoken_encoder(), texts))
    )
