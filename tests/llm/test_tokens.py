"""Tests that chunked, batched token counts match each tokenizer's count for the full text."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from contrail.llm.tokens import load_encoder, with_token_counts
from tests.llm.texts import documents, random_text
from tests.rows import collect_sorted

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = [
    *"ab é字😀\n\t▁.'1²_",
    " ",
    "  ",
    "the",
    "s",
    "</s>",
    "<|endoftext|>",
    "\u0301",
    "\xa0",
]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def tokenizer(request):
    """Return the tokenizer path, its encoder and a reference token counter from its library."""
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    encoder = load_encoder(path.read_bytes(), path.suffix)
    if path.suffix == ".model":
        processor = SentencePieceProcessor(model_file=str(path))
        return path, encoder, lambda text: len(processor.encode(text))
    hf_tokenizer = Tokenizer.from_file(str(path))
    return (
        path,
        encoder,
        lambda text: len(hf_tokenizer.encode(text, add_special_tokens=False)),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_splitting_at_every_boundary_preserves_token_count(tokenizer, text):
    _, encoder, count_tokens = tokenizer
    assert encoder.skip is not None
    assert encoder.count([text], 1, piece_chars=1, batch_bytes=10)[0] == count_tokens(
        text
    )


def test_counts_tokens_for_edge_case_rows(spark, tokenizer):
    path, _, count_tokens = tokenizer
    texts = [
        None,
        "",
        " ",
        "<s> a </s> <|endoftext|>",
        random_text(1, 40_000),
        "x" * 5000,
        "a b",
        "a b",
    ]
    rows = [*enumerate(texts), (None, "no id"), (6, "a b")]
    counts_df = with_token_counts(documents(spark, rows), str(path))
    expected = [(doc_id, count_tokens(text or "")) for doc_id, text in rows]
    assert sorted(collect_sorted(counts_df, "doc_id", "n_tokens"), key=str) == sorted(
        expected, key=str
    )
    assert collect_sorted(with_token_counts(documents(spark, []), str(path))) == []


def test_text_is_not_split_when_tokens_span_words():
    vocabulary = {"a": 0, " ": 1, "a ": 2, "a a": 3}
    multiword_tokenizer = Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "a")]))
    encoder = load_encoder(multiword_tokenizer.to_str().encode(), ".json")
    assert encoder.skip is None
    assert encoder.count(["a a"], 1, piece_chars=1, batch_bytes=1).tolist() == [1]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="tokenizer"):
        with_token_counts(documents(spark, []), "vocabulary.txt")
