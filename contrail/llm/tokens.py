"""Token counting. Tasks encode batches of similar byte size and return only the counts to the JVM."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from contrail.llm.common import null_to_empty, packed, values_of

# Limit the model size, because the vocabulary is sent to every executor.
MAX_MODEL_BYTES = 64 << 20

# Matches a single space between two letters, where a word-aware tokenizer starts a new word.
_WORD_BOUNDARY_RE = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
_PROBE_TEXT = "It's one test, of 12 words:  naïve über слово 字 字\n\tand  <s> more text. The end "
_WORD_MARK = "▁"


@dataclass(frozen=True)
class Encoder:
    """Tokenizer wrapper whose `lengths` function returns the token count of each text in a batch.

    `skip` is the number of boundary characters to drop when splitting a text: 1 if the tokenizer
    adds its own prefix space to every input, 0 if it doesn't, and None if splitting is unsafe.
    """

    lengths: Callable[[list[str]], list[int]]
    skip: int | None

    def pieces(self, text: str, piece_chars: int) -> Iterator[str]:
        """Split the text at the first safe word boundary after every `piece_chars` characters."""
        start = 0
        while self.skip is not None and (
            boundary := _WORD_BOUNDARY_RE.search(text, start + piece_chars)
        ):
            yield text[start : boundary.start()]
            start = boundary.start() + self.skip
        yield text[start:]

    def count(
        self, texts: Iterable[str], num_texts: int, piece_chars: int, batch_bytes: int
    ) -> np.ndarray:
        """Return the token count of each of the `num_texts` texts."""
        totals = np.zeros(num_texts, np.int64)
        indexed_pieces = (
            (row_index, piece)
            for row_index, text in enumerate(texts)
            for piece in self.pieces(text, piece_chars)
        )
        for batch in packed(
            indexed_pieces, lambda item: len(item[1].encode()) + 1, batch_bytes
        ):
            row_indices, pieces = zip(*batch)
            np.add.at(totals, list(row_indices), self.lengths(list(pieces)))
        return totals


def load_encoder(model: bytes, suffix: str) -> Encoder:
    """Load an encoder from `.model` or `.json` file contents and detect how texts can be split safely."""
    count_tokens, splits_on_words = _LOADERS[suffix](model)
    if splits_on_words:
        for skip in (0, 1):
            encoder = Encoder(count_tokens, skip)
            if (
                sum(count_tokens(list(encoder.pieces(_PROBE_TEXT, 1))))
                == count_tokens([_PROBE_TEXT])[0]
            ):
                return encoder
    return Encoder(count_tokens, None)


def _load_sentencepiece(model: bytes) -> tuple[Callable, bool]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    vocabulary = processor.id_to_piece(list(range(len(processor))))
    has_multiword_tokens = any(
        _WORD_MARK in token.lstrip(_WORD_MARK) for token in vocabulary
    )

    def count_tokens(texts: list[str]) -> list[int]:
        return [len(ids) for ids in processor.encode(texts, num_threads=1)]

    return count_tokens, not has_multiword_tokens


def _load_hf_tokenizer(model: bytes) -> tuple[Callable, bool]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_on_words = (
        pre_tokenizer is not None
        and len(pre_tokenizer.pre_tokenize_str("two words")) == 2
        and not any(
            _WORD_BOUNDARY_RE.search(token.content) or token.rstrip
            for token in added_tokens
        )
    )

    def count_tokens(texts: list[str]) -> list[int]:
        return [
            len(ids)
            for ids in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return count_tokens, splits_on_words


_LOADERS = {".model": _load_sentencepiece, ".json": _load_hf_tokenizer}


def with_token_counts(
    documents: DataFrame,
    model_path: str,
    piece_chars: int = 1024,
    batch_bytes: int = 256 << 10,
) -> DataFrame:
    """Add an `n_tokens` column with the number of tokens in the full `text`.

    `model_path` is a SentencePiece `.model` or a Hugging Face Tokenizers `.json` file on the driver.
    No BOS or EOS token is added, and there is no truncation or padding. Special tokens in the text
    follow the tokenizer library's behaviour. Null text is treated as empty and has zero tokens.
    Every row gets a count, with or without an id, and an existing `n_tokens` column is overwritten.

    Texts are encoded in pieces of about `piece_chars` and batches of about `batch_bytes`, so the
    tokenizer's memory usage doesn't depend on text length. A stretch of text with no safe boundary
    is not split.
    """
    path = Path(model_path)
    if path.suffix not in _LOADERS:
        raise ValueError(f"a tokenizer is a .model or a .json file, not {path.name}")
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path.name} has more than {MAX_MODEL_BYTES} bytes")
    if piece_chars < 1:
        raise ValueError("a piece has at least one character")
    model, suffix = path.read_bytes(), path.suffix

    @arrow_udf("long")
    def token_count(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder(model, suffix)
        for batch in text_batches:
            yield pa.array(
                encoder.count(values_of(batch), len(batch), piece_chars, batch_bytes)
            )

    return documents.withColumn("n_tokens", token_count(null_to_empty("text")))
