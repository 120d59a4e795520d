"""Byte-level BPE: encode text to token ids, incrementally re-encode edited text, and decode ids.

The vocabulary is a `.tiktoken` rank file on the submitting machine. No operation shuffles. Every
row gets a result, including duplicates and rows without an id. Output columns overwrite existing
columns of the same name, and all other columns are preserved.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import count, takewhile
from operator import eq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
)

from contrail.llm.common import null_to_empty, packed, values_of
from contrail.llm.pieces import SPLIT_PATTERN, PreTokenizer
from contrail.llm.prefix_table import (
    PrefixTable,
    Vocabulary,
    parse_ranks,
    splice_encodings,
)
from contrail.llm.tokens import MAX_MODEL_BYTES

_PIECE_BATCH_SIZE = 1 << 18
_DECODE_BATCH_SIZE = 256

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class Encoder:
    """Encodes each pre-tokenized piece independently. A piece in the vocabulary is never split."""

    def __init__(self, rank_data: bytes, pre_tokenizer: PreTokenizer | None = None):
        self._vocabulary = Vocabulary(parse_ranks(rank_data))
        self._split = (pre_tokenizer or PreTokenizer()).split

    def encode(self, texts: Iterable[str]) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in a batch, a few texts at a time."""
        return self._encode_split(map(self._split, texts))

    def re_encode(
        self, old_text: str, old_ids: Sequence[int], new_text: str
    ) -> list[int]:
        """Return the token ids of `new_text`, recomputing only those near its changes from `old_text`."""
        old_pieces = list(self._split(old_text))
        new_pieces = list(self._split(new_text))
        prefix_len, suffix_len = _common_affix_lengths(old_pieces, new_pieces)
        removed = old_pieces[prefix_len : len(old_pieces) - suffix_len]
        inserted = new_pieces[prefix_len : len(new_pieces) - suffix_len]
        tokens = [self._tokens[id_] for id_ in old_ids]
        start = _count_fitting_tokens(tokens, _utf8_length(old_pieces[:prefix_len]))
        end = len(tokens) - _count_fitting_tokens(
            tokens[::-1], _utf8_length(old_pieces[len(old_pieces) - suffix_len :])
        )
        if len(removed) == len(inserted) == 1:
            replacement_ids = self._edit_piece(tokens[start:end], inserted[0].encode())
        else:
            replacement_ids = next(self._encode_split([inserted])).values.to_pylist()
        return [*old_ids[:start], *replacement_ids, *old_ids[end:]]

    def _encode_split(
        self, split_texts: Iterable[Iterable[str]]
    ) -> Iterator[pa.ListArray]:
        """Deduplicate the pieces, encode each once, and reassemble the token ids of each text."""
        piece_to_index = defaultdict(count().__next__)
        indexed_texts = [
            np.fromiter(map(piece_to_index.__getitem__, pieces), np.int32)
            for pieces in split_texts
        ]
        distinct_pieces = pa.array(list(piece_to_index), pa.string()).cast(pa.binary())
        piece_to_index.clear()
        sort_order = pc.sort_indices(distinct_pieces)
        ids_by_piece = self._encode_sorted(
            values_of(distinct_pieces.take(sort_order))
        ).take(np.argsort(sort_order))
        for batch in packed(indexed_texts, len, _PIECE_BATCH_SIZE):
            piece_indices = pa.array(batch, _TOKEN_IDS_TYPE)
            ids = ids_by_piece.take(piece_indices.values)
            yield pa.ListArray.from_arrays(
                ids.offsets.take(piece_indices.offsets), ids.values
            )

    def _encode_sorted(self, pieces: Iterable[bytes]) -> pa.ListArray:
        """Encode sorted pieces with one prefix table, reusing the prefix shared with the previous piece."""
        ranks = self._vocabulary.ranks
        table = PrefixTable(self._vocabulary)
        previous = b""
        ids, offsets = array("i"), array("i", [0])
        for piece in pieces:
            if piece in ranks:
                ids.append(ranks[piece])
            else:
                prefix_len = _common_prefix_length(previous, piece)
                previous = piece
                table.truncate(prefix_len)
                table.append(piece[prefix_len:])
                ids.extend(map(ranks.__getitem__, table.tokens()))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _edit_piece(self, old_tokens: list[bytes], new_piece: bytes) -> list[int]:
        ranks = self._vocabulary.ranks
        if new_piece in ranks:
            return [ranks[new_piece]]
        # A whole-piece token may be unreachable through BPE merges, so it is not reused.
        old_tokens = old_tokens if len(old_tokens) > 1 else []
        prefix_len, suffix_len = _common_affix_lengths(b"".join(old_tokens), new_piece)
        head = old_tokens[: _count_fitting_tokens(old_tokens, prefix_len)]
        tail = old_tokens[
            len(old_tokens) - _count_fitting_tokens(old_tokens[::-1], suffix_len) :
        ]
        middle = new_piece[sum(map(len, head)) : len(new_piece) - sum(map(len, tail))]
        return [
            ranks[token]
            for token in splice_encodings(self._vocabulary, head, middle, tail)
        ]

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {id_: token for token, id_ in self._vocabulary.ranks.items()}


def with_token_ids(
    documents_df: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a `token_ids` column encoding `text`, without truncation. Null text has no tokens.

    Each match of `pattern` is encoded independently. Special tokens are not supported, so their
    strings are treated as ordinary text. Time and memory are linear in the text length, even for a
    single piece. Letters and digits are classified according to Unicode 16, as in tiktoken.
    """
    rank_data = _read_ranks(ranks_path)
    pre_tokenizer = PreTokenizer(pattern)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(rank_data, pre_tokenizer)
        for batch in batches:
            yield from encoder.encode(values_of(batch))

    return documents_df.withColumn(
        "token_ids", encode(_sanitize_utf8(null_to_empty("text")))
    )


def with_edited_text(
    encoded_df: DataFrame,
    new_text: Column,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Replace `text` with `new_text` in the output of `with_token_ids`, and update `token_ids`.

    The ids are identical to a full re-encode, but only tokens near the span from the first to the
    last change are recomputed, even inside one long piece. This also applies to appended text.
    Null text has no tokens, and a row with null ids is encoded in full.
    """
    rank_data = _read_ranks(ranks_path)
    pre_tokenizer = PreTokenizer(pattern)

    @arrow_udf("array<int>")
    def re_encode(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = Encoder(rank_data, pre_tokenizer)
        for columns in batches:
            yield pa.array(
                map(encoder.re_encode, *map(values_of, columns)), _TOKEN_IDS_TYPE
            )

    old_text = when(isnotnull("token_ids"), null_to_empty("text")).otherwise("")
    old_ids = coalesce("token_ids", F.array())
    new_ids = re_encode(
        _sanitize_utf8(old_text), old_ids, _sanitize_utf8(coalesce(new_text, lit("")))
    )
    return encoded_df.withColumns({"text": new_text, "token_ids": new_ids})


def with_decoded(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    The output is binary because a list of ids may end in the middle of a character. The result is
    null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    ranks = parse_ranks(_read_ranks(ranks_path))
    vocab_tokens = pa.array(list(ranks), pa.binary())
    vocab_ids = pa.array(ranks.values(), pa.int32())

    @arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        decoded_chunks = [pa.array([], pa.binary())]
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            id_lists = pa.concat_arrays([batch.slice(start, _DECODE_BATCH_SIZE)])
            tokens = vocab_tokens.take(pc.index_in(id_lists.values, vocab_ids))
            decoded_chunks.append(
                pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, tokens), b"")
            )
        return pa.concat_arrays(decoded_chunks)

    ids = col("token_ids").try_cast("array<int>")
    return encoded_df.withColumn("decoded", when(ids.isNotNull(), decode(ids)))


def _read_ranks(ranks_path: str) -> bytes:
    """Read a rank file and validate it on the driver before it is shipped to every task."""
    path = Path(ranks_path)
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path.name} has more than {MAX_MODEL_BYTES} bytes")
    rank_data = path.read_bytes()
    parse_ranks(rank_data)
    return rank_data


def _sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8, which Spark allows in strings, with the replacement character."""
    return make_valid_utf8(text)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the common prefix length, computed from the most significant differing bit."""
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length], "big") ^ int.from_bytes(
        right[:min_length], "big"
    )
    return min_length - (diff_bits.bit_length() + 7) // 8


def _common_affix_lengths(old: Sequence, new: Sequence) -> tuple[int, int]:
    """Return the lengths of the common prefix and the non-overlapping common suffix."""
    prefix_len = sum(takewhile(bool, map(eq, old, new)))
    return prefix_len, sum(
        takewhile(bool, map(eq, reversed(old[prefix_len:]), reversed(new[prefix_len:])))
    )


def _utf8_length(pieces: list[str]) -> int:
    return len("".join(pieces).encode())


def _count_fitting_tokens(tokens: list[bytes], max_bytes: int) -> int:
    """Count the leading tokens that fit within `max_bytes`."""
    return int(
        np.searchsorted(
            np.cumsum([len(token) for token in tokens]), max_bytes, side="right"
        )
    )
