"""Exact substring deduplication: remove long repeated byte strings from a corpus using suffix arrays.

A suffix array of the whole corpus would not fit in memory, so suffixes are partitioned across many
small arrays. The partition key is the suffix's anchor (minimizer): the n-gram with the smallest
hash in its first `min_bytes` bytes. Equal strings have equal anchors, so they land in the same
array, where they are adjacent. Consecutive suffixes usually share an anchor and are shuffled
together as one chunk of text.

Anchors are first counted without their text. A chunk whose anchor occurs once can't contain a
duplicate and is never shuffled. Chunks with a hot key (an anchor too frequent for one array) are
deduplicated and repartitioned using longer n-grams. Hashes are only used for partitioning; string
equality is always decided by comparing bytes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from contrail.llm.common import (
    to_record_batch,
    select_id_and_text,
    packed,
    rows_of,
    store,
)
from contrail.llm.suffix_array import adjacent_common_prefixes, build_suffix_array

MAX_MIN_BYTES = 4096

# `version` is a hash of the text, which distinguishes rows that share an id.
_DOCUMENT_KEY = ["doc_id", "version"]
_DOCUMENT_FIELDS = [("doc_id", pa.int64()), ("version", pa.int64())]
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_ANCHORS_SCHEMA = pa.schema(
    [
        *_DOCUMENT_FIELDS,
        ("origin", pa.int32()),
        *_SPAN_TYPE,
        ("key", pa.int64()),
        ("hits", pa.int32()),
    ]
)
_CHUNKS_SCHEMA = pa.schema(
    [*_DOCUMENT_FIELDS, ("origin", pa.int32()), ("data", pa.binary())]
    + [("key", pa.int64()), ("hot", pa.bool_())]
)
_COVERED_SPANS_SCHEMA = pa.schema([*_DOCUMENT_FIELDS, *_SPAN_TYPE])
_RESULT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64())]
    + [("removed", pa.list_(_SPAN_TYPE)), ("kept", pa.binary())]
)

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_SUFFIXES_PER_BLOCK = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)
_MERGED_SUFFIXES = 256
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 63, size=16, dtype=np.uint64) * 2 + 1
)
_BATCH_BYTES = 4 << 20


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 200, array_bytes: int = 256 << 10
) -> DataFrame:
    """Remove duplicate substrings, returning `doc_id`, `n_bytes`, `removed` spans and `kept` bytes.

    A byte of the UTF-8 text is removed if it is part of a `min_bytes`-long substring that also
    occurs at another position, in the same document or a different one. All occurrences are removed,
    including overlapping ones, and matches never cross document boundaries. Spans are maximal,
    sorted, half-open intervals [`start`, `end`). A span boundary can fall inside a multi-byte
    character, which is why `kept` is binary.

    Null text is treated as empty. Ids must be integers, and rows with a null id are dropped.
    Duplicate rows count as separate occurrences, so the text is removed from all of them. Each
    suffix array covers about `array_bytes` of text, and at most twice that. Texts are searched in
    full regardless of length, and other columns are ignored regardless of name.
    """
    if not 1 <= min_bytes <= MAX_MIN_BYTES:
        raise ValueError(f"repeats are from 1 to {MAX_MIN_BYTES} bytes long")
    texts = select_id_and_text(documents).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("version"),
        lit(0).alias("origin"),
        col("text").cast("binary").alias("data"),
    )
    span_dfs, pending = [], texts
    for ngram_size in sorted({max(1, min_bytes * thirds // 3) for thirds in (1, 2, 3)}):
        chunks = store(
            _find_candidate_chunks(pending, ngram_size, min_bytes, array_bytes)
        )
        cold_chunks = chunks.where("not hot")
        hot_chunks = chunks.where("hot")
        if hot_chunks.isEmpty():
            span_dfs.append(
                store(_find_spans_by_suffix_array(cold_chunks, min_bytes, array_bytes))
            )
            break
        hot_spans, pending = _deduplicate_chunks(hot_chunks, min_bytes, array_bytes)
        if ngram_size == min_bytes:
            # The n-gram now covers the whole substring, so each key has only a few distinct chunks.
            cold_chunks = cold_chunks.unionByName(pending.withColumn("hot", lit(True)))
        span_dfs += [
            hot_spans,
            store(_find_spans_by_suffix_array(cold_chunks, min_bytes, array_bytes)),
        ]

    spans = collect_set(struct("start", "end")).alias("spans")
    spans_by_document = (
        reduce(DataFrame.union, span_dfs).groupBy(_DOCUMENT_KEY).agg(spans)
    )
    texts_with_spans = texts.join(spans_by_document, _DOCUMENT_KEY, "left")
    projected = texts_with_spans.select("doc_id", "data", "spans.start", "spans.end")
    return _map_rows(
        projected,
        lambda rows: (_remove_spans(*row) for row in rows),
        _RESULT_SCHEMA,
        data_at=3,
    )


def iter_anchored_chunks(
    data: bytes, ngram_size: int, min_bytes: int
) -> Iterator[np.ndarray]:
    """Yield arrays with rows `start`, `end`, `key` and `hits`, and one column per chunk of the text.

    A chunk covers the first `min_bytes` of consecutive suffixes whose anchors have the same `key`.
    `hits` is the number of those anchors; repetitive text can have several in one chunk.
    """
    byte_values = np.frombuffer(data, np.uint8)
    for offset in range(0, len(data) - min_bytes + 1, _SUFFIXES_PER_BLOCK):
        block = byte_values[
            offset : offset + _SUFFIXES_PER_BLOCK + min_bytes - 1
        ].astype(np.uint64)
        hashes = _rolling_reduce(
            block, ngram_size, lambda a, b, level: a * _HASH_MULTIPLIERS[level] + b
        )
        hashes *= _HASH_MULTIPLIERS[-1]
        # Pack the position into the low bits so the minimum also gives the leftmost n-gram with that hash.
        indexed_hashes = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        anchors = _rolling_reduce(
            indexed_hashes, min_bytes - ngram_size + 1, lambda a, b, _: np.minimum(a, b)
        )
        run_starts = np.flatnonzero(_changes(anchors))
        keys = hashes[anchors[run_starts] & _POSITION_MASK].view(np.int64)
        first_runs = np.flatnonzero(
            _changes(keys) | _changes(run_starts // _MERGED_SUFFIXES)
        )
        bounds = np.append(run_starts[first_runs], len(anchors)) + offset
        hits = np.diff(np.append(first_runs, len(run_starts)))
        yield np.stack(
            [bounds[:-1], bounds[1:] + min_bytes - 1, keys[first_runs], hits]
        )


def find_duplicate_spans(
    chunks: list[bytes], min_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Return (chunk index, start, end) for each span covered by substrings that also occur elsewhere."""
    data = np.frombuffer(_SEPARATOR.join([*chunks, b""]), np.uint8)
    offsets = np.cumsum([0, *(len(chunk) + 1 for chunk in chunks)])
    remaining_bytes = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(
        len(data)
    )
    suffixes = build_suffix_array(data, min_bytes)
    suffixes = suffixes[remaining_bytes[suffixes] >= min_bytes]
    matches = adjacent_common_prefixes(data, suffixes, min_bytes) >= min_bytes
    is_duplicate = np.zeros(len(data) + 1, bool)
    is_duplicate[suffixes[:-1][matches]] = is_duplicate[suffixes[1:][matches]] = True
    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    chunk_indices = np.searchsorted(offsets, starts, side="right") - 1
    spans = (
        chunk_indices,
        starts - offsets[chunk_indices],
        ends - 1 + min_bytes - offsets[chunk_indices],
    )
    return zip(*(column.tolist() for column in spans))


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span.bit_length())
        span += step
    return values


def _changes(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], values[1:] != values[:-1]))


def _map_rows(
    rows: DataFrame, transform: Callable, schema: pa.Schema, data_at: int
) -> DataFrame:
    """Apply `transform` to each partition's tuples, sizing output batches by the field at `data_at`."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = transform(rows_of(batches))
        for batch in packed(
            output_rows, lambda row: 256 + len(row[data_at]), _BATCH_BYTES
        ):
            yield to_record_batch(batch, schema)

    return rows.mapInArrow(map_partition, from_arrow_schema(schema))


def _find_candidate_chunks(
    texts: DataFrame, ngram_size: int, min_bytes: int, array_bytes: int
) -> DataFrame:
    """Return chunks whose anchor occurs more than once, flagged `hot` if their key overflows one array."""
    text_key = [*_DOCUMENT_KEY, "origin"]
    texts = texts.select(*text_key, "data")

    def find_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_blocks = (
            (row_key, block)
            for *row_key, data in rows_of(batches)
            for block in iter_anchored_chunks(data, ngram_size, min_bytes)
        )
        for batch in packed(
            keyed_blocks, lambda item: item[1].nbytes + 256, _BATCH_BYTES
        ):
            row_keys, blocks = zip(*batch)
            row_keys = np.repeat(
                np.array(row_keys).T, [block.shape[1] for block in blocks], axis=1
            )
            yield pa.record_batch(
                [*row_keys, *np.hstack(blocks)], _ANCHORS_SCHEMA.names
            ).cast(_ANCHORS_SCHEMA)

    def extract_chunks(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, version, offset, data, *span_columns in rows:
            for start, end, key, is_hot in zip(*span_columns):
                yield doc_id, version, offset + start, data[start:end], key, is_hot

    anchors = store(texts.mapInArrow(find_anchors, from_arrow_schema(_ANCHORS_SCHEMA)))
    key_stats = anchors.groupBy("key").agg(
        F.sum("hits").alias("total"),
        (F.sum(col("end") - col("start")) > array_bytes).alias("hot"),
    )
    repeated_anchors = anchors.join(
        store(key_stats.where("total > 1").drop("total")), "key"
    )
    fields = ["start", "end", "key", "hot"]
    candidate_spans = sort_array(collect_set(struct(*fields))).alias("wanted")
    texts_with_spans = texts.join(
        store(repeated_anchors.groupBy(text_key).agg(candidate_spans)), text_key
    )
    projected = texts_with_spans.select(
        *text_key, "data", *(f"wanted.{field}" for field in fields)
    )
    return _map_rows(projected, extract_chunks, _CHUNKS_SCHEMA, data_at=3)


def _deduplicate_chunks(
    chunks: DataFrame, min_bytes: int, array_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans found in duplicated chunks, and the chunks deduplicated by content.

    Only two copies of each chunk are suffix-sorted; the resulting spans are joined back to all copies.
    """
    first = F.min(struct(*_DOCUMENT_KEY, "origin", "key")).alias("first")
    distinct = chunks.groupBy("data").agg(first, count("*").alias("copies"))
    distinct = store(distinct.withColumn("number", monotonically_increasing_id()))
    duplicates = distinct.where("copies > 1").select("data", "number")
    two_copies = duplicates.selectExpr(
        "number as key",
        "data",
        "number as doc_id",
        "0 as origin",
        "explode(array(0, 1)) version",
    )
    spans = _find_spans_by_suffix_array(two_copies, min_bytes, array_bytes).where(
        "version = 0"
    )
    spans = store(
        duplicates.join(spans.selectExpr("doc_id as number", "start", "end"), "number")
    )
    bounds = ((col("origin") + col(bound)).alias(bound) for bound in ("start", "end"))
    return chunks.join(spans, "data").select(*_DOCUMENT_KEY, *bounds), distinct.select(
        "first.*", "data"
    )


def _find_spans_by_suffix_array(
    chunks: DataFrame, min_bytes: int, array_bytes: int
) -> DataFrame:
    """Find duplicate spans using suffix arrays, keeping all chunks of a key in the same array."""

    def find_spans(key_groups: list[list[tuple]]) -> list[tuple]:
        locations = defaultdict(list)
        for _, data, *location in chain.from_iterable(key_groups):
            locations[data].append(location)
        # Two copies of a chunk are enough: a third would only add another equal neighbour per suffix.
        distinct = list(locations)
        second_copies = [
            data for data, occurrences in locations.items() if len(occurrences) > 1
        ]
        return [
            (*document_key, offset + start, offset + end)
            for index, start, end in find_duplicate_spans(
                distinct + second_copies, min_bytes
            )
            if index < len(distinct)
            for *document_key, offset in locations[distinct[index]]
        ]

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_groups = (
            list(rows) for _, rows in groupby(rows_of(batches), itemgetter(0))
        )
        for batch in packed(
            key_groups, lambda rows: sum(len(row[1]) for row in rows), array_bytes
        ):
            if spans := find_spans(batch):
                yield to_record_batch(spans, _COVERED_SPANS_SCHEMA)

    partitioned = chunks.select("key", "data", *_DOCUMENT_KEY, "origin").repartition(
        "key"
    )
    return partitioned.sortWithinPartitions("key").mapInArrow(
        map_partition, from_arrow_schema(_COVERED_SPANS_SCHEMA)
    )


def _remove_spans(
    doc_id: int, data: bytes, starts: list | None, ends: list | None
) -> tuple:
    removed_spans = []
    for start, end in sorted(zip(starts or (), ends or ())):
        if removed_spans and start <= removed_spans[-1][1]:
            removed_spans[-1] = (removed_spans[-1][0], max(end, removed_spans[-1][1]))
        else:
            removed_spans.append((start, end))
    bounds = [0, *(bound for span in removed_spans for bound in span), len(data)]
    kept_bytes = b"".join(
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return doc_id, len(data), removed_spans, kept_bytes
