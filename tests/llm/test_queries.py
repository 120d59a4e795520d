"""Test the results and physical plans of the predefined queries on the sample tables."""

import hashlib
import math
import os
import re
import struct
from collections import Counter

import duckdb
import pytest
import xxhash
from pyspark.errors import PySparkException
from sentencepiece import SentencePieceProcessor

from contrail.llm import common, queries, warc
from contrail.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.test_simhash import (
    find_close_pairs,
    find_connected_components,
    reference_fingerprint,
)
from tests.llm.test_substring_dedup import brute_force_duplicate_spans
from tests.rows import make_df, collect_sorted

SQL_BY_QUERY = {
    "archived_pages": queries.ARCHIVED_PAGES_SQL,
    "exact_duplicates": queries.EXACT_DUPLICATES_SQL,
    "benchmark_leaks": queries.LEAKED_ITEMS_SQL,
}


@pytest.fixture
def sample(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
    expected = connection.sql(SQL_BY_QUERY[name]).fetchall()
    assert expected
    assert_same_rows(getattr(queries, name)(spark, sample).collect(), expected)


def test_language_detection_accuracy_on_held_out_documents(spark, data_root):
    sample_dir = f"{data_root}/sf0.01"
    labels_df = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        queries.detect_document_languages(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = [row.lang_pred == row.lang for row in held_out_df.collect()]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)


@pytest.fixture
def texts(spark, sample):
    return collect_sorted(read_table(spark, sample, "documents"), "doc_id", "text")


def test_token_counts(spark, sample, texts):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    encode = SentencePieceProcessor(model_file=model_path).encode
    sizes = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts]
    assert collect_sorted(queries.count_document_tokens(spark, sample)) == [
        (*row, row[2] > 4096) for row in sizes
    ]


def test_near_duplicates(spark, sample, texts):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    cluster_ids = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{value:016x}", cluster_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted(queries.find_near_duplicates(spark, sample)) == expected


def test_repeated_substrings(spark, sample, texts):
    assert collect_sorted(queries.measure_repeated_substrings(spark, sample)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_duplicate_spans(texts, 200)
    ]


def test_source_mix_matches_reference_sampling(spark, sample, texts):
    def compute_sampling_key(doc_id, text):
        seed = xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
        uniform = (
            (xxhash.xxh64_intdigest(struct.pack("<i", 0), seed) >> 11) + 0.5
        ) / 2**53
        quality = sum(char.isalpha() or char.isspace() for char in text) / len(text)
        return -math.log(uniform) / quality if quality else math.inf

    mix = {
        row.doc_id: row for row in queries.compute_source_mix(spark, sample).collect()
    }
    cumulative_sizes = Counter()
    for doc_id, text in sorted(texts, key=lambda row: compute_sampling_key(*row)):
        row, size = mix[doc_id], len(text.encode().split())
        epochs, remainder = divmod(row.target, row.source_size)
        copies = epochs + (cumulative_sizes[row.source] + size / 2 < remainder)
        cumulative_sizes[row.source] += size
        assert (row.size, row.taken) == (size, copies * size)
    assert cumulative_sizes == {row.source: row.source_size for row in mix.values()}


def test_revisit_records_resolve_response_payload_or_raise_if_missing(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (n, "u", html)
        for n, html in enumerate(
            [large_html, small_html, large_html, small_html, large_html, None]
        )
    ]
    warc.write_archives(
        make_df(spark, pages, "page_id long, url string, html string"), str(tmp_path)
    )
    records_df = warc.read_archives(spark, str(tmp_path))
    payloads = [(html or "").encode() for *_, html in pages]
    record_metadata = [
        ("revisit", 4) if n in (0, 2) else ("response", None) for n in range(6)
    ]
    assert collect_sorted(queries.compute_page_digests(records_df)) == [
        (n, len(data), hashlib.sha1(data).hexdigest(), *record_metadata[n])
        for n, data in enumerate(payloads)
    ]
    with pytest.raises(PySparkException, match="missing record"):
        queries.compute_page_digests(
            records_df.where("headers['warc-page-id'] != '4'")
        ).collect()


def test_conversation_and_passage_queries_use_only_builtin_functions(
    spark, sample, monkeypatch, capsys
):
    materialize = common.materialize

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(common, "materialize", explain_and_materialize)
    queries.compute_conversation_digests(
        read_table(spark, sample, "conversations")
    ).explain()
    queries.find_license_notices(spark, sample).explain()
    queries.benchmark_leaks(spark, sample).explain()
    plans = capsys.readouterr().out
    assert "BroadcastHashJoin" in plans
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop|SinglePartition", plans
    )
