"""Test the corpus pipeline on synthetic cases, stage by stage and end to end."""

import hashlib
import string

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from contrail.llm.language import train_language_model
from contrail.llm.simhash import compute_fingerprint
from contrail.sources.tables import read_table
from tests.llm.texts import documents, random_text
from tests.rows import make_df, collect_sorted

BENCHMARK_ITEM = random_text(77, 30)
LONG_TEXT = random_text(50, 20_000)
CLEAN_ROWS = [(n, random_text(n, 60), "en", "a") for n in range(10)]
CLEAN_ROWS += [(n, random_text(n, 60, "абвгдежз"), "ru", None) for n in range(10, 20)]
CLEAN_ROWS += [(20, LONG_TEXT, None, "b")]
NO_LANGUAGE_ROWS = [(30, None, "en", "a"), (31, "12 34", "en", "a")]
EXACT_DUPLICATE_ROW = (32, CLEAN_ROWS[0][1].replace(" ", "", 1), "en", "a")
NEAR_DUPLICATE_ROW = (33, f"{LONG_TEXT} more", "en", "a")
CONTAMINATED_ROW = (
    34,
    f"{random_text(78, 100)} {BENCHMARK_ITEM} {random_text(79, 100)}",
    "en",
    "a",
)
NULL_ID_ROW = (None, random_text(80, 60), "en", "a")
ROWS = [
    *CLEAN_ROWS,
    *NO_LANGUAGE_ROWS,
    EXACT_DUPLICATE_ROW,
    NEAR_DUPLICATE_ROW,
    CONTAMINATED_ROW,
    CLEAN_ROWS[1],
    NULL_ID_ROW,
]

# The IDs each filtering stage drops from ROWS. Document 1 appears twice in the input.
DROPPED_IDS_BY_STAGE = {
    "language_id": [30, 31],
    "exact_dedup": [32, 1, None],
    "near_dedup": [33, 1, None],
    "decontamination": [34, None],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{tables_dir}/documents.parquet")
    benchmark_df = make_df(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_stage_drops_only_expected_rows(spark, tables, name):
    differing_bits = compute_fingerprint(LONG_TEXT.encode(), 3) ^ compute_fingerprint(
        NEAR_DUPLICATE_ROW[1].encode(), 3
    )
    assert (differing_bits % 2**64).bit_count() <= 2
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = documents(spark, ROWS).select(
        lit(1).alias("a.b"), lit(2).alias("score"), "*"
    )
    result_df = stage(spark, docs_df, tables)
    expected_ids = [row[0] for row in ROWS]
    for doc_id in DROPPED_IDS_BY_STAGE[name]:
        expected_ids.remove(doc_id)
    assert result_df.dtypes == docs_df.dtypes
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == sorted(
        expected_ids, key=str
    )


def make_low_quality_rows():
    alphabets = (
        string.ascii_lowercase,
        "абвгдежзиклмнопрст",
        "的一是不了人我在有他这中大来",
    )
    texts = [
        random_text(n, 10 + 5 * n, alphabet)
        for n in range(30)
        for alphabet in alphabets
    ]
    texts += [hashlib.sha512(bytes(n)).digest().hex(" ", 2) for n in range(30)]
    return [(-1 - n, text) for n, text in enumerate(texts)]


def test_language_filter_drops_noise_and_unseen_scripts_but_keeps_held_out_texts(
    spark, data_root
):
    sample_df = read_table(spark, f"{data_root}/sf0.01", "documents")
    model = train_language_model(sample_df.where("doc_id % 4 != 0"))
    held_out_df = sample_df.where("doc_id % 4 = 0").select("doc_id", "text")
    docs_df = held_out_df.union(
        make_df(spark, make_low_quality_rows(), held_out_df.schema)
    )
    actual = corpus_pipeline.keep_identified_languages(
        spark, docs_df, data_root, model
    ).collect()
    assert min(row.doc_id for row in actual) >= 0
    assert len(actual) >= 0.97 * held_out_df.count()


def test_language_filter_keeps_clean_rows_of_unlabeled_corpus(spark, tables, caplog):
    docs_df = documents(spark, [row[:2] for row in [*CLEAN_ROWS, *NO_LANGUAGE_ROWS]])
    result_df = corpus_pipeline.keep_identified_languages(spark, docs_df, tables)
    assert collect_sorted(result_df, "doc_id") == [row[:1] for row in CLEAN_ROWS]
    assert "no document has a language label" in caplog.text


def test_exact_dedup_breaks_id_and_text_ties_by_remaining_columns(spark, tables):
    docs_df = documents(spark, [(1, "same", "en", source) for source in "dbac"])
    assert collect_sorted(
        corpus_pipeline.drop_exact_copies(spark, docs_df, tables), "source"
    ) == [("a",)]


def test_mixing_emits_one_row_per_sampled_copy(spark, tables):
    rows = [(1, "a " * 4, None, "a"), (2, "b " * 4, None, "a"), (3, None, None, "b")]
    rows += [(4, "c " * 2, None, None)] * 2 + [(None, "d", None, "a")]
    docs_df = documents(spark, rows).withColumn("epoch", lit("old"))
    actual = collect_sorted(
        corpus_pipeline.mix_to_weights(spark, docs_df, tables), "source", "epoch"
    )
    assert actual == [(None, 1), (None, 2), (None, 3), ("a", 1)]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input(spark, tables, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, documents(spark, []), tables).count()
        == 0
    )


def test_pipeline_outputs_only_clean_documents(spark, tables):
    actual = collect_sorted(corpus_pipeline.run(spark, tables), "doc_id", "epoch")
    assert actual == [(n, epoch) for n in range(20) for epoch in (1, 2, 3)] + [(20, 1)]
