"""Build a training mix from raw documents: language ID, deduplication, decontamination and mixing.

Each stage takes the Spark session, the previous stage's output and the table directory. All but the
last return a subset of the input rows and preserve every column, regardless of its name. Null text
is treated as empty, text is never truncated, and empty input produces empty output. Deduplication
by ID keeps the first row, ordered by text and then by the remaining columns.
"""

import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
)

from contrail.llm import language, mixing, simhash
from contrail.llm.common import join_with_bloom_filter, releasing_shuffles, store
from contrail.llm.decontamination import find_leaked_items
from contrail.llm.exact_dedup import exact_duplicates
from contrail.llm.queries import SOURCE_WEIGHTS
from contrail.sources.scratch import materialized, releasing_steps
from contrail.sources.tables import read_table

log = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.LanguageModel | None = None,
    **criteria: object,
) -> DataFrame:
    """Drop documents that match no known language, passing `criteria` to `filter_by_language`.

    If `model` is omitted, one is trained on the documents' labels. If there are no labels, a
    warning is logged and the corpus is treated as one language, so only outliers are dropped. Null
    texts and texts without letters are always dropped. Duplicate rows and rows with a null ID get
    no special handling.
    """
    if model is None and not (model := language.train_language_model(docs)).repertoires:
        log.warning("no document has a language label, so all count as one language")
        model = language.train_language_model(
            docs.withColumn("lang", lit("unlabelled"))
        )
        if not model.repertoires:
            return docs.limit(0)
    return language.filter_by_language(docs, model, **criteria)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID.

    Duplicate rows are collapsed to one, and rows with a null ID are dropped.
    """
    return _exclude_documents(
        _deduplicate_by_id(docs), exact_duplicates(docs).where("not kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each cluster of texts linked by a SimHash Hamming distance <= 2.

    Duplicate rows are collapsed to one, and rows with a null ID are dropped.
    """
    clusters = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    return _exclude_documents(
        _deduplicate_by_id(docs), clusters.where("doc_id != component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Duplicate rows are kept or dropped together, and rows with a null ID are dropped.
    """
    return _exclude_documents(
        docs, find_leaked_items(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per copy with a 1-based `epoch`.

    Sources get weights 1, 2, 3, 1, ... in name order (nulls last) and share a budget equal to the
    corpus word count. Duplicate rows count as one document, rows with a null ID are dropped, and
    any existing `epoch` column is replaced.
    """
    docs = _deduplicate_by_id(docs.where(isnotnull("doc_id")).drop("epoch"))
    sampled = mixing.mix_sources(docs, SOURCE_WEIGHTS).where("copies > 0")
    epochs = sampled.select("doc_id", sequence(lit(1), "copies").alias("epoch"))
    return docs.join(epochs.hint("merge"), "doc_id").withColumn(
        "epoch", explode("epoch")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing the output of each.

    A stage's intermediate results are released once its output is materialized, and that output is
    released once the next stage's is.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with releasing_shuffles(spark), ExitStack() as output_stack:
        for stage in filter_stages:
            with output_stack.pop_all(), releasing_steps(spark):
                docs = output_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        return store(final_stage(spark, docs, sf_dir))


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return documents whose ID is non-null and not in `excluded`, preserving column order."""
    rows = docs.where(isnotnull("doc_id")).select("doc_id", struct("*").alias("row"))
    return join_with_bloom_filter(
        rows, store(excluded.select("doc_id")), ["doc_id"], "anti"
    ).select("row.*")


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ID. Text is shuffled only for IDs that have duplicates."""
    duplicate_ids = store(
        docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy("text", to_json("row"))
    )
    duplicates = join_with_bloom_filter(
        docs.select("doc_id", "text", struct("*").alias("row")),
        duplicate_ids,
        ["doc_id"],
    )
    deduplicated = duplicates.withColumn("rank", rank).where("rank = 1").select("row.*")
    return _exclude_documents(docs, duplicate_ids).union(deduplicated)
