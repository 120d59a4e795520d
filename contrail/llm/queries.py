"""Predefined queries that run the operators on a directory of tables, some with reference SQL.

The tables are `documents` (doc_id, text, lang, source), `pages` (page_id, url, html) and
`benchmark` (item_id, text). The SQL uses the DuckDB dialect.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    format_string,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    raise_error,
    sha1,
    sha2,
    size,
    struct,
    transform,
)

from contrail.llm import (
    chat,
    chat_template,
    exact_dedup,
    language,
    mixing,
    simhash,
    warc,
)
from contrail.llm.byte_bpe import with_decoded, with_token_ids
from contrail.llm.common import null_to_empty, store
from contrail.llm.decontamination import find_leaked_items
from contrail.llm.licenses import scan_licenses
from contrail.llm.minhash import UNSPACED_SCRIPT_RANGES
from contrail.llm.periodic_runs import with_periodic_runs
from contrail.llm.spelling import count_words, find_spelling_variants
from contrail.llm.substring_dedup import remove_duplicate_substrings
from contrail.llm.tokens import with_token_counts
from contrail.sources.scratch import create_scratch_folder
from contrail.sources.tables import read_table

TOKENIZER_FILE = "piece_bpe_32k.model"
RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = mixing.cycling_weights(1, 2, 3)
# Spark values cannot exceed this size in bytes, so the limit never rejects a record just written.
_MAX_INT32 = 2**31 - 1

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents)
SELECT doc_id, first(doc_id) OVER (PARTITION BY normalised ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size, doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM texts
"""

_WORDS_SQL = rf"""regexp_extract_all(
    regexp_replace(lower(text), '([{UNSPACED_SCRIPT_RANGES}])', ' \1 ', 'g'), '[\pL\pM\pN]+')"""

LEAKED_ITEMS_SQL = f"""
WITH item_words AS (
    SELECT item_id, {_WORDS_SQL} AS words,
           least(len(words), 5) AS n
    FROM benchmark),
item_shingles AS (
    SELECT DISTINCT item_id, array_to_string(words[i : i + n - 1], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS i FROM item_words WHERE n > 0)),
document_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT doc_id, {_WORDS_SQL} AS words
          FROM documents)),
document_shingles AS (
    SELECT DISTINCT doc_id, array_to_string(ahead[1 : n], ' ') AS shingle
    FROM (SELECT doc_id, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                          ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
          FROM document_words),
         (SELECT DISTINCT n FROM item_words WHERE n > 0))
SELECT doc_id, item_id, count(*) / any_value(size) AS containment
FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM item_shingles)
JOIN document_shingles USING (shingle)
GROUP BY doc_id, item_id
HAVING containment >= 0.8
"""


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations, then hash the turns and loss-span text parsed from each."""
    conversations = chat.format_reply_trees(chat.turns_to_messages(turns))
    formatted = col("formatted")
    parsed_df = conversations.select(
        "conv_id",
        chat_template.parse_turns(formatted).alias("turns"),
        chat_template.extract_masked_text(formatted, col("loss_spans")).alias(
            "learned"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    model_path = _resolve_tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    return with_token_counts(
        read_table(spark, data_dir, "documents"), model_path
    ).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return their payload digests."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return compute_page_digests(
        warc.read_archives(spark, archive_dir, max_record_bytes=_MAX_INT32)
    )


def compute_page_digests(warc_records: DataFrame) -> DataFrame:
    """Return each page's payload size and digest, resolving revisits to their response records.

    The query fails on a corrupt record or a revisit whose response is missing.
    """
    validated_type = expr("if(error is null, record_type, raise_error(error))")
    records = warc_records.select(
        col("headers")["warc-page-id"].cast("long").alias("page_id"),
        validated_type.alias("record_type"),
        coalesce(col("headers")["warc-refers-to"], col("record_id")).alias("holder"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    records = store(records)
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = records.where("record_type = 'response'")
    original = struct(*payload_cols, col("page_id").alias("refers_to")).alias(
        "original"
    )
    originals = store(responses.select("holder", original).distinct())
    orphan_error = raise_error(
        concat(lit("a revisit refers to the missing record "), "holder")
    )
    revisits = records.where("record_type = 'revisit'").join(
        originals, "holder", "left"
    )
    revisits = revisits.withColumn("original", coalesce("original", orphan_error))
    revisits = revisits.select("page_id", "record_type", "original.*")
    pages = responses.unionByName(revisits, allowMissingColumns=True)
    return pages.select("page_id", *payload_cols, "record_type", "refers_to")


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document under source weights 1, 2, 3, 1, ..."""
    mix_df = mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses mentioned in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs in which the document contains the item."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaked_items(documents, items)


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = language.train_language_model(documents.where("not held_out"))
    predictions = language.with_language(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def measure_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing duplicate substrings of 200 bytes or more."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, with the digest of their normalised text."""
    documents = read_table(spark, data_dir, "documents")
    digest = sha2(exact_dedup.remove_whitespace(null_to_empty("text")), 256).alias(
        "text_sha256"
    )
    return exact_dedup.exact_duplicates(documents, carried=[digest])


def compute_periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run are broken by smallest start, then smallest period.
    """
    sort_keys = transform("runs", lambda run: struct(-run.length, run.alias("run")))
    lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    digests = with_periodic_runs(documents).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        array_min(sort_keys)["run"].alias("longest"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = expr("1000 * longest.length div longest.period").alias("exponent_milli")
    return digests.select(
        "doc_id", "n_runs", "longest.*", exponent, "runs_sha256", "collapsed_sha256"
    )


def compute_token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token ids and decoded text."""
    ranks_path = _resolve_tokenizer_path(tokenizer_dir, RANKS_FILE)
    encoded_df = with_token_ids(read_table(spark, data_dir, "documents"), ranks_path)
    return with_decoded(encoded_df, ranks_path).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _hash_token_ids(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_spelling_variants(documents: DataFrame) -> DataFrame:
    """Map words that meet the default length and count thresholds to their canonical spelling."""
    return find_spelling_variants(count_words(documents))


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _hash_token_ids(ids: Column) -> Column:
    """Return the SHA-256 of the token ids packed as little-endian unsigned 32-bit integers."""

    @arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        packed_ids = (id_list.values.to_numpy().astype("<u4") for id_list in id_lists)
        return pa.array(
            [hashlib.sha256(values).hexdigest() for values in packed_ids], pa.string()
        )

    return digest(ids)
