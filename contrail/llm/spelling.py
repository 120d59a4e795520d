"""Group rare spellings in a corpus under the frequent words at edit distance 1.

Each word has hundreds of possible edits, almost none of which are in the vocabulary. Tasks
therefore probe the edits against broadcast Bloom filters of the vocabulary and shuffle only the
candidates that pass. Joining these with the vocabulary removes false positives, so the result is
exact.
"""

import math
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
)

from contrail.llm import edit_filters
from contrail.llm.common import to_record_batch, null_to_empty, packed, store
from contrail.llm.edit_filters import (
    BIT_INDEX_WIDTH,
    BLOCK_BITS,
    LANES,
    EditBloomFilters,
)

# ASCII and Latin-1 letters, as the body of a regex character class.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Longer words have more edits, so they get more bits. About one word in ten has a false positive.
_BITS_PER_CHAR = 3
_BATCH_CHARS = 1 << 20
_EDITS_SCHEMA = pa.schema(
    [("word", pa.string()), ("n", pa.int64()), ("near", pa.string())]
)


def lower_ascii(word: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(word, _CAPITALS, _CAPITALS.lower())
    return when(octet_length(word) == F.length(word), lower(word)).otherwise(translated)


def count_words(
    documents: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    letters: str = LATIN_LETTERS,
) -> DataFrame:
    """Return each `word` of at least `min_length` code points whose count `n` is >= `min_count`.

    A word is a maximal sequence of `letters` in the full `text`, with A-Z lowercased. Null and
    empty texts contribute no words. All rows are counted, including duplicates and rows without an
    id, and no other column is read. Map-side aggregation means each task shuffles only one row for
    a frequent word.
    """
    if min_length < 1:
        raise ValueError("a word has at least one letter")
    matches = regexp_extract_all(
        null_to_empty("text"), lit(f"[{letters}]{{{min_length},}}"), 0
    )
    words = documents.select(explode(matches).alias("run"))
    counts = words.groupBy(lower_ascii(col("run")).alias("word")).agg(
        count("*").alias("n")
    )
    return counts.where(col("n") >= min_count)


def find_spelling_variants(
    counts: DataFrame, ratio: float = 5, max_filter_bytes: int = 32 << 20
) -> DataFrame:
    """Map each `word` with count `n` to its preferred spelling (`form`) and canonical `root`.

    Words are neighbours if they differ by one inserted, deleted or substituted code point, and
    `n_near` is the number of neighbours. `form` is the most frequent neighbour, with ties broken by
    code-point order, and `form_n` is its count. Both are null unless that neighbour is at least
    `ratio` times as frequent as the word. `root` is the end of the chain of forms, which may be the
    word itself.

    Counts for duplicate words are summed. Words that are null, empty or without a positive total
    count are dropped, and other columns are ignored. Words may have any length.

    Each broadcast is capped at `max_filter_bytes`. Larger vocabularies are processed in multiple
    passes, a few word lengths at a time. A length that exceeds the cap on its own gets a filter
    with a higher false-positive rate, which increases shuffle volume but does not affect results.
    """
    if ratio <= 1 or max_filter_bytes < BLOCK_BITS // 8:
        raise ValueError(
            f"need a ratio above 1 and at least {BLOCK_BITS // 8} bytes for a filter"
        )
    totals = counts.where(col("word") != "").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = store(totals.where("n > 0"))
    pairs = find_near_pairs(vocabulary, max_filter_bytes)
    reversed_pairs = pairs.select("near", "near_n", "word", "n")
    best_neighbour = F.min(struct((-col("near_n")).alias("rarity"), "near")).alias(
        "best"
    )
    neighbour_stats = (
        pairs.union(reversed_pairs)
        .groupBy("word")
        .agg(count("*").alias("n_near"), best_neighbour)
    )

    best_count = -col("best.rarity")
    is_variant = best_count >= col("n") * ratio
    words = vocabulary.join(neighbour_stats, "word", "left").select(
        "word",
        when(is_variant, col("best.near")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_variant, best_count).alias("form_n"),
    )
    words = store(words)
    root = coalesce("root", "word").alias("root")
    words_with_roots = words.join(_resolve_roots(words), "word", "left")
    return words_with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_near_pairs(vocabulary: DataFrame, max_filter_bytes: int) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as `word`, `n`, `near` and `near_n`.

    `vocabulary` should already be materialized with `store`.
    """
    counts_by_length = dict(vocabulary.groupBy(F.length("word")).count().collect())
    letters = vocabulary.select(explode(array_distinct(split("word", "")))).distinct()
    alphabet = sorted(ord(letter) for (letter,) in letters.collect())
    lookup_df = vocabulary.select(col("word").alias("near"), col("n").alias("near_n"))
    pair_dfs = []
    for block_counts in plan_passes(counts_by_length, max_filter_bytes):
        shards = vocabulary.sparkSession.sparkContext.broadcast(
            build_filter_shards(vocabulary, block_counts)
        )
        probe_df = vocabulary.where(
            F.length("word").between(min(block_counts), max(block_counts) + 1)
        )
        pair_dfs.append(
            store(
                _generate_candidate_edits(probe_df, shards, alphabet).join(
                    lookup_df, "near"
                )
            )
        )
        shards.destroy()
    empty_df = vocabulary.withColumns({"near": col("word"), "near_n": col("n")}).limit(
        0
    )
    return reduce(DataFrame.unionByName, pair_dfs, empty_df)


def plan_passes(
    counts_by_length: Mapping[int, int], max_bytes: int
) -> list[dict[int, int]]:
    """Return one {word length: filter block count} mapping per pass, each within `max_bytes`."""
    passes = []
    max_blocks = max_bytes * 8 // BLOCK_BITS
    free_blocks = 0
    for length, num_words in sorted(counts_by_length.items()):
        num_blocks = min(
            math.ceil(num_words * length * _BITS_PER_CHAR / BLOCK_BITS), max_blocks
        )
        if num_blocks > free_blocks:
            passes.append({})
            free_blocks = max_blocks
        passes[-1][length] = num_blocks
        free_blocks -= num_blocks
    return passes


def build_filter_shards(
    vocabulary: DataFrame, block_counts: Mapping[int, int]
) -> dict[int, np.ndarray]:
    """Build a Bloom filter shard for each word length in `block_counts`.

    Bits are aggregated in Spark, so the driver collects only one row per block.
    """

    @arrow_udf("block long, choice long")
    def locate_bits(words: pa.Array) -> pa.Array:
        positions = np.zeros((2, len(words)), np.int64)
        for indices, code_points in edit_filters.batch_by_length(words.to_pylist()):
            hashes = edit_filters.hash_words(code_points)
            positions[:, indices] = edit_filters.compute_bit_positions(
                hashes, block_counts[code_points.shape[1]]
            )
        return pa.StructArray.from_arrays(list(positions), ["block", "choice"])

    length = F.length("word")
    words_df = vocabulary.where(length.between(min(block_counts), max(block_counts)))
    positions_df = words_df.select(
        length.alias("length"), locate_bits("word").alias("place")
    )
    lane_aggs = [
        expr(f"bit_or(1L << int((place.choice >> {BIT_INDEX_WIDTH * lane}) & 63))")
        for lane in range(LANES)
    ]
    block_table = (
        positions_df.groupBy("length", "place.block").agg(*lane_aggs).toArrow()
    )
    lengths, block_indices, *bits = (
        column.to_numpy() for column in block_table.columns
    )
    shards, bits = {}, np.column_stack(bits)
    for word_length, num_blocks in block_counts.items():
        in_shard = lengths == word_length
        shards[word_length] = np.zeros((num_blocks, LANES), np.int64)
        shards[word_length][block_indices[in_shard]] = bits[in_shard]
    return shards


def _generate_candidate_edits(
    probe_df: DataFrame, shards: Broadcast, alphabet: list[int]
) -> DataFrame:
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = EditBloomFilters(shards.value, alphabet)
        for batch in batches:
            words, counts = batch["word"].to_pylist(), batch["n"].to_pylist()
            edits = (
                (words[idx], counts[idx], edit)
                for idx, edit in filters.probable_edits(words)
            )
            for rows in packed(edits, lambda row: len(row[0]), _BATCH_CHARS):
                yield to_record_batch(rows, _EDITS_SCHEMA)

    return probe_df.mapInArrow(probe, "word string, n long, near string")


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` that has a form, by pointer jumping with self-joins.

    Counts grow geometrically along a chain of forms, so chains are short and acyclic.
    """
    links = words.where(isnotnull("form")).select("word", col("form").alias("root"))
    while True:
        next_hops = links.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined_df = store(links.join(next_hops, "root", "left"))
        links = joined_df.select("word", coalesce("further", "root").alias("root"))
        if joined_df.where(isnotnull("further")).isEmpty():
            return links
