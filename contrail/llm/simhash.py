"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within a given Hamming distance if and only if some bit-flipped variant lies
within half that distance of both. Each distinct fingerprint is therefore exploded into its
variants, and shuffling by variant puts neighbours in the same partition.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from contrail.llm.common import select_id_and_text, store, values_of
from contrail.operators.graph import connected_components

FINGERPRINT_BITS = 64
SEED = 42
# A Hamming ball of radius 2 has 2,081 variants; radius 3 would have 43,745.
MAX_HAMMING_DISTANCE = 4

_HASH_BATCH_SIZE = 1 << 15
_VARIANTS_PER_TASK = 5_000_000


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, counting duplicates. Text with fewer than
    `shingle_words` words forms a single shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        hash_bytes = hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes)
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """Apply `compute_fingerprint` to a text column, which must not contain nulls."""

    @arrow_udf("long")
    def simhash(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in text_batches:
            yield pa.array(
                [compute_fingerprint(t, shingle_words) for t in values_of(batch)],
                pa.int64(),
            )

    return simhash(text.cast("binary"))


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `fingerprint` and `component_id` for each row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Null and blank texts have
    fingerprint zero and are clustered like any other. Duplicate rows are preserved, and rows
    without an id are dropped. Text is never truncated. Other columns are ignored, whatever their
    names.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"need a word per shingle and a distance from 0 to {MAX_HAMMING_DISTANCE}"
        )
    fingerprint = fingerprint_column(col("text"), shingle_words).alias("fingerprint")
    hashed_df = store(select_id_and_text(documents).select("doc_id", fingerprint))
    distinct_df = store(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        build_hamming_ball_edges(distinct_df, max_distance)
    )
    labelled_df = distinct_df.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return hashed_df.join(labelled_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def build_hamming_ball_edges(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Build (`source`, `target`) edges connecting nodes with fingerprints within `max_distance`.

    Fingerprints are distinct, so the rows per variant are bounded by the size of its Hamming ball.
    A fingerprint within `max_distance // 2` of a variant is within `max_distance` of all others
    sharing that variant. Linking each to one such hub gives the same connected components as
    linking all pairs.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    fingerprint = col("fingerprint")
    variant = col("variant")
    masks = np.array(_generate_flip_masks(outer_radius), np.uint64).view(np.int64)
    flip_mask = explode(lit(masks))
    # Repartition first: Spark sizes tasks by their input, which is tiny before the explode.
    parallelism = distinct_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        distinct_df.count() * len(masks) // _VARIANTS_PER_TASK, parallelism
    )
    repartitioned_df = distinct_df.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    variants = repartitioned_df.select("fingerprint", flip_mask.alias("flip")).select(
        "fingerprint", fingerprint.bitwiseXOR(col("flip")).alias("variant")
    )
    in_inner_ball = bit_count(fingerprint.bitwiseXOR(variant)) <= inner_radius
    hub = F.min(when(in_inner_ball, fingerprint)).over(Window.partitionBy("variant"))
    pairs = (
        variants.select("fingerprint", hub.alias("hub"))
        .where("fingerprint != hub")
        .distinct()
    )
    verified_pairs = pairs.where(
        bit_count(fingerprint.bitwiseXOR(col("hub"))) <= max_distance
    )
    nodes = distinct_df.select("fingerprint", "node")
    return (
        verified_pairs.join(nodes.toDF("fingerprint", "source"), "fingerprint")
        .join(nodes.toDF("hub", "target"), "hub")
        .select("source", "target")
    )


def _generate_flip_masks(radius: int) -> list[int]:
    """Return every bitmask with at most `radius` bits set."""
    bit_sets = (
        bits
        for size in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), size)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_sets]
