"""Filter rows by key membership using a broadcast bitmap, without shuffling the rows.

Keys are hashed into a fixed-size bitmap, which bounds the broadcast size. Collisions cause false
positives, increasingly so as the key set grows, so callers must treat matches as candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, lit, pmod

from contrail.functions.bits import bit_mask, word_index

# Bitmap size in 64-bit words, which is also the maximum number of broadcast rows.
_BITMAP_WORDS = 2**20


def filter_by_bitmap(
    df: DataFrame, key_hash: Column, hashes_df: DataFrame, keep_matches: bool = True
) -> DataFrame:
    """Keep rows whose `key_hash` may be in the single-column `hashes_df`.

    If `keep_matches` is False, keep all the other rows instead.
    """
    bit_index = pmod(key_hash, lit(64 * _BITMAP_WORDS))
    bitmap = (
        hashes_df.toDF("mark")
        .groupBy(word_index(pmod("mark", lit(64 * _BITMAP_WORDS))).alias("word"))
        .agg(bit_or(bit_mask("mark")).alias("bits"))
    )
    is_match = (word_index(bit_index) == bitmap.word) & (
        bitmap.bits.bitwiseAND(bit_mask(bit_index)) != 0
    )
    return df.join(
        broadcast(bitmap), is_match, "left_semi" if keep_matches else "left_anti"
    )
