"""Benchmark decontamination: find documents that contain leaked test items."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from contrail.llm.minhash import PassageIndex


def find_leaked_items(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` for each benchmark item found in a document.

    Containment is the exact fraction of the item's distinct shingles that occur anywhere in the
    document, and must be at least `threshold`. Case, punctuation and whitespace are ignored. An item
    with fewer than `shingle_words` words must occur in full. The size-partitioned MinHash search
    misses a leak with probability at most `false_negative_rate`. In scripts without spaces, each
    character counts as a word.

    One changed word affects up to `shingle_words` shingles. The defaults therefore tolerate one in
    an item of 29 words or more; use a lower `threshold` to find edited copies of shorter items.

    On both sides, null, empty and wordless texts match nothing, and rows with a null id are
    dropped. Rows that share an id produce one result, with their highest containment. Texts are
    never truncated, and extra columns are ignored regardless of their names.
    """
    passages_df = benchmark_df.select(col("item_id").alias("passage_id"), "text")
    matches_df = PassageIndex(
        passages_df, shingle_words, threshold, false_negative_rate
    ).search(documents_df)
    return matches_df.withColumnRenamed("passage_id", "item_id")
