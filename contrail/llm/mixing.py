"""Mix sources to target weights with Efraimidis-Spirakis sampling.

Each source is first repeated for as many full epochs as fit in its target. The remainder is filled
by weighted sampling without replacement, which favours higher-quality documents.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    floor,
    get,
    greatest,
    isnan,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from contrail.llm.common import ASCII_WHITESPACE, null_to_empty, store

_MANTISSA_BITS = 52


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"[^{ASCII_WHITESPACE}]+")).cast("long")


def prose_ratio(text: Column) -> Column:
    """Return the fraction of letters and whitespace in a text, a simple quality heuristic."""
    non_prose_length = length(regexp_replace(text, r"[\p{L}\s]+", ""))
    return 1 - try_divide(non_prose_length, length(text))


def cycling_weights(*weights: float) -> Callable[[Column, Column], Column]:
    """Return a weight function that assigns `weights` round-robin to sources sorted by name."""
    cycle = [float(weight) for weight in weights]
    return lambda _, rank: get(lit(cycle), (rank % len(cycle)).cast("int"))


def named_weights(weights: dict[str, float]) -> Callable[[Column, Column], Column]:
    """Return a weight function that looks up sources by name. Unlisted sources get no weight."""
    lookup = create_map(
        *(lit(x) for name, w in weights.items() for x in (name, float(w)))
    )
    return lambda source, _: try_element_at(lookup, source)


def mix_sources(
    documents: DataFrame,
    weight_fn: Callable[[Column, Column], Column],
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and sampled `copies` for each row.

    The budget is `budget_share` times the total size. It is allocated to sources by `weight_fn`,
    which takes a source's name and its zero-based rank in code point order (nulls last). Each
    target is capped at `max_epochs` times the source's size, and the excess is redistributed to the
    other sources by weight. Each source's sampled size is within half a document of its target.

    `size` defaults to the word count of `text` (0 for null), and `quality` to its `prose_ratio`.
    Documents with null, NaN or non-positive quality are sampled last. Random draws depend only on
    the id and `seed`, so reruns are deterministic. Duplicate rows are sampled as separate
    documents, and rows with a null id are dropped. Ties on the sampling key are broken by id and
    then size. Texts of any length are measured in full, and other columns are ignored regardless
    of their names.
    """
    text = null_to_empty("text")
    size = word_count(text) if size is None else greatest(size.cast("long"), lit(0))
    quality = prose_ratio(text) if quality is None else quality.cast("double")
    doc_stats = documents.where(isnotnull("doc_id")).select(
        "doc_id",
        col("source").cast("string").alias("source"),
        size.alias("size"),
        quality.alias("quality"),
    )
    keyed = store(doc_stats).withColumn("key", _exponential_key(seed))
    targets = _compute_source_targets(keyed, weight_fn, budget_share, max_epochs)
    with_cumsum = with_exclusive_cumsum(
        keyed, ["source"], ["key", "doc_id", "size"], "size"
    )

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    is_sampled = col("before") + col("size") / 2 < remainder
    joined = with_cumsum.join(targets, col("source").eqNullSafe(col("name")))
    copies = (epochs + is_sampled.cast("long")).alias("copies")
    return joined.select("doc_id", "source", "size", "source_size", "target", copies)


def with_exclusive_cumsum(
    df: DataFrame, group_by: list[str], order_by: list[str], value_col: str
) -> DataFrame:
    """Add a `before` column with the exclusive cumulative sum of `value_col` within each group.

    Rows are range-partitioned on the group and sort keys, so a large group is spread over many
    tasks. Each partition computes a local sum and offsets it by the totals of earlier partitions.
    """
    ranged = df.repartitionByRange(*group_by, *order_by).withColumn(
        "slice", spark_partition_id()
    )
    ranged = store(ranged)

    def exclusive_sum(column: str, window: Window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(column).over(frame) - col(column)

    join_key = struct("slice", *group_by).alias("part")
    totals = ranged.groupBy("slice", *group_by).agg(F.sum(value_col).alias("total"))
    offsets = totals.select(
        join_key, exclusive_sum("total", Window.partitionBy(*group_by).orderBy("slice"))
    )
    local_sum = exclusive_sum(value_col, Window.partitionBy("part").orderBy(*order_by))
    joined = ranged.select("*", join_key).join(offsets.toDF("part", "offset"), "part")
    return joined.select(*df.columns, (col("offset") + local_sum).alias("before"))


def _exponential_key(seed: int) -> Column:
    """Return an exponential variate with rate `quality`. The lowest keys form a weighted sample."""
    bits = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 64 - _MANTISSA_BITS)
    uniform = (bits + 0.5) / float(1 << _MANTISSA_BITS)
    is_valid = (col("quality") > 0) & ~isnan("quality")
    return when(is_valid, -log(uniform) / col("quality")).otherwise(float("inf"))


def _compute_source_targets(
    doc_stats: DataFrame, weight_fn: Callable, budget_share: float, max_epochs: float
) -> DataFrame:
    """Return the `name`, `source_size` and `target` size of each source."""
    totals = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank_input = totals.withColumns({"unnamed": isnull("source"), "one": lit(1)})
    ranked = with_exclusive_cumsum(rank_input, [], ["unnamed", "source"], "one")
    weight = greatest(
        nanvl(weight_fn(col("source"), col("before")), lit(0.0)), lit(0.0)
    )
    sources = store(
        ranked.select(col("source").alias("name"), "source_size", weight.alias("w"))
    )

    # Water-filling: raising the rate per unit weight caps more sources, whose excess raises it again.
    weight = col("w")
    cap = col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = weight * rate > cap
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(budget_share)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= rate:
            return sources.withColumn("target", least(weight * rate, cap))
        rate = remaining_budget / uncapped_weight
