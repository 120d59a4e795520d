"""Time-series operators that avoid putting a key's entire history in one task.

Most of these expect input already aggregated to one row per key and second, so group size is
bounded by a time range rather than by data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from contrail.functions.numbers import floor_div
from contrail.functions.times import follows_within
from contrail.operators.marks import filter_by_bitmap
from contrail.operators.skew import apply_within_keys

# `summarize_intervals` joins on blocks of this many cells (time buckets). Each block is one cell of
# the next level. Levels are added until no interval spans more than `_MAX_BLOCKS` blocks.
_CELLS_PER_BLOCK = 4096
_MAX_BLOCKS = 64


def with_time_blocks(
    df: DataFrame, time_col: str, width: int, back: int = 0, ahead: int = 0
) -> DataFrame:
    """Add `block`, a time bucket of `width` seconds to partition a window by, and `at_home`.

    Rows near a boundary are replicated into the adjacent block with `at_home` false, so that each
    row's window covers `back` seconds before it and `ahead` seconds after it. Callers should drop
    the replicas afterwards.
    """
    if max(back, ahead) > width:
        raise ValueError(
            "a block must be at least as wide as the reach into its neighbours"
        )
    own_block = floor_div(time_col, width)
    offset = pmod(time_col, lit(width))
    near_start = (offset < ahead).cast("long")
    near_end = (offset >= width - back).cast("long")
    blocks = sequence(own_block - near_start, own_block + near_end)
    return df.withColumn("block", explode(blocks)).withColumn(
        "at_home", col("block") == own_block
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge the spans of each key that overlap or are at most `max_gap` seconds apart.

    Spans run from `start_time` to `end_time`. The `sum_cols` are summed over each merged span.
    """
    window = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    previous_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = ~follows_within(previous_max_end, "start_time", max_gap)
    return (
        spans.withColumn("opens", is_new_span.cast("long"))
        .withColumn("span", F.sum("opens").over(window))
        .groupBy(*keys, "span")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("span")
    )


def prefilter_by_time(
    df: DataFrame, anchors: DataFrame, key: str, time_col: str, max_lag: int
) -> DataFrame:
    """Keep rows at most `max_lag` seconds after a row in `anchors` with the same key.

    The result may include false positives. Use this to shrink a table before a shuffle; the filter
    itself does not shuffle `df`.
    """
    bucket = floor_div(time_col, max_lag)
    bucket_hashes = explode(array(xxhash64(key, bucket), xxhash64(key, bucket + 1)))
    return filter_by_bitmap(df, xxhash64(key, bucket), anchors.select(bucket_hashes))


def summarize_intervals(
    intervals: DataFrame,
    events: DataFrame,
    key: str,
    max_duration: int,
    partial: Sequence[Column],
    final: Sequence[Column],
) -> DataFrame:
    """For each interval, aggregate the distinct events of its key from `first` to `last` second.

    Intervals must be distinct and at most `max_duration` seconds long. Events have a `time` column
    and are pre-aggregated with `partial` into one cell per second, so an interval joins at most one
    row per second, however skewed its key is. If intervals can last for days, coarser levels of
    cells are added, and each interval uses the coarsest cells that tile it. `final` aggregates
    those cells. Intervals without events are omitted.
    """
    widths = [1]
    while widths[-1] * _CELLS_PER_BLOCK * _MAX_BLOCKS < max_duration:
        widths.append(widths[-1] * _CELLS_PER_BLOCK)
    join_keys = [key, "level", "block"]

    cell_ranges = [
        struct(lit(level).alias("level"), low.alias("from_cell"), high.alias("to_cell"))
        for level, width in enumerate(widths)
        for low, high in _cell_ranges(width, is_coarsest=width == widths[-1])
    ]
    blocks = sequence(
        *(floor_div(bound, _CELLS_PER_BLOCK) for bound in ("from_cell", "to_cell"))
    )
    interval_blocks = (
        intervals.select("*", inline(array(*cell_ranges)))
        .where("from_cell <= to_cell")
        .withColumn("block", explode(blocks))
    )

    def aggregate_and_join(bucketed: DataFrame) -> DataFrame:
        cells = bucketed.distinct().groupBy(*join_keys, "cell").agg(*partial)
        return interval_blocks.join(cells, join_keys).where(
            "cell between from_cell and to_cell"
        )

    event_cells = [
        struct(lit(level).alias("level"), floor_div("time", width).alias("cell"))
        for level, width in enumerate(widths)
    ]
    bucketed = events.select("*", inline(array(*event_cells)))
    bucketed = bucketed.withColumn("block", floor_div("cell", _CELLS_PER_BLOCK))
    return (
        apply_within_keys(bucketed, join_keys, aggregate_and_join)
        .groupBy(intervals.columns)
        .agg(*final)
    )


def _cell_ranges(width: int, is_coarsest: bool) -> list[tuple[Column, Column]]:
    """Return the ranges of cells fully inside an interval and not covered by a coarser cell."""
    first_cell = -floor_div(-col("first"), width)
    end_exclusive = floor_div(col("last") + 1, width)
    if is_coarsest:
        return [(first_cell, end_exclusive - 1)]
    first_boundary = first_cell + pmod(-first_cell, lit(_CELLS_PER_BLOCK))
    last_boundary = end_exclusive - pmod(end_exclusive, lit(_CELLS_PER_BLOCK))
    return [
        (first_cell, least(first_boundary, end_exclusive) - 1),
        (greatest(first_boundary, last_boundary), end_exclusive - 1),
    ]
