"""Sessionize each key's ordered rows into runs, such as flights, episodes or delay chains.

A window partitioned by key puts all of a key's rows in one task, so it is only used for regular
keys. Hot keys are range-partitioned into equal-sized slices, each with its own window, and one
summary row per slice carries state across slice boundaries. The task count scales with the row
count, so memory per task does not grow with the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from contrail.operators.skew import apply_with_skew_split, estimate_task_count
from contrail.sources.scratch import materialize


@dataclass(frozen=True)
class RunSpec:
    """Defines how rows are grouped into runs.

    Rows are partitioned by `keys` and sorted by `order`, which must be unique within a key.
    `linked` is true when a row continues the previous row's run, and can read that row's
    `look_back` columns from the `previous` struct. `head` lists the columns of a run's first row
    that are propagated to all rows in the run.
    """

    keys: Sequence[str]
    order: Sequence[str]
    look_back: Sequence[str]
    linked: Column
    head: Sequence[str]


def label_runs(rows: DataFrame, rule: RunSpec) -> DataFrame:
    """Deduplicate the rows and label each with its position in its run.

    Adds `head`, a struct from the run's first row; `step`, the zero-based index within the run;
    and `previous`, a struct from the preceding row that is null at step 0.
    """
    tasks = estimate_task_count(rows)
    regular_fn, hot_fn = (
        partial(fn, rule=rule, tasks=tasks)
        for fn in (_mark_regular_keys, _mark_hot_keys)
    )
    marked = apply_with_skew_split(rows, rule.keys, regular_fn, hot_fn, tasks)
    step = col("position") - col("run.position")
    return marked.select(
        *rows.columns,
        when(step > 0, col("previous")).alias("previous"),
        col("run.head").alias("head"),
        step.alias("step"),
    )


def _mark_run_starts(
    rows: DataFrame,
    rule: RunSpec,
    partition_cols: Sequence[str],
    preceding_row: Column,
    offset: Column,
) -> DataFrame:
    """Add `previous`, `position` and `run`, the most recent run start within the partition.

    `preceding_row` is the last row before the partition, and `offset` the number of rows before it.
    """
    window = Window.partitionBy(*partition_cols).orderBy(*rule.order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    continues_run = coalesce(isnotnull("previous") & rule.linked, lit(False))
    run_start = when(
        ~continues_run, struct("position", struct(*rule.head).alias("head"))
    )
    return rows.withColumns(
        {
            "previous": coalesce(
                lag(struct(*rule.look_back)).over(window), preceding_row
            ),
            "position": row_number().over(window) + offset,
        }
    ).withColumn("run", last(run_start, ignorenulls=True).over(running_window))


def _mark_regular_keys(rows: DataFrame, rule: RunSpec, tasks: int | None) -> DataFrame:
    # Duplicates have the same key, so one shuffle serves both the deduplication and the window.
    partitioned = (
        rows.repartition(tasks, *rule.keys) if tasks else rows.repartition(*rule.keys)
    )
    return _mark_run_starts(
        partitioned.distinct(), rule, rule.keys, lit(None), lit(0).cast("long")
    )


def _mark_hot_keys(rows: DataFrame, rule: RunSpec, tasks: int | None) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them stable on reads and retries.
    deduped = rows.distinct()
    sort_cols = [*rule.keys, *rule.order]
    partitioned = deduped.repartitionByRange(
        *([tasks, *sort_cols] if tasks else sort_cols)
    )
    sliced = materialize(partitioned.withColumn("slice", spark_partition_id()))
    slice_key = [*rule.keys, "slice"]
    preceding_window = Window.partitionBy(*rule.keys).orderBy("slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)

    def join_slice_values(
        df: DataFrame, per_slice: DataFrame, *values: Column
    ) -> DataFrame:
        # Small enough to broadcast: one row per task, plus at most one per hot key.
        lookup = per_slice.select(struct(*slice_key).alias("slice_key"), *values)
        return df.join(broadcast(lookup), struct(*slice_key) == col("slice_key"))

    slice_summaries = sliced.groupBy(slice_key).agg(
        max_by(struct(*rule.look_back), struct(*rule.order)).alias("tail"),
        count("*").alias("size"),
    )
    with_boundaries = join_slice_values(
        sliced,
        slice_summaries,
        last("tail").over(preceding_window).alias("before"),
        coalesce(F.sum("size").over(preceding_window), lit(0)).alias("offset"),
    ).drop("slice_key")
    with_boundaries = (
        with_boundaries.repartitionById(tasks, "slice") if tasks else with_boundaries
    )
    marked = _mark_run_starts(
        with_boundaries, rule, slice_key, col("before"), col("offset")
    )

    open_runs = marked.groupBy(slice_key).agg(F.max("run").alias("run"))
    joined = join_slice_values(
        marked, open_runs, F.max("run").over(preceding_window).alias("carried")
    )
    return joined.select(
        *rows.columns, "previous", "position", coalesce("run", "carried").alias("run")
    )
