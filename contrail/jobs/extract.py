"""Extract job: parse landed feed responses into typed raw snapshots."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from contrail.operators.responses import (
    REJECTED,
    extract_states,
    classify_responses,
    get_rejected_responses,
)
from contrail.sources.selection import Selection, materialize_result
from contrail.sources.zones import by_snapshot, open_raw_zone, open_rejects_zone

log = logging.getLogger(__name__)


class EmptySnapshotError(ValueError):
    """Raised when a poll returns no states."""


@contextmanager
def judged_once(responses: DataFrame) -> Iterator[DataFrame]:
    """Yield the classified responses, cached so that each body is parsed once for all outputs."""
    classified_df = classify_responses(responses).persist()
    try:
        yield classified_df
    finally:
        classified_df.unpersist()


def write_rejects(classified_df: DataFrame, rejects: str) -> DataFrame:
    """Overwrite each snapshot's rejects and return its accepted `states` and `rejects` counts."""
    counts = classified_df.groupBy("snapshot_id").agg(
        F.sum("state_count").alias("states"),
        count_if(col("outcome").isin(*REJECTED)).alias("rejects"),
    )
    poll_counts = materialize_result(counts)
    zone = open_rejects_zone(classified_df.sparkSession, rejects)
    zone.replace(by_snapshot(get_rejected_responses(classified_df)))
    zone.withdraw(Selection(poll_counts.where("rejects = 0")))
    return poll_counts


def run_extract(
    responses: DataFrame,
    raw: str,
    rejects: str,
    limit: int | None = None,
    on_empty: Literal["skip", "raise"] = "skip",
) -> DataFrame:
    """Write states from accepted responses to the raw zone, and rejected responses to `rejects`.

    Responses fetched in the same second form a snapshot, which overwrites only the existing
    snapshot with the same ID. `limit` keeps only the first N states of each response. An empty
    snapshot is never written, and any data an earlier run stored for it is withdrawn. With
    `on_empty="raise"`, it raises EmptySnapshotError after the other snapshots are written.

    Returns one row per input snapshot, with its counts of accepted `states` and `rejects`.
    """
    if on_empty not in ("skip", "raise"):
        raise ValueError(f"on_empty must be 'skip' or 'raise', not {on_empty!r}")
    zone = open_raw_zone(responses.sparkSession, raw)
    with judged_once(responses) as classified_df:
        states = extract_states(classified_df, limit)
        poll_counts = write_rejects(classified_df, rejects)
        zone.replace(by_snapshot(states))

    written = Selection(poll_counts.where("states > 0"))
    empty = Selection(poll_counts.where("states = 0"))
    zone.withdraw(empty)
    log.info("extracted %d snapshots and skipped %d", len(written), len(empty))
    if on_empty == "raise" and (empty or not written):
        raise EmptySnapshotError(f"no states in {empty or 'any response'}")
    return poll_counts
