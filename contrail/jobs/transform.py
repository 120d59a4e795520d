"""Transform job: clean raw snapshots, run quality checks, and publish those that don't fail."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from contrail.functions.times import snapshot_day
from contrail.jobs.locations import Locations
from contrail.operators.cleaning import clean_states
from contrail.quality import checks
from contrail.quality.checks import DEFAULT_THRESHOLDS, FAIL, Thresholds
from contrail.schemas import CATCH_UP_RECORD, HANDLED_SNAPSHOTS
from contrail.sources.files import join
from contrail.sources.lake import Lake
from contrail.sources.layered_table import LayeredTable, keep_latest_by
from contrail.sources.reports import QualityReportStore
from contrail.sources.selection import SelectionLike, Selection, materialize_result
from contrail.sources.zones import by_snapshot, open_raw, open_processed_zone

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """Quality check results for a run: one row per snapshot, with its metrics and `status`."""

    grades: DataFrame

    @cached_property
    def cleared(self) -> Selection:
        """The snapshots eligible for publishing. Those with only warnings are published in full."""
        return Selection(self.grades.where(col("status") != FAIL))

    @cached_property
    def blocked(self) -> Selection:
        """The snapshots that failed their quality checks."""
        return Selection(self.grades.where(col("status") == FAIL))


class QualityError(RuntimeError):
    """A snapshot has fewer rows than the thresholds ask for, so it was not published."""


def _run_quality_checks(
    raw_df: DataFrame, expected_snapshots: Selection, thresholds: Thresholds
) -> DataFrame:
    metrics_df = checks.compute_snapshot_metrics(raw_df, thresholds)
    if expected_snapshots:
        # An empty snapshot produces no group in the aggregation, but must still be checked.
        count_columns = [name for name, dtype in metrics_df.dtypes if dtype == "bigint"]
        metrics_df = metrics_df.join(
            expected_snapshots.table, "snapshot_id", "full"
        ).fillna(0, count_columns)
    return materialize_result(checks.with_status(metrics_df, thresholds))


def process_batch(
    raw_df: DataFrame,
    snapshots: SelectionLike,
    locations: Locations,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    partitioner: Callable[[DataFrame], DataFrame] = by_snapshot,
) -> Outcome:
    """Clean raw states into the processed zone and write a quality report for each snapshot.

    The selected `snapshots` belong to the batch even if they have no rows in it. Regardless of
    their number, this takes one narrow pass to count and one to write. Each snapshot overwrites its
    previous output, even if cleaning now leaves it empty, and is stored even if its checks fail.
    """
    spark = raw_df.sparkSession
    quality_df = _run_quality_checks(raw_df, Selection.of(spark, snapshots), thresholds)
    if Selection(quality_df):
        zone = open_processed_zone(spark, locations.processed)
        zone.replace(partitioner(clean_states(raw_df)))
        zone.withdraw(Selection(quality_df.where("row_count = 0")))
        QualityReportStore(spark, locations.reports).write(quality_df)
    return Outcome(quality_df)


def process_snapshots(
    spark: SparkSession,
    locations: Locations,
    snapshots: SelectionLike | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Outcome:
    """Run `process_batch` on the selected snapshots of the raw zone (all by default)."""
    source = open_raw(spark, locations.raw)
    raw_df = source.read(snapshots)
    expected_snapshots = source.entries(snapshots)
    return process_batch(
        raw_df, expected_snapshots, locations, thresholds, source.grouped
    )


def publish_processed(
    spark: SparkSession, locations: Locations, snapshots: Selection
) -> None:
    """Publish processed snapshots to the lake. A snapshot with no rows gets an empty copy."""
    if snapshots:
        processed_df = open_processed_zone(spark, locations.processed).read(snapshots)
        Lake(spark, locations.lake, locations.container).processed.write(
            processed_df, snapshots
        )


def _process_and_publish(
    spark: SparkSession,
    locations: Locations,
    snapshots: SelectionLike | None,
    thresholds: Thresholds,
) -> Outcome:
    result = process_snapshots(spark, locations, snapshots, thresholds)
    publish_processed(spark, locations, result.cleared)
    if result.blocked:
        Lake(spark, locations.lake, locations.container).processed.withdraw(
            result.blocked
        )
        log.warning("held back from the lake: %s", result.blocked)
    return result


def run_transform(
    spark: SparkSession,
    locations: Locations,
    snapshot_id: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Outcome:
    """Process and publish one snapshot, by default the latest.

    Raises FileNotFoundError if the snapshot does not exist. If it fails its quality checks, its
    output and report are stored, nothing is published, any previously published copy is removed
    from the lake, and QualityError is raised.
    """
    snapshot_id = snapshot_id or open_raw(spark, locations.raw).latest_id()
    result = _process_and_publish(spark, locations, [snapshot_id], thresholds)
    if not (result.cleared or result.blocked):
        raise FileNotFoundError(f"no snapshot {snapshot_id} in {locations.raw}")
    metrics = result.grades.first()
    altitude = (
        "unknown" if metrics.mean_altitude is None else f"{metrics.mean_altitude:.2f} m"
    )
    log.info(
        "%s: %s, mean barometric altitude %s", snapshot_id, metrics.status, altitude
    )
    if result.blocked:
        raise QualityError(
            f"snapshot {snapshot_id} has {metrics.row_count} usable rows and needs {metrics.min_rows}"
        )
    return result


def run_backfill(
    spark: SparkSession,
    locations: Locations,
    first_day: date | None = None,
    last_day: date | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Outcome:
    """Process and publish the full raw history, or the given inclusive date range.

    A snapshot that fails its quality checks is not published and does not block the others.
    """
    snapshots = None
    if first_day or last_day:
        date_range = (first_day or date.min).isoformat(), (
            last_day or date.max
        ).isoformat()
        snapshots = (
            open_raw(spark, locations.raw)
            .stored()
            .where(snapshot_day().between(*date_range))
        )
    return _process_and_publish(spark, locations, snapshots, thresholds)


def _open_catch_up_table(spark: SparkSession, locations: Locations) -> LayeredTable:
    merge_fn = keep_latest_by(["snapshot_id"], "commit")
    return LayeredTable(spark, join(locations.state, "caught_up"), merge_fn)


def read_handled_snapshots(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the snapshots handled by `run_catch_up`, each with its latest run and status."""
    return (
        _open_catch_up_table(spark, locations)
        .read(CATCH_UP_RECORD)
        .select(HANDLED_SNAPSHOTS.names)
    )


def run_catch_up(
    spark: SparkSession,
    locations: Locations,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    run: int | None = None,
    publish: bool = True,
    changed: bool = False,
) -> Outcome:
    """Incrementally process the raw snapshots that no earlier run has handled, regardless of age.

    With `changed`, also reprocess snapshots whose files have changed, e.g. after late responses or
    a correction. This lists the whole zone but reads no other snapshots. File signatures are
    captured before reading, so rows that arrive during a run are picked up by the next one.

    A failed snapshot counts as handled. The checkpoint is written last, so the next run recovers
    from an interrupted one, and a run that finds nothing new writes nothing. `run` is the run
    number to record; it defaults to a count of the runs that found snapshots to process.
    """
    checkpoint_table = _open_catch_up_table(spark, locations)
    source = open_raw(spark, locations.raw)
    handled_df = checkpoint_table.read(CATCH_UP_RECORD)
    pending = source.stored() if changed else source.stored() - Selection(handled_df)
    signatures_df = pending.table.join(
        source.signatures(pending), "snapshot_id", "left"
    ).fillna("")
    if changed:
        signatures_df = signatures_df.join(
            handled_df, ["snapshot_id", "signature"], "anti"
        )
    if pending:
        pending = Selection(signatures_df := materialize_result(signatures_df))
    process_fn = _process_and_publish if publish else process_snapshots
    result = process_fn(spark, locations, pending, thresholds)
    if pending:
        commit_version = checkpoint_table.version + 1
        checkpoint_df = result.grades.join(signatures_df, "snapshot_id").withColumns(
            {
                "handled_in_run": lit(run or commit_version),
                "commit": lit(commit_version),
            }
        )
        checkpoint_table.append(checkpoint_df.to(CATCH_UP_RECORD).hint("rebalance"))
    return result
