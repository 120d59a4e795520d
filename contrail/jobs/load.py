"""Load job: publish stored snapshots to the lake, gated by their stored quality reports.

Snapshots are selected with a list or a table. An empty selection publishes nothing, and selecting
a missing snapshot raises FileNotFoundError and leaves the lake unchanged. Every load returns one
row per snapshot with its `decision` and, if it was not published, the `reason`. Holding back a
snapshot does not remove data already published for it.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnull, lit, when

from contrail.jobs.locations import Locations
from contrail.quality.checks import FAIL
from contrail.sources.lake import Lake, PublishedSnapshots
from contrail.sources.reports import QualityReportStore
from contrail.sources.selection import SelectionLike, Selection, materialize_result
from contrail.sources.zones import SnapshotStore, open_raw, open_processed_zone

log = logging.getLogger(__name__)

PUBLISHED = "published"
BLOCKED = "blocked"
UNCHECKED = "unchecked"
STALE = "stale"


@dataclass(frozen=True)
class Gate:
    """Gates publishing on the latest quality reports in `reports`, without reading snapshot rows.

    A report is stale if any file of its snapshot has a later modification time in storage, because
    the checks may have missed those rows. Copying a zone without preserving modification times
    makes all reports stale.
    """

    reports: str
    allow_unchecked: bool = False
    allow_stale: bool = True

    def decide(
        self, selection: Selection, sources: Sequence[SnapshotStore]
    ) -> DataFrame:
        """Block FAIL snapshots and publish WARN ones in full. `sources` hold the snapshot files."""
        latest_reports = QualityReportStore(selection.spark, self.reports).current()
        status_df = selection.table.join(latest_reports, "snapshot_id", "left")
        is_stale = lit(False)
        if not self.allow_stale:
            modified_times = reduce(
                DataFrame.union, (source.last_changes(selection) for source in sources)
            )
            last_modified = modified_times.groupBy("snapshot_id").agg(
                F.max("changed_at").alias("changed_at")
            )
            status_df = status_df.join(last_modified, "snapshot_id", "left")
            is_stale = col("changed_at") > col("timestamp").cast("timestamp")
        has_failed = col("status") == FAIL
        is_unchecked = isnull("status") & lit(not self.allow_unchecked)
        failure_message = format_string(
            "%d usable rows where %d are needed", "row_count", "thresholds.min_rows"
        )
        decision = (
            when(has_failed, BLOCKED)
            .when(is_unchecked, UNCHECKED)
            .when(is_stale, STALE)
        )
        reason = when(has_failed, failure_message).when(
            is_unchecked, "no quality report"
        )
        reason = reason.when(is_stale, "changed after its last check")
        decision_cols = decision.otherwise(PUBLISHED).alias("decision"), reason.alias(
            "reason"
        )
        return materialize_result(status_df.select("snapshot_id", *decision_cols))


def load_raw(
    spark: SparkSession,
    raw: str,
    lake: str | None,
    container: str | None = None,
    snapshots: SelectionLike | None = None,
    gate: Gate | None = None,
) -> DataFrame:
    """Publish the latest raw snapshot, or the selected ones, to the root of the lake's container.

    Raises FileNotFoundError if the raw zone is missing or empty. If `gate` holds back the latest
    snapshot, there is no fallback to an older one.
    """
    target = Lake(spark, lake, container).raw
    source = open_raw(spark, raw)
    if snapshots is None:
        return _publish_routes(
            {target: (source, Selection.of(spark, [source.latest_id()]))}, gate
        )
    return _publish_routes(_build_routes({target: source}, snapshots), gate)


def load_processed(
    spark: SparkSession,
    processed: str,
    lake: str | None,
    container: str | None = None,
    snapshots: SelectionLike | None = None,
    gate: Gate | None = None,
) -> DataFrame:
    """Publish all processed snapshots, or the selected ones, under the lake's `processed/`.

    Raises FileNotFoundError if there are none or a folder has no data.
    """
    target = Lake(spark, lake, container).processed
    return _publish_routes(
        _build_routes({target: open_processed_zone(spark, processed)}, snapshots), gate
    )


def run_gated_load(
    spark: SparkSession,
    locations: Locations,
    snapshots: SelectionLike | None = None,
    allow_stale: bool = True,
) -> DataFrame:
    """Publish the raw and processed rows of all stored snapshots, or of the selected ones.

    Neither is published if a snapshot's latest report is a FAIL or it has never been checked. With
    `allow_stale=False`, the same applies if its files in either zone are newer than that report.
    """
    lake = Lake(spark, locations.lake, locations.container)
    sources = {
        lake.raw: open_raw(spark, locations.raw),
        lake.processed: open_processed_zone(spark, locations.processed),
    }
    return _publish_routes(
        _build_routes(sources, snapshots),
        Gate(locations.reports, allow_stale=allow_stale),
    )


Routes = dict[PublishedSnapshots, tuple[SnapshotStore, Selection]]


def _build_routes(
    sources: dict[PublishedSnapshots, SnapshotStore], snapshots: SelectionLike | None
) -> Routes:
    """Map each lake target to its source zone and the selected snapshots stored in that zone."""
    spark = next(iter(sources)).spark
    selection = None if snapshots is None else Selection.of(spark, snapshots)
    routes = {
        target: (source, source.stored(selection)) for target, source in sources.items()
    }
    zone_paths = " or ".join(source.folder for source in sources.values())
    if selection is None and not _union_selections(routes):
        raise FileNotFoundError(f"no snapshot in {zone_paths}")
    if selection and (missing := selection - _union_selections(routes)):
        raise FileNotFoundError(f"no snapshot {missing} in {zone_paths}")
    return routes


def _union_selections(routes: Routes) -> Selection:
    return reduce(or_, (stored for _, stored in routes.values()))


def _publish_routes(routes: Routes, gate: Gate | None) -> DataFrame:
    publishable = _union_selections(routes)
    if gate is None:
        decision_cols = {"decision": lit(PUBLISHED), "reason": lit(None).cast("string")}
        decisions = publishable.table.withColumns(decision_cols)
    else:
        decisions = gate.decide(publishable, [source for source, _ in routes.values()])
        publishable = Selection(decisions.where(col("decision") == PUBLISHED))
        if held_back := Selection(decisions.where(col("decision") != PUBLISHED)):
            log.warning("held back from the lake: %s", held_back)

    # Open all zones first, so that an unreadable zone fails the load before anything is written.
    loads = [
        (target, source, stored & publishable)
        for target, (source, stored) in routes.items()
    ]
    for (target, source, selection), df in zip(
        loads, [source.read(selection) for _, source, selection in loads]
    ):
        changed = target.write(df, selection, source.grouped)
        log.info(
            "%d of %d snapshots were new to %s",
            len(changed),
            len(selection),
            target.folder,
        )
    return decisions
