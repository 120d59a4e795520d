"""Store quality reports as JSON and export result tables as CSV."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import StructType

from contrail.naming import SNAPSHOT_ID_FORMAT
from contrail.quality.checks import FAIL
from contrail.schemas import QUALITY_REPORT, THRESHOLDS
from contrail.sources.commits import retry_on_conflict
from contrail.sources.files import STAGING_PREFIX, FileSystem, join, escape_glob
from contrail.sources.layered_table import LayeredTable
from contrail.sources.literals import create_empty_df

_RUN_PREFIX = "quality_"
# Recent runs are merged into the index once this many have accumulated.
_RECENT_RUNS = 8

# Use RFC 4180 quoting and preserve whitespace. Spark does neither by default.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class QualityReportStore:
    """A directory of quality reports, with one JSON object per snapshot and a subdirectory per run.

    All runs are retained. An index stores each snapshot's latest report from older runs and lists
    the few recent runs, so the cost of a status lookup does not grow with the number of runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._fs = FileSystem(spark, folder)

    def write(self, grades_df: DataFrame, now: datetime | None = None) -> DataFrame:
        """Write a report for each row of `grades_df` and return the stored reports.

        The run is registered in the index before its directory is moved into place, so a crash
        cannot leave a report that the index doesn't know about.
        """
        now = (now or datetime.now(timezone.utc)).astimezone(timezone.utc)
        run_id = f"{_RUN_PREFIX}{now:{SNAPSHOT_ID_FORMAT}}_{uuid.uuid4().hex[:8]}"
        reports = grades_df.withColumns(
            {
                "timestamp": lit(now.isoformat(timespec="microseconds")),
                "thresholds": struct(*THRESHOLDS.fieldNames()),
            }
        )
        with self._fs.temporary_folder(self.folder, STAGING_PREFIX) as staging_dir:
            reports.to(QUALITY_REPORT).hint("rebalance").write.json(
                join(staging_dir, run_id)
            )
            retry_on_conflict(lambda: self._announce(run_id))
            self._fs.move(join(staging_dir, run_id), join(self.folder, run_id))
        return self._read([run_id])

    def history(self) -> DataFrame:
        """Return the reports from all runs."""
        return self._read(self._all_runs())

    def current(self) -> DataFrame:
        """Return the latest report for each snapshot, preferring FAIL when timestamps tie."""
        index = self._index()
        recent_df = self._read(self._present(self._recent(index)))
        return _get_latest_reports(index.read(QUALITY_REPORT).union(recent_df))

    def compact(self) -> None:
        """Merge all runs into the index, including any copied into the directory manually."""

        def merge_runs() -> None:
            index, run_ids = self._index(), self._all_runs()
            pending_ids = sorted(set(self._recent(index)) - set(run_ids))
            index.append(_get_latest_reports(self._read(run_ids)), recent=pending_ids)

        retry_on_conflict(merge_runs)

    def _announce(self, run_id: str) -> None:
        index = self._index()
        recent_ids = self._recent(index)
        compacted_df = None
        if (
            len(recent_ids) >= _RECENT_RUNS
            and len(existing_ids := self._present(recent_ids)) >= _RECENT_RUNS
        ):
            recent_ids = sorted(set(recent_ids) - set(existing_ids))
            compacted_df = _get_latest_reports(self._read(existing_ids))
        index.append(compacted_df, recent=[*recent_ids, run_id])

    def _index(self) -> LayeredTable:
        return LayeredTable(
            self.spark, join(self.folder, "_newest"), _get_latest_reports
        )

    def _recent(self, index: LayeredTable) -> list[str]:
        return index.notes["recent"] if index.version else self._all_runs()

    def _present(self, run_ids: list[str]) -> list[str]:
        return [
            run_id for run_id in run_ids if self._fs.exists(join(self.folder, run_id))
        ]

    def _all_runs(self) -> list[str]:
        names = self._fs.names(self.folder)
        return [
            name for name in names if name.startswith(_RUN_PREFIX) and "." not in name
        ]

    def _read(self, run_ids: list[str]) -> DataFrame:
        if not run_ids:
            return create_empty_df(self.spark, QUALITY_REPORT)
        paths = [escape_glob(join(self.folder, run_id)) for run_id in run_ids]
        return self.spark.read.schema(QUALITY_REPORT).json(paths, mode="FAILFAST")


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    report = struct(*reports.columns).alias("report")
    sort_key = struct("timestamp", col("status") == FAIL, report)
    by_snapshot = reports.where(isnotnull("snapshot_id")).groupBy("snapshot_id")
    return by_snapshot.agg(F.max(sort_key)["report"].alias("report")).select("report.*")


def export_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write a small, sorted DataFrame to `<name>.csv` as one part file, overwriting old output."""
    output_path = join(folder, f"{name}.csv")
    df.coalesce(1).write.options(**_CSV_OPTIONS).csv(output_path, mode="overwrite")
    return output_path


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a result written by `export_csv`."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(location, multiLine=True, nullValue="\0", mode="FAILFAST")
