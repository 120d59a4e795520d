"""The command line: one command for each job, and one to run any query on a data folder."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from contrail import schemas
from contrail.jobs import (
    analysis,
    check,
    etl,
    extract,
    history,
    load,
    reconcile,
    transform,
)
from contrail.jobs.erasure import run_erasure
from contrail.jobs.leg_history import get_legs_as_of, merge_leg_history
from contrail.jobs.locations import Locations
from contrail.jobs.retention import run_expiry
from contrail.jobs.warehouse import Warehouse
from contrail.operators.declarations import Declarations
from contrail.plans.catalog import get_all_queries
from contrail.quality.checks import Thresholds
from contrail.quality.columns import detect_schema_drift
from contrail.session import build_session
from contrail.sources.changes import ChangeFeed
from contrail.sources.files import join
from contrail.sources.lake import Lake
from contrail.sources.merge_table import MergeTable
from contrail.sources.parts import read_dataset
from contrail.sources.reports import QualityReportStore
from contrail.sources.selection import iter_rows, materialize_result
from contrail.sources.tables import read_responses
from contrail.sources.zones import open_raw, open_processed_zone, open_raw_zone
from contrail.streaming import legs, monitors, zones
from contrail.streaming.runner import read_raw_stream, read_stream

_ZONES = [field.name for field in fields(Locations)]

_MONITORS = {
    "quality": monitors.start_quality_reports,
    "traffic": monitors.start_country_traffic,
    "sessions": monitors.start_contact_sessions,
    "alerts": monitors.start_limit_alerts,
}


def _resolve_locations(args: argparse.Namespace) -> Locations:
    elsewhere = {zone: getattr(args, zone) for zone in _ZONES if getattr(args, zone)}
    return Locations.under(args.root, **elsewhere)


def _build_thresholds(args: argparse.Namespace) -> Thresholds:
    names = schemas.THRESHOLDS.fieldNames()
    return Thresholds.from_overrides({name: getattr(args, name) for name in names})


def _read_input_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_responses(spark, args.responses, args.format)


def _print_rows(table: DataFrame, *columns: str) -> None:
    """A line for each row, in order. A long table is fetched a part at a time."""
    columns = columns or table.columns
    for row in iter_rows(table.select(*columns).orderBy(*columns)):
        print(*(value for value in row if value is not None))


def _print_statuses(outcome: transform.Outcome) -> None:
    _print_rows(outcome.grades, "snapshot_id", "status")


def _build_quality_gate(args: argparse.Namespace) -> load.Gate | None:
    if args.hold_back == "nothing":
        return None
    return load.Gate(
        _resolve_locations(args).reports,
        allow_unchecked=args.hold_back == "failed",
        allow_stale=args.hold_back != "stale",
    )


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    at = _resolve_locations(args)
    return Lake(spark, at.lake, at.container)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn landed responses into raw snapshots."""
    at = _resolve_locations(args)
    responses = _read_input_responses(spark, args)
    polls = extract.run_extract(
        responses, at.raw, at.rejects, args.limit, args.on_empty
    )
    _print_rows(
        polls.selectExpr("snapshot_id", "if(states > 0, 'written', 'empty') as result")
    )


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the snapshots that older tools left in the zones as partitions, and count them."""
    at = _resolve_locations(args)
    stores = {
        "raw": open_raw_zone(spark, at.raw),
        "processed": open_processed_zone(spark, at.processed),
    }
    for name, zone in stores.items():
        print(name, len(zone.adopt(args.snapshot)))


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, check and publish the latest raw snapshot."""
    at = _resolve_locations(args)
    _print_statuses(
        transform.run_transform(spark, at, args.snapshot, _build_thresholds(args))
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, check and publish all raw snapshots, or those of some days."""
    days = args.first_day, args.last_day
    _print_statuses(
        transform.run_backfill(
            spark, _resolve_locations(args), *days, _build_thresholds(args)
        )
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, check and publish the raw snapshots that no earlier catch-up handled."""
    at = _resolve_locations(args)
    _print_statuses(
        transform.run_catch_up(spark, at, _build_thresholds(args), changed=args.changed)
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a quality report for every snapshot, and change nothing else."""
    at = _resolve_locations(args)
    reports = check.run_quality_reports(
        spark, at.raw, at.reports, _build_thresholds(args), args.snapshot
    )
    _print_rows(reports, "snapshot_id", "status")


def _index_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index all stored quality reports, also copied ones, and list each snapshot's newest."""
    reports = QualityReportStore(spark, _resolve_locations(args).reports)
    reports.compact()
    _print_rows(reports.current(), "snapshot_id", "status")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the stored snapshots, raw and processed, that were checked and did not fail."""
    allow_stale = args.hold_back != "stale"
    _print_rows(
        load.run_gated_load(spark, _resolve_locations(args), args.snapshot, allow_stale)
    )


def _load_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the latest raw snapshot."""
    at = _resolve_locations(args)
    _print_rows(
        load.load_raw(
            spark,
            at.raw,
            at.lake,
            at.container,
            args.snapshot,
            _build_quality_gate(args),
        )
    )


def _load_processed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish all processed snapshots, or one Parquet file or folder."""
    at = _resolve_locations(args)
    if args.dataset:
        declared = Declarations(dict(args.rename), dict(args.type))
        options = args.round_large_integers, declared, args.partition_by
        print(_open_lake(spark, args).publish_dataset(args.dataset, *options))
    else:
        lake = at.lake, at.container
        _print_rows(
            load.load_processed(
                spark, at.processed, *lake, args.snapshot, _build_quality_gate(args)
            )
        )


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the types that each column has in a dataset's parts, and what publishing would do."""
    _print_rows(materialize_result(detect_schema_drift(spark, args.dataset)))


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the rows that came into the lake or left it since the last export to a folder."""
    lake = _open_lake(spark, args)
    batch = ChangeFeed(
        lake.raw if args.kind == "raw" else lake.processed, args.output
    ).export()
    print("no changes" if batch is None else f"batch {batch}")


def _versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """List every version in the lake, with its state and the folder of its copy."""
    lake = _open_lake(spark, args)
    versions = lake.current_at(args.as_of) if args.as_of else lake.versions()
    _print_rows(versions, "name", "version", "state", "location")


def _log(spark: SparkSession, args: argparse.Namespace) -> None:
    """List when the lake was changed, and by which operation."""
    utc = "timestamp_ntz '1970-01-01 00:00:00' + unix_micros(committed_at) * interval 1 microsecond"
    instant = f"replace(string({utc}), ' ', 'T') as instant"
    _print_rows(
        _open_lake(spark, args).commits().selectExpr(instant, "folder", "operation")
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the whole lake read as it did at an instant."""
    _open_lake(spark, args).restore(args.instant)


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make retained copies in the lake current again."""
    lake = _open_lake(spark, args)
    if args.kind == "dataset":
        for name in args.entry:
            lake.roll_back_dataset(name, args.version)
    else:
        (lake.raw if args.kind == "raw" else lake.processed).roll_back(
            args.entry, args.version
        )


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give up old copies that aren't current, and list the folders that can now be deleted."""
    _print_rows(run_expiry(spark, _resolve_locations(args), args.keep_days, args.today))


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the listed aircraft out of the zones and the lake."""
    erased = run_erasure(read_dataset(spark, args.addresses), _resolve_locations(args))
    _print_rows(erased, "store", "snapshot_id", "erased_rows", "erased_from_old_copies")


def _etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take landed responses all the way to the lake."""
    at = _resolve_locations(args)
    journal = etl.Journal(spark, at, args.run_id) if args.run_id else None
    run = etl.run_etl(
        _read_input_responses(spark, args),
        at,
        journal,
        args.limit,
        _build_thresholds(args),
    )
    _print_rows(run, "snapshot_id", "status")


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the raw snapshots whose copy in the lake lacks rows or has others."""
    at = _resolve_locations(args)
    compared = reconcile.reconcile_lake(spark, at.raw, at.lake, at.container).where(
        "not in_sync"
    )
    differences = (
        "format_string('missing=%d extra=%d', missing_rows, extra_rows) as differences"
    )
    _print_rows(materialize_result(compared.selectExpr("snapshot_id", differences)))


def _analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the five standard questions and export them as CSV."""
    at = _resolve_locations(args)
    answers = analysis.run_analysis(
        spark, at.processed, args.output, args.snapshot, at.reports
    )
    for name, value in answers["correlation"].first().asDict().items():
        print(name, value)


def _resample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the tracks of all aircraft on a common clock."""
    history.run_track_resample(
        open_raw(spark, args.input).read(), args.output, args.interval
    )


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw snapshots into a fact table with aircraft and country dimensions."""
    Warehouse(spark, args.output).load(open_raw(spark, args.input).read(args.snapshot))


def _leg_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge leg revisions into the history of all their versions."""
    revisions = spark.read.schema(schemas.FLIGHT_LEGS).parquet(args.input)
    merge_leg_history(revisions, MergeTable(spark, args.output))


def _legs_as_of(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the legs of a history as they stood at an instant."""
    instant = args.instant.replace(tzinfo=args.instant.tzinfo or timezone.utc)
    get_legs_as_of(MergeTable(spark, args.input), instant).write.parquet(args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job. Its checkpoint, and its table if it keeps one, lie in the state zone."""
    at = _resolve_locations(args)
    folder = join(at.state, "streams", args.job)
    table = MergeTable(spark, join(folder, "table"))
    checkpoint = join(folder, "checkpoint")
    if args.job in ("extract", "legs") and not args.input:
        raise ValueError(f"the {args.job} stream needs --input")

    def landed(schema: StructType) -> DataFrame:
        return read_stream(spark, args.input, schema, args.files_per_batch)

    if args.job == "extract":
        responses = landed(schemas.RESPONSES)
        query = zones.start_extract(
            responses, at.raw, at.rejects, checkpoint, args.every
        )
    elif args.job == "legs":
        query = legs.start_leg_upsert(
            landed(schemas.FLIGHT_LEGS), table, checkpoint, args.every
        )
    else:
        raw = read_raw_stream(spark, args.input or at.raw, args.files_per_batch)
        if args.job == "transform":
            query = zones.start_transform(raw, at.processed, checkpoint, args.every)
        else:
            query = _MONITORS[args.job](raw, table, checkpoint, every=args.every)
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a data folder."""
    result = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def _pair(text: str) -> tuple[str, str]:
    name, _, value = text.rpartition("=")
    if not (name and value):
        raise argparse.ArgumentTypeError(f"expected a name, = and a value, not {text}")
    return name, value


def _build_shared_options() -> dict[str, argparse.ArgumentParser]:
    names = "zones", "checks", "feed", "paths", "choice", "gate"
    groups = {name: argparse.ArgumentParser(add_help=False) for name in names}
    groups["paths"].add_argument("--input", required=True)
    groups["paths"].add_argument("--output", required=True)
    groups["zones"].add_argument(
        "--root", required=True, help="the folder that holds the zones"
    )
    for zone in _ZONES:
        groups["zones"].add_argument(
            f"--{zone}", help=f"another {zone} than the usual one"
        )
    groups["checks"].add_argument("--max-velocity-kmh", type=float)
    groups["checks"].add_argument("--max-baro-altitude", type=float)
    groups["checks"].add_argument("--min-rows", type=int)
    groups["feed"].add_argument(
        "--responses", required=True, help="where the responses landed"
    )
    groups["feed"].add_argument(
        "--format", choices=["parquet", "json"], default="parquet"
    )
    groups["feed"].add_argument(
        "--limit", type=int, help="states to keep of each response"
    )
    groups["choice"].add_argument("--snapshot", nargs="*", help="just these snapshots")
    groups["gate"].add_argument(
        "--hold-back",
        choices=["nothing", "failed", "unchecked", "stale"],
        default="failed",
        help="by the stored quality reports; each choice includes those before it",
    )
    return groups


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "contrail", description="Jobs for aircraft position reports."
    )
    parser.add_argument("--master", help="a Spark master, such as local[8]")
    commands = parser.add_subparsers(dest="command", required=True)
    shared = _build_shared_options()

    def command(run: Callable, *options: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        parents = [shared[group] for group in options]
        added = commands.add_parser(name, help=run.__doc__, parents=parents)
        added.set_defaults(run=run)
        return added

    extracting = command(_extract, "zones", "feed")
    extracting.add_argument("--on-empty", choices=["skip", "raise"], default="skip")
    command(_adopt, "zones", "choice")
    command(_transform, "zones", "checks").add_argument(
        "--snapshot", help="instead of the latest"
    )
    backfilling = command(_backfill, "zones", "checks")
    backfilling.add_argument("--first-day", type=date.fromisoformat)
    backfilling.add_argument("--last-day", type=date.fromisoformat)
    command(_catch_up, "zones", "checks").add_argument(
        "--changed", action="store_true", help="also those whose files changed since"
    )
    command(_report, "zones", "checks", "choice")
    command(_index_reports, "zones")
    command(_load, "zones", "choice").add_argument(
        "--hold-back",
        choices=["unchecked", "stale"],
        default="unchecked",
        help="stale adds the snapshots that changed after their last check",
    )
    command(_load_raw, "zones", "choice", "gate")
    loading = command(_load_processed, "zones", "choice", "gate")
    loading.add_argument("--dataset")
    loading.add_argument(
        "--round-large-integers",
        action="store_true",
        help="where a column widens to double",
    )
    for option, form in [("--rename", "OLD=NEW"), ("--type", "COLUMN=TYPE")]:
        loading.add_argument(
            option, metavar=form, type=_pair, action="append", default=[]
        )
    loading.add_argument("--partition-by", metavar="COLUMN", nargs="+", default=[])
    command(_inspect).add_argument("dataset", help="a Parquet file or folder")
    following = command(_changes, "zones")
    following.add_argument("kind", choices=["raw", "processed"])
    following.add_argument("--output", required=True, help="the feed's folder")
    instant = {"type": datetime.fromisoformat, "help": "UTC unless it has an offset"}
    command(_versions, "zones").add_argument("--as-of", **instant)
    command(_log, "zones")
    command(_restore, "zones").add_argument("--instant", required=True, **instant)
    rolling = command(_rollback, "zones")
    rolling.add_argument("kind", choices=["raw", "processed", "dataset"])
    rolling.add_argument("entry", nargs="+", help="snapshot ids, or names of datasets")
    rolling.add_argument(
        "--version", type=int, help="instead of the one before the current"
    )
    expiring = command(_expire, "zones")
    expiring.add_argument(
        "--keep-days", type=int, required=True, help="today is the last of them"
    )
    expiring.add_argument(
        "--today", type=date.fromisoformat, help="instead of the UTC date"
    )
    erasing = command(_erase, "zones")
    erasing.add_argument(
        "--addresses", required=True, help="Parquet with a column icao24"
    )
    running = command(_etl, "zones", "feed", "checks")
    running.add_argument(
        "--run-id", help="give the same id again to resume a run that stopped"
    )
    command(_reconcile, "zones")
    analysing = command(_analyze, "zones")
    analysing.add_argument("--output", required=True)
    analysing.add_argument("--snapshot", help="one snapshot instead of all")
    command(_resample, "paths").add_argument(
        "--interval", type=int, default=300, help="in seconds"
    )
    command(_warehouse, "paths").add_argument(
        "--snapshot", nargs="+", help="instead of all"
    )
    command(_leg_history, "paths")
    command(_legs_as_of, "paths").add_argument("--instant", required=True, **instant)
    streaming = command(_stream, "zones")
    streaming.add_argument("job", choices=["extract", "transform", "legs", *_MONITORS])
    streaming.add_argument(
        "--input", help="where the files land; by default the raw zone"
    )
    streaming.add_argument(
        "--every", help='keep polling at an interval such as "1 minute"'
    )
    streaming.add_argument("--files-per-batch", type=int)
    querying = command(_query)
    querying.add_argument("name", choices=sorted(get_all_queries()), metavar="name")
    querying.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    querying.add_argument(
        "--output", help="write the result as Parquet to this new location"
    )
    querying.add_argument("--rows", type=int, default=20, help="how many rows to show")
    commands.add_parser("queries", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (
        AnalysisException,
        FileNotFoundError,
        ValueError,
        transform.QualityError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
