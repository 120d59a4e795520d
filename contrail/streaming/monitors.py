"""Streaming jobs that maintain tables of quality reports, traffic, sessions and alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    pmod,
    size,
    try_divide,
    try_subtract,
)
from pyspark.sql.streaming import StreamingQuery

from contrail.analytics.tracks import MAX_GAP_SECONDS
from contrail.functions.numbers import floor_div, nan_to_null
from contrail.functions.times import HOUR, WEEK, snapshot_seconds
from contrail.operators.cleaning import clean_states, drop_missing_measures
from contrail.operators.timeline import merge_spans
from contrail.quality import checks
from contrail.quality.checks import DEFAULT_THRESHOLDS, Thresholds, breaks_limits
from contrail.sources.merge_table import MergeTable
from contrail.streaming.runner import start_merge_stream

_SESSION_TOTALS = ("reports", "ground_reports")


def _merge_aggregates(
    df: DataFrame, key: list[str], mean_col: str, weight_col: str
) -> DataFrame:
    """Merge partial aggregates by key, summing counts and weighting `mean_col` by `weight_col`."""
    count_cols = [
        name for name, dtype in df.dtypes if dtype == "bigint" and name not in key
    ]
    weighted_mean = try_divide(
        F.sum(col(mean_col) * col(weight_col)), F.sum(weight_col)
    ).alias(mean_col)
    return df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in count_cols), weighted_mean
    )


def _start_of_period(seconds: int) -> Column:
    """Round `last_contact` down to a multiple of `seconds`, returning null on bigint underflow."""
    return try_subtract("last_contact", pmod("last_contact", lit(seconds)))


def start_quality_reports(
    raw: DataFrame,
    table: MergeTable,
    checkpoint: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one quality report per snapshot, updating it as rows arrive."""

    def evaluate_batch(batch: DataFrame) -> DataFrame:
        return checks.evaluate_snapshots(batch, thresholds)

    def combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        counts = existing.unionByName(updates).drop(*thresholds.columns())
        totals = _merge_aggregates(
            counts, ["snapshot_id"], "mean_altitude", "altitude_rows"
        )
        return checks.with_status(totals, thresholds)

    week = floor_div(snapshot_seconds(), WEEK)
    return start_merge_stream(
        raw, table, checkpoint, every, combine, week, evaluate_batch
    )


def start_country_traffic(
    raw: DataFrame, table: MergeTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain report count and mean speed per country in 1-hour windows sliding by 30 minutes."""
    slide = HOUR // 2
    latest_start = _start_of_period(slide)
    window_starts = array(latest_start, try_subtract(latest_start, lit(slide)))
    key = ["window_start", "origin_country"]
    speed = nan_to_null("velocity_kmh")

    def aggregate_windows(batch: DataFrame) -> DataFrame:
        return batch.groupBy(key).agg(
            count("*").alias("flight_count"),
            count(speed).alias("speed_rows"),
            avg(speed).alias("avg_velocity"),
        )

    def combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return _merge_aggregates(
            existing.unionByName(updates), key, "avg_velocity", "speed_rows"
        )

    flights = drop_missing_measures(clean_states(raw), "last_contact")
    windowed = flights.withColumn("window_start", explode(window_starts)).select(
        *key, "velocity_kmh"
    )
    week = floor_div("window_start", WEEK)
    return start_merge_stream(
        windowed, table, checkpoint, every, combine, week, aggregate_windows
    )


def start_contact_sessions(
    raw: DataFrame, table: MergeTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize each aircraft's contacts. Read the results with `contact_sessions`.

    A late report may extend a session or merge two. Stored sessions are split at week boundaries,
    so a batch rewrites only the weeks that its reports fall in.
    """
    week = floor_div("start_time", WEEK)

    def aggregate_spans(batch: DataFrame) -> DataFrame:
        # Slots are as wide as the maximum gap, so contacts in one slot always share a session.
        slots = batch.groupBy(
            "icao24", floor_div("last_contact", MAX_GAP_SECONDS).alias("slot")
        )
        return slots.agg(
            F.min("last_contact").alias("start_time"),
            F.max("last_contact").alias("end_time"),
            count("*").alias("reports"),
            count_if("on_ground").alias("ground_reports"),
        ).drop("slot")

    def combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        weekly = existing.unionByName(updates).withColumn("week", week)
        return merge_spans(
            weekly, ["icao24", "week"], MAX_GAP_SECONDS, _SESSION_TOTALS
        ).drop("week")

    contacts = drop_missing_measures(raw, "icao24", "last_contact").select(
        "icao24", "last_contact", "on_ground"
    )
    return start_merge_stream(
        contacts, table, checkpoint, every, combine, week, aggregate_spans
    )


def contact_sessions(table: MergeTable) -> DataFrame:
    """Return all sessions, including open ones, merging those split at week boundaries."""
    segments = table.read()
    week_offset = pmod("start_time", lit(WEEK))
    near_boundary = (week_offset < MAX_GAP_SECONDS) | (
        pmod("end_time", lit(WEEK)) >= WEEK - MAX_GAP_SECONDS
    )
    merged = merge_spans(
        segments.where(near_boundary), ["icao24"], MAX_GAP_SECONDS, _SESSION_TOTALS
    )
    return segments.where(~near_boundary).unionByName(merged)


def start_limit_alerts(
    raw: DataFrame,
    table: MergeTable,
    checkpoint: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row per aircraft and hour with a limit violation. Read it with `limit_alerts`.

    Each row stores the set of violation timestamps (at most 3600), so duplicate reports count once.
    """
    key = ["icao24", "hour_start"]

    def aggregate_hourly(violations: DataFrame) -> DataFrame:
        return violations.groupBy(key).agg(collect_set("last_contact").alias("times"))

    def combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        combined = existing.unionByName(updates)
        return aggregate_hourly(
            combined.select(*key, explode("times").alias("last_contact"))
        )

    flights = drop_missing_measures(clean_states(raw), "icao24", "last_contact")
    violations = flights.where(breaks_limits(thresholds)).select(
        "icao24", _start_of_period(HOUR).alias("hour_start"), "last_contact"
    )
    week = floor_div("hour_start", WEEK)
    return start_merge_stream(
        violations, table, checkpoint, every, combine, week, aggregate_hourly
    )


def limit_alerts(table: MergeTable, min_violations: int = 2) -> DataFrame:
    """Return one alert per aircraft and hour with `min_violations` or more distinct violations."""
    return (
        table.read()
        .where(size("times") >= min_violations)
        .select(
            "icao24",
            "hour_start",
            size("times").cast("long").alias("violations"),
            array_min("times").alias("first_time"),
            array_max("times").alias("last_time"),
        )
    )
