"""Monitoring metrics for detecting anomalies in the feed and its receivers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    unix_seconds,
    when,
)

from contrail.functions.bits import bit_mask, word_index
from contrail.functions.numbers import round_half_away, sum_or_zero
from contrail.functions.times import (
    snapshot_day,
    snapshot_seconds,
    seconds_to_timestamp,
)
from contrail.operators.cleaning import (
    deduplicate_states,
    drop_missing_measures,
    get_state_key,
)
from contrail.operators.periods import (
    days_window,
    fill_missing_days,
    with_previous_period,
)
from contrail.operators.ranking import compute_exact_quantiles
from contrail.sources.scratch import checkpoint, materialize


def compute_snapshot_sizes(raw: DataFrame) -> DataFrame:
    """Compute the exact number of distinct states in each snapshot.

    `state_pos` values are packed into bitmaps before the shuffle, up to 64 per row.
    """
    group_cols = [name for name in get_state_key(raw) if name != "state_pos"]
    return (
        raw.groupBy(*group_cols, word_index("state_pos"))
        .agg(bit_or(bit_mask("state_pos")).alias("seen"))
        .groupBy("snapshot_id")
        .agg(F.sum(bit_count("seen")).alias("row_count"))
    )


def _median(values: Column) -> Column:
    sorted_values = array_sort(values)
    size = F.size(values)
    lower, upper = (
        get(sorted_values, (index / 2).cast("int")) for index in (size - 1, size)
    )
    return (lower + upper) / 2


def compute_feed_health(
    raw: DataFrame, lookback_days: int = 7, low_ratio: float = 0.5
) -> DataFrame:
    """Classify each calendar day as `missed` (no rows), `low` (well below baseline) or `ok`.

    The baseline is the median row count over the preceding `lookback_days`, ignoring empty days.
    """
    daily = compute_snapshot_sizes(raw).groupBy(snapshot_day().alias("day"))
    daily = checkpoint(
        daily.agg(count("*").alias("snapshots"), F.sum("row_count").alias("rows"))
    )
    health = (
        when(isnull("rows"), "missed")
        .when(col("rows") < low_ratio * col("usual_rows"), "low")
        .otherwise("ok")
    )
    return (
        fill_missing_days(daily)
        .withColumn(
            "recent", collect_list("rows").over(days_window(-lookback_days, -1))
        )
        .withColumn("usual_rows", _median(col("recent")))
        .select(
            "day",
            coalesce("snapshots", lit(0)).alias("snapshots"),
            coalesce("rows", lit(0)).alias("row_count"),
            "usual_rows",
            health.alias("health"),
        )
    )


def compute_report_freshness(
    raw: DataFrame, stale_after_seconds: int = 60
) -> DataFrame:
    """Compute daily statistics on report age, in seconds, at snapshot time.

    Stale reports are repeats from aircraft out of contact. Future-dated ones indicate clock skew.
    """
    age = snapshot_seconds() - unix_seconds(seconds_to_timestamp("last_contact"))
    states = deduplicate_states(raw, "last_contact")
    states = states.select(snapshot_day().alias("day"), age.alias("age"))
    return compute_exact_quantiles(
        drop_missing_measures(states, "age"),
        ["day"],
        "age",
        {"median_age_s": 0.5, "p99_age_s": 0.99},
        F.sum("copies").alias("reports"),
        sum_or_zero(when(col("age") > stale_after_seconds, col("copies"))).alias(
            "stale_reports"
        ),
        sum_or_zero(when(col("age") < 0, col("copies"))).alias("future_reports"),
    )


def compute_speed_drift(flights: DataFrame) -> DataFrame:
    """Compare each day's speed histogram with that of the previous day that has speed data.

    `drift` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    counts = (
        drop_missing_measures(flights, "velocity_kmh", keep_nan=False)
        .groupBy(
            snapshot_day().alias("day"),
            round_half_away("velocity_kmh", -1).alias("bin"),
        )
        .count()
    )
    day_total = F.sum("count").over(Window.partitionBy("day"))
    bins = checkpoint(counts.withColumn("speed_rows", day_total))
    days = with_previous_period(bins.select("day", "speed_rows").distinct(), "day")
    proportion = col("count") / col("speed_rows")
    current = bins.select("day", "bin", proportion.alias("change"))
    previous = bins.select(
        col("day").alias("previous_day"), "bin", (-proportion).alias("change")
    )
    daily_drift = (
        current.unionByName(previous.join(days, "previous_day").select(current.columns))
        .groupBy("day", "bin")
        .agg(F.abs(F.sum("change")).alias("change"))
        .groupBy("day")
        .agg(least(F.sum("change") / 2, lit(1.0)).alias("drift"))
    )
    drift = when(isnotnull("previous_day"), col("drift")).alias("drift")
    return days.join(daily_drift, "day").select(
        "day", "speed_rows", "previous_day", drift
    )


def compute_snapshot_changes(raw: DataFrame) -> DataFrame:
    """Count the aircraft that appear, remain and disappear between consecutive snapshots.

    Each report is emitted for both its own snapshot and the next. Grouping by snapshot and aircraft
    then compares the two sets in one shuffle, without collecting any aircraft's full history.
    """
    snapshots = materialize(
        with_previous_period(raw.select("snapshot_id").distinct(), "snapshot_id")
    )
    next_snapshots = snapshots.select(
        col("previous_snapshot_id").alias("snapshot_id"),
        col("snapshot_id").alias("next_id"),
    )
    presence_entries = array(
        struct(col("snapshot_id"), lit(True).alias("now")),
        struct(col("next_id").alias("snapshot_id"), lit(False).alias("now")),
    )
    in_current = col("now")
    in_previous = col("before")
    changes = (
        drop_missing_measures(raw, "icao24")
        .join(next_snapshots, "snapshot_id", "left")
        .select("icao24", inline(presence_entries))
        .groupBy("snapshot_id", "icao24")
        .agg(bool_or(in_current).alias("now"), bool_or(~in_current).alias("before"))
        .groupBy("snapshot_id")
        .agg(
            count_if(in_current & ~in_previous).alias("appeared"),
            count_if(in_current & in_previous).alias("stayed"),
            count_if(~in_current & in_previous).alias("vanished"),
        )
    )
    return snapshots.join(changes, "snapshot_id", "left").fillna(0)


def compute_sensor_coverage(raw: DataFrame) -> DataFrame:
    """Count reports, exclusive reports, distinct aircraft and active days per receiver."""
    receivers = array_distinct(array_compact("sensors")).alias("receivers")
    return (
        deduplicate_states(raw.where(F.size("sensors") > 0), "icao24", receivers)
        .select(
            "icao24",
            snapshot_day().alias("day"),
            (F.size("receivers") == 1).alias("is_sole"),
            explode("receivers").alias("sensor_id"),
        )
        .groupBy("sensor_id")
        .agg(
            count("*").alias("reports"),
            count_if("is_sole").alias("sole_reports"),
            count_distinct("icao24").alias("aircraft"),
            count_distinct("day").alias("active_days"),
        )
    )
