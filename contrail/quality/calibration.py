"""Data-driven speed limits, as an alternative to a single fixed threshold."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from contrail.functions.numbers import round_down
from contrail.operators.cleaning import is_airborne, drop_missing_measures
from contrail.sources.scratch import checkpoint

# Clipping iterations need no shuffle between them, so run several per convergence check.
_ITERATIONS_PER_PASS = 4

# Prevents floating-point error from clipping a speed that is exactly on the limit.
_TOLERANCE_FACTOR = 1 + 1e-12


def calibrate_speed_limits(
    flights: DataFrame,
    band_metres: float = 1000,
    sigmas: float = 3,
    count_threshold: int = 30,
) -> DataFrame:
    """Derive a speed limit per altitude band by sigma-clipping outliers until convergence.

    The input is scanned once. Clipping runs on each band's histogram of distinct speeds, whose size
    depends on the speed resolution rather than the number of states.
    """
    band_window = Window.partitionBy("altitude_band")
    histogram = (
        drop_missing_measures(
            flights.where(is_airborne()),
            "velocity_kmh",
            "baro_altitude",
            keep_nan=False,
        )
        .groupBy(
            round_down("baro_altitude", band_metres).alias("altitude_band"),
            "velocity_kmh",
        )
        .agg(count("*").alias("copies"))
        .withColumn("speed_rows", F.sum("copies").over(band_window))
        .where(col("speed_rows") > count_threshold)
    )
    while True:
        for _ in range(_ITERATIONS_PER_PASS):
            histogram = _sigma_clip(histogram, band_window, sigmas)
        histogram = checkpoint(histogram)
        # `kept_rows` was counted before the last clip, so a difference means it removed rows.
        band_stats = histogram.groupBy("altitude_band").agg(
            F.max("speed_rows").alias("speed_rows"),
            F.max("kept_rows").alias("kept_rows"),
            F.max("mean_kmh").alias("mean_kmh"),
            F.max(col("mean_kmh") + sigmas * col("deviation")).alias("limit_kmh"),
            F.sum("copies").alias("left"),
        )
        if band_stats.where("left < kept_rows").isEmpty():
            return band_stats.drop("left")


def _sigma_clip(
    histogram: DataFrame, band_window: WindowSpec, sigmas: float
) -> DataFrame:
    frequency = col("copies")
    residual = col("velocity_kmh") - col("mean_kmh")
    row_count = F.sum(frequency).over(band_window)
    mean = F.sum(frequency * col("velocity_kmh")).over(band_window) / row_count
    variance = F.sum(frequency * residual * residual).over(band_window) / col(
        "kept_rows"
    )
    return (
        histogram.withColumns({"kept_rows": row_count, "mean_kmh": mean})
        .withColumn("deviation", sqrt(variance))
        .where(F.abs(residual) <= sigmas * _TOLERANCE_FACTOR * col("deviation"))
    )
