"""Typical delivery time available to a driver per evening, in seconds.

All calculations use a histogram of driver-days with one-second bins. An evening has 25,200 seconds,
so the memory needed for an area's quantiles is bounded regardless of its number of drivers.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpace.operators.frames import sums, union_all
from parcelpace.operators.quantiles import (
    QUARTILES,
    is_within_iqr_bounds,
    add_iqr_bounds,
)
from parcelpace.plans.deliveries import compute_container_counts
from parcelpace.plans.histories import build_available_time_rounds, drop_split_days
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, open_sources
from parcelpace.storage.scratch import materialize

AVAILABLE_TIME_COLUMN = "available_delivery_time"


def _load_available_time_history(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    return build_available_time_rounds(
        compute_container_counts(open_sources(spark, source), settings), settings
    )


def _build_histogram(unsplit_days: DataFrame, by: Sequence[str]) -> DataFrame:
    return unsplit_days.groupBy(*by, AVAILABLE_TIME_COLUMN).agg(
        F.count("*").alias("driver_days")
    )


def _weighted_quantile(
    probability: float, seconds: Column | str = AVAILABLE_TIME_COLUMN
) -> Column:
    return F.percentile(seconds, probability, F.col("driver_days"))


def _add_area_iqr_bounds(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    area_window = Window.partitionBy(*by, "area")
    quartiles = {
        name: _weighted_quantile(p).over(area_window) for name, p in QUARTILES.items()
    }
    return add_iqr_bounds(histogram.withColumns(quartiles))


def compute_median_available_time(
    history: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the median available time per area and weekday.

    Split driver-days are dropped first, then outliers, using each area's IQR across all weekdays.
    """
    histogram = _build_histogram(drop_split_days(history, by), [*by, "area", "day"])
    inliers = _add_area_iqr_bounds(histogram, by).filter(
        is_within_iqr_bounds(AVAILABLE_TIME_COLUMN)
    )
    return inliers.groupBy(*by, "area", "day").agg(
        _weighted_quantile(0.5).alias(AVAILABLE_TIME_COLUMN)
    )


def remove_outliers_iteratively(unsplit_days: DataFrame) -> DataFrame:
    """Apply the IQR filter to each area's available times until convergence and summarize the rest.

    The remaining values always form a contiguous range, so an iteration only needs each area's
    current range. Converged areas are excluded from later iterations.
    """
    histogram = materialize(_build_histogram(unsplit_days, ["area"]))
    agg_exprs = [
        F.sum("driver_days").alias("kept"),
        F.min(AVAILABLE_TIME_COLUMN).alias("min_kept"),
        F.max(AVAILABLE_TIME_COLUMN).alias("max_kept"),
        *(
            _weighted_quantile(p).alias(name)
            for name, p in {**QUARTILES, "median_kept": 0.5}.items()
        ),
    ]
    has_converged = is_within_iqr_bounds("min_kept") & is_within_iqr_bounds("max_kept")
    next_bounds = [
        F.greatest("lower_bound", "min_kept").alias("lower_bound"),
        F.least("upper_bound", "max_kept").alias("upper_bound"),
    ]
    remaining_df, converged_dfs = histogram, []
    for iteration in count():
        summary_df = materialize(
            add_iqr_bounds(remaining_df.groupBy("area").agg(*agg_exprs))
        )
        converged_dfs.append(
            summary_df.filter(has_converged).withColumn("passes", F.lit(iteration))
        )
        active_ranges = summary_df.filter(~has_converged).select("area", *next_bounds)
        if active_ranges.isEmpty():
            break
        remaining_df = histogram.join(active_ranges, "area").filter(
            is_within_iqr_bounds(AVAILABLE_TIME_COLUMN)
        )

    area_totals = histogram.groupBy("area").agg(*sums("driver_days"))
    return area_totals.join(union_all(converged_dfs), "area").select(
        "area", "driver_days", "kept", "passes", "min_kept", "median_kept", "max_kept"
    )


def median_available_time(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return median available seconds per area and weekday, excluding split days and outliers."""
    return compute_median_available_time(
        _load_available_time_history(spark, source, settings)
    )


def available_time_fences(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return available-time quartiles, IQR bounds, outlier counts and inlier statistics per area."""
    histogram = _build_histogram(
        drop_split_days(_load_available_time_history(spark, source, settings)), ["area"]
    )
    seconds = F.col(AVAILABLE_TIME_COLUMN)
    driver_days = F.col("driver_days")
    is_inlier = is_within_iqr_bounds(AVAILABLE_TIME_COLUMN)
    inlier_seconds = F.when(is_inlier, seconds)

    def count_days_if(condition: Column) -> Column:
        return F.sum(F.when(condition, driver_days).otherwise(0))

    iqr_cols = ["q1", "q3", "lower_bound", "upper_bound"]
    return (
        _add_area_iqr_bounds(histogram)
        .groupBy("area", *iqr_cols)
        .agg(
            *sums("driver_days"),
            count_days_if(seconds < F.col("lower_bound")).alias("too_low"),
            count_days_if(seconds > F.col("upper_bound")).alias("too_high"),
            F.try_divide(
                F.sum(inlier_seconds * driver_days), count_days_if(is_inlier)
            ).alias("kept_mean"),
            _weighted_quantile(0.5, inlier_seconds).alias("kept_median"),
        )
        .select(
            "area",
            "driver_days",
            *iqr_cols,
            "too_low",
            "too_high",
            "kept_mean",
            "kept_median",
        )
    )


def converged_outlier_trim(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each area's available times after iterative IQR filtering converges.

    Extreme outliers widen the bounds and mask milder ones; ``passes`` shows where that happens.
    """
    return remove_outliers_iteratively(
        drop_split_days(_load_available_time_history(spark, source, settings))
    )
