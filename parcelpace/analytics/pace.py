"""Delivery pace (seconds per parcel): trends, driver rankings, drift and confidence intervals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.operators.bootstrap import bootstrap_median_interval
from parcelpace.operators.frames import join_group_summary, sums
from parcelpace.operators.ordering import add_running_totals
from parcelpace.operators.quantiles import histogram_quantile
from parcelpace.plans.histories import load_positive_duration_rounds
from parcelpace.plans.training import area_day_rollup
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source
from parcelpace.storage.scratch import materialize

PACE_COLUMN = "time_per_delivery"
TRAILING_DAYS = (7, 28)
# The Kolmogorov-Smirnov coefficient for a significance level of 5%.
DRIFT_COEFFICIENT = 1.36


def trailing_area_pace(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute trailing 7- and 28-day volume and pace per area for each date in the history window."""
    date_window = Window.partitionBy("area").orderBy("date")
    start = F.lit(settings.history_start)
    end = F.lit(settings.run_date)
    # Fill date gaps by expanding each area-day over the missing dates before the next one.
    covered_dates = F.sequence(
        F.when(F.row_number().over(date_window) == 1, start).otherwise(F.col("date")),
        F.coalesce(F.lead("date").over(date_window) - 1, end),
    )
    dense_area_days = (
        area_day_rollup(spark, source, settings)
        .withColumn("covered", covered_dates)
        .withColumn("covered", F.explode("covered"))
        .selectExpr(
            "area",
            "IF(covered = date, deliveries, 0) AS deliveries",
            "IF(covered = date, deliveries_seconds, 0) AS seconds",
            "covered AS date",
        )
    )

    def trailing_sum(col_name: str, days: int) -> Column:
        return F.sum(col_name).over(
            date_window.rowsBetween(1 - days, Window.currentRow)
        )

    volumes = [
        trailing_sum("deliveries", days).alias(f"deliveries_{days}d")
        for days in TRAILING_DAYS
    ]
    paces = [
        F.try_divide(
            trailing_sum("seconds", days), trailing_sum("deliveries", days)
        ).alias(f"pace_{days}d")
        for days in TRAILING_DAYS
    ]
    return dense_area_days.select("area", "date", "deliveries", *volumes, *paces)


def driver_pace_ranking(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each area's drivers by seconds per parcel and compare them with the area's overall pace.

    Ties share a rank. A ``relative_pace`` below 1 means the driver is faster than the area overall.
    """
    drivers = materialize(
        load_positive_duration_rounds(spark, source, settings)
        .groupBy("area", "user_id")
        .agg(F.count("*").alias("rounds"), *sums("deliveries", "deliveries_seconds"))
        .withColumn("pace", F.expr("deliveries_seconds / deliveries"))
    )
    histogram = drivers.groupBy("area", "pace").agg(
        F.count("*").alias("drivers"), *sums("deliveries", "deliveries_seconds")
    )
    sum_cols = ["drivers", "deliveries", "deliveries_seconds"]
    pace_ranks = add_running_totals(histogram, "pace", sum_cols, ["area"]).selectExpr(
        "area",
        "pace",
        "pace / (deliveries_seconds_total / deliveries_total) AS relative_pace",
        "drivers_so_far - drivers + 1 AS pace_rank",
    )
    return join_group_summary(drivers, pace_ranks, ["area", "pace"]).select(
        "area", "user_id", "rounds", "deliveries", "pace", "relative_pace", "pace_rank"
    )


def pace_drift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    recent_days: int = 28,
) -> DataFrame:
    """Detect drift between each area's recent and earlier pace distributions.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic. When ``drifted`` is true,
    the area's older history is no longer representative and biases the model.
    """
    periods = ["recent", "earlier"]
    is_recent = F.col("date") >= settings.run_date - recent_days * clock.DAY
    histogram = materialize(
        load_positive_duration_rounds(spark, source, settings)
        .groupBy("area", PACE_COLUMN)
        .agg(
            F.count_if(is_recent).alias("recent"),
            F.count_if(~is_recent).alias("earlier"),
        )
    )
    cdf_diff = F.expr(
        "abs(recent_so_far / recent_total - earlier_so_far / earlier_total)"
    )
    critical_value = DRIFT_COEFFICIENT * F.expr(
        "sqrt(1 / recent_rounds + 1 / earlier_rounds)"
    )
    return (
        add_running_totals(histogram, PACE_COLUMN, periods, ["area"])
        .filter("recent_total > 0 AND earlier_total > 0")
        .groupBy("area")
        .agg(
            *(F.sum(period).alias(f"{period}_rounds") for period in periods),
            *(
                histogram_quantile(PACE_COLUMN, period, 0.5).alias(f"{period}_median")
                for period in periods
            ),
            F.max(cdf_diff).alias("distance"),
        )
        .withColumn("drifted", F.col("distance") > critical_value)
    )


def pace_confidence_intervals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each area's median seconds per parcel with a 95% bootstrap confidence interval."""
    rounds = load_positive_duration_rounds(spark, source, settings)
    intervals = bootstrap_median_interval(
        rounds, PACE_COLUMN, ["area"], settings.model.seed
    )
    return intervals.selectExpr(
        "area",
        "size AS rounds",
        "median AS median_pace",
        "low AS low_pace",
        "high AS high_pace",
    )
