"""Linear models of round duration: fixed overhead, area effects and driver effects."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.operators.frames import create_summary_df, sums
from parcelpace.plans.histories import load_positive_duration_rounds
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source
from parcelpace.storage.scratch import materialize

MIN_ROUNDS_FOR_LINE = 3
_EFFECTS_SCHEMA = "kind string, name string, rounds bigint, factor double"


def area_duration_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a least-squares line per area: round overhead (intercept) and seconds per parcel (slope).

    The estimates are null for areas with too few rounds or a constant parcel count.
    """
    regr_cols = ("deliveries_seconds", "deliveries")
    round_count = F.count("*")
    slope = F.try_divide(F.regr_sxy(*regr_cols), F.regr_sxx(*regr_cols))
    residual_sum_squares = F.greatest(
        F.regr_syy(*regr_cols) - slope * F.regr_sxy(*regr_cols), F.lit(0.0)
    )
    estimates = {
        "overhead_seconds": F.avg("deliveries_seconds") - slope * F.avg("deliveries"),
        "seconds_per_parcel": slope,
        "rmse": F.sqrt(residual_sum_squares / round_count),
    }
    can_fit = (round_count >= MIN_ROUNDS_FOR_LINE) & (
        F.min("deliveries") < F.max("deliveries")
    )
    estimate_cols = [
        F.when(can_fit, expr).alias(name) for name, expr in estimates.items()
    ]
    by_area = load_positive_duration_rounds(spark, source, settings).groupBy("area")
    return by_area.agg(round_count.alias("rounds"), *estimate_cols)


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    max_residual: float,
) -> np.ndarray:
    """Solve a positive definite system by matrix-free, Jacobi-preconditioned conjugate gradient."""
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    rho = residual @ direction
    while np.abs(residual).max() > max_residual:
        product = matvec(direction)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        rho, previous_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / previous_rho * direction
    return solution


def fit_effects(
    rounds: DataFrame, penalty: float = 10.0, tolerance: float = 1e-4
) -> DataFrame:
    """Fit log time per delivery as the mean plus area and driver effects, with a ridge ``penalty``.

    Given the area effects, each driver's effect has a closed form. Substituting it leaves one
    unknown per area, and each solver iteration is one aggregation over the drivers. Only per-area
    vectors are collected, so their length is bounded by the size of the sector table.

    Args:
        tolerance: Maximum absolute difference between any effect and its exact solution.
    """
    driver_area_stats = materialize(
        rounds.groupBy("user_id", "area").agg(
            F.count("*").alias("rounds"),
            F.sum(F.log("time_per_delivery")).alias("logs"),
        )
    )
    area_stats = sorted(
        driver_area_stats.groupBy("area").agg(*sums("rounds", "logs")).collect()
    )
    spark = rounds.sparkSession
    if not area_stats:
        return create_summary_df(spark, [], _EFFECTS_SCHEMA)
    area_names, area_rounds, area_log_sums = zip(*area_stats)
    mean = sum(area_log_sums) / sum(area_rounds)
    driver_stats = materialize(
        driver_area_stats.join(
            create_summary_df(spark, enumerate(area_names), "index int, area string"),
            "area",
        )
        .groupBy("user_id")
        .agg(
            F.sum("rounds").alias("driver_rounds"),
            F.sum(F.col("logs") - mean * F.col("rounds")).alias("excess"),
            F.collect_list(F.struct("index", "rounds")).alias("areas"),
        )
    )
    driver_weight = F.col("driver_rounds") + penalty

    def sum_area_effects(area_effects: np.ndarray) -> Column:
        effects_col = F.lit(area_effects)
        return F.aggregate(
            "areas",
            F.lit(0.0),
            lambda acc, area: acc + area["rounds"] * effects_col[area["index"]],
        )

    def sum_by_area(driver_value: Column, weight_expr: str = "rounds") -> np.ndarray:
        exploded_df = driver_stats.withColumn("value", driver_value).select(
            "value", F.inline("areas")
        )
        totals = exploded_df.groupBy("index").agg(
            F.sum(F.col("value") * F.expr(weight_expr))
        )
        return np.array([total for _, total in sorted(totals.collect())])

    area_weight = np.array(area_rounds) + penalty
    centered_log_sums = np.array(area_log_sums) - mean * np.array(area_rounds)
    area_effects = _conjugate_gradient(
        lambda vector: area_weight * vector
        - sum_by_area(sum_area_effects(vector) / driver_weight),
        target=centered_log_sums - sum_by_area(F.col("excess") / driver_weight),
        diagonal=area_weight - sum_by_area(1 / driver_weight, "rounds * rounds"),
        # Every row of the system is diagonally dominant by at least the penalty.
        max_residual=tolerance * penalty,
    )
    area_rows = [
        ("area", *row)
        for row in zip(area_names, area_rounds, np.exp(area_effects).tolist())
    ]
    driver_effects_df = driver_stats.select(
        F.lit("driver").alias("kind"),
        F.col("user_id").cast("string").alias("name"),
        F.col("driver_rounds").alias("rounds"),
        F.exp((F.col("excess") - sum_area_effects(area_effects)) / driver_weight).alias(
            "factor"
        ),
    )
    return create_summary_df(spark, area_rows, _EFFECTS_SCHEMA).unionByName(
        driver_effects_df
    )


def driver_area_effects(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate area and driver effects as multipliers of the baseline time per delivery.

    Fitting both jointly keeps an area from looking easy just because fast drivers serve it.
    """
    return fit_effects(load_positive_duration_rounds(spark, source, settings))
