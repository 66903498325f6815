"""Predict at departure time the probability that a parcel misses same-day delivery."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions import clock
from parcelpace.models.layout import repartition_for_training
from parcelpace.operators.concurrency import map_concurrently
from parcelpace.operators.frames import join_group_summary
from parcelpace.plans.parcels import (
    get_container_drivers,
    get_departed_parcels,
    get_named_areas,
)
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, open_sources
from parcelpace.storage.scratch import materialize

# Parcels sharing this key have identical features and are aggregated into one row (a cell).
CELL_KEY = ("date", "user_id", "area", "departure_slot")
DEPARTURE_SLOT = timedelta(minutes=10)
# Prior strength: at this many parcels, an area's or driver's rate and the overall rate weigh equally.
PRIOR_PARCELS = 300

_GROUPINGS = {
    "area": ["area"],
    "area_day": ["area", "date"],
    "driver": ["user_id"],
    "driver_day": ["user_id", "date"],
}


def _smoothed_log_odds(grouping: str, overall_rate: float) -> Column:
    """Return an area's or driver's smoothed late log-odds, excluding the row's date to avoid leakage."""
    late_count = F.col(f"{grouping}_late") - F.col(f"{grouping}_day_late")
    labeled_count = F.col(f"{grouping}_known") - F.col(f"{grouping}_day_known")
    rate = (late_count + PRIOR_PARCELS * overall_rate) / (labeled_count + PRIOR_PARCELS)
    return F.log(rate / (1 - rate))


def _with_totals(cells: DataFrame) -> DataFrame:
    """Join the overall and per-date counts for each cell's area and driver."""

    def compute_totals(grouping: str) -> DataFrame:
        agg_exprs = [
            F.sum(column).alias(f"{grouping}_{column}")
            for column in ("parcels", "known", "late")
        ]
        return materialize(cells.groupBy(*_GROUPINGS[grouping]).agg(*agg_exprs))

    totals_dfs = map_concurrently(cells.sparkSession, compute_totals, _GROUPINGS)
    joined_df = cells
    for join_keys, totals_df in zip(_GROUPINGS.values(), totals_dfs):
        joined_df = joined_df.join(totals_df, join_keys)
    return joined_df


def _with_features(cells: DataFrame, overall_rate: float) -> DataFrame:
    features = F.array(
        F.col("departure_slot"),
        F.pow("departure_slot", 2),
        F.log("driver_day_parcels"),
        _smoothed_log_odds("area", overall_rate),
        _smoothed_log_odds("driver", overall_rate),
        *((F.weekday("date") == weekday).cast("double") for weekday in range(1, 7)),
    )
    return _with_totals(cells).select(
        *cells.columns, array_to_vector(features).alias("features")
    )


def _predict_cell_risks(counts: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``risk`` per cell, training only on outcomes before ``cutoff``."""
    is_before_cutoff = F.col("date") < cutoff
    labeled_parcels = F.when(is_before_cutoff, F.col("parcels")).otherwise(0)
    cells = materialize(
        counts.groupBy(*CELL_KEY).agg(
            F.sum("parcels").alias("parcels"),
            F.sum(labeled_parcels).alias("known"),
            F.sum(labeled_parcels * F.col("late").cast("int")).alias("late"),
        )
    )
    cell_count, labeled_count, late_count = (
        cells.agg(F.count("*"), F.sum("known"), F.sum("late")).fillna(0).first()
    )
    overall_rate = (late_count + 1) / (labeled_count + 2)
    if late_count in (0, labeled_count):
        return cells.select(*CELL_KEY, F.lit(overall_rate).alias("risk"))

    cells = materialize(_with_features(cells, overall_rate))
    train_df = repartition_for_training(
        cells.filter(is_before_cutoff), cell_count, CELL_KEY
    ).selectExpr("features", "stack(2, 1D, late, 0D, known - late) AS (label, weight)")
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
    scored_df = estimator.fit(train_df.filter("weight > 0")).transform(
        cells.filter(~is_before_cutoff)
    )
    return scored_df.select(
        *CELL_KEY, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def late_parcel_risk(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    scored_days: int = 14,
) -> DataFrame:
    """Return each recent parcel's predicted probability of being late and its actual outcome.

    Fits a logistic regression on departure time, driver load, weekday and the historical late rates
    of the area and driver. Training uses only dates before the last ``scored_days``, so the labels
    of scored parcels never leak into the model.
    """
    sources = open_sources(spark, source)
    cutoff = settings.run_date - scored_days * clock.DAY
    slot = F.floor(
        clock.micros_since("departed_at") / (DEPARTURE_SLOT // clock.MICROSECOND)
    )
    # Only scored parcels keep their ID, so earlier ones are aggregated in the first groupBy.
    scored_id = F.when(F.col("date") >= cutoff, F.col("parcel_id"))
    counts = materialize(
        get_departed_parcels(sources)
        .filter(F.col("date") < settings.run_date)
        .join(get_named_areas(sources), "sector_id")
        .withColumns(
            {"parcel_id": scored_id, "departure_slot": slot, "late": ~F.col("same_day")}
        )
        .groupBy("parcel_id", "date", "container_id", "area", "departure_slot", "late")
        .agg(F.count("*").alias("parcels"))
        .join(get_container_drivers(sources), "container_id")
    )
    scored_df = join_group_summary(
        counts.filter("parcel_id IS NOT NULL"),
        _predict_cell_risks(counts, cutoff),
        CELL_KEY,
    )
    return scored_df.select("parcel_id", "date", "late", "risk")
