"""Training data for the duration model, built from the service history."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.functions.draws import uniform
from parcelpace.operators.concurrency import run_concurrently
from parcelpace.operators.frames import join_group_summary, sums
from parcelpace.operators.quantiles import (
    add_group_iqr_bounds,
    compute_exact_quantiles,
    is_within_iqr_bounds,
)
from parcelpace.plans.deliveries import compute_container_counts
from parcelpace.plans.histories import drop_split_days, build_service_rounds
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source, open_sources
from parcelpace.storage.scratch import materialize

AREA_DAY_KEY = ("date", "area")
CATEGORICAL_COLUMNS = ("area", "day")
FEATURE_COLUMNS = ("area_code", "day_code", "deliveries")
LABEL_COLUMN = "deliveries_seconds"
HOLDOUT_FRACTION = 0.2


class ColumnNames(NamedTuple):
    """The caller's names for the columns used by the duration model."""

    volume: str = "deliveries"
    time: str = LABEL_COLUMN
    date: str = "date"
    area: str = "area"
    weekday: str = "day"

    def inputs(self) -> list[Column]:
        """Return the columns required for prediction, aliased to the library's names."""
        column_mapping = {
            "area": self.area,
            "day": self.weekday,
            "deliveries": self.volume,
        }
        return [
            F.col(source_name).alias(target_name)
            for target_name, source_name in column_mapping.items()
        ]

    def examples(self) -> list[Column]:
        """Return the columns required for training, aliased to the library's names."""
        return [
            F.col(self.date).alias("date"),
            *self.inputs(),
            F.col(self.time).alias(LABEL_COLUMN),
        ]


DEFAULT_COLUMN_NAMES = ColumnNames()


def roll_up(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a service history by date and area, excluding split driver-days."""
    return (
        drop_split_days(history, by)
        .groupBy(*by, *AREA_DAY_KEY, "day")
        .agg(*sums("deliveries", LABEL_COLUMN), F.count("*").alias("drivers"))
    )


def _build_violation(
    reason: str, value: Column, lower_bound: Column, upper_bound: Column
) -> Column:
    return F.struct(F.lit(reason), value, lower_bound, upper_bound).cast(
        "struct<reason: string, value: double, lower_bound: double, upper_bound: double>"
    )


def validate_training_rows(
    rollup: DataFrame, settings: Settings = DEFAULT_SETTINGS, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``flaw`` column with each area-day's first failed validation rule, or null.

    The rules are the volume threshold, IQR bounds on seconds per parcel and IQR bounds on total
    seconds. Bounds are computed across all areas from the rows that passed the preceding rules.
    ``rollup`` is read several times and should be materialized.
    """
    deliveries = F.col("deliveries")
    seconds = F.col(LABEL_COLUMN)
    violation = F.col("flaw")
    threshold = F.lit(settings.volume_threshold)
    low_volume = _build_violation("low_volume", deliveries, threshold, F.lit(None))
    validated_df = rollup.withColumn(
        "flaw", F.when(deliveries <= threshold, low_volume)
    )
    outlier_metrics = {
        "unit_time": F.try_divide(seconds, deliveries),
        "total_time": seconds,
    }
    for reason, value in outlier_metrics.items():
        outlier = _build_violation(
            reason, value, F.col("lower_bound"), F.col("upper_bound")
        )
        validated_df = add_group_iqr_bounds(
            validated_df, F.when(violation.isNull(), value), by
        ).select(
            *rollup.columns,
            F.coalesce(violation, F.when(~is_within_iqr_bounds(value), outlier)).alias(
                "flaw"
            ),
        )
    return validated_df


def fit_string_indexer(rollup: DataFrame) -> StringIndexerModel:
    """Fit an indexer on areas and weekdays in code point order; it drops rows with unseen labels.

    The label sets stay small at any data volume, since there are never more areas than sectors.
    """
    return StringIndexer(
        inputCols=list(CATEGORICAL_COLUMNS),
        outputCols=[f"{name}_code" for name in CATEGORICAL_COLUMNS],
        stringOrderType="alphabetAsc",
        handleInvalid="skip",
    ).fit(rollup)


def encode(df: DataFrame, indexer: StringIndexerModel) -> DataFrame:
    """Add ``area_code`` and ``day_code`` as integers, with their categorical metadata removed."""
    code_columns = [
        F.col(name).cast("int").alias(name, metadata={})
        for name in indexer.getOutputCols()
    ]
    return indexer.transform(df).select(*df.columns, *code_columns)


def _validate_and_encode(
    rollup: DataFrame, settings: Settings
) -> tuple[DataFrame, StringIndexerModel]:
    rollup = materialize(rollup)
    validated_df, indexer = run_concurrently(
        rollup.sparkSession,
        lambda: validate_training_rows(rollup, settings),
        lambda: fit_string_indexer(rollup),
    )
    return encode(validated_df, indexer), indexer


def training_rows(
    rollup: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, StringIndexerModel]:
    """Return the encoded area-days that pass validation, and the fitted indexer.

    The indexer is fitted on all area-days so that low-volume areas can still be scored.
    """
    encoded_df, indexer = _validate_and_encode(rollup, settings)
    valid_df = encoded_df.filter("flaw IS NULL").select(
        *AREA_DAY_KEY, "day", *FEATURE_COLUMNS, LABEL_COLUMN
    )
    return valid_df, indexer


def mark_holdout(
    df: DataFrame, seed: int, key: Sequence[str] = AREA_DAY_KEY
) -> DataFrame:
    """Flag 20% of the rows, rounded up, as ``held_out``, based on ``seed`` and a unique ``key``.

    Rows whose random value is at or below the 20% quantile are flagged, which gives an exact count
    when the values are distinct.
    """
    random_value = uniform(seed, "holdout", *key)
    cutoff_df = compute_exact_quantiles(df, random_value, {"cut": HOLDOUT_FRACTION})
    return join_group_summary(df, cutoff_df).select(
        *df.columns, (random_value <= F.col("cut")).alias("held_out")
    )


def area_day_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return total parcels and driver seconds per area and date, excluding split driver-days."""
    container_counts = compute_container_counts(open_sources(spark, source), settings)
    return roll_up(build_service_rounds(container_counts, settings))


def training_set(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the training rows: area-day totals above the volume threshold that pass both IQR checks."""
    training_df, _ = training_rows(area_day_rollup(spark, source, settings), settings)
    return training_df


def area_day_outliers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the area-days excluded from training, with the first failed rule and its bounds."""
    validated_df = validate_training_rows(
        materialize(area_day_rollup(spark, source, settings)), settings
    )
    return validated_df.filter("flaw IS NOT NULL").select(*AREA_DAY_KEY, "flaw.*")


def category_codes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the area and weekday encodings, with row counts per category before and after validation.

    A category with no training rows is still scored, although the model was never trained on it.
    """
    encoded_df, _ = _validate_and_encode(
        area_day_rollup(spark, source, settings), settings
    )
    category_structs = [
        F.expr(
            f"named_struct('feature', '{name}', 'value', {name}, 'code', {name}_code)"
        )
        for name in CATEGORICAL_COLUMNS
    ]
    return (
        encoded_df.select(
            F.inline(F.array(*category_structs)), F.isnull("flaw").alias("trained")
        )
        .groupBy("feature", "value", "code")
        .agg(
            F.count("*").alias("rollup_rows"),
            F.count_if("trained").alias("training_rows"),
        )
    )


def holdout_split(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the training rows with a deterministic 80/20 train/holdout split."""
    validated_df = validate_training_rows(
        materialize(area_day_rollup(spark, source, settings)), settings
    )
    valid_df = validated_df.filter("flaw IS NULL").select(
        *AREA_DAY_KEY, "deliveries", LABEL_COLUMN
    )
    return mark_holdout(valid_df, settings.model.seed)
