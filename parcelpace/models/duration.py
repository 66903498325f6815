"""The model that predicts an area's total delivery seconds from area, weekday and volume."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.errors import EmptyTrainingSetError
from parcelpace.models.boosting import boost
from parcelpace.models.layout import (
    repartition_for_training,
    partition_for_parallel_fits,
)
from parcelpace.operators.concurrency import map_concurrently, run_concurrently
from parcelpace.operators.frames import create_summary_df
from parcelpace.plans import training
from parcelpace.plans.demand import open_volume, count_volume_by_area
from parcelpace.plans.training import (
    AREA_DAY_KEY,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    DEFAULT_COLUMN_NAMES,
    ColumnNames,
)
from parcelpace.settings import DEFAULT_SETTINGS, ModelSettings, Settings
from parcelpace.sources.tables import Source
from parcelpace.storage.scratch import materialize

log = logging.getLogger(__name__)

PREDICTION = "predicted_seconds"
_HISTOGRAM_MB_PER_TASK = 64

# Takes the training and holdout DataFrames, each with ``features`` and ``label`` columns.
Learner = Callable[[DataFrame, DataFrame, ModelSettings], Model]


def grow_forest(
    fitted: DataFrame, held_out: DataFrame, settings: ModelSettings
) -> Model:
    """Train a random forest as an alternative to boosting. ``held_out`` is unused.

    Labels are centered on their median. On very small datasets, a tree with an empty bootstrap
    sample therefore predicts the median and can't pull a prediction outside the label range.

    Each task sends a histogram per tree node, and a fully grown tree has about as many nodes as
    rows. The forest is therefore split into small subforests that are trained concurrently.
    """
    median = fitted.agg(F.percentile_approx("label", 0.5)).first()[0]
    centered_df, parallelism = partition_for_parallel_fits(
        fitted.withColumn("label", F.col("label") - median)
    )
    tree_ids = range(settings.forest_trees)
    tree_counts = [
        len(tree_ids[subforest_id::parallelism])
        for subforest_id in tree_ids[:parallelism]
    ]

    def fit_subforest(subforest_id: int) -> Model:
        return RandomForestRegressor(
            predictionCol=f"deviation_{subforest_id}",
            numTrees=tree_counts[subforest_id],
            maxDepth=settings.forest_depth,
            minInstancesPerNode=settings.forest_leaf_rows,
            maxBins=settings.max_bins,
            featureSubsetStrategy="all",
            # Spark adds the partition index to the seed, and bootstrap seeds must not overlap.
            seed=settings.seed + subforest_id * centered_df.rdd.getNumPartitions(),
            # Without this, every iteration sends the partially built trees to every task.
            cacheNodeIds=True,
            maxMemoryInMB=_HISTOGRAM_MB_PER_TASK,
        ).fit(centered_df)

    subforests = map_concurrently(
        fitted.sparkSession, fit_subforest, range(len(tree_counts))
    )
    mean_expr = " + ".join(
        f"deviation_{n} * ({size} / {len(tree_ids)})"
        for n, size in enumerate(tree_counts)
    )
    prediction_sql = (
        f"SELECT *, {mean_expr} + double('{median}') AS prediction FROM __THIS__"
    )
    return PipelineModel([*subforests, SQLTransformer(statement=prediction_sql)])


def _assemble_features(encoded_df: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(encoded_df)


def examples(
    encoded_df: DataFrame, row_count: int, key_cols: Sequence[str] = AREA_DAY_KEY
) -> DataFrame:
    """Repartition ``row_count`` encoded rows and return a learner's ``features`` and ``label``."""
    features_df = _assemble_features(
        repartition_for_training(encoded_df, row_count, key_cols)
    )
    return features_df.select(
        "features", F.col(LABEL_COLUMN).cast("double").alias("label")
    )


def squared_error() -> Column:
    """Return the squared error of a scored training row."""
    return F.pow(F.col(PREDICTION) - F.col(LABEL_COLUMN), 2)


@dataclass(frozen=True)
class DurationModel:
    """A fitted regressor and the area and weekday string indexer it was trained with."""

    dictionaries: StringIndexerModel
    regressor: Model

    def __post_init__(self) -> None:
        if not isinstance(self.dictionaries, StringIndexerModel):
            raise ValueError("The area and weekday dictionaries aren't fitted")
        if not isinstance(self.regressor, Model):
            raise ValueError("The regressor isn't fitted")

    def predict_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to rows whose area and weekday are already encoded."""
        scored_df = self.regressor.transform(_assemble_features(encoded_df))
        return scored_df.select(
            *encoded_df.columns, F.col("prediction").alias(PREDICTION)
        )

    def predict(
        self, df: DataFrame, names: ColumnNames = DEFAULT_COLUMN_NAMES
    ) -> DataFrame:
        """Add ``predicted_seconds``, dropping rows with an unseen area or weekday."""
        input_df = df.select(F.struct("*").alias("given"), *names.inputs())
        encoded_df = training.encode(input_df, self.dictionaries)
        return self.predict_encoded(encoded_df).select("given.*", PREDICTION)

    def score(
        self, volume_df: DataFrame, names: ColumnNames = DEFAULT_COLUMN_NAMES
    ) -> DataFrame:
        """Add predicted total and per-parcel seconds, dropping unseen areas and weekdays."""
        total_seconds = F.col(PREDICTION)
        return self.predict(volume_df, names).select(
            *volume_df.columns,
            total_seconds.alias("predicted_deliveries_time"),
            F.try_divide(total_seconds, names.volume).alias(
                "predicted_time_per_delivery"
            ),
        )

    def save(self, path: str) -> None:
        """Save the indexer and regressor as one pipeline. ``path`` must not already exist."""
        PipelineModel([self.dictionaries, self.regressor]).save(path)

    @classmethod
    def load(cls, path: str) -> "DurationModel":
        return cls(*PipelineModel.load(path).stages)


class Metrics(NamedTuple):
    """Holdout evaluation metrics. The baseline predicts the training split's mean label."""

    training_rows: int
    fit_rows: int
    holdout_rows: int
    rmse: float
    r2: float | None
    baseline_rmse: float

    def to_frame(self, spark: SparkSession) -> DataFrame:
        count_fields = "training_rows bigint, fit_rows bigint, holdout_rows bigint"
        error_fields = "rmse double, r2 double, baseline_rmse double"
        return create_summary_df(spark, [self], f"{count_fields}, {error_fields}")


class FitResult(NamedTuple):
    """A model, its materialized training rows with their ``held_out`` flag, and its metrics."""

    model: DurationModel
    rows: DataFrame
    metrics: Metrics


def _compute_metrics(scored_df: DataFrame) -> Metrics:
    split_stats = scored_df.groupBy("held_out").agg(
        F.count("*").alias("size"),
        F.avg(LABEL_COLUMN).alias("mean"),
        F.var_pop(LABEL_COLUMN).alias("variance"),
        F.avg(squared_error()).alias("mse"),
    )
    train_stats, holdout_stats = sorted(split_stats.collect())
    return Metrics(
        training_rows=train_stats.size + holdout_stats.size,
        fit_rows=train_stats.size,
        holdout_rows=holdout_stats.size,
        rmse=math.sqrt(holdout_stats.mse),
        r2=(
            1 - holdout_stats.mse / holdout_stats.variance
            if holdout_stats.variance
            else None
        ),
        baseline_rmse=math.sqrt(
            holdout_stats.variance + (holdout_stats.mean - train_stats.mean) ** 2
        ),
    )


def _fit(
    df: DataFrame,
    indexer: StringIndexerModel,
    key_cols: Sequence[str],
    settings: ModelSettings,
    learner: Learner,
) -> FitResult:
    df = materialize(training.mark_holdout(df, settings.seed, key_cols))
    split_counts = dict(df.groupBy("held_out").count().collect())
    if False not in split_counts:
        raise EmptyTrainingSetError(
            f"No row is left to fit: {sum(split_counts.values())} rows remain after cleaning,"
            " and 2 are needed"
        )
    train_df = examples(df.filter("NOT held_out"), split_counts[False], key_cols)
    holdout_df = examples(df.filter("held_out"), split_counts[True], key_cols)
    model = DurationModel(indexer, learner(train_df, holdout_df, settings))
    metrics = _compute_metrics(model.predict_encoded(df))
    log.info(
        "Trained the duration model: hold-out RMSE %.3f, R2 %s",
        metrics.rmse,
        metrics.r2,
    )
    return FitResult(model, df, metrics)


def train(
    rollup_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    learner: Learner = boost,
    names: ColumnNames = DEFAULT_COLUMN_NAMES,
) -> FitResult:
    """Filter and encode area-day totals, then fit and evaluate on an 80/20 train/holdout split.

    Raises:
        EmptyTrainingSetError: If the volume threshold and outlier filters leave no rows to fit.
    """
    encoded_df, indexer = training.training_rows(
        rollup_df.select(*names.examples()), settings
    )
    return _fit(encoded_df, indexer, AREA_DAY_KEY, settings.model, learner)


def train_unfiltered(
    df: DataFrame,
    key_cols: Sequence[str],
    settings: ModelSettings,
    learner: Learner = boost,
    names: ColumnNames = DEFAULT_COLUMN_NAMES,
) -> FitResult:
    """Like ``train``, for any materialized DataFrame, dropping only rows missing a ``names`` value.

    Args:
        key_cols: Columns that uniquely identify a row of ``df``.
    """
    valid_df = df.dropna(subset=list(names)).select(
        F.struct(*key_cols).alias("key"), *names.examples()
    )
    indexer = training.fit_string_indexer(valid_df)
    return _fit(training.encode(valid_df, indexer), indexer, ["key"], settings, learner)


def fit_duration_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    learner: Learner = boost,
) -> FitResult:
    """Train the duration model from the source tables."""
    return train(training.area_day_rollup(spark, source, settings), settings, learner)


def _fitted_values(fit_result: FitResult) -> DataFrame:
    scored_df = fit_result.model.predict_encoded(fit_result.rows)
    return scored_df.select(
        *AREA_DAY_KEY, "day", "deliveries", LABEL_COLUMN, "held_out", PREDICTION
    )


def duration_model_fit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the boosted duration model, and return its prediction for every training row."""
    return _fitted_values(fit_duration_model(spark, source, settings))


def duration_forest_fit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the random forest alternative, and return its prediction for every training row."""
    return _fitted_values(fit_duration_model(spark, source, settings, grow_forest))


def duration_model_metrics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the duration model's holdout metrics and the RMSE of a mean baseline."""
    return fit_duration_model(spark, source, settings).metrics.to_frame(spark)


def score_open_volume(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict total and per-parcel seconds for tonight's open parcel volume in each area."""
    fit_result, volume_df = run_concurrently(
        spark,
        lambda: fit_duration_model(spark, source, settings),
        lambda: materialize(count_volume_by_area(open_volume(spark, source, settings))),
    )
    return fit_result.model.score(volume_df)
