"""Predicted durations and dispatch time budgets for individual delivery rounds."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.errors import EmptyTrainingSetError
from parcelpace.functions import clock
from parcelpace.models.duration import PREDICTION, DurationModel, train_unfiltered
from parcelpace.operators.quantiles import compute_exact_quantiles
from parcelpace.plans.deliveries import compute_container_counts
from parcelpace.plans.histories import drop_split_days, build_service_rounds
from parcelpace.plans.training import LABEL_COLUMN, DEFAULT_COLUMN_NAMES, ColumnNames
from parcelpace.settings import DEFAULT_SETTINGS, ModelSettings, Settings
from parcelpace.sources.tables import Source, open_sources
from parcelpace.storage.scratch import materialize

BUDGET = "budget_seconds"
# Column names used by dispatch, and hyperparameter overrides for per-round models.
ROUND_NAMES = ColumnNames(
    volume="parcels",
    time="round_seconds",
    date="shift_date",
    area="zone",
    weekday="weekday",
)
ROUND_OVERRIDES = {
    "learning_rate": 0.1,
    "row_share": 0.9,
    "column_share": 0.9,
    "min_gain": 0.0,
}


@dataclass(frozen=True)
class TimeBudget:
    """A duration model and the relative safety margin added to its predictions."""

    model: DurationModel
    margin: float

    @classmethod
    def fit(
        cls,
        rounds: DataFrame,
        key_cols: Sequence[str],
        settings: ModelSettings,
        names: ColumnNames = DEFAULT_COLUMN_NAMES,
        coverage: float = 0.9,
    ) -> "TimeBudget":
        """Train on materialized rounds and calibrate the margin on the holdout set.

        Args:
            key_cols: Columns that uniquely identify a round.
            coverage: Target fraction of rounds that finish within budget.

        Raises:
            EmptyTrainingSetError: If there are fewer than two rounds.
        """
        fit_result = train_unfiltered(rounds, key_cols, settings, names=names)
        holdout_df = materialize(
            fit_result.model.predict_encoded(fit_result.rows.filter("held_out"))
        )
        relative_error = F.try_divide(
            F.col(LABEL_COLUMN) - F.col(PREDICTION), F.abs(PREDICTION)
        )
        margin = (
            compute_exact_quantiles(holdout_df, relative_error, {"margin": coverage})
            .first()
            .margin
        )
        return cls(fit_result.model, max(margin or 0.0, 0.0))

    def allow(
        self, rounds: DataFrame, names: ColumnNames = DEFAULT_COLUMN_NAMES
    ) -> DataFrame:
        """Add ``predicted_seconds`` and ``budget_seconds``, dropping unseen areas and weekdays."""
        budget = F.col(PREDICTION) + self.margin * F.abs(PREDICTION)
        return self.model.predict(rounds, names).withColumn(BUDGET, budget)


def round_time_budget(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 14,
) -> DataFrame:
    """Return predicted and budgeted seconds for recent rounds, training on earlier rounds.

    Args:
        days: Lookback from the run date, in days. Rounds on or after this cutoff are budgeted.
    """
    history = build_service_rounds(
        compute_container_counts(open_sources(spark, source), settings), settings
    )
    rounds = materialize(
        drop_split_days(history)
        .filter(F.col(LABEL_COLUMN) > 0)
        .select("date", "user_id", "area", "day", "deliveries", LABEL_COLUMN)
        .withColumnsRenamed(dict(zip(DEFAULT_COLUMN_NAMES, ROUND_NAMES)))
    )
    is_before_cutoff = F.col(ROUND_NAMES.date) < settings.run_date - days * clock.DAY
    key_cols = [ROUND_NAMES.date, "user_id"]
    model_settings = replace(settings.model, **ROUND_OVERRIDES)
    try:
        budget = TimeBudget.fit(
            rounds.filter(is_before_cutoff), key_cols, model_settings, ROUND_NAMES
        )
    except EmptyTrainingSetError:
        return rounds.limit(0).withColumns(
            dict.fromkeys([PREDICTION, BUDGET], F.lit(0.0))
        )
    return budget.allow(rounds.filter(~is_before_cutoff), ROUND_NAMES)
