"""Run time and business rule configuration for a planning run."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Any

from parcelpace.functions.clock import LOCAL_OFFSET, WEEKDAYS, local_to_utc


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for training the duration model.

    Attributes:
        learning_rate: Weight of each boosted tree.
        max_trees: Maximum number of boosted trees.
        patience: Stop early after this many consecutive trees with no drop in hold-out error.
        max_leaves: Maximum leaves per boosted tree; the greatest depth within this limit is used.
        min_leaf_rows: Minimum number of rows per leaf of a boosted tree.
        row_share: Fraction of rows sampled for each boosted tree.
        column_share: Fraction of features, rounded up, considered at each split of a boosted tree.
        min_gain: Minimum reduction in gradient variance required to split a node.
        max_bins: Maximum number of bins used to discretize a feature.
        forest_trees: Number of trees in the alternative model, a random forest.
        forest_depth: Maximum depth of a forest tree. Defaults to Spark's upper limit.
        forest_leaf_rows: Minimum number of rows per leaf of a forest tree.
        seed: Random seed for the hold-out split and all other random operations.
    """

    learning_rate: float = 0.03
    max_trees: int = 3000
    patience: int = 100
    max_leaves: int = 63
    min_leaf_rows: int = 10
    row_share: float = 1.0
    column_share: float = 1.0
    min_gain: float = 0.0
    max_bins: int = 255
    forest_trees: int = 100
    forest_depth: int = 30
    forest_leaf_rows: int = 1
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.max_trees, self.patience, self.max_leaves, self.min_leaf_rows) < 1:
            raise ValueError(
                "max_trees, patience, max_leaves and min_leaf_rows must be positive"
            )
        if not (0 < self.row_share <= 1 and 0 < self.column_share <= 1):
            raise ValueError("row_share and column_share must be above 0 and at most 1")


@dataclass(frozen=True)
class Settings:
    """Configuration for a run, covering every input except the tables.

    No job reads the wall clock: every date derives from ``run_time``, so a run can be repeated.
    Scheduled runs must set it; the default is fixed to keep ad hoc calls reproducible.

    Attributes:
        run_time: Timestamp of the run. A naive datetime is treated as UTC.
        history_days: Lookback window for the histories, in days before the run date.
        open_days: Undelivered parcels older than this many days are excluded from tonight's plan.
        min_round_deliveries: Minimum round size for a meaningful measure of an area's pace.
        overload_deliveries: Rounds with at least this many deliveries count as overloaded.
        max_seconds_per_delivery: Rounds slower than this are treated as scanning errors.
        volume_threshold: An area-day must exceed this many deliveries to be used for training.
        house_drivers: IDs of accounts shared by multiple drivers.
        unplanned_shops: IDs of shops whose parcels are excluded from planning.
        blue_ignores_underscores: Dispatch area names omit underscores, so by default a BLUE shift
            doesn't match an area that has one. Set this to exclude those areas from planning too.
    """

    run_time: datetime = datetime(2024, 6, 14, 3, 10)
    history_days: int = 90
    open_days: int = 3
    min_round_deliveries: int = 15
    overload_deliveries: int = 70
    max_seconds_per_delivery: int = 1200
    volume_threshold: int = 50
    house_drivers: tuple[int, ...] = (464,)
    unplanned_shops: tuple[int, ...] = (1, 3)
    blue_ignores_underscores: bool = False
    model: ModelSettings = ModelSettings()

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            object.__setattr__(
                self, "run_time", self.run_time.astimezone(UTC).replace(tzinfo=None)
            )

    @classmethod
    def from_rules(cls, run_time: datetime, overrides: Mapping[str, Any]) -> "Settings":
        """Build settings from parsed config overrides, where ``model`` is a nested table."""
        values = {
            name: tuple(v) if isinstance(v, list) else v
            for name, v in overrides.items()
        }
        return cls(
            run_time, **{**values, "model": ModelSettings(**overrides.get("model", {}))}
        )

    @property
    def run_name(self) -> str:
        """The run time formatted for use in a directory name."""
        return f"{self.run_time:%Y%m%dT%H%M%S}"

    @property
    def run_date(self) -> date:
        """The local date of the run, which is also the last date of the history window."""
        return (self.run_time + LOCAL_OFFSET).date()

    @property
    def run_day(self) -> str:
        """The lower-case weekday of the run date."""
        return WEEKDAYS[self.run_date.weekday()]

    @property
    def history_start(self) -> date:
        """The first date of the history window."""
        return self.run_date - timedelta(days=self.history_days)

    @property
    def previous_load_time(self) -> datetime:
        """Last load time of the weekly merged tables, in UTC: 21:00 local a week before the run."""
        return local_to_utc(self.run_date - timedelta(weeks=1), timedelta(hours=21))


DEFAULT_SETTINGS = Settings()
