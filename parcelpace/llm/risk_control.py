"""Calibration of a filter's strictness, with a guaranteed bound on its false rejection rate.

The filter has a fixed sequence of levels, each rejecting everything that the previous level does.
For each stratum, the levels are tested in order on labelled rows with an exact binomial test,
stopping at the first failure. Fixed-sequence testing needs no correction across levels, and a
Bonferroni correction covers the strata. The guarantee therefore holds simultaneously for all
passing levels, and any of them may be chosen (Angelopoulos et al., "Learn then Test", 2021).
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.workers import ship_package
from parcelpace.storage.scratch import materialize

_BISECTION_STEPS = 50
_CALIBRATION_SCHEMA = (
    "stratum string, level int, n_good long, n_good_rejected long, risk_bound double"
)


@dataclass(frozen=True)
class RiskBound:
    """Limits every stratum's false rejection rate to ``false_rejection`` at this ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.9

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie in (0, 1), and confidence in (0.5, 1)"
            )

    def significance(self, strata: int) -> float:
        """Return the Bonferroni-corrected significance level for the given number of strata."""
        return (1 - self.confidence) / max(strata, 1)

    def fewest_labels(self, strata: int) -> int:
        """Return the minimum number of good rows a stratum needs to pass, given zero rejections."""
        return math.ceil(
            math.log(self.significance(strata)) / math.log1p(-self.false_rejection)
        )


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact probability of observing at most the given number of successes."""
    counts = np.arange(successes)
    log_ratios = np.log(
        (trials - counts) / (counts + 1) * probability / (1 - probability)
    )
    log_pmf = trials * math.log1p(-probability) + np.concatenate(
        [[0], np.cumsum(log_ratios)]
    )
    return float(np.exp(log_pmf).sum())


def upper_bound(successes: int, trials: int, significance: float) -> float:
    """Return the Clopper-Pearson upper confidence bound on the success probability."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        in_interval = binomial_cdf(successes, trials, middle) > significance
        low, high = (middle, high) if in_interval else (low, middle)
    return high


def choose_level(
    good_counts: np.ndarray, bad_counts: np.ndarray, risk: float, significance: float
) -> int:
    """Return the level that misclassifies the fewest labelled rows among those that pass the test.

    Ties resolve to the middle of the tied levels. Level 0 rejects nothing and needs no test.

    Args:
        good_counts, bad_counts: Row counts indexed by first rejecting level. The last entry counts
            the rows that no level rejects.
    """
    good_rejected = np.cumsum(good_counts[:-1])
    bad_rejected = np.cumsum(bad_counts[:-1])
    n_passed = 1
    while (
        n_passed < len(good_rejected)
        and binomial_cdf(good_rejected[n_passed], good_counts.sum(), risk)
        <= significance
    ):
        n_passed += 1
    errors = (good_rejected - bad_rejected)[:n_passed]
    best_levels = np.flatnonzero(errors == errors.min())
    return int(best_levels[len(best_levels) // 2])


class Calibration(NamedTuple):
    """The calibrated strictness levels.

    Attributes:
        strata: One row per ``stratum`` with its ``level``, ``n_good`` labelled rows,
            ``n_good_rejected``, and the exact upper ``risk_bound``. The null stratum pools all
            strata with too few labels.
        pooled_level: The fallback level for unlisted strata; the guarantee covers them as a group.
    """

    strata: DataFrame
    pooled_level: int


def calibrate(holdout_df: DataFrame, max_level: int, bound: RiskBound) -> Calibration:
    """Choose a level per stratum from all labelled rows; only their histogram is shuffled.

    Args:
        holdout_df: Independent rows with a string ``stratum``, a ``label`` that is 1 if good, and
            the first ``level`` that rejects them (1-based, or ``max_level + 1`` if none does).
    """
    ship_package(holdout_df.sparkSession)
    histogram_df = materialize(holdout_df.groupBy("stratum", "level", "label").count())
    sizes_df = histogram_df.groupBy("stratum").agg(
        F.sum(F.col("count") * F.col("label")).alias("size")
    )
    n_strata = sizes_df.count()
    large_strata_df = sizes_df.filter(
        F.col("size") >= bound.fewest_labels(n_strata)
    ).dropna()
    significance = bound.significance(min(large_strata_df.count() + 1, n_strata))

    def calibrate_stratum(histogram: pa.Table) -> pa.Table:
        counts = np.zeros((2, max_level + 2), np.int64)
        counts[histogram["label"], histogram["level"]] = histogram["count"]
        bad_counts, good_counts = counts
        level = choose_level(
            good_counts, bad_counts, bound.false_rejection, significance
        )
        n_good_rejected = good_counts[: level + 1].sum()
        return pa.table(
            {
                "stratum": histogram["stratum"][:1],
                "level": pa.array([level], pa.int32()),
                "n_good": [good_counts.sum()],
                "n_good_rejected": [n_good_rejected],
                "risk_bound": [
                    (
                        upper_bound(n_good_rejected, good_counts.sum(), significance)
                        if level
                        else 0.0
                    )
                ],
            }
        )

    effective_stratum = F.when(F.isnotnull("size"), F.col("stratum")).alias("stratum")
    grouped = histogram_df.join(large_strata_df, "stratum", "left").groupBy(
        effective_stratum, "level", "label"
    )
    pooled_df = grouped.agg(F.sum("count").alias("count"))
    levels_df = materialize(
        pooled_df.groupBy("stratum").applyInArrow(
            calibrate_stratum, _CALIBRATION_SCHEMA
        )
    )
    pooled_row = levels_df.filter(F.isnull("stratum")).first()
    return Calibration(levels_df, pooled_row.level if pooled_row else 0)
