"""Exact quantiles and interquartile range (IQR) outlier bounds for groups of any size."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.operators.frames import join_group_summary

QUARTILES = {"q1": 0.25, "q3": 0.75}
IQR_MULTIPLIER = 1.5
# Each log-scale bin spans about 3% of the value, so all 64-bit values fit in 2,800 bins.
_BINS_PER_LOG_UNIT = 32
# Pad each interval by this fraction of a bin on both sides so that rounding excludes no values.
_BIN_MARGIN = 0.001


def compute_exact_quantiles(
    df: DataFrame,
    value_col: Column | str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per group with exact, linearly interpolated quantiles, ignoring nulls.

    Spark's ``percentile`` holds every distinct value of a group in one task. For groups with more
    than ``accuracy`` values, a first pass uses ``percentile_approx`` to find a narrow interval that
    must contain each quantile. Clamping values to that interval preserves the quantile, and
    ``percentile`` then holds only the distinct values inside it. ``df`` is read twice.

    Args:
        quantiles: Mapping of output column name to probability.
        by: Grouping columns, which must not contain nulls.
        also: Additional aggregates to compute in the same pass.
        accuracy: Accuracy of the first pass; its relative rank error is at most ``1 / accuracy``.
    """
    value_col = (F.col(value_col) if isinstance(value_col, str) else value_col).cast(
        "double"
    )
    # Allow 1 / accuracy for approximation error and 2 / accuracy for the interpolated neighbours.
    margin = 3 / accuracy
    bound_probabilities = [
        min(max(p + offset, 0.0), 1.0)
        for p in quantiles.values()
        for offset in (-margin, margin)
    ]
    bounds_df = (
        df.groupBy(*by)
        .agg(
            F.count(value_col).alias("_size"),
            F.percentile_approx(value_col, bound_probabilities, accuracy).alias(
                "_edges"
            ),
        )
        .filter(F.col("_size") > accuracy)
        .drop("_size")
    )

    def clamp_to_bounds(index: int) -> Column:
        low = F.get("_edges", 2 * index)
        high = F.get("_edges", 2 * index + 1)
        return (
            F.when(value_col < low, low)
            .when(value_col > high, high)
            .otherwise(value_col)
        )

    quantile_exprs = [
        F.percentile(clamp_to_bounds(index), p).alias(name)
        for index, (name, p) in enumerate(quantiles.items())
    ]
    return (
        join_group_summary(df, bounds_df, by).groupBy(*by).agg(*also, *quantile_exprs)
    )


def _bin_index(value: Column) -> Column:
    return F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * _BINS_PER_LOG_UNIT
    )


def _bin_lower_bound(bin_index: Column) -> Column:
    return F.signum(bin_index) * F.expm1(F.abs(bin_index) / _BINS_PER_LOG_UNIT)


def coarsen_for_quantiles(
    df: DataFrame, value_col: str, probabilities: Iterable[float], by: Sequence[str]
) -> DataFrame:
    """Reduce a column's cardinality while preserving each group's given quantiles and maximum.

    A first pass counts each group's values per bin to find a narrow interval around each quantile.
    Values outside all intervals are rounded up to the start of the next one. This preserves order
    and lets a histogram aggregate most rows map-side before the shuffle. Nulls stay null, and
    ``df`` is read twice.

    Args:
        value_col: Name of an integer column.
        by: Grouping columns, which must not contain nulls.
    """
    value = F.col(value_col)
    group_window = Window.partitionBy(*by).orderBy("band")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bin_counts = (
        df.filter(value.isNotNull())
        .groupBy(*by, _bin_index(value).alias("band"))
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "so_far": F.sum("n").over(group_window),
                "total": F.sum("n").over(unbounded_window),
            }
        )
    )
    bound_exprs, coarsened_exprs = [], []
    for index, probability in enumerate(sorted({*probabilities, 1.0})):
        position = probability * (F.col("total") - 1)
        first_bin = F.min(F.when(F.col("so_far") > F.floor(position), F.col("band")))
        last_bin = F.min(F.when(F.col("so_far") > F.ceil(position), F.col("band")))
        low_col = f"_low{index}"
        high_col = f"_high{index}"
        bound_exprs.append(
            F.floor(_bin_lower_bound(first_bin - _BIN_MARGIN)).alias(low_col)
        )
        bound_exprs.append(
            F.ceil(_bin_lower_bound(last_bin + 1 + _BIN_MARGIN)).alias(high_col)
        )
        coarsened_exprs.append(
            F.when(value <= F.col(high_col), F.greatest(value, low_col))
        )
    df_with_bounds = join_group_summary(
        df, bin_counts.groupBy(*by).agg(*bound_exprs), by
    )
    return df_with_bounds.withColumn(value_col, F.coalesce(*coarsened_exprs)).select(
        *df.columns
    )


def histogram_quantile(value_col: str, count_col: str, probability: float) -> Column:
    """Build an aggregate for an exact, linearly interpolated quantile of a cumulative histogram.

    Requires ``<count_col>_so_far`` and ``<count_col>_total``. The aggregation buffer holds only
    three numbers per group.
    """
    position = probability * (F.col(f"{count_col}_total") - 1)
    cumulative_count = F.col(f"{count_col}_so_far")
    low = F.min(F.when(cumulative_count > F.floor(position), F.col(value_col)))
    high = F.min(F.when(cumulative_count > F.ceil(position), F.col(value_col)))
    return low + F.max(position % 1) * (high - low)


def add_iqr_bounds(quartiles: DataFrame) -> DataFrame:
    """Add ``lower_bound`` and ``upper_bound`` at 1.5 IQR below ``q1`` and above ``q3``."""
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return quartiles.withColumns(
        {"lower_bound": F.col("q1") - margin, "upper_bound": F.col("q3") + margin}
    )


def add_group_iqr_bounds(
    df: DataFrame, value_col: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's quartiles and IQR bounds to its rows."""
    return join_group_summary(
        df, add_iqr_bounds(compute_exact_quantiles(df, value_col, QUARTILES, by)), by
    )


def is_within_iqr_bounds(value_col: Column | str) -> Column:
    """Check whether a value is between ``lower_bound`` and ``upper_bound``, inclusive."""
    value_col = F.col(value_col) if isinstance(value_col, str) else value_col
    return value_col.between(F.col("lower_bound"), F.col("upper_bound"))
