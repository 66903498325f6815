"""Running totals and row numbers that avoid sorting a whole group in one task.

Each group is split into range buckets on the sort key. Rows are sorted only within their bucket,
and offsets come from the bucket totals, of which each group has a bounded number. The input is
read twice, so materialize it if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions.draws import uniform
from parcelpace.operators.frames import sums

_BUCKETS_PER_LOG_UNIT = 512
_NUM_RANDOM_BUCKETS = 4096


def _add_bucketed_running_totals(
    df: DataFrame,
    bucket: Column,
    order_cols: Sequence[str],
    count_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    df = df.withColumn("_bucket", bucket)
    group_window = Window.partitionBy(*by).orderBy("_bucket")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy(*by, "_bucket")
        .agg(*sums(*count_cols))
        .select(
            *by,
            "_bucket",
            *(
                F.sum(name).over(preceding_window).alias(f"{name}_so_far")
                for name in count_cols
            ),
            *(
                F.sum(name).over(unbounded_window).alias(f"{name}_total")
                for name in count_cols
            ),
        )
    )
    bucket_window = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": F.zeroifnull(f"{name}_so_far")
        + F.sum(name).over(bucket_window)
        for name in count_cols
    }
    return (
        df.join(offsets, [*by, "_bucket"]).withColumns(running_totals).drop("_bucket")
    )


def add_running_totals(
    histogram: DataFrame, value_col: str, count_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add cumulative counts to a histogram, in ascending order of value.

    The histogram must have one row per group and numeric value. Adds ``<count>_so_far``, which
    includes the current row, and ``<count>_total`` for each column in ``count_cols``. A bucket spans
    about 0.2% of the value, so even a narrow distribution is spread across many tasks. The value
    and grouping columns must not contain nulls.
    """
    signed_log = F.signum(value_col) * F.log1p(F.abs(value_col))
    return _add_bucketed_running_totals(
        histogram,
        F.floor(signed_log * _BUCKETS_PER_LOG_UNIT),
        [value_col],
        count_cols,
        by,
    )


def assign_random_positions(
    df: DataFrame, key_cols: Sequence[str], seed: int, by: Sequence[str]
) -> DataFrame:
    """Add a one-based, pseudo-random ``position`` within each group, and the ``group_size``.

    The order is determined by the seed and ``key_cols``, which must form a unique key per group.
    """
    randomized_df = df.withColumns(
        {"_draw": uniform(seed, "position", *key_cols), "_row": F.lit(1)}
    )
    bucket = F.floor(F.col("_draw") * _NUM_RANDOM_BUCKETS)
    return _add_bucketed_running_totals(
        randomized_df, bucket, ["_draw", *key_cols], ["_row"], by
    ).select(
        *df.columns,
        F.col("_row_so_far").alias("position"),
        F.col("_row_total").alias("group_size"),
    )
