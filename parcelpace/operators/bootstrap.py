"""Bootstrap confidence intervals for a median, without generating the full resamples.

Resampling n sorted values with replacement means drawing n uniform positions among them, and the
resample's median depends only on the middle one or two positions. The median of 2a - 1 uniform
draws follows Beta(a, a), which can be sampled directly (Ulrich, "Computer Generation of
Distributions on the m-Sphere", 1984). Each resample therefore costs one row regardless of group
size, and its median has exactly the same distribution as in a full bootstrap.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.draws import uniform
from parcelpace.operators.frames import explode_range
from parcelpace.operators.ordering import add_running_totals
from parcelpace.operators.quantiles import histogram_quantile
from parcelpace.storage.scratch import materialize


def _sample_median_ranks(
    group_stats: DataFrame, by: Sequence[str], num_resamples: int, seed: int
) -> DataFrame:
    """Return two rows per group and ``resample``, holding the ``rank`` of each middle value."""

    def draw_uniform(stream_name: str) -> Column:
        return uniform(seed, stream_name, "resample", *by)

    size, middle = F.col("size"), F.col("middle")
    half_size = F.ceil(size / 2)
    radius = F.sqrt(1 - F.pow(draw_uniform("radius"), 2 / (2 * half_size - 1)))
    beta_sample = (1 + radius * F.cos(2 * math.pi * draw_uniform("angle"))) / 2
    # For an even size, the other middle is the nearest draw on the side where the last draw falls.
    nearest_fraction = F.pow(draw_uniform("nearest"), 1 / half_size)
    other_middle = (
        F.when(size % 2 == 1, middle)
        .when(draw_uniform("side") < middle, middle * nearest_fraction)
        .otherwise(1 - (1 - middle) * nearest_fraction)
    )
    ranks = [
        F.greatest(F.ceil(position * size), F.lit(1))
        for position in (middle, other_middle)
    ]
    # Repartition first: Spark can't predict the explode and would put the few groups in one task.
    return (
        group_stats.repartition(
            group_stats.sparkSession.sparkContext.defaultParallelism, *by
        )
        .withColumn("resample", explode_range(F.lit(0), F.lit(num_resamples)))
        .withColumn("middle", beta_sample)
        .select(
            *group_stats.columns, "resample", F.explode(F.array(*ranks)).alias("rank")
        )
    )


def bootstrap_median_interval(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    seed: int,
    confidence: float = 0.95,
    num_resamples: int = 1000,
) -> DataFrame:
    """Return each group's ``size``, exact ``median`` and confidence bounds ``low`` and ``high``.

    The bounds are deterministic for a given input and seed. The value and grouping columns must
    not contain nulls.
    """
    histogram = materialize(df.groupBy(*by, value_col).agg(F.count("*").alias("n")))
    cumulative_df = materialize(add_running_totals(histogram, value_col, ["n"], by))
    group_stats = cumulative_df.groupBy(*by).agg(
        F.sum("n").alias("size"),
        histogram_quantile(value_col, "n", 0.5).alias("median"),
    )
    sampled_ranks = materialize(
        _sample_median_ranks(group_stats, by, num_resamples, seed)
    )

    # Explode only the range of sampled ranks, which spans a few times sqrt(size).
    rank_bounds = sampled_ranks.groupBy(*by).agg(
        F.min("rank").alias("lowest"), F.max("rank").alias("highest")
    )
    rank = explode_range(
        F.expr("greatest(lowest, n_so_far - n + 1)"),
        F.expr("least(highest, n_so_far) + 1"),
    )
    ranked_values = cumulative_df.join(materialize(rank_bounds), list(by)).select(
        *by, rank.alias("rank"), value_col
    )

    tail_probability = (1 - confidence) / 2
    return (
        sampled_ranks.join(ranked_values, [*by, "rank"])
        .groupBy(*group_stats.columns, "resample")
        .agg(F.avg(value_col).alias("resampled"))
        .groupBy(*group_stats.columns)
        .agg(
            F.least("median", F.percentile("resampled", tail_probability)).alias("low"),
            F.greatest("median", F.percentile("resampled", 1 - tail_probability)).alias(
                "high"
            ),
        )
    )
