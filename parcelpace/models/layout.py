"""Partitioning of training data for iterative learners."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.storage.scratch import checkpoint_reliably

_MIN_ROWS_PER_TASK = 5_000
_MOST_ROWS_PER_TASK = 1_000_000


def repartition_for_training(
    df: DataFrame, row_count: int, key: Sequence[str]
) -> DataFrame:
    """Repartition and sort by ``key`` so that training doesn't depend on the input's physical layout.

    Training runs hundreds of short iterations, each with per-task overhead. The partition count
    scales with ``row_count``, and exceeds the default parallelism only to limit partition size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    base_partitions = min(math.ceil(row_count / _MIN_ROWS_PER_TASK), parallelism)
    num_partitions = max(base_partitions, row_count // _MOST_ROWS_PER_TASK + 1)
    return df.repartition(num_partitions, *key).sortWithinPartitions(*key)


def partition_for_parallel_fits(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint repartitioned training data in as few partitions as the per-task row limit allows.

    Also returns how many concurrent fits match the task count of a single fit on the input.
    """
    indexed_df = checkpoint_reliably(
        df.withColumn("position", F.monotonically_increasing_id())
    )
    num_partitions = indexed_df.count() // _MOST_ROWS_PER_TASK + 1
    compacted_df = indexed_df.repartition(
        num_partitions, "position"
    ).sortWithinPartitions("position")
    return checkpoint_reliably(compacted_df.drop("position")), max(
        indexed_df.rdd.getNumPartitions() // num_partitions, 1
    )
