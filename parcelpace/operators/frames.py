"""Small helpers for combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelpace.storage.scratch import materialize

_COPIES_PER_CHUNK = 4_096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame via Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join one summary row per group to ``df``; unmatched groups get nulls.

    This replaces a window function, which would shuffle a whole group into one task. The summary
    is materialized first so that Spark can broadcast it if it is small, or split skewed keys if not.
    Without ``by``, the summary must have at most one row, and its values are added as literals.
    """
    if by:
        return df.join(materialize(summary_df), list(by), "left")
    summary_rows = summary_df.collect()
    literals = {
        field.name: F.lit(summary_rows[0][field.name] if summary_rows else None).cast(
            field.dataType
        )
        for field in summary_df.schema
    }
    return df.withColumns(literals)


def anti_join_distinct(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``, using null-safe equality.

    Unlike ``subtract``, this deduplicates map-side before a single shuffle.
    """
    combined_df = df.withColumn("_new", F.lit(True)).unionByName(
        existing_df.withColumn("_new", F.lit(False))
    )
    return (
        combined_df.groupBy(*df.columns)
        .agg(F.every("_new").alias("_new"))
        .where("_new")
        .drop("_new")
    )


def sums(*col_names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in col_names]


def explode_range(start: Column, end: Column) -> Column:
    """Generate one row per integer in ``[start, end)``, or no rows if the range is empty."""
    return F.explode(F.when(start < end, F.sequence(start, end - 1)))


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a zero-based copy index as ``index_col``.

    Copies are generated in chunks across many tasks. The partition count is set explicitly because
    Spark would size it from the small input before the explode and use a single task.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunk_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_COPIES_PER_CHUNK))
    chunks_df = df.where(F.col(count_col) > 0).withColumn(
        index_col, F.explode(chunk_starts)
    )
    chunk_end = F.least(F.col(index_col) + _COPIES_PER_CHUNK, F.col(count_col))
    repartitioned_df = chunks_df.repartition(num_partitions, *chunks_df.columns)
    return repartitioned_df.withColumn(
        index_col, explode_range(F.col(index_col), chunk_end)
    )
