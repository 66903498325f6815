"""A many-to-one join with key range pruning and salting for skewed keys.

Spark detects skewed join partitions by compressed size. Duplicate rows compress very well, so
millions of them can end up in a single task undetected. This join detects skew by row count instead.
"""

from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_HASH_BUCKETS = 16_384
# Cap on the total salts across all skewed buckets, which limits replication of the lookup table.
_MAX_SALTS = 4_096
_ROWS_PER_SALT = 10_000
# Each log-scale bin spans about 0.05% of the key, so all 64-bit keys fit in 180,000 bins.
_BINS_PER_LOG_UNIT = 2_048
_MAX_KEY_RANGES = 16


class _KeyStats(NamedTuple):
    in_use: Column
    salts_by_bucket: dict[int, int]


def _bucket(join_key: str) -> Column:
    return F.pmod(F.hash(join_key), _NUM_HASH_BUCKETS)


def _build_range_filter(join_key: str, ranges: list[tuple[int, int]]) -> Column:
    """Build a predicate that covers the sorted ranges and excludes the widest gaps between them."""
    if not ranges:
        return F.lit(False)
    gaps = [
        (prev_end, next_start) for (_, prev_end), (next_start, _) in pairwise(ranges)
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_KEY_RANGES - 1]
    bounds = [
        ranges[0][0],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        ranges[-1][1],
    ]
    return reduce(or_, map(F.col(join_key).between, bounds[::2], bounds[1::2]))


def _collect_key_stats(df: DataFrame, join_key: str, rows_per_salt: int) -> _KeyStats:
    signed_log = F.signum(join_key) * F.log1p(F.abs(F.col(join_key).cast("double")))
    binned_keys = df.select(
        join_key,
        _bucket(join_key).alias("bucket"),
        F.floor(signed_log * _BINS_PER_LOG_UNIT).alias("cell"),
    )
    group_stats = binned_keys.groupingSets(
        [["bucket"], ["cell"]], "bucket", "cell"
    ).agg(
        F.count("*").alias("size"),
        F.min(join_key).alias("low"),
        F.max(join_key).alias("high"),
    )
    is_large_bucket = F.isnotnull("bucket") & (F.col("size") > rows_per_salt)
    ranges, bucket_sizes = group_stats.agg(
        F.collect_list(F.when(F.isnotnull("cell"), F.struct("low", "high"))),
        F.collect_list(F.when(is_large_bucket, F.struct("bucket", "size"))),
    ).first()
    target_size = max(
        rows_per_salt, sum(size for _, size in bucket_sizes) // _MAX_SALTS
    )
    salts_by_bucket = {
        bucket: size // target_size
        for bucket, size in bucket_sizes
        if size >= 2 * target_size
    }
    return _KeyStats(_build_range_filter(join_key, sorted(ranges)), salts_by_bucket)


def key_ranges(df: DataFrame, join_key: str) -> Column:
    """Return a predicate covering all integer keys in ``df``, for pruning another table's files."""
    return _collect_key_stats(df, join_key, _ROWS_PER_SALT).in_use


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, in which the integer ``join_key`` must be unique.

    A first pass over ``df`` finds its key ranges and counts rows per hash bucket. The ranges are
    pushed down to the lookup table's file scan. When IDs increase over time, recent rows therefore
    read only recent files, and an isolated old ID adds only its own file. Rows in skewed buckets are
    salted, and the matching lookup rows are replicated for each salt. The result is the same as a
    regular join.

    ``df`` should be read directly from files. This keeps the first pass cheap and makes salt
    assignment deterministic across task retries.

    Args:
        how: 'inner' or 'left'.
        rows_per_salt: Minimum target row count per salt when splitting a bucket.
    """
    key_stats = _collect_key_stats(df, join_key, rows_per_salt)
    lookup_df = lookup_df.filter(key_stats.in_use)
    if not key_stats.salts_by_bucket:
        return df.join(lookup_df, join_key, how)
    buckets, salt_counts = zip(*key_stats.salts_by_bucket.items())
    salt_count_map = F.map_from_arrays(F.lit(list(buckets)), F.lit(list(salt_counts)))
    num_salts = F.coalesce(
        F.try_element_at(salt_count_map, _bucket(join_key)), F.lit(1)
    )
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(F.monotonically_increasing_id()), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join, or Spark may broadcast the replicated table based on its small files.
    return salted_df.join(replicated_df.hint("merge"), [join_key, "_salt"], how).drop(
        "_salt"
    )
