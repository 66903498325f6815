"""Find near-duplicate 64-bit fingerprints by Hamming distance, using pigeonhole blocking.

The bits are split into ``d + m`` blocks. Two fingerprints within distance ``d`` agree on at least
``m`` blocks, so they share a bucket for some combination of ``m`` blocks (Manku et al., "Detecting
Near-Duplicates for Web Crawling", 2007). Oversized buckets are split the same way on the bits that
still vary among their members. This bounds the bucket size per task without losing any matches.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.components import EDGE_SCHEMA, build_star_edges
from parcelpace.llm.workers import ship_package
from parcelpace.operators.frames import union_all
from parcelpace.storage.scratch import materialize

_FINGERPRINT_BITS = 64
_BUCKET_KEY = ["mask", "key"]
_COMPARISONS_PER_STEP = 1 << 22


def block_masks(max_distance: int, shared_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``shared_blocks`` blocks."""
    n_blocks = max_distance + shared_blocks
    blocks = [
        sum(1 << bit for bit in range(i, _FINGERPRINT_BITS, n_blocks))
        for i in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, shared_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_masks(max_distance: int) -> Column:
    """Build ``max_distance + 1`` masks, each adding a block of varying bits to the bucket mask."""
    bit_values = F.lit(
        (np.uint64(1) << np.arange(_FINGERPRINT_BITS, dtype=np.uint64)).view(np.int64)
    )
    varying_bits = F.filter(
        bit_values, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )

    def extend_mask(block: Column) -> Column:
        bits = F.filter(
            varying_bits, lambda _, index: index % (max_distance + 1) == block
        )
        return F.aggregate(bits, F.col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(max_distance)), extend_mask)


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_spanning_edges(buckets: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Check pairwise distances in each row of ``buckets``, keeping at most one edge per member."""
    size = buckets.shape[1]
    distances = np.bitwise_count(
        (buckets[:, :, None] ^ buckets[:, None, :]).view(np.uint64)
    )
    bucket_idx, left, right = np.nonzero(distances <= max_distance)
    return build_star_edges(
        buckets.ravel(), bucket_idx * size + left, bucket_idx * size + right
    )


def _verify_candidates(members: DataFrame, max_distance: int) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                values = batch["members"].filter(sizes == size).flatten().to_numpy()
                buckets = values.reshape(-1, size)
                step = max(_COMPARISONS_PER_STEP // size**2, 1)
                for start in range(0, len(buckets), step):
                    yield _find_spanning_edges(
                        buckets[start : start + step], max_distance
                    )

    sorted_members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    buckets = (
        members.groupBy(*_BUCKET_KEY).agg(sorted_members).filter(F.size("members") > 1)
    )
    return buckets.select("members").mapInArrow(verify_batches, EDGE_SCHEMA)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shared_blocks: int = 2,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return (``node``, ``parent``) edges spanning each connected component of near-duplicates.

    Args:
        fingerprints: Materialized DataFrame of distinct ``fingerprint`` values.
        shared_blocks: Number of blocks per bucket key. Higher values give smaller buckets but more
            copies of each fingerprint. At distance 3, two blocks give ten 25-bit keys, enough for
            50 billion fingerprints.
        bucket_size: Buckets above this size are split before their members are compared.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BITS - shared_blocks:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BITS - shared_blocks}"
        )
    ship_package(fingerprints.sparkSession)
    masks = F.lit(np.array(block_masks(max_distance, shared_blocks), np.int64))
    members = _assign_buckets(fingerprints, masks)
    edges = []
    while True:
        bucket_stats = members.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("size"),
            F.min("fingerprint").alias("lowest"),
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying"),
        )
        oversized = materialize(bucket_stats.filter(F.col("size") > bucket_size))
        if oversized.isEmpty():
            return union_all([*edges, _verify_candidates(members, max_distance)])
        edges.append(
            _verify_candidates(
                members.join(oversized, _BUCKET_KEY, "left_anti"), max_distance
            )
        )
        skewed = members.join(oversized, _BUCKET_KEY)
        all_match = F.bit_count("varying") <= max_distance
        edges.append(
            skewed.filter(all_match)
            .select("fingerprint", "lowest")
            .toDF("node", "parent")
        )
        rebucketed = _assign_buckets(
            skewed.filter(~all_match), _refine_masks(max_distance)
        )
        members = materialize(rebucketed.distinct())
