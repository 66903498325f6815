"""Near-duplicate detection with SimHash.

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before
the search, so any number of exact duplicates costs the same as a single document.
"""

from dataclasses import dataclass
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelpace.llm.components import find_component_roots
from parcelpace.llm.corpus import document_key, unique_column_name
from parcelpace.llm.hamming import find_near_duplicate_edges
from parcelpace.llm.workers import map_texts
from parcelpace.storage.scratch import materialize

_SHINGLES_PER_STEP = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle.
        max_distance: Maximum Hamming distance at which two fingerprints are linked.
        seed: Seed for the XXH64 shingle hash.
        bucket_size: Maximum number of fingerprints compared per bucket; does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    bucket_size: int = 2048


def _compute_fingerprint(text: bytes, settings: SimHashSettings) -> int:
    words = text.lower().split()
    width = min(settings.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(settings.seed)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def fingerprint(
    text: str | Column, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute a text's SimHash, setting each bit that is set in over half of its shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size
    forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(text, settings) for text in encoded], pa.int64()
        )

    return map_texts(text, fingerprint_batch, "bigint")


class _Grouping(NamedTuple):
    """Maps rows to fingerprints, fingerprints to components, and components to representatives."""

    prints: DataFrame
    components: DataFrame
    leaders: DataFrame


def _group_by_fingerprint(
    docs: DataFrame, settings: SimHashSettings, id_column: str, text_column: str
) -> _Grouping:
    fingerprints = materialize(
        docs.select(
            document_key(id_column, text_column).alias("key"),
            fingerprint(text_column, settings).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("key.id").alias("nameless"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("senior"))
    )
    edges = find_near_duplicate_edges(
        distinct, settings.max_distance, bucket_size=settings.bucket_size
    )
    components = find_component_roots(edges).toDF("fingerprint", "component")
    grouped = distinct.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    # Using an aggregate as the join key instead of the grouping key lets Spark split skewed groups.
    representatives = grouped.groupBy(F.col("component").alias("group")).agg(
        F.min("component").alias("component"), F.min("senior")["key"].alias("leader")
    )
    return _Grouping(fingerprints, grouped, representatives)


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, hex ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ID in the row's connected component. Rows with null IDs are
    grouped normally, and a component with only null IDs has a null ``component_id``.

    The output has one row per input row, including duplicates, so empty input gives empty output.
    Null and empty texts share fingerprint 0, long texts are not truncated, and other columns are
    ignored.
    """
    fingerprints, components, representatives = _group_by_fingerprint(
        docs, settings, id_column, text_column
    )
    return fingerprints.join(
        components.join(representatives, "component"), "fingerprint"
    ).select(
        F.col("key.id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the smallest ID is kept, with nulls ordered last. Ties are broken by text hash,
    then arbitrarily among rows with the same ID and text.
    """
    representatives = _group_by_fingerprint(
        docs, settings, id_column, text_column
    ).leaders
    key_column = unique_column_name(docs, "key")
    rank_column = unique_column_name(docs, "copy")
    keys_to_keep = representatives.select(F.col("leader").alias(key_column))
    # Windowing on the right-side join key reuses the join's partitioning, so texts shuffle once.
    joined = docs.join(
        keys_to_keep, document_key(id_column, text_column) == F.col(key_column)
    )
    ranked = joined.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
    )
    return ranked.filter(F.col(rank_column) == 1).drop(key_column, rank_column)
