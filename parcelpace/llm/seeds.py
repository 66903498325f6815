"""Seeds (Karp-Rabin hashes of word n-grams) and a size-bounded Bloom filter of known seeds."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from parcelpace.llm.segments import Segments, split_normalized_words
from parcelpace.llm.workers import map_texts

MAX_FILTER_BYTES = 64 << 20

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_SEED = 5


class SeedFilter(NamedTuple):
    """A blocked Bloom filter in which each seed sets a few bits of one 64-bit cell.

    It has no false negatives. It allocates at least one cell per seed up to ``MAX_FILTER_BYTES``;
    beyond that, only the false positive rate grows.
    """

    cells: np.ndarray

    @staticmethod
    def _shifts() -> Iterator[int]:
        return (64 - 6 * (bit + 1) for bit in range(_BITS_PER_SEED))

    @classmethod
    def of(cls, seeds_df: DataFrame) -> "SeedFilter":
        """Build a filter from the ``seed`` column, aggregating on the executors."""
        n_cells = min(
            1 << max(seeds_df.count(), 1 << 16).bit_length(), MAX_FILTER_BYTES // 8
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(seed >>> {shift} & 63))" for shift in cls._shifts()
        )
        grouped = seeds_df.groupBy(F.col("seed").bitwiseAND(n_cells - 1).alias("cell"))
        cell_masks = grouped.agg(F.bit_or(F.expr(mask_expr)).alias("bits")).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that the filter might contain."""
        cells = self.cells[seeds.view(np.int64) & (len(self.cells) - 1)]
        candidates = np.flatnonzero(cells)
        for shift in self._shifts():
            candidates = candidates[
                cells[candidates] >> (seeds[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates


def _hash_words(words: Segments) -> np.ndarray:
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)[words.codes]


def word_hashes(text: str | Column) -> Column:
    """Return the 64-bit hash of each word in a text, in order."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        return pa.ListArray.from_arrays(words.bounds, _hash_words(words).view(np.int64))

    return map_texts(text, hash_batch, "array<bigint>")


def _extract_seeds_batch(
    texts: pa.Array, ngram_size: int, seed_filter: SeedFilter | None
) -> pa.Array:
    words = split_normalized_words(texts)
    hashes = _hash_words(words)
    seeds = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        seeds = seeds * _HASH_BASE + hashes[offset : offset + len(seeds)]
    starts = (
        np.arange(len(seeds)) if seed_filter is None else seed_filter.passing(seeds)
    )
    text_indices = words.bounds.searchsorted(starts, "right") - 1
    in_bounds = starts + ngram_size <= words.bounds[text_indices + 1]
    starts, positions = (
        starts[in_bounds],
        (starts - words.bounds[text_indices])[in_bounds],
    )
    columns = [positions.astype(np.int32), seeds[starts].view(np.int64)]
    seed_structs = pa.StructArray.from_arrays(columns, ["place", "seed"])
    return pa.ListArray.from_arrays(starts.searchsorted(words.bounds), seed_structs)


def extract_seeds(
    text: str | Column, ngram_size: int, seed_filter: SeedFilter | None = None
) -> Column:
    """Return each ``seed`` in a text that passes the filter, along with its ``place``.

    ``place`` is the 0-based index of the seed's first word. Without a filter, every seed is returned.
    """
    filter_bc = SparkSession.active().sparkContext.broadcast(seed_filter)
    return_type = "array<struct<place: int, seed: bigint>>"
    return map_texts(
        text,
        lambda texts: _extract_seeds_batch(texts, ngram_size, filter_bc.value),
        return_type,
    )
