"""Detect benchmark contamination with greedy string tiling, even when passages are reordered.

1. A single scan reduces each document to the seeds (hashed word n-grams) that may occur in the
   benchmark, with their positions. Every tile consists of such seeds, so no match is lost, and most
   documents are filtered out.
2. A join on seed collects the shared seeds for each document-item pair.
3. Pairs with enough shared seeds are tiled, and match if the tiles meet the coverage threshold.

Each pair processes only its own seeds, so a document containing an entire benchmark costs the same
as one document per item. Only a bounded-size filter is broadcast, regardless of benchmark size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.llm.corpus import document_key, unique_column_name
from parcelpace.llm.seeds import SeedFilter, extract_seeds, word_hashes
from parcelpace.llm.tiling import greedy_tiles
from parcelpace.operators.frames import join_group_summary
from parcelpace.storage.scratch import materialize

_TILE_FIELDS = ("item_start", "doc_start", "length")


@dataclass(frozen=True)
class TilingSettings:
    """Thresholds for matching a document to a benchmark item, ignoring case and punctuation.

    Attributes:
        min_match: Minimum tile length in words. Also the seed length.
        min_coverage: Minimum fraction of an item's words that tiles must cover.
    """

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1"
            )


def _can_reach_coverage(seed_count: Column, settings: TilingSettings) -> Column:
    """Check whether ``seed_count`` non-overlapping seeds cover enough of an item's ``words``."""
    return seed_count * settings.min_match / F.size("words") >= settings.min_coverage


def _build_item_seeds(items: DataFrame, settings: TilingSettings) -> DataFrame:
    """Explode each item's seeds and flag the rarer ones as ``telling`` for prefix filtering.

    The most frequent seeds are left unflagged, as long as they cannot reach the coverage threshold
    alone. Every true match therefore has a flagged seed, and boilerplate shared by thousands of
    items does not pair a document with all of them.
    """
    seed_counts = F.sequence(F.lit(1), F.size("seeds"))
    cutoff = F.size(
        F.filter(seed_counts, lambda count: ~_can_reach_coverage(count, settings))
    )
    with_cutoff = items.select("item", "seeds", cutoff.alias("too_few"))
    seeds = with_cutoff.select("item", "too_few", F.explode("seeds").alias("seed"))
    with_frequency = join_group_summary(seeds, seeds.groupBy("seed").count(), ["seed"])
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("count"), "seed")
    )
    ranked = with_frequency.withColumn("telling", rank > F.col("too_few"))
    return ranked.groupBy("item", "seed").agg(F.bool_or("telling").alias("telling"))


def _find_shared_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Collect all ``shared`` seeds for each document-item pair sharing a ``telling`` seed."""
    rare_hits = doc_seeds.join(item_seeds.filter("telling"), "seed")
    pairs = rare_hits.select("doc", "item").distinct()
    common_hits = pairs.join(item_seeds.filter("NOT telling"), "item").join(
        doc_seeds, ["doc", "seed"]
    )
    shared_seeds = F.collect_list(F.struct("place", "seed")).alias("shared")
    return rare_hits.unionByName(common_hits).groupBy("doc", "item").agg(shared_seeds)


def _compute_tiles(min_match: int) -> Column:
    """Compute tiles between an item's ``words`` and document words covered by ``shared`` seeds."""
    arrow_type = pa.list_(pa.struct([(name, pa.int32()) for name in _TILE_FIELDS]))

    def tile_pair(
        words: pa.ListScalar, seeds: pa.ListScalar, shared: pa.ListScalar
    ) -> list[tuple]:
        seed_starts, seed_hashes = shared.values.flatten()
        item_words = words.values.to_numpy()
        offsets = np.arange(min_match)[:, None]
        item_positions = pc.index_in(seed_hashes, seeds.values).to_numpy() + offsets
        doc_positions, unique_idx = np.unique(
            seed_starts.to_numpy() + offsets, return_index=True
        )
        doc_words = item_words[item_positions.ravel()[unique_idx]]
        gaps = np.flatnonzero(np.diff(doc_positions) > 1) + 1
        spans = list(pairwise([0, *gaps.tolist(), len(doc_positions)]))
        tiles = greedy_tiles(item_words.tolist(), doc_words.tolist(), min_match, spans)
        return [
            (start, doc_positions[text_start], length)
            for start, text_start, length in tiles
        ]

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: int' for name in _TILE_FIELDS)}>>")
    def tile_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (pa.array(map(tile_pair, *columns), arrow_type) for columns in batches)

    return tile_batches("words", "seeds", "shared")


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return distinct matching (``doc``, ``item``) pairs with their ``coverage`` and ``tiles``."""
    parsed = benchmark.select(
        document_key("item_id", "text").alias("item"),
        word_hashes("text").alias("words"),
        extract_seeds("text", settings.min_match)["seed"].alias("seeds"),
    )
    items = materialize(parsed.distinct()).filter(F.size("seeds") > 0)
    item_seeds = materialize(_build_item_seeds(items, settings))
    hits = extract_seeds(
        text_column, settings.min_match, SeedFilter.of(item_seeds)
    ).alias("found")
    scanned = materialize(
        docs.select(document_key(id_column, text_column).alias("doc"), hits)
    )
    doc_seeds = (
        scanned.filter(F.size("found") > 0).distinct().select("doc", F.inline("found"))
    )

    pairs = _find_shared_seeds(doc_seeds, item_seeds).join(items, "item")
    candidates = pairs.filter(_can_reach_coverage(F.size("shared"), settings))
    tiles = _compute_tiles(settings.min_match).alias("tiles")
    size = F.size("words").alias("size")
    tiled = materialize(candidates.select("doc", "item", tiles, size))
    covered_words = F.aggregate(
        "tiles.length", F.lit(0), lambda acc, length: acc + length
    )
    scored = tiled.select(
        "doc", "item", (covered_words / F.col("size")).alias("coverage"), "tiles"
    )
    return scored.filter(F.col("coverage") >= settings.min_coverage)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per matching document-item pair, with both IDs, ``coverage`` and ``tiles``.

    Each tile has its 0-based word offsets in the item and document, and its length. Among matches
    of equal length, the earliest is tiled first. Duplicate rows are reported once, and null IDs are
    preserved. Null or empty texts and items shorter than ``min_match`` never match, and the result
    is empty if either input is. Long texts are searched in full, and extra columns are ignored.

    Args:
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
    """
    return _find_matches(docs, benchmark, settings, id_column, text_column).select(
        F.col("doc.id").alias(id_column),
        F.col("item.id").alias("item_id"),
        "coverage",
        "tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows flagged by ``find_contamination``, preserving all others, including duplicates."""
    join_key = unique_column_name(docs, "key")
    matches = _find_matches(docs, benchmark, settings, id_column, text_column)
    flagged = materialize(matches.select(F.col("doc").alias(join_key)).distinct())
    return docs.join(
        flagged, document_key(id_column, text_column) == F.col(join_key), "left_anti"
    )
