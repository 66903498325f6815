"""Test greedy string tiling against a repeated brute-force search for the longest untiled match."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelpace.llm import seeds
from parcelpace.llm.corpus import read_table
from parcelpace.llm.decontamination import (
    TilingSettings,
    drop_contaminated,
    find_contamination,
)
from parcelpace.llm.queries import benchmark_matches
from parcelpace.llm.tiling import greedy_tiles
from parcelpace.operators.frames import create_summary_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_clashing_columns,
)


def reference_tiles(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern, text, tiles = [*pattern, "end"], [*text, "other end"], []

    def get_match_length(i: int, j: int) -> int:
        return next(n for n in range(len(pattern)) if pattern[i + n] != text[j + n])

    while True:
        candidates = [(i, j) for i in range(len(pattern)) for j in range(len(text))]
        i, j = max(candidates, key=lambda offsets: get_match_length(*offsets))
        if (length := get_match_length(i, j)) < min_match:
            return tiles
        tiles.append((i, j, length))
        pattern[i : i + length], text[j : j + length] = ["end"] * length, [
            None
        ] * length


def make_benchmark_df(spark, rows):
    return add_clashing_columns(
        create_summary_df(spark, rows, "item_id bigint, text string")
    )


@settings(deadline=None, database=None, max_examples=400)
@given(*[st.lists(st.integers(-1, 1), max_size=25)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == reference_tiles(
        pattern, text, min_match
    )


@pytest.mark.parametrize("filter_bytes", [8, seeds.MAX_FILTER_BYTES])
def test_finds_all_matches_regardless_of_filter_size(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(seeds, "MAX_FILTER_BYTES", filter_bytes)
    rng = random.Random(4)
    items = [rng.choices("abcdef", k=rng.randint(1, 14)) for _ in range(15)]
    texts = [rng.choices("abcdef", k=rng.randint(0, 70)) for _ in range(60)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = reference_tiles(item, text, 3)
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.6:
                expected.append((doc_id, item_id, coverage, tiles))
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert len(expected) > 50
    assert_same_rows(
        find_contamination(docs_df, benchmark_df, TilingSettings(3, 0.6)), expected
    )


def test_detects_reordered_passages_and_preserves_edge_case_rows(spark):
    first, second, third, fourth = (generate_text(10, seed) for seed in range(4))
    item = " ".join([first, second, third, fourth])
    contaminated_rows = [
        (
            10,
            f"{fourth} {generate_text(30, 'between')} {second.upper()}\n{first} “{third}”",
        ),
        (11, f"{LONG_TEXT} {first} {third}"),
        (5, item),
        (5, item),
        (None, item),
    ]
    clean_rows = [*EDGE_CASE_ROWS, (12, f"{first} " * 9)]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (2, None), (None, ""), (3, "one")]
    )
    matches_df = find_contamination(docs_df, benchmark_df).drop("tiles")
    assert_same_rows(
        matches_df, [(10, 1, 1.0), (11, 1, 0.5), (5, 1, 1.0), (None, 1, 1.0)]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_document_containing_entire_benchmark_has_one_tile_per_item(spark):
    prefix = "which of the following is true"
    items = [(n, f"{prefix} {generate_text(44, n)}") for n in range(2000)]
    docs_df = documents(
        spark, [(1, " ".join(text for _, text in items)), (2, f"{prefix} " * 9)]
    )
    expected = [(1, n, 1.0, [(0, 50 * n, 50)]) for n, _ in items]
    assert_same_rows(
        find_contamination(docs_df, make_benchmark_df(spark, items)), expected
    )


def test_finds_verbatim_benchmark_items_in_sample_corpus(spark, small):
    def read_normalized(table: str) -> list[tuple[int, str]]:
        rows = read_table(spark, small, table).collect()
        return [
            (row[0], " ".join(["", *re.findall(r"\w+", row.text.lower()), ""]))
            for row in rows
        ]

    items = read_normalized("benchmark")
    expected = [
        (d, i, 1.0)
        for d, text in read_normalized("documents")
        for i, item in items
        if item in text
    ]
    assert expected
    assert_same_rows(benchmark_matches(spark, small).drop("tiles"), expected)


def test_empty_inputs_return_no_matches(spark, odd_docs, no_docs):
    assert (
        find_contamination(
            no_docs, make_benchmark_df(spark, [(1, generate_text(20, 1))])
        ).collect()
        == []
    )
    assert drop_contaminated(odd_docs, make_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
