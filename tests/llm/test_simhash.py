"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from parcelpace.llm.components import find_component_roots
from parcelpace.llm.corpus import read_table
from parcelpace.llm.hamming import find_near_duplicate_edges
from parcelpace.llm.queries import simhash_groups
from parcelpace.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from parcelpace.operators.frames import create_summary_df
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_distance(
    fingerprints: list[int], distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = list({fingerprint for _, fingerprint in fingerprints})
    groups = find_connected_components(
        distinct, find_pairs_within_distance(distinct, 3)
    )
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    i
                    for i, other in fingerprints
                    if i is not None and other in groups[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def test_sample_corpus_groups_match_brute_force(spark, small):
    docs_df = read_table(spark, small, "documents")
    expected = reference_groups(docs_df.select("doc_id", "text").collect())
    assert len({row[2] for row in expected}) < len(expected)
    assert_same_rows(simhash_groups(spark, small), expected)


def test_edge_case_rows_and_near_duplicates_match_brute_force(spark):
    text = generate_text(3000, "original")
    rows = [
        *EDGE_CASE_ROWS,
        (20, text),
        (19, text.upper()),
        (18, text + " more"),
        (21, "Two words"),
    ]
    rows += [(22, "a tie of votes")]
    expected = reference_groups(rows)
    assert {row[2] for row in expected if row[0] in (18, 19, 20)} == {18}
    assert_same_rows(find_near_duplicate_groups(documents(spark, rows)), expected)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 2048), (3, 24), (1, 1), (0, 5)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, bucket_size
):
    rng, fingerprints = random.Random(distance), set()
    for num_variable_bits in (4, 14, 40):
        center, bits = rng.getrandbits(64), [
            63,
            *rng.sample(range(63), num_variable_bits),
        ]
        for _ in range(150):
            fingerprints.add(
                center ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5)))
            )
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = create_summary_df(spark, zip(signed), "fingerprint bigint")
    edges = find_near_duplicate_edges(
        fingerprints_df, distance, bucket_size=bucket_size
    ).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_pairs_within_distance(signed, distance)
    )


def test_finds_chain_and_star_components_across_arrow_batches(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((n, n + 1) for n in range(300, 500)), (7, 7)]
    edges += [(hub, hub + leaf) for hub in (1000, 2000) for leaf in range(-60, 60)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(160)
    ]
    components = find_connected_components(
        [node for edge in edges for node in edge], edges
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        roots_df = find_component_roots(
            create_summary_df(spark, edges, "a bigint, b bigint")
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same_rows(
        roots_df,
        [(n, min(nodes)) for n, nodes in components.items() if n != min(nodes)],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = {row for row in EDGE_CASE_ROWS if (row[1] or "").strip()} | {(1, None)}
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
