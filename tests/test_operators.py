"""Tests comparing the generic operators with brute-force results on skewed data."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelpace.operators.bootstrap import bootstrap_median_interval
from parcelpace.operators.components import connected_components
from parcelpace.operators.frames import anti_join_distinct, create_summary_df
from parcelpace.operators.lookup import lookup_join
from parcelpace.operators.ordering import add_running_totals, assign_random_positions
from parcelpace.operators.quantiles import (
    add_group_iqr_bounds,
    coarsen_for_quantiles,
    compute_exact_quantiles,
    is_within_iqr_bounds,
)
from parcelpace.storage.scratch import materialize
from tests.compare import assert_same_rows, sorted_rows


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(3)
    return {
        "wide": [rng.gauss(0, 1000) for _ in range(3000)],
        "tied": [float(rng.choice([1, 1, 1, 2, 50])) for _ in range(1001)],
        "pair": [1.0, 10.0],
        "one": [-4.0],
    }


def make_groups_df(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return materialize(
        create_summary_df(spark, rows, "name string, value double").repartition(5)
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, groups, accuracy):
    quantiles = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "highest": 1.0}
    df = make_groups_df(
        spark, {**groups, "wide": groups["wide"] + [None], "nulls": [None]}
    )
    expected = [
        (name, *np.quantile(v, list(quantiles.values()))) for name, v in groups.items()
    ]
    actual = compute_exact_quantiles(
        df, "value", quantiles, ["name"], accuracy=accuracy
    )
    assert_same_rows(actual, [*expected, ("nulls", *[None] * 5)])


def test_quantiles_without_group_keys(spark, groups):
    actual = compute_exact_quantiles(
        make_groups_df(spark, groups), "value", {"p90": 0.9}, accuracy=50
    )
    assert_same_rows(actual, [(np.quantile(sum(groups.values(), []), 0.9),)])


def test_coarsening_preserves_quantile_neighbours_and_maximum(spark):
    rng = random.Random(4)
    probabilities = [0.9, 0.25, 0.5]
    samples = {
        "wide": [round(rng.lognormvariate(9, 2)) - 5000 for _ in range(3000)],
        "tied": [rng.choice([0, 0, 1, 2, 50]) for _ in range(101)],
        "gap": [0, 1, 2, 10**6, 10**9, 10**12],
        "limits": [-(2**63), -(2**63) + 1, 2**53 + 1, 2**63 - 2, 2**63 - 1],
        "one": [-4],
        "nulls": [],
    }
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    df = create_summary_df(spark, rows, "name string, value bigint")
    actual = coarsen_for_quantiles(df, "value", probabilities, ["name"]).collect()
    assert len(actual) == len(rows)
    assert len(set(actual)) < len(rows) / 10
    for name, values in samples.items():
        coarsened = sorted(
            value for group, value in actual if group == name and value is not None
        )
        assert len(coarsened) == len(values)
        positions = [p * (len(values) - 1) for p in [*probabilities, 1] if values]
        for rank in {*map(math.floor, positions), *map(math.ceil, positions)}:
            assert coarsened[rank] == sorted(values)[rank]


def test_iqr_bounds_are_inclusive(spark):
    df = make_groups_df(
        spark, {"on": [-2.0, 1.0, 2.0, 3.0, 6.0], "off": [-2.1, 1.0, 2.0, 3.0, 6.1]}
    )
    inliers_df = add_group_iqr_bounds(df, "value", ["name"]).filter(
        is_within_iqr_bounds("value")
    )
    assert Counter(row.name for row in inliers_df.collect()) == {"on": 5, "off": 3}


def test_running_totals_accumulate_in_value_order_across_buckets(spark, groups):
    histogram = (
        make_groups_df(spark, groups)
        .groupBy("name", "value")
        .agg(F.count("*").alias("n"))
    )
    expected = []
    for name, values in groups.items():
        distinct, counts = zip(*sorted(Counter(values).items()))
        expected += [
            (name, v, n, len(values)) for v, n in zip(distinct, accumulate(counts))
        ]
    actual = add_running_totals(histogram, "value", ["n"], ["name"])
    assert_same_rows(actual.select("name", "value", "n_so_far", "n_total"), expected)


def test_random_positions_depend_on_seed_not_partitioning(spark):
    df = spark.range(5001).selectExpr("id = 0 AS alone", "id")
    baseline = sorted_rows(assign_random_positions(df, ["id"], 1, ["alone"]))
    assert baseline[-1] == (True, 0, 1, 1)
    assert sorted(row[2:] for row in baseline[:-1]) == [
        (n, 5000) for n in range(1, 5001)
    ]
    assert baseline == sorted_rows(
        assign_random_positions(df.repartition(3), ["id"], 1, ["alone"])
    )
    assert baseline != sorted_rows(assign_random_positions(df, ["id"], 2, ["alone"]))


def test_anti_join_distinct_deduplicates_and_is_null_safe(spark):
    left = create_summary_df(
        spark, [(1, None), (2, None), (2, None), (3, "x")], "a int, b string"
    )
    right = create_summary_df(
        spark, [(1, None), (3, "y"), (4, None)], "a int, b string"
    )
    assert_same_rows(anti_join_distinct(left, right), [(2, None), (3, "x")])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join_and_salts_skewed_keys(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN NULL ELSE id END AS key"
    df = materialize(spark.range(9000).selectExpr(key_expr))
    lookup_df = spark.range(-100, 6000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup_join(df, lookup_df, "key", how, rows_per_salt=50)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        row_counts = Counter(
            joined_df.filter("key = 5").select(F.spark_partition_id()).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(row_counts.values()) < 1000


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1400)),
        (7, 7),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)
    ]
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]
    actual = connected_components(
        create_summary_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("confidence", [0.5, 0.95])
def test_bootstrap_bounds_match_numpy_resampling(spark, confidence):
    rng = np.random.default_rng(8)
    samples = {
        f"n{n}": rng.lognormal(6, 0.5, n).tolist() for n in (1, 2, 3, 4, 9, 40, 301)
    }
    samples["tied"] = [1.0] * 30 + [2.0] * 25 + [9.0] * 5
    actual = bootstrap_median_interval(
        make_groups_df(spark, samples), "value", ["name"], 42, confidence, 20_000
    )
    rows = actual.collect()
    tail_probability = (1 - confidence) / 2
    assert len(rows) == len(samples)
    for name, size, median, low, high in rows:
        medians = np.median(rng.choice(samples[name], (20_000, size)), axis=1)
        assert (size, median) == (
            len(samples[name]),
            pytest.approx(np.median(samples[name])),
        )
        for bound, probability in (
            (low, tail_probability),
            (high, 1 - tail_probability),
        ):
            assert np.mean(medians < bound - 1e-9) <= probability + 0.015
            assert np.mean(medians <= bound + 1e-9) >= probability - 0.015
