"""Tests that sketch and resampling estimates stay within their stated error bounds."""

import math

import numpy as np
import pytest

from parcelpace.analytics.durations import DELIVERY_QUANTILES, approx_delivery_quantiles
from parcelpace.analytics.pace import pace_confidence_intervals
from parcelpace.analytics.volume import approx_distinct_addresses
from tests.compare import assert_same_rows, select


def test_delivery_quantiles_are_within_rank_error(spark, messy):
    sql = """
        SELECT area, list(date_sub('second', departed, completed)) FROM parcel_scans
        WHERE area IS NOT NULL AND completed >= departed GROUP BY ROLLUP (area)
    """
    durations = {
        area: np.array(values) for area, values in select(messy, sql, "parcel_scans")
    }
    rows = approx_delivery_quantiles(spark, messy).collect()
    assert {row.area: row.n for row in rows} == {
        area: len(v) for area, v in durations.items()
    }
    for row in rows:
        for name, quantile in DELIVERY_QUANTILES.items():
            assert (durations[row.area] < row[name]).sum() <= (
                quantile + 0.004
            ) * row.n + 1
            assert (durations[row.area] <= row[name]).sum() >= (
                quantile - 0.004
            ) * row.n - 1


def test_low_cardinality_address_counts_are_exact(spark, messy):
    sql = """
        SELECT area, date_trunc('week', completed)::DATE AS week, count(*),
               count(DISTINCT address_id)
        FROM parcel_scans
        WHERE area IS NOT NULL AND address_id IS NOT NULL AND completed IS NOT NULL
        GROUP BY area, ROLLUP (week)
    """
    assert_same_rows(
        approx_distinct_addresses(spark, messy), select(messy, sql, "parcel_scans")
    )


def test_high_cardinality_address_counts_are_estimated_and_merged_across_weeks(
    spark, depot
):
    addresses_by_week = {
        "2024-06-03": range(30_000),
        "2024-06-10": range(20_000, 40_000),
    }
    for week_start, address_ids in addresses_by_week.items():
        for address_id in address_ids:
            depot.scan(
                depot.parcel(address_id=address_id), completed=f"{week_start} 19:00"
            )
    rows = approx_distinct_addresses(spark, depot.write()).collect()
    expected = {"2024-06-03": 30_000, "2024-06-10": 20_000, "None": 40_000}
    assert {str(row.week_start): row.addresses for row in rows} == pytest.approx(
        expected, 0.04
    )
