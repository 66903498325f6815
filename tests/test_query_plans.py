"""Tests for physical plan properties whose performance impact only shows at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from parcelpace import Settings
from parcelpace.analytics import hindsight
from parcelpace.catalog import QUERIES
from parcelpace.operators.frames import repeat_rows
from parcelpace.operators.lookup import key_ranges, lookup_join
from parcelpace.plans.schedule import (
    COPIES_COLUMN,
    build_schedule_with_counts,
    driver_schedule,
)
from parcelpace.sources import schemas
from parcelpace.sources.tables import open_sources
from parcelpace.storage.scratch import materialize


@pytest.fixture
def plan_of(spark, small, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_file_scans(plan: str, table: str) -> list[tuple[str, str]]:
    """Return the pushed filters and read schema for each file scan of a table."""
    return re.findall(
        rf"/{table}\.parquet]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )


def test_service_history_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("service_history")
    ((scan_filters, scan_columns),) = get_file_scans(plan, schemas.TIMETABLE)
    ((parcel_filters, parcel_columns),) = get_file_scans(plan, schemas.PARCELS)
    assert (
        "GreaterThanOrEqual(timestamp_outfordelivery,2024-03-15T15:00)" in scan_filters
    )
    assert "LessThan(timestamp_outfordelivery,2024-06-14T15:00)" in scan_filters
    assert "GreaterThanOrEqual(id," in parcel_filters
    assert "timestamp_created" not in scan_columns
    assert "uuid" not in parcel_columns


def test_open_volume_pushes_down_order_id_range(plan_of):
    ((filters, _),) = get_file_scans(plan_of("open_volume"), schemas.ORDERS)
    assert "GreaterThanOrEqual(id," in filters


@pytest.mark.parametrize(
    "name",
    [
        "evening_progress_curve",
        "history_filter_funnel",
        "median_available_time",
        "open_volume_by_run_day",
        "open_volume_coverage",
        "parcel_stage_durations",
        "shop_service_levels",
        "stop_gaps",
        "trailing_area_pace",
    ],
)
def test_plan_has_no_cross_join_nested_loop_join_or_python_udf(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan_of(name))


def test_key_range_pruning_handles_outlier_ids(spark, capsys):
    outliers = spark.sql(
        "VALUES (2000002L), (NULL), (9223372036854775807L), (-9223372036854775808L)"
    )
    df = spark.range(2_140_000, 2_141_000).union(outliers)
    table = spark.range(2_000_000, 2_150_000)
    assert table.where(key_ranges(df, "id")).count() == 1001
    lookup_join(df, materialize(table), "id").explain("formatted")
    (pushed_filters,) = re.findall("PushedFilters: (.*)", capsys.readouterr().out)
    assert (
        "And(GreaterThanOrEqual(id,2000002),LessThanOrEqual(id,2000002))"
        in pushed_filters
    )


def test_actual_rounds_push_down_departure_and_id_filters(
    spark, small, capsys, monkeypatch
):
    monkeypatch.setattr(
        hindsight,
        "key_ranges",
        lambda ids, key: ids.explain("formatted") or key_ranges(ids, key),
    )
    sources = open_sources(spark, small)
    start_date = date(2024, 6, 1)
    rounds = hindsight.get_actual_rounds(
        sources, start_date, date(2024, 6, 13), Settings()
    )
    ((id_lookup_filters, _),) = get_file_scans(
        capsys.readouterr().out, schemas.TIMETABLE
    )
    assert (
        "GreaterThanOrEqual(timestamp_outfordelivery,2024-05-31T15:00)"
        in id_lookup_filters
    )
    rounds.explain("formatted")
    plan = capsys.readouterr().out
    departed_df = sources.scans.where("departed_at >= '2024-05-31 15:00'")
    min_parcel_id = departed_df.agg(F.min("parcel_id")).first()[0]
    for table, key in (
        (schemas.TIMETABLE, "shipping_item_id"),
        (schemas.PARCELS, "id"),
    ):
        ((filters, _),) = get_file_scans(plan, table)
        assert f"GreaterThanOrEqual({key},{min_parcel_id})" in filters


def test_driver_join_fanout_is_aggregated_then_expanded_across_partitions(spark, depot):
    depot.dispatch(7, "A1")
    for table in (schemas.DISPATCHES, schemas.PROFILES):
        depot.rows[table] *= 500
    counts_df = build_schedule_with_counts(open_sources(spark, depot.write()))
    assert [row[COPIES_COLUMN] for row in counts_df.collect()] == [250_000]
    partitions = (
        repeat_rows(counts_df, COPIES_COLUMN, "copy")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert len(partitions) > spark.sparkContext.defaultParallelism / 2
    assert driver_schedule(spark, depot.write()).count() == 250_000
