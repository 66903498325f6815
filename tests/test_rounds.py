"""Tests for the nightly loading list and the per-round time budget."""

import math
from datetime import date

import pytest

from parcelpace import ModelSettings, Settings
from parcelpace.jobs.loading_list import tonight_round_plan
from parcelpace.models.budget import round_time_budget
from parcelpace.operators.frames import create_summary_df
from parcelpace.sources.schemas import TIMETABLE
from parcelpace.storage.table import VersionedTable
from tests.compare import assert_same_rows, select

FIRST_BUDGETED_DATE = date(2024, 5, 31)


def test_round_plan_is_idempotent_for_a_published_report(spark, depot, tmp_path):
    depot.open_parcels("A1", 4)
    depot.open_parcels("A2", 3)
    report = create_summary_df(spark, [("A", 3)], "area string, max_shipping bigint")
    plan = tonight_round_plan(
        spark, depot.write(), target=str(tmp_path), report=report
    ).collect()
    assert sorted(row.round_no for row in plan) == [1, 1, 1, 2, 2, 3, 3]
    depot.rows[TIMETABLE] = depot.rows[TIMETABLE][::-1] * 2
    tonight_round_plan(spark, depot.write(), target=str(tmp_path), report=report)
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read().drop("run_date"), plan)


def test_time_budget_requires_two_training_rounds_and_ignores_future_data(spark, depot):
    settings = Settings(model=ModelSettings(max_trees=2))
    depot.round("2024-05-24 18:00", driver=1)
    depot.round("2024-05-31 18:00", driver=3, seconds=9000)
    depot.round("2024-05-31 18:00", "B1", driver=4)
    depot.round("2024-06-01 18:00", driver=5)
    assert round_time_budget(spark, depot.write(), settings).collect() == []
    depot.round("2024-05-24 18:00", driver=2)
    expected = [(FIRST_BUDGETED_DATE, 3, "A", "friday", 20, 9000, 6000.0, 6000.0)]
    assert_same_rows(round_time_budget(spark, depot.write(), settings), expected)
