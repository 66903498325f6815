"""Compare backfilled reports with the reference SQL run on the scans known as of each date."""

from datetime import date

import pytest

from parcelpace.analytics.hindsight import capacity_changes, capacity_outcomes
from parcelpace.definitions import load_definition
from parcelpace.functions.clock import date_range
from parcelpace.jobs.backfill import capacity_backfill
from parcelpace.operators.frames import create_summary_df
from parcelpace.sources.schemas import COLUMNS, TIMETABLE
from parcelpace.storage.table import VersionedTable
from tests.compare import assert_same_rows, connect, select
from tests.depot import RUN_DATE


def get_expected_report(source_dir: str, run_date: date) -> list[tuple]:
    key_col, *timestamp_cols = COLUMNS[TIMETABLE]
    as_of_cols = ", ".join(
        f"CASE WHEN {t} <= '{run_date} 03:10' THEN {t} END AS {t}"
        for t in timestamp_cols
    )
    connection = connect(source_dir)
    connection.execute(f"ALTER VIEW {TIMETABLE} RENAME TO all_scans")
    connection.execute(
        f"CREATE VIEW {TIMETABLE} AS SELECT {key_col}, {as_of_cols} FROM all_scans"
    )
    sql = load_definition("area_capacity").replace(str(RUN_DATE), str(run_date))
    return [(run_date, *row) for row in connection.execute(sql).fetchall()]


@pytest.fixture(scope="module")
def reports(messy) -> list[tuple]:
    return [
        row
        for day in date_range(date(2024, 5, 31), RUN_DATE)
        for row in get_expected_report(messy, day)
    ]


def test_published_reports_can_replace_backfilled_reports(spark, depot):
    depot.round("2024-06-07 18:00", parcels=20)
    time_fields = "predicted_time_per_delivery double, available_delivery_time double"
    metric_fields = f"{time_fields}, max_shipping bigint"
    rows = [
        (date(2024, 6, 7), "A", 100.0, 1900.0, 19),
        (RUN_DATE, "A", 100.0, 2500.0, 25),
    ]
    published_df = create_summary_df(
        spark, rows, f"run_date date, area string, {metric_fields}"
    )
    outcomes_df = capacity_outcomes(spark, depot.write(), published=published_df)
    assert_same_rows(outcomes_df, [(date(2024, 6, 7), True, 1, 20, 20, 1.0)])
    changes_df = capacity_changes(spark, depot.write(), published=published_df)
    assert_same_rows(changes_df, [("A", 19, 25, 6.0, 0.0)])
