"""Tests that interrupted archiving never loses or duplicates rows."""

from datetime import date

import pytest

from parcelpace.jobs.archive import ArchivedTimetable, timetable_archive
from parcelpace.plans.demand import open_volume
from parcelpace.plans.histories import service_history
from parcelpace.sources.schemas import TIMETABLE
from parcelpace.sources.tables import open_sources
from tests.compare import assert_same_rows
from tests.depot import RUN_DATE, TICK, parse_time


def test_archive_is_atomic_and_moves_only_fully_expired_parcels(
    spark, depot, tmp_path, monkeypatch
):
    cutoff = parse_time("2024-06-04 00:00")
    for parcel_id, completed in [
        *[(1, cutoff - TICK)] * 2,
        (1, None),
        (2, cutoff),
        (3, None),
    ]:
        depot.scan(
            parcel_id, created=completed and "2024-05-01 09:00", completed=completed
        )
    depot.scan(None, completed="2024-05-01 19:00")
    depot.scan(4, completed="2024-05-01 19:00")
    depot.scan(4, failed="2024-06-10 19:00")
    timetable = ArchivedTimetable(spark, str(tmp_path))
    timetable.add(open_sources(spark, depot.write()).table(TIMETABLE))

    def simulate_crash(*_):
        raise OSError("the machine went down")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(timetable.live, "replace_partitions", simulate_crash)
        timetable.archive(date(2024, 6, 20), keep_days=1)
    assert timetable.archived_rows().isEmpty()
    for _ in range(2):
        ArchivedTimetable(spark, str(tmp_path)).archive(RUN_DATE, keep_days=10)
        expected_archived = [(*row, RUN_DATE) for row in depot.rows[TIMETABLE][:3]]
        assert_same_rows(timetable.archived_rows(), expected_archived)
        assert_same_rows(timetable.live_rows(), depot.rows[TIMETABLE][3:])
