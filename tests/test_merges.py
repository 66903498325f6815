"""Tests that jobs maintaining stored tables are idempotent and avoid unnecessary rewrites."""

from datetime import date, datetime

import pytest

from parcelpace import Settings
from parcelpace.jobs import parcel_tables
from parcelpace.jobs.history_merge import history_table, service_history_upsert
from parcelpace.jobs.parcel_tables import (
    merge_status,
    parcel_fact_table,
    parcel_status_upsert,
    status_table,
)
from parcelpace.plans.histories import service_history
from parcelpace.quality.quarantine import validate_timetable
from parcelpace.sources.schemas import CONTAINERS, SECTORS, TIMETABLE
from parcelpace.sources.tables import open_sources
from tests.compare import assert_same_rows, run_reference_query, select


def test_late_arriving_scans_update_delete_and_insert_rounds(spark, depot, tmp_path):
    depot.round("2024-03-10 18:00", driver=1)
    depot.round("2024-05-01 18:00", driver=2, color=None)
    for driver, code in {3: "A1", 4: "B1"}.items():
        depot.round("2024-06-07 18:00", driver=driver)
        parcel = depot.parcel(code, depot.container(driver))
        depot.scan(parcel, departed="2024-06-07 18:00", completed="2024-06-07 21:00")
    depot.round("2024-06-10 18:00", driver=5)
    source_dir, target = depot.write(), str(tmp_path)

    def run_upsert():
        merged_df = service_history_upsert(spark, source_dir, target=target)
        return dict(merged_df.select("user_id", "change").collect())

    assert run_upsert() == {
        1: "deleted",
        2: "unchanged",
        3: "updated",
        4: "deleted",
        5: "inserted",
    }
    original_files = history_table(spark, target).read([date(2024, 5, 1)]).inputFiles()
    assert run_upsert() == {2: "unchanged", 3: "unchanged", 5: "unchanged"}
    assert (
        history_table(spark, target).read([date(2024, 5, 1)]).inputFiles()
        == original_files
    )


@pytest.mark.parametrize(
    "next_run", [datetime(2024, 6, 14, 3, 10), datetime(2024, 7, 5, 3, 10)]
)
def test_upserts_apply_late_scans_and_skip_unchanged_partitions(
    spark, depot, tmp_path, next_run
):
    depot.round("2024-05-01 18:00")
    depot.round("2024-06-03 18:00")
    history_path = f"{tmp_path}/history"
    status_path = f"{tmp_path}/status"

    def upsert_and_verify(settings: Settings) -> list[str]:
        source_dir = depot.write()
        merged_df = service_history_upsert(spark, source_dir, settings, history_path)
        current_df = merged_df.filter("change != 'deleted'").drop("change")
        assert_same_rows(current_df, service_history(spark, source_dir, settings))
        rebuilt_df = parcel_status_upsert(spark, source_dir, settings)
        assert_same_rows(
            parcel_status_upsert(spark, source_dir, settings, status_path), rebuilt_df
        )
        unchanged_history = history_table(spark, history_path).read([date(2024, 5, 1)])
        unchanged_status = status_table(spark, status_path).read([date(2024, 4, 29)])
        return unchanged_history.inputFiles() + unchanged_status.inputFiles()

    original_files = upsert_and_verify(Settings())
    depot.round("2024-06-03 18:00", parcels=1)
    depot.round("2024-06-17 18:00")
    depot.scan(depot.parcel())
    assert upsert_and_verify(Settings(next_run)) == original_files
    assert len(original_files) == 2


def test_reconcile_applies_container_and_sector_corrections(spark, depot, tmp_path):
    depot.round("2024-05-01 18:00", driver=1)
    depot.round("2024-05-02 18:00", "B1", driver=2)
    depot.round("2024-05-03 18:00", driver=3)
    target = str(tmp_path)
    service_history_upsert(spark, depot.write(), target=target)
    original_files = history_table(spark, target).read([date(2024, 5, 1)]).inputFiles()

    container, _, color = depot.rows[CONTAINERS].pop()
    depot.ensure(CONTAINERS, container, 4, color)
    sector, code, _ = depot.rows[SECTORS].pop()
    depot.ensure(SECTORS, sector, code, 0)
    merged_df = service_history_upsert(
        spark, depot.write(), target=target, reconcile=True
    )
    changes = dict(merged_df.select("user_id", "change").collect())
    assert changes == {1: "unchanged", 2: "deleted", 3: "deleted", 4: "inserted"}
    assert (
        history_table(spark, target).read([date(2024, 5, 1)]).inputFiles()
        == original_files
    )


def test_merge_status_does_not_overwrite_newer_rows(spark, depot, tmp_path):
    depot.scan(1, created="2024-05-01 09:00")
    depot.scan(1, created="2024-05-01 09:00", completed="2024-06-10 19:00")
    depot.scan(2)
    depot.scan(None, created="2024-05-01 09:00")
    scans = open_sources(spark, depot.write()).scans
    table = status_table(spark, str(tmp_path))
    older = scans.filter("completed_at IS NULL")
    newer = scans.filter("completed_at IS NOT NULL")
    for batch, status in [
        (older, "created"),
        (newer, "delivered"),
        (older, "delivered"),
    ]:
        merge_status(table, batch)
        assert_same_rows(
            table.read().select("parcel_id", "status"), [(1, status), (2, "created")]
        )


def test_initial_load_reads_timetable_once_for_checksums_and_once_per_batch(
    spark, depot
):
    depot.round("2024-05-01 18:00", parcels=2)
    depot.round("2024-06-10 18:00", parcels=3)
    sources = open_sources(spark, depot.write())
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    timetable = sources.table(TIMETABLE)
    tracked = sources.replacing(
        {TIMETABLE: timetable.mapInArrow(count_rows, timetable.schema)}
    )
    assert parcel_status_upsert(spark, tracked).count() == 5
    assert rows_read.value == 3 * 5


@pytest.mark.parametrize("interrupted", [False, True])
def test_status_upsert_with_nulls_and_duplicates(
    spark, depot, tmp_path, monkeypatch, interrupted
):
    for parcel in (1, 2, None):
        depot.scan(parcel)
    depot.scan(3, created="2024-05-01 09:00")
    depot.scan(4, failed="2024-06-12 19:00")
    for parcel in (2, 3, 4, 5, None):
        depot.scan(parcel, completed="2024-06-07 21:00")
    depot.rows[TIMETABLE] *= 2
    source_dir, target = depot.write(), str(tmp_path)

    def merge_and_crash(table, scans):
        merge_status(table, scans)
        raise OSError("the machine went down")

    if interrupted:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="went down"):
            patch.setattr(parcel_tables, "merge_status", merge_and_crash)
            parcel_status_upsert(spark, source_dir, target=target)
        stored = dict(
            status_table(spark, target).read().select("parcel_id", "status").collect()
        )
        assert stored == {1: "created", 2: "created", 3: "created", 4: "failed"}
    merged_df = parcel_status_upsert(spark, source_dir, target=target)
    assert_same_rows(merged_df, run_reference_query(source_dir, "parcel_status_upsert"))
    rerun_df = parcel_status_upsert(spark, source_dir, target=target)
    assert set(rerun_df.inputFiles()) == set(merged_df.inputFiles())


def test_fact_table_overwrite_is_idempotent(spark, depot, tmp_path):
    depot.open_parcels("A1", 2)
    depot.parcel()
    source_dir = depot.write()
    for _ in range(2):
        dates = parcel_fact_table(spark, source_dir, str(tmp_path)).select(
            "created_date"
        )
        assert_same_rows(dates, [(None,), (date(2024, 6, 14),), (date(2024, 6, 14),)])
    assert spark.read.parquet(f"{tmp_path}/version=current").count() == 3
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_union_of_valid_and_quarantined_rows_equals_timetable(spark, messy, tmp_path):
    valid_df, quarantined_df, counts = validate_timetable(
        open_sources(spark, messy), str(tmp_path)
    )
    combined_df = valid_df.unionByName(quarantined_df.drop("reason"))
    assert_same_rows(combined_df, select(messy, f"FROM {TIMETABLE}"))
    counts_sql = "SELECT reason, count(*) FROM timetable_quarantine GROUP BY reason"
    assert counts == dict(select(messy, counts_sql, "timetable_quarantine"))
    assert len(counts) == 6
