"""Tests for output tables and intermediate results on shared storage."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcelpace.errors import SPARK_ERRORS
from parcelpace.operators.concurrency import run_concurrently
from parcelpace.operators.frames import create_summary_df
from parcelpace.storage import table as table_module
from parcelpace.storage.files import SharedPath
from parcelpace.storage.scratch import (
    get_checkpoint_root,
    materialize,
    short_lived_scratch,
)
from parcelpace.storage.table import VersionedTable
from tests.compare import assert_same_rows

FIRST, SECOND = date(2024, 6, 1), date(2024, 6, 2)
SCHEMA = "date date, value int"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path), partition_by="date", schema=SCHEMA)


def make_df(spark, *rows):
    return create_summary_df(spark, rows, SCHEMA)


def test_missing_table_reads_as_empty_only_with_a_schema(spark, table, tmp_path):
    assert not table.exists()
    assert table.read().collect() == []
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_replace_partitions_preserves_other_partitions_and_prior_snapshots(
    spark, table, tmp_path
):
    table.replace(make_df(spark, (FIRST, 1), (SECOND, 2), (None, 3)))
    snapshot_df = table.read()
    original_files = table.read([FIRST]).inputFiles()
    table.replace_partitions(make_df(spark, (None, 4)), [SECOND, None])

    assert_same_rows(
        VersionedTable(spark, str(tmp_path)).read(), [(FIRST, 1), (None, 4)]
    )
    assert_same_rows(snapshot_df, [(FIRST, 1), (SECOND, 2), (None, 3)])
    assert table.read([FIRST]).inputFiles() == original_files
    assert table.partitions() == {FIRST, None}
    assert len(table.stale_folders()) == 2


def test_append_skips_duplicate_batch_and_rejects_older_batch(spark, table):
    for batch_id, value in [(0, 1), (0, 1), (1, 2), (1, 2)]:
        table.append(make_df(spark, (FIRST, value)), batch_id)
    with pytest.raises(ValueError, match="past batch 0"):
        table.append(make_df(spark, (FIRST, 3)), 0)
    assert_same_rows(table.read(), [(FIRST, 1), (FIRST, 2)])


def test_last_written_partitions_are_preserved_on_batch_replay(spark, table):
    assert table.last_written() == set()
    for batch_id, days in enumerate([{FIRST, SECOND}, {FIRST, None}, set()]):
        df = make_df(spark, *((day, batch_id) for day in days))
        table.append(df, batch_id)
        reopened_table = VersionedTable(spark, str(table.path), partition_by="date")
        reopened_table.append(df, batch_id)
        assert table.last_written() == reopened_table.last_written() == days


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, (FIRST, 1)))
    failing_df = table.read().withColumn(
        "value", F.raise_error("disk full").cast("int")
    )
    with pytest.raises(SPARK_ERRORS):
        table.replace(failing_df)
    assert_same_rows(table.read(), [(FIRST, 1)])


def test_job_cleans_up_only_its_own_superseded_writes(spark, table, tmp_path):
    VersionedTable(spark, str(tmp_path), "date").replace(make_df(spark, (FIRST, -1)))
    (previous_job_dir,) = tmp_path.glob("write=*")
    table.append(make_df(spark, (SECOND, 0)))
    for batch_id in range(20):
        table.replace_partitions(make_df(spark, (FIRST, batch_id)), [FIRST], batch_id)
    assert_same_rows(table.read(), [(FIRST, 19), (SECOND, 0)])
    assert previous_job_dir.exists()
    assert len(list(tmp_path.glob("write=*"))) == 4


def test_append_compacts_fragmented_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "_FOLDERS_BEFORE_COMPACTION", 3)
    table = VersionedTable(spark, str(tmp_path), partition_by="value", schema=SCHEMA)
    for day in (FIRST, FIRST, FIRST, SECOND):
        table.append(make_df(spark, (day, -7)), compact=lambda df: df.distinct())
    assert_same_rows(table.read([-7]), [(FIRST, -7), (SECOND, -7)])
    assert len(table.read().inputFiles()) == 1


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path / "note"))
    path.create_text("첫째")
    with pytest.raises(FileExistsError):
        path.create_text("second")
    assert path.read_text() == "첫째"


def test_materialize_writes_to_checkpoint_dir(spark):
    root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(root in Path(file.removeprefix("file://")).parents for file in files)


def test_scratch_context_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        files = [Path(file.removeprefix("file://")) for file in scoped_df.inputFiles()]
        assert files[0].exists()
    assert not files[0].exists()
    assert materialize(outer_df).count() == 3


def test_checkpoint_dir_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(spark)
