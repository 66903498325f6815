"""Versioned tables with atomic commits, so readers never see a partial write."""

import json
from collections import Counter
from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelpace.operators.frames import create_summary_df
from parcelpace.storage.files import SharedPath, TemporaryFolder

Partition = date | int | None
Partitions = Collection[Partition]

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# An append compacts any partition that spans at least this many directories.
_FOLDERS_BEFORE_COMPACTION = 32


class _Snapshot(NamedTuple):
    number: int
    schema: str | None
    folders: list[str]
    batch: int

    def writes(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders}


def _parse_partition_value(folder: str) -> Partition:
    value = folder.rpartition("=")[2]
    if value == _NULL_PARTITION:
        return None
    return (
        int(value) if value.removeprefix("-").isdigit() else date.fromisoformat(value)
    )


class VersionedTable:
    """A Parquet table whose current files are tracked by a manifest.

    Spark's overwrite mode deletes the old files first, so a crash loses the table. Here each write
    goes to a new ``write=<id>`` subdirectory and is committed by adding the next numbered manifest
    to ``_versions``. Concurrent writers are not supported.

    A job deletes its own writes once neither of the last two versions references them, so streaming
    jobs don't accumulate files. Writes from earlier jobs are left in place; ``stale_folders`` lists
    them for retention cleanup.

    Writes accept an increasing ``batch`` ID and are skipped if it equals the last committed one,
    which makes micro-batch retries idempotent.

    Args:
        partition_by: Date or integer column to partition by.
        schema: Allows the table to be read as empty before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: str | None = None,
    ) -> None:
        self.path = SharedPath(spark, path)
        self._spark = spark
        self._partition_by = partition_by
        self._own_writes: dict[str, TemporaryFolder] = {}
        self._seen = _Snapshot(number=0, schema=schema, folders=[], batch=-1)
        manifests = [
            name for name in (self.path / "_versions").names() if name.endswith(".json")
        ]
        if manifests:
            self._load(self.path / f"_versions/{manifests[-1]}")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        return self._current().batch

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table or selected partitions. The result stays valid through one more write."""
        current = self._current()
        if current.schema is None:
            raise FileNotFoundError(f"No finished table at {self.path}")
        schema = StructType.fromDDL(current.schema)
        paths = [
            f"{self.path}/{folder}"
            for folder in current.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if not paths:
            return create_summary_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", str(self.path))
        return reader.parquet(*paths).select(*schema.names)

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, batch, keep=lambda folder: False)

    def replace_partitions(
        self, df: DataFrame, partitions: Partitions, batch: int | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df`` without rewriting other partitions."""
        self._write(
            df,
            batch,
            keep=lambda folder: _parse_partition_value(folder) not in partitions,
        )

    def append(
        self,
        df: DataFrame,
        batch: int | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda existing: existing,
    ) -> None:
        """Append ``df`` to the table and compact partitions fragmented by repeated appends.

        Args:
            compact: Drops obsolete rows from the existing data of the partitions being compacted.
        """
        folder_counts = Counter(
            map(
                _parse_partition_value,
                self._current().folders if self._partition_by else [],
            )
        )
        if fragmented := {
            part for part, n in folder_counts.items() if n >= _FOLDERS_BEFORE_COMPACTION
        }:
            df = df.unionByName(compact(self.read(fragmented)))
            self.replace_partitions(df, fragmented, batch)
        else:
            self._write(df, batch, keep=lambda folder: True)

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self._current().folders}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self._partition_by).distinct().collect()}

    def last_written(self) -> set[Partition]:
        """Return the partitions written by the latest commit, reading only the manifests."""
        current = self._current()
        prev_manifest = self.path / f"_versions/{current.number - 1:012d}.json"
        prev_folders = (
            json.loads(prev_manifest.read_text())["folders"]
            if prev_manifest.exists()
            else []
        )
        return {
            _parse_partition_value(folder)
            for folder in set(current.folders).difference(prev_folders)
        }

    def stale_folders(self) -> list[str]:
        """Return the directories of superseded or uncommitted writes."""
        write_names = [name for name in self.path.names() if name.startswith("write=")]
        leaf_dirs = {
            leaf for write_name in write_names for leaf in self._leaves(write_name)
        }
        return [
            f"{self.path}/{leaf}"
            for leaf in sorted(leaf_dirs - set(self._current().folders))
        ]

    def _note_after(self, snapshot: _Snapshot) -> SharedPath:
        return self.path / f"_versions/{snapshot.number + 1:012d}.json"

    def _load(self, manifest: SharedPath) -> None:
        self._seen = _Snapshot(**json.loads(manifest.read_text()))

    def _current(self) -> _Snapshot:
        while (manifest := self._note_after(self._seen)).exists():
            self._load(manifest)
        return self._seen

    def _leaves(self, write_name: str) -> list[str]:
        if not self._partition_by:
            return [write_name]
        names = (self.path / write_name).names()
        return [
            f"{write_name}/{name}"
            for name in names
            if name.startswith(f"{self._partition_by}=")
        ]

    def _write(
        self, df: DataFrame, batch: int | None, keep: Callable[[str], bool]
    ) -> None:
        current = self._current()
        if batch == current.batch:
            return
        if batch is not None and batch < current.batch:
            raise ValueError(
                f"{self.path} is past batch {batch}; was its checkpoint lost?"
            )
        write_dir = TemporaryFolder(self._spark, str(self.path), "write=w")
        if self._partition_by:
            # Rebalance to avoid small files while still splitting very large partitions.
            df = df.hint("rebalance", self._partition_by)
        df.write.parquet(str(write_dir), mode="append", partitionBy=self._partition_by)
        new_snapshot = _Snapshot(
            number=current.number + 1,
            schema=df.schema.toNullable().toDDL(),
            folders=[*filter(keep, current.folders), *self._leaves(write_dir.name)],
            batch=current.batch if batch is None else batch,
        )
        self._note_after(current).create_text(json.dumps(new_snapshot._asdict()))
        self._own_writes[write_dir.name] = write_dir
        for name in self._own_writes.keys() - current.writes() - new_snapshot.writes():
            self._own_writes.pop(name).remove()
