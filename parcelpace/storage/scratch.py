"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from parcelpace.storage.files import TemporaryFolder

_lock = Lock()
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar("scratch", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which Spark ML is told to use as well.

    Without that setting a temporary folder stands in, but only when Spark runs on one machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    with _lock:
        if sc.getCheckpointDir() is None:
            if not root and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="parcelpace-"))
    return root or sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    root = get_checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, root)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(spark, root, "parcelpace")
            _application_folders[key].remove_at_exit()
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it doesn't accumulate in streaming jobs."""
    folder = TemporaryFolder(spark, str(_get_application_folder(spark)), "block")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, preserving its partitioning and order."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once, write it to Parquet and return the stored copy.

    Unlike a cache, the copy survives executor loss and truncates the lineage. Its size on disk also
    tells the planner whether it is small enough to broadcast.

    Args:
        spark: Session used to read the copy. Defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
