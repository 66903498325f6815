"""Vectorized text processing in the executors' Python workers, with bounded memory."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parcelpace.llm.corpus import sanitize_text
from parcelpace.storage.files import SharedPath
from parcelpace.storage.scratch import new_scratch_path

BLOCK_BYTES = 3 << 20
MAX_TOKENIZER_BYTES = 64 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it needn't be installed there.

    Skipped if the package was imported from an archive, which was already submitted with the job.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'library')}.zip"
        SharedPath(spark, path).create_bytes(buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def block_ranges(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``BLOCK_BYTES`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // BLOCK_BYTES, return_index=True)
    yield from map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def map_texts(
    text_col: str | Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of non-null, untruncated texts, one value per text."""
    ship_package(SparkSession.active())

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in block_ranges(texts):
                yield func(texts[block])
        # Idle workers are kept for reuse and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return process_batches(sanitize_text(text_col))


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(path: str) -> Broadcast:
    """Broadcast a tokenizer file's bytes, so the file only needs to exist on the Spark driver."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{path} is too large for a tokenizer: over {MAX_TOKENIZER_BYTES} bytes"
        )
    return SparkSession.active().sparkContext.broadcast(Path(path).read_bytes())
