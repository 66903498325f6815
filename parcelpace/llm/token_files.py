"""Storage for a tokenized corpus as bit-packed binary shards, ordered by document ID.

Each task attempt writes uniquely named shards, and Spark commits the manifest that lists them.
At worst, a failed or retried attempt leaves orphaned files that readers never open.
"""

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelpace.llm.byte_bpe import pretokenize, parse_tokenizer
from parcelpace.llm.corpus import sanitize_text
from parcelpace.llm.segments import SegmentCache
from parcelpace.llm.shard_format import ShardReader, ShardWriter, min_bit_width
from parcelpace.llm.workers import block_ranges, broadcast_tokenizer, ship_package
from parcelpace.operators.ordering import add_running_totals
from parcelpace.storage.files import SharedPath
from parcelpace.storage.scratch import materialize

_SEGMENTS_PER_CALL = 2048

# A batch of document IDs and the token IDs of each document.
Block = tuple[pa.Array, pa.ListArray]


class Encoder:
    """Encodes batches of texts with the tokenizers library, caching results per distinct word."""

    def __init__(self, tokenizer: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = SegmentCache(self._encode)

    def _encode(self, segments: list[str]) -> pa.Array:
        token_ids = []
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            batch = segments[start : start + _SEGMENTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            token_ids += [encoding.ids for encoding in encodings]
        return pa.array(token_ids, pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token IDs of each text with ``end_id`` appended."""
        segments = pretokenize(texts)
        tokens = segments.joined(self._memo(segments.distinct))
        offsets = tokens.offsets.to_numpy()
        with_eos = np.insert(tokens.values.to_numpy(), offsets[1:], end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), with_eos
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(tokenizer: bytes) -> Encoder:
    """Return a per-worker encoder so that cached encodings are reused across tasks."""
    return Encoder(tokenizer)


def _write_shards(
    blocks: Iterator[Block], shards_uri: str, bits: int, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Write a task's blocks to shards and yield each shard's sort key, name and token count."""
    fs, path = FileSystem.from_uri(shards_uri)
    partition_id = TaskContext.get().partitionId()
    for shard_index, first_block in enumerate(blocks):
        name = f"{partition_id:06d}-{shard_index:04d}-{uuid4().hex}.ids"
        with fs.open_output_stream(f"{path}/{name}") as stream:
            writer = ShardWriter(stream, bits)
            for block in chain([first_block], blocks):
                writer.add_block(*block)
                if writer.n_tokens >= shard_tokens:
                    break
            writer.finish()
        sort_key = partition_id << 20 | shard_index
        yield pa.record_batch(
            {"place": [sort_key], "file": [name], "n_tokens": [writer.n_tokens]}
        )


def _read_shard(
    reader: ShardReader, shard_offset: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for doc_slice in reader.block_documents():
        bounds = reader.bounds[doc_slice.start : doc_slice.stop + 1]
        ids, offsets = reader.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
        columns = {
            "doc_id": reader.document_ids[doc_slice],
            "start": shard_offset + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids_crc32": [
                zlib.crc32(ids[low:high]) for low, high in pairwise(offsets.tolist())
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            )
        yield pa.record_batch(columns)


class TokenFiles:
    """A directory with ``shards`` of packed token IDs and a ``manifest`` of their corpus offsets.

    The path must be accessible to executors through Arrow: a shared mount, S3, GCS or HDFS.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._shards = SharedPath(spark, path) / "shards"
        self._manifest = SharedPath(spark, path) / "manifest"
        ship_package(spark)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 27,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        """Tokenize each text in full, append ``end_id``, and write in ascending integer ID order.

        Every row is written. Null IDs sort first, and ties are broken by text hash. Null and empty
        texts encode to just ``end_id``, and empty input produces an empty manifest. Other columns
        are ignored regardless of name.

        Args:
            shard_tokens: Token count at which a shard is closed. Documents are never split.

        Raises:
            FileExistsError: If the directory already contains a corpus.
        """
        if self._manifest.exists():
            raise FileExistsError(f"{self._manifest} exists")
        tokenizer = broadcast_tokenizer(tokenizer_path)
        spec = parse_tokenizer(tokenizer.value)
        added_ids = [token["id"] for token in spec["added_tokens"]]
        bits = min_bit_width(
            max(end_id, *added_ids, *spec["model"]["vocab"].values()) + 1
        )
        self._shards.make_folder()
        shards_uri = self._shards.uri()

        def encode_and_write(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encode = _get_cached_encoder(tokenizer.value)
            blocks = (
                (batch["id"][block], encode(batch["text"][block], end_id))
                for batch in batches
                for block in block_ranges(batch["text"])
            )
            return _write_shards(blocks, shards_uri, bits, shard_tokens)

        texts = docs.select(
            F.col(id_column).cast("bigint").alias("id"),
            F.xxhash64(text_column).alias("tie"),
            sanitize_text(text_column).alias("text"),
        )
        ordered = texts.repartitionByRange("id", "tie").sortWithinPartitions(
            "id", "tie"
        )
        shards = ordered.mapInArrow(
            encode_and_write, "place bigint, file string, n_tokens bigint"
        )
        manifest = add_running_totals(materialize(shards), "place", ["n_tokens"], by=[])
        start = F.col("n_tokens_so_far") - F.col("n_tokens")
        manifest.select("file", start.alias("start"), "n_tokens").write.parquet(
            str(self._manifest)
        )

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``start`` token offset in the corpus, and ``n_tokens``."""
        return self._spark.read.parquet(str(self._manifest))

    def read(self, with_ids: bool = True) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

        The checksum is computed over the token IDs as little-endian unsigned 32-bit integers.
        """
        shards_uri = self._shards.uri()

        def unpack_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, path = FileSystem.from_uri(shards_uri)
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with fs.open_input_file(f"{path}/{entry['file']}") as file:
                    yield from _read_shard(ShardReader(file), entry["start"], with_ids)

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        manifest = self.manifest()
        partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "start")
        return partitioned.mapInArrow(
            unpack_shards, schema + (", ids array<int>" if with_ids else "")
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in the corpus range ``[start, stop)``, e.g. a training sequence."""
        fs, path = FileSystem.from_uri(self._shards.uri())
        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        parts = [np.empty(0, "<u4")]
        for entry in self.manifest().filter(overlaps).orderBy("start").collect():
            with fs.open_input_file(f"{path}/{entry.file}") as file:
                low, high = max(start - entry.start, 0), min(
                    stop - entry.start, entry.n_tokens
                )
                parts.append(ShardReader(file).tokens(low, high))
        return np.concatenate(parts)
