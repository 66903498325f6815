"""Binary shard format for token IDs, bit-packed at the minimum width for the vocabulary.

All numbers are little-endian. The file layout is:

* blocks: token IDs of whole documents, least significant bit first, padded to a multiple of 8 IDs;
* block table: each block's starting token offset and byte offset, plus an end sentinel;
* document table: each document's ID, a validity flag for that ID, and its end token offset;
* footer: the bit width, the lengths of both tables, and the magic bytes.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAGIC = b"PACKIDS1"
_FOOTER = struct.Struct("<QQQ8s")
_BLOCK_DTYPE = np.dtype([("token", "<i8"), ("byte", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("end", "<i8")])
# A group of eight IDs is byte-aligned at any bit width.
_IDS_PER_GROUP = 8


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every ID in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def _iter_bit_overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(lane, byte, shift)`` for each overlapping ID and byte in a group.

    ``shift`` is the bit offset of the byte relative to the start of the ID.
    """
    for lane in range(_IDS_PER_GROUP):
        for byte in range(lane * bits // 8, ((lane + 1) * bits + 7) // 8):
            yield lane, byte, 8 * byte - lane * bits


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack IDs using ``bits`` bits each (at most 32)."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bits:
        raise ValueError(f"An id doesn't fit in {bits} bits")
    lanes = (
        np.pad(ids.astype(np.uint32), (0, -len(ids) % _IDS_PER_GROUP))
        .reshape(-1, _IDS_PER_GROUP)
        .T.copy()
    )
    packed = np.zeros((bits, lanes.shape[1]), np.uint8)
    for lane, byte, shift in _iter_bit_overlaps(bits):
        part = lanes[lane] >> shift if shift >= 0 else lanes[lane] << -shift
        packed[byte] |= part.astype(np.uint8)
    return np.ascontiguousarray(packed.T).tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Unpack groups of IDs into unsigned 32-bit integers, including any padding."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits).T.copy()
    lanes = np.zeros((_IDS_PER_GROUP, packed.shape[1]), "<u4")
    for lane, byte, shift in _iter_bit_overlaps(bits):
        part = packed[byte].astype(np.uint32)
        lanes[lane] |= part << shift if shift >= 0 else part >> -shift
    lanes &= (1 << bits) - 1
    return lanes.T.ravel()


class ShardWriter:
    """Streams blocks of documents to a shard, keeping only the two index tables in memory."""

    def __init__(self, stream: pa.NativeFile, bits: int) -> None:
        self._stream = stream
        self._bits = bits
        self._blocks = [(0, 0)]
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]
        self.n_tokens = 0

    def add_block(self, document_ids: pa.Array, tokens: pa.ListArray) -> None:
        documents = np.empty(len(tokens), _DOCUMENT_DTYPE)
        documents["id"] = document_ids.fill_null(0)
        documents["has_id"] = document_ids.is_valid()
        documents["end"] = self.n_tokens + np.cumsum(
            tokens.value_lengths(), dtype=np.int64
        )
        token_ids = tokens.flatten().to_numpy()
        self._stream.write(pack(token_ids, self._bits))
        self.n_tokens += len(token_ids)
        self._documents.append(documents)
        self._blocks.append((self.n_tokens, self._stream.tell()))

    def finish(self) -> None:
        """Write the index tables and footer. The shard is unreadable until this is called."""
        documents = np.concatenate(self._documents)
        self._stream.write(
            np.array(self._blocks, _BLOCK_DTYPE).tobytes() + documents.tobytes()
        )
        self._stream.write(
            _FOOTER.pack(self._bits, len(self._blocks), len(documents), _MAGIC)
        )


class ShardReader:
    """Random-access reader for the token IDs in a shard.

    Attributes:
        document_ids: Document IDs in storage order.
        bounds: Token offsets; document ``i`` spans ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("Not a finished file of packed token ids")
        self.bits, n_blocks, n_documents, _ = _FOOTER.unpack(footer)
        tables_size = (
            n_blocks * _BLOCK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        tables = file.read_at(tables_size, footer_offset - tables_size)
        self._blocks = np.frombuffer(tables, _BLOCK_DTYPE, n_blocks)
        documents = np.frombuffer(
            tables, _DOCUMENT_DTYPE, n_documents, self._blocks.nbytes
        )
        self.document_ids = pa.array(documents["id"].copy(), mask=~documents["has_id"])
        self.bounds = np.concatenate([[0], documents["end"]])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in ``[start, stop)``, reading only the required bytes."""
        offsets = self._blocks["token"]
        if not 0 <= start <= stop <= offsets[-1]:
            raise IndexError(
                f"The file has {offsets[-1]} tokens, not {start} to {stop}"
            )
        parts = [np.empty(0, "<u4")]
        for block in range(
            offsets.searchsorted(start, "right") - 1, offsets.searchsorted(stop)
        ):
            low, high = (
                np.clip([start, stop], *offsets[block : block + 2]) - offsets[block]
            )
            group, lane = divmod(low, _IDS_PER_GROUP)
            n_bytes = (-(-high // _IDS_PER_GROUP) - group) * self.bits
            data = self._file.read_at(
                n_bytes, self._blocks["byte"][block] + group * self.bits
            )
            parts.append(unpack(data, self.bits)[lane : lane + high - low])
        return np.concatenate(parts)

    def document(self, index: int) -> np.ndarray:
        """Return the token IDs of the document at position ``index`` in the shard."""
        return self.tokens(self.bounds[index], self.bounds[index + 1])

    def block_documents(self) -> Iterator[slice]:
        """Return a slice of document indices for each block."""
        ends = self.bounds.searchsorted(self._blocks["token"][1:], "right") - 1
        return map(slice, [0, *ends[:-1].tolist()], ends.tolist())
