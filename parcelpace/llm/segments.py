"""Splitting of text batches into words or other segments, without a Python object per segment.

Natural text is repetitive, so the operators run expensive computations once per distinct segment
and map the results back with array lookups.
"""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which byte values are in ``members``."""
    return np.isin(np.arange(256), list(members))


ASCII_SPACE = byte_lookup_table(b" \t\n\v\f\r")
ASCII_LETTER = byte_lookup_table(string.ascii_letters.encode())
_LETTER_OR_DIGIT = ASCII_LETTER | byte_lookup_table(
    string.digits.encode() + bytes(range(0x80, 0x100))
)
# Matches a character from a script written without spaces, or a non-ASCII separator.
_UNICODE_BOUNDARY_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7f]"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


class Segments(NamedTuple):
    """Dictionary-encoded segments: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of segments in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each segment belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def totals(self, segment_values: np.ndarray) -> np.ndarray:
        """Sum values over each text's segments, given one integer per distinct segment."""
        return np.diff(sizes_to_offsets(segment_values[self.codes])[self.bounds])

    def joined(self, segment_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate lists over each text's segments, given one list per distinct segment."""
        lists = segment_lists.take(self.codes)
        return pa.ListArray.from_arrays(lists.offsets.take(self.bounds), lists.values)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the texts' offsets into that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_segments(
    data: np.ndarray, segment_offsets: np.ndarray, bounds: np.ndarray
) -> Segments:
    buffers = pa.py_buffer(segment_offsets), pa.py_buffer(data)
    encoded = pa.LargeStringArray.from_buffers(
        len(segment_offsets) - 1, *buffers
    ).dictionary_encode()
    return Segments(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), bounds
    )


def cut(data: np.ndarray, offsets: np.ndarray, split_after: np.ndarray) -> Segments:
    """Split texts losslessly into segments; ``split_after[i]`` marks a split after byte ``i``."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return _build_segments(
        data, segment_offsets, np.searchsorted(segment_offsets, offsets)
    )


def _extract_byte_runs(texts: pa.Array, lookup_table: np.ndarray) -> Segments:
    data, offsets = raw_bytes(texts)
    in_run = lookup_table[data]
    after_gap = np.concatenate([[True], ~in_run])
    after_gap[offsets] = True
    is_start = in_run & after_gap[:-1]
    run_bytes = data[in_run]
    segment_offsets = np.append(np.flatnonzero(is_start[in_run]), len(run_bytes))
    return _build_segments(
        run_bytes, segment_offsets, np.searchsorted(np.flatnonzero(is_start), offsets)
    )


def split_on_whitespace(texts: pa.Array) -> Segments:
    """Split texts on ASCII whitespace, without normalization."""
    return _extract_byte_runs(texts, ~ASCII_SPACE)


def split_normalized_words(texts: pa.Array) -> Segments:
    """Split texts into lowercase alphanumeric runs; each Chinese or Japanese character is a word."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_BOUNDARY_PATTERN, r" \1 "
    )
    return _extract_byte_runs(spaced, _LETTER_OR_DIGIT)


class SegmentCache:
    """Caches the result of ``compute`` for each string in size-bounded Arrow arrays.

    An entry uses a fifth of the memory that it would in a dict. The cache is cleared when full.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 48 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._keys, self._values = pa.array([], pa.string()), self._compute([])

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, computing any cache misses. Keys must be unique."""
        request_indices = pc.index_in(self._keys, keys).fill_null(-1).to_numpy()
        hit_slots = np.flatnonzero(request_indices >= 0)
        slots = np.full(len(keys), -1)
        slots[request_indices[hit_slots]] = hit_slots
        if len(missing_keys := keys.filter(slots < 0)):
            slots[slots < 0] = len(self._keys) + np.arange(len(missing_keys))
            computed = self._compute(
                missing_keys.to_numpy(zero_copy_only=False).tolist()
            )
            self._values = pa.concat_arrays([self._values, computed])
            self._keys = pa.concat_arrays([self._keys, missing_keys])
        values = self._values.take(slots)
        if self._keys.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        return values
