"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

The algorithm repeatedly marks the longest common run of unmarked tokens in two sequences as a
tile. Tiles can match in any order, so a passage with reordered sentences gets the same coverage
as a verbatim copy.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003


class Tile(NamedTuple):
    """A run of ``length`` tokens shared by the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence that tracks unmarked ranges and provides rolling window hashes."""

    def __init__(
        self, tokens: Sequence[int], unmarked_ranges: list[tuple[int, int]]
    ) -> None:
        self.tokens = tokens
        self.stretches = unmarked_ranges
        self._marked = bytearray(len(tokens))
        prefix_hashes = accumulate(
            tokens, lambda acc, token: (acc * _HASH_BASE + token) % _HASH_MODULUS
        )
        self._prefixes = [0, *prefix_hashes]

    def longest_stretch(self) -> int:
        return max((stop - start for start, stop in self.stretches), default=0)

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start offset and hash of every window within an unmarked range."""
        shift = pow(_HASH_BASE, length, _HASH_MODULUS)
        prefixes = self._prefixes
        for range_start, range_stop in self.stretches:
            for start in range(range_start, range_stop - length + 1):
                yield start, (
                    prefixes[start + length] - prefixes[start] * shift
                ) % _HASH_MODULUS

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is unmarked.

        Checking the endpoints is enough because no existing tile is shorter than the window.
        """
        return not (self._marked[start] or self._marked[start + length - 1])

    def mark(self, start: int, length: int) -> None:
        stop = start + length
        self._marked[start:stop] = b"\1" * length
        self.stretches = [
            subrange
            for low, high in self.stretches
            for subrange in ((low, min(high, start)), (max(low, stop), high))
            if subrange[0] < subrange[1]
        ]


def _iter_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> Iterator[Tile]:
    """For each unmarked pattern window, yield the first text match that is still unmarked."""
    starts_by_hash = defaultdict(deque)
    for start, window_hash in text.windows(length):
        starts_by_hash[window_hash].append(start)
    for pattern_start, window_hash in pattern.windows(length):
        if not (starts := starts_by_hash.get(window_hash)) or not pattern.is_free(
            pattern_start, length
        ):
            continue
        while starts and not text.is_free(starts[0], length):
            starts.popleft()
        pattern_window = pattern.tokens[pattern_start : pattern_start + length]
        for start in starts:
            if (
                text.is_free(start, length)
                and text.tokens[start : start + length] == pattern_window
            ):
                yield Tile(pattern_start, start, length)
                break


def _longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int
) -> int:
    """Binary search for the longest unmarked match length, or 0 if none reaches ``min_length``."""
    longest = 0
    low = min_length
    high = min(pattern.longest_stretch(), text.longest_stretch())
    length = high
    while low <= high:
        if next(_iter_matches(pattern, text, length), None):
            longest, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return longest


def greedy_tiles(
    pattern: Sequence[int],
    text: Sequence[int],
    min_match: int,
    text_ranges: list[tuple[int, int]] | None = None,
) -> list[Tile]:
    """Return tiles of at least ``min_match`` tokens, ordered by descending length, then position.

    Args:
        text_ranges: Ranges of ``text`` that tiles must lie within. Defaults to the entire text.
    """
    pattern_seq = _TokenSequence(pattern, [(0, len(pattern))])
    text_seq = _TokenSequence(text, text_ranges or [(0, len(text))])
    tiles = []
    while length := _longest_match_length(pattern_seq, text_seq, min_match):
        for tile in _iter_matches(pattern_seq, text_seq, length):
            pattern_seq.mark(tile.pattern_start, length)
            text_seq.mark(tile.text_start, length)
            tiles.append(tile)
    return tiles
