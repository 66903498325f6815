"""Subword tokenization lattice with best-path and n-best decoding.

A forward Viterbi pass computes the best score at each position. A backward A* search then uses
those scores as its heuristic. The heuristic is exact, so complete paths are produced in score order
with no wasted expansions (Nagata, 1994). Scores are integers so that ties compare exactly.
"""

from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

TokenIds = tuple[int, ...]


class PieceVocabulary:
    """A vocabulary of scored subword pieces, with a fallback for out-of-vocabulary characters.

    Args:
        byte_ids: Token ID for each byte value, used for byte fallback. If empty, out-of-vocabulary
            characters map to ``unknown_id``.
        fallback_score: Score assigned to an out-of-vocabulary character.
    """

    def __init__(
        self,
        scored_ids: Mapping[str, tuple[int, int]],
        byte_ids: Sequence[int],
        unknown_id: int,
        fallback_score: int,
    ) -> None:
        # Suffixes that are not pieces map to (), indicating that a longer piece may still match.
        self.endings = {
            piece[start:]: () for piece in scored_ids for start in range(1, len(piece))
        }
        self.endings |= {
            piece: (score, (id_,)) for piece, (score, id_) in scored_ids.items()
        }
        self.fallback_score = fallback_score
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id

    def fallback_ids(self, character: str) -> TokenIds:
        if not self._byte_ids:
            return (self._unknown_id,)
        return tuple(self._byte_ids[byte] for byte in character.encode())


class BestPath(NamedTuple):
    """The highest-scoring tokenization and its margin (``lead``) over the second best, if any."""

    ids: list[int]
    score: int
    lead: int | None


class Lattice:
    """All tokenizations of consecutive segments. Pieces never cross segment boundaries."""

    def __init__(self, vocab: PieceVocabulary, *segments: str) -> None:
        suffixes = vocab.endings
        # Incoming arcs at each position, sorted by descending score. Each arc is a tuple of
        # (best score of a path ending with this arc, start position, token IDs).
        self._arcs: list[list[tuple[int, int, TokenIds]]] = [[]]
        self._forward = forward = [0]
        for segment in segments:
            offset = len(forward) - 1
            for end, character in enumerate(segment):
                arcs = []
                if not suffixes.get(character):
                    score = forward[-1] + vocab.fallback_score
                    arcs.append((score, offset + end, vocab.fallback_ids(character)))
                for start in range(end, -1, -1):
                    if (piece := suffixes.get(segment[start : end + 1])) is None:
                        break
                    if piece:
                        arcs.append(
                            (
                                forward[offset + start] + piece[0],
                                offset + start,
                                piece[1],
                            )
                        )
                arcs.sort(reverse=True)
                self._arcs.append(arcs)
                forward.append(arcs[0][0])

    def best(self) -> BestPath:
        """Return the Viterbi path (the first result of ``paths``) and its score margin.

        The second-best path diverges at exactly one node, which determines the margin.
        """
        node, ids, margins = len(self._arcs) - 1, [], []
        while node:
            arcs = self._arcs[node]
            if len(arcs) > 1:
                margins.append(arcs[0][0] - arcs[1][0])
            _, node, arc_ids = arcs[0]
            ids += arc_ids[::-1]
        return BestPath(ids[::-1], self._forward[-1], min(margins, default=None))

    def paths(self) -> Iterator[tuple[int, list[tuple[int, TokenIds]]]]:
        """Yield every path in descending score order as ``(score, [(start, ids), ...])``."""
        # Break ties toward the hypothesis nearest the start, so tied paths finish one at a time.
        counter = count()
        frontier = [(-self._forward[-1], len(self._arcs) - 1, next(counter), None)]
        while frontier:
            cost, node, _, tail = heappop(frontier)
            for score, start, ids in self._arcs[node]:
                extra_cost = self._forward[node] - score
                heappush(
                    frontier,
                    (cost + extra_cost, start, next(counter), ((start, ids), tail)),
                )
            if node == 0:
                arcs = []
                while tail:
                    arc, tail = tail
                    arcs.append(arc)
                yield -cost, arcs
