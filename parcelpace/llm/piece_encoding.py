"""N-best SentencePiece encoding of full texts, and decoding.

A text's lattice splits into short segments that no piece spans, so the best path is computed once
per distinct segment. The next N - 1 paths can only differ from it in the N - 1 segments with the
smallest margin between their best and second-best scores. An A* search over just those segments is
therefore exact, and its paths are stored as a few edits to the best path.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from parcelpace.llm.lattice import Lattice
from parcelpace.llm.piece_model import SCORE_UNIT, PieceModel
from parcelpace.llm.segments import SegmentCache, sizes_to_offsets
from parcelpace.llm.workers import broadcast_tokenizer, map_texts, ship_package

_IDS_TYPE = pa.list_(pa.int32())
_BEST_PATH_TYPE = pa.struct({"ids": _IDS_TYPE, "score": pa.int64(), "lead": pa.int64()})
_EDIT_TYPE = pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": _IDS_TYPE})
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {
        "ids": _IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)
_INFINITE_MARGIN = np.iinfo(np.int64).max


def _smallest_margin_indices(margins: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the ``count`` smallest margins, breaking ties by lowest index."""
    if not 0 < count < len(margins):
        return np.arange(len(margins))[:count]
    candidates = np.flatnonzero(margins <= np.partition(margins, count - 1)[count - 1])
    return np.sort(candidates[np.argsort(margins[candidates], kind="stable")[:count]])


class PieceEncoder:
    """Encodes batches of texts using a serialized SentencePiece model."""

    def __init__(self, content: bytes) -> None:
        self.model = PieceModel(content)
        self._memo = SegmentCache(self._best_paths)

    def _best_paths(self, segments: list[str]) -> pa.Array:
        paths = (Lattice(self.model.pieces, segment).best() for segment in segments)
        return pa.array(paths, _BEST_PATH_TYPE)

    def _rivals(
        self, segments: list[str], best_ids: list[list[int]], starts: list[int]
    ) -> Iterator[tuple[int, list[tuple]]]:
        """Yield each alternative segmentation, best first, as (score gap to the best, edits)."""
        ends = list(accumulate(map(len, segments)))
        best_score = None
        for score, arcs in Lattice(self.model.pieces, *segments).paths():
            best_score = score if best_score is None else best_score
            ids_by_segment = [[] for _ in segments]
            for position, ids in arcs:
                ids_by_segment[bisect_right(ends, position)] += ids
            changes = zip(starts, best_ids, ids_by_segment)
            if edits := [
                (start, len(old), new) for start, old, new in changes if new != old
            ]:
                yield best_score - score, edits

    def __call__(self, texts: pa.Array, n_best: int) -> pa.Array:
        segments = self.model.segments(texts)
        best_ids, scores, margins = self._memo(segments.distinct).flatten()
        ids = segments.joined(best_ids)
        totals = segments.totals(scores.to_numpy())
        token_offsets = sizes_to_offsets(
            best_ids.value_lengths().to_numpy()[segments.codes]
        )
        margins = margins.fill_null(_INFINITE_MARGIN).to_numpy()[segments.codes]
        alternatives = []
        for total, (start, stop) in zip(
            totals.tolist(), pairwise(segments.bounds.tolist())
        ):
            candidate_indices = start + _smallest_margin_indices(
                margins[start:stop], n_best - 1
            )
            codes = segments.codes[candidate_indices].tolist()
            alternative_paths = self._rivals(
                [segments.distinct[code].as_py() for code in codes],
                [best_ids[code].as_py() for code in codes],
                (token_offsets[candidate_indices] - token_offsets[start]).tolist(),
            )
            top_paths = islice(alternative_paths, n_best - 1)
            alternatives.append(
                [((total - gap) * SCORE_UNIT, edits) for gap, edits in top_paths]
            )
        round_trip = pc.equal(self.model.decode(ids), texts.cast(pa.binary()))
        columns = [
            ids,
            totals * SCORE_UNIT,
            pa.array(alternatives, _ALTERNATIVES_TYPE),
            round_trip,
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_ENCODING_TYPE))


@lru_cache(maxsize=1)
def _get_cached_encoder(content: bytes) -> PieceEncoder:
    """Return one encoder per worker, so that later tasks reuse its cached paths."""
    return PieceEncoder(content)


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    n_best: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the ``n_best`` segmentations of its full text, without a shuffle.

    * ``ids``, ``n_pieces`` and ``score``: the best segmentation and its log probability.
    * ``alternatives``: the next best by descending ``score``, fewer if the text has no more. Each
      has ``edits`` that replace ``length`` ids at offset ``start``; use ``apply_edits`` to
      reconstruct its ids. Ties are broken deterministically.
    * ``round_trip``: whether ``ids`` decode to the original text. False if normalization changes
      the text, the model lacks a character, or the text contains U+2581, which SentencePiece treats
      as a space.

    With a BPE model the pieces come from its vocabulary, but the best path may differ from the one
    its merge order produces. A null or empty text has no ids and scores 0. Each input row produces
    one output row, even with a null or duplicate id, so empty input produces empty output. Other
    columns are ignored.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    model_bc = broadcast_tokenizer(model_path)
    encoding = map_texts(
        text_column,
        lambda texts: _get_cached_encoder(model_bc.value)(texts, n_best),
        from_arrow_type(_ENCODING_TYPE).simpleString(),
    )
    encoded_df = docs.select(F.col(id_column).alias("id"), encoding.alias("encoding"))
    n_pieces = F.size("encoding.ids").cast("bigint").alias("n_pieces")
    return encoded_df.select(F.col("id").alias(id_column), n_pieces, "encoding.*")


def apply_edits(ids: str | Column, edits: str | Column) -> Column:
    """Apply ``edits`` to ``ids`` to reconstruct an alternative segmentation."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["start"] + edit["length"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(edits), ids, apply_edit)


def decode_pieces(ids: str | Column, model_path: str) -> Column:
    """Decode piece ids to text, returning an empty string for a null list.

    Control pieces are omitted, and null or out-of-range ids decode to the model's unknown marker.
    Byte pieces that aren't valid UTF-8 become U+FFFD.
    """
    ship_package(SparkSession.active())
    model_bc = broadcast_tokenizer(model_path)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _get_cached_encoder(model_bc.value).model.decode(id_lists)

    return F.make_valid_utf8(
        decode(F.coalesce(ids, F.array()).cast("array<int>")).cast("string")
    )
