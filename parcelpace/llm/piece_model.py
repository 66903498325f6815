"""Lattice vocabulary, normalizer and decoder built from a SentencePiece model file.

The sentencepiece library is only used to read the file and apply its normalization rules.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from parcelpace.llm.lattice import PieceVocabulary
from parcelpace.llm.segments import Segments, cut, raw_bytes

# Lattice scores are fixed-point log probabilities in these units.
SCORE_UNIT = 2.0**-20

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0


def _log_probabilities(processor: SentencePieceProcessor, ids: list[int]) -> np.ndarray:
    """Return the stored scores for a unigram model, or Zipf log probabilities otherwise.

    A BPE model stores merge ranks as scores, which can't be meaningfully summed. Its pieces are
    numbered in merge order, most frequent first.
    """
    scores = np.array(processor.get_score(ids))
    if (scores != scores.round()).any():
        return scores
    weights = 1 / np.arange(1, len(ids) + 1)
    return np.log(weights / weights.sum())


class PieceModel:
    """Model data needed for encoding and decoding. Space markers are stored as plain spaces."""

    def __init__(self, model_proto: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        surfaces, piece_to_id, byte_to_id = [], {}, {}
        for id_ in range(processor.get_piece_size()):
            piece = processor.id_to_piece(id_).replace(_SPACE_MARK, " ")
            if processor.is_byte(id_):
                byte_to_id[byte := int(piece[1:-1], 16)] = id_
                surfaces.append(bytes([byte]))
            elif processor.is_control(id_) or processor.is_unknown(id_):
                surfaces.append(
                    _UNKNOWN_SURFACE.encode() if processor.is_unknown(id_) else b""
                )
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(id_):
                    piece_to_id[piece] = id_
        scores = np.rint(
            _log_probabilities(processor, list(piece_to_id.values())) / SCORE_UNIT
        )
        self.pieces = PieceVocabulary(
            {
                piece: (int(score), id_)
                for (piece, id_), score in zip(piece_to_id.items(), scores)
            },
            [id_ for _, id_ in sorted(byte_to_id.items())],
            processor.unk_id(),
            int(scores.min() - _UNKNOWN_PENALTY / SCORE_UNIT),
        )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[:, 0x80:0xC0] = (
            True  # Never split before a UTF-8 continuation byte.
        )
        piece_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, piece_to_id)), np.uint8
        )
        self._may_join[piece_bytes[:-1], piece_bytes[1:]] = True

    def segments(self, texts: pa.Array) -> Segments:
        """Normalize texts and split them between any two bytes that aren't adjacent in any piece."""
        normalized = map(self._processor.normalize, texts.to_pylist())
        spaced = [text.replace(_SPACE_MARK, " ") for text in normalized]
        data, offsets = raw_bytes(pa.array(spaced, pa.large_string()))
        return cut(data, offsets, ~self._may_join[data[:-1], data[1:]])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, treating out-of-range ids as unknown."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        offsets = ids.offsets.to_numpy()
        flat = np.where(
            (flat >= 0) & (flat < len(self._surfaces)), flat, self._processor.unk_id()
        )
        surfaces = pa.ListArray.from_arrays(
            offsets - offsets[0], self._surfaces.take(flat)
        )
        decoded = pc.binary_join(surfaces, pa.scalar(b""))
        if not self._adds_space:
            return decoded
        without_prefix = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), without_prefix, decoded)
