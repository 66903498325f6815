"""Test n-best segmentation against exhaustive enumeration, and decoding against SentencePiece."""

import random
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from parcelpace.llm.corpus import read_table
from parcelpace.llm.lattice import Lattice, PieceVocabulary
from parcelpace.llm.piece_encoding import (
    PieceEncoder,
    apply_edits,
    decode_pieces,
    encode_pieces,
)
from parcelpace.llm.piece_model import SCORE_UNIT
from parcelpace.llm.queries import piece_segmentations
from parcelpace.operators.frames import create_summary_df
from parcelpace.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

TIED_SCORES = {
    "a": (-1, 1),
    "aa": (-2, 2),
    "ab": (-3, 3),
    "abca": (-4, 4),
    "b": (-2, 5),
}
TIED_PIECES = PieceVocabulary(TIED_SCORES, byte_ids=[], unknown_id=0, fallback_score=-9)


def enumerate_segmentations(
    vocab: PieceVocabulary, text: str
) -> Iterator[tuple[int, tuple[int, ...]]]:
    if not text:
        yield 0, ()
    for length in range(1, len(text) + 1):
        fallback = length == 1 and (vocab.fallback_score, vocab.fallback_ids(text[0]))
        if first_piece := vocab.endings.get(text[:length]) or fallback:
            for score, ids in enumerate_segmentations(vocab, text[length:]):
                yield first_piece[0] + score, first_piece[1] + ids


def enumerate_encoding_paths(encoding: dict) -> dict[tuple[int, ...], float]:
    paths = {tuple(encoding["ids"]): encoding["score"]}
    for alternative in encoding["alternatives"]:
        ids = list(encoding["ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["start"] : edit["start"] + edit["length"]] = edit["ids"]
        paths[tuple(ids)] = alternative["score"]
    return paths


@pytest.fixture(scope="module")
def encoder(piece_model) -> PieceEncoder:
    return PieceEncoder(Path(piece_model).read_bytes())


@pytest.fixture(scope="module")
def library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


@settings(deadline=None, database=None)
@given(st.text("aabc", max_size=10))
def test_lattice_yields_each_path_once_in_descending_score_order(text):
    lattice = Lattice(TIED_PIECES, text)
    paths = [
        (score, sum((ids for _, ids in arcs), ())) for score, arcs in lattice.paths()
    ]
    scores = [score for score, _ in paths]
    assert sorted(paths) == sorted(enumerate_segmentations(TIED_PIECES, text))
    assert scores == sorted(scores, reverse=True)
    best = lattice.best()
    assert (scores[0], tuple(best.ids)) in paths
    assert (best.score, best.lead) == (
        scores[0],
        scores[0] - scores[1] if scores[1:] else None,
    )


def test_search_terminates_with_many_tied_paths():
    assert [
        score for score, _ in islice(Lattice(TIED_PIECES, "a" * 5000).paths(), 5)
    ] == [-5000] * 5


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("the. é\n𠀀", max_size=11), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_full_text_n_best_matches_brute_force(encoder, texts, n):
    for text, encoding in zip(texts, encoder(pa.array(texts), n).tolist()):
        scores = {
            ids: s
            for s, ids in enumerate_segmentations(
                encoder.model.pieces, text and f" {text}"
            )
        }
        paths = enumerate_encoding_paths(encoding)
        assert [scores[ids] for ids in paths] == sorted(scores.values(), reverse=True)[
            :n
        ]
        assert all(score == scores[ids] * SCORE_UNIT for ids, score in paths.items())


def test_unigram_n_best_matches_sentencepiece(piece_model):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    model.ParseFromString(Path(piece_model).read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    rng = random.Random(3)
    for piece in model.pieces:
        piece.score = -rng.uniform(2, 12)
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ["Unbelievable  results, naïvely 𠀀 measured.", "x", generate_text(6, 0)]
    encodings = PieceEncoder(model.SerializeToString())(pa.array(texts), 6).tolist()
    for text, encoding in zip(texts, encodings):
        assert list(
            map(list, enumerate_encoding_paths(encoding))
        ) == processor.nbest_encode(text, nbest_size=6)


def test_sample_corpus_round_trips_with_token_count_close_to_sentencepiece(
    spark, small, library
):
    docs_df = read_table(spark, small, "documents")
    rows = piece_segmentations(spark, small).join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count()
    assert all(row.round_trip and library.decode(row.ids) == row.text for row in rows)
    reference_count = sum(len(library.encode(row.text)) for row in rows)
    assert sum(row.n_pieces for row in rows) == pytest.approx(reference_count, rel=0.02)


def test_n_best_segmentations_of_edge_case_rows_round_trip(spark, piece_model, no_docs):
    rows = [*EDGE_CASE_ROWS, (7, "a" * 20_000), (8, "  <s> two  blanks ")]
    encoded_df = materialize(
        encode_pieces(documents(spark, rows), piece_model, n_best=3)
    )
    decoded_df = encoded_df.select(
        "doc_id", decode_pieces("ids", piece_model), "round_trip"
    )
    assert_same_rows(decoded_df, [(doc_id, text or "", True) for doc_id, text in rows])

    alternatives_df = encoded_df.select(
        "doc_id", "ids", F.explode("alternatives.edits").alias("edits")
    )
    alternatives_df = alternatives_df.withColumn(
        "other", apply_edits("ids", "edits")
    ).filter("other != ids")
    expected = [
        row for row in rows if row[1] for _ in range(2 if row[1].strip() else 1)
    ]
    assert_same_rows(
        alternatives_df.select("doc_id", decode_pieces("other", piece_model)), expected
    )
    assert encode_pieces(no_docs, piece_model).collect() == []


def test_literal_whitespace_marker_reports_round_trip_failure(encoder):
    assert not encoder(pa.array(["a▁b"]), 1)[0]["round_trip"].as_py()


def test_decoding_handles_control_tokens_invalid_bytes_and_unknown_ids(
    spark, piece_model, library
):
    id_lists = [[1, *library.encode("Hi"), 2], [library.piece_to_id("<0xFF>")], []]
    ids_df = create_summary_df(
        spark, zip([*id_lists, None, [None, 10**6]]), "ids array<int>"
    )
    decoded = [
        row[0] for row in ids_df.select(decode_pieces("ids", piece_model)).collect()
    ]
    assert decoded == [*map(library.decode, id_lists), "", "⁇  ⁇ "]
