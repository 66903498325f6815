"""Tests for token counts and packed token files, using the tokenizers library as the reference."""

import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelpace.llm import queries
from parcelpace.llm.corpus import read_table
from parcelpace.llm.shard_format import (
    ShardReader,
    ShardWriter,
    min_bit_width,
    pack,
    unpack,
)
from parcelpace.llm.token_counts import TokenCounter, count_tokens
from parcelpace.llm.token_files import Encoder, TokenFiles
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
]
# Code points classified as letters only in recent Unicode versions.
EDGE_CASE_FRAGMENTS += ["\u0c5c", "\ua7ce"]
EDGE_CASE_FRAGMENTS += [
    "a",
    "The",
    "é",
    "ß",
    "'s",
    "'",
    ".",
    ",",
    "12",
    "<",
    "<|endoftext|>",
    "漢",
    "😀",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def library_ids(byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def counter_and_encoder(byte_bpe) -> tuple[TokenCounter, Encoder]:
    tokenizer_json = Path(byte_bpe).read_bytes()
    return TokenCounter(tokenizer_json), Encoder(tokenizer_json)


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(texts=st.lists(edge_case_texts | st.text(max_size=30), min_size=1, max_size=5))
def test_text_splitting_preserves_tokenization(counter_and_encoder, library_ids, texts):
    count, encode = counter_and_encoder
    expected = list(map(library_ids, texts))
    assert count(pa.array(texts)).tolist() == list(map(len, expected))
    assert encode(pa.array(texts), 2).tolist() == [[*ids, 2] for ids in expected]


def test_count_tokens_handles_edge_cases_and_length_limit(
    spark, byte_bpe, library_ids, no_docs
):
    rows = [*EDGE_CASE_ROWS, (7, "a" * 100_001), (8, " a" * 512), (9, " a" * 513)]
    sizes = [
        (i, len((text or "").encode()), len(library_ids(text))) for i, text in rows
    ]
    counts_df = count_tokens(documents(spark, rows), byte_bpe)
    assert_same_rows(counts_df, [(*size, size[2] > 512) for size in sizes])
    assert count_tokens(no_docs, byte_bpe).collect() == []


def test_invalid_utf8_decodes_to_replacement_character(spark, byte_bpe, library_ids):
    # The 0xFF byte is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert count_tokens(docs_df, byte_bpe).first().n_tokens == len(library_ids("a�b"))


def test_rejects_unsupported_tokenizer(no_docs, byte_bpe, tmp_path):
    spec = json.loads(Path(byte_bpe).read_bytes()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_docs, str(tmp_path / "other.json"))


def test_token_queries_match_reference_on_sample_corpus(spark, small, library_ids):
    texts = sorted(
        read_table(spark, small, "documents").select("doc_id", "text").collect()
    )
    expected, offset = [], 0
    for doc_id, text in texts:
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.packed_token_ids(spark, small), expected)
    counts_df = queries.token_counts(spark, small).select("doc_id", "n_tokens")
    assert_same_rows(counts_df, [(row[0], row[2] - 1) for row in expected])


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_and_little_endian(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 20), (1 << bits) - 1
    )
    packed_int = sum(int(value) << index * bits for index, value in enumerate(ids))
    assert pack(ids, bits) == packed_int.to_bytes(3 * bits, "little")
    assert unpack(pack(ids, bits), bits).tolist() == [*ids, 0, 0, 0]
    with pytest.raises(ValueError, match="doesn't fit"):
        pack(ids + 1, bits)


def test_min_bit_width_is_smallest_that_fits_vocabulary():
    expected_widths = {1: 1, 2: 1, 3: 2, 32_000: 15, 50_257: 16, 65_536: 16, 65_537: 17}
    assert {size: min_bit_width(size) for size in expected_widths} == expected_widths


def test_shard_reader_reads_any_token_range():
    blocks = [[[1, 2, 3], [4]], [list(range(5, 21))], [[21], list(range(22, 31))]]
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, bits=5)
    for block in blocks:
        writer.add_block(pa.array([ids[0] for ids in block]), pa.array(block))
    writer.finish()
    content = stream.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert [reader.document(index).tolist() for index in range(5)] == sum(blocks, [])
    for stop in range(31):
        for start in range(stop + 1):
            assert reader.tokens(start, stop).tolist() == list(
                range(start + 1, stop + 1)
            )
    with pytest.raises(IndexError):
        reader.tokens(0, 31)
    with pytest.raises(ValueError, match="Not a finished file"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_id_order(
    spark, odd_docs, byte_bpe, library_ids, tmp_path
):
    output_dir = tmp_path / "packed ids"
    token_files = TokenFiles(spark, str(output_dir))
    token_files.write(odd_docs, byte_bpe, end_id=2, shard_tokens=1)
    # Simulate an orphaned file from a lost task attempt.
    (output_dir / "shards" / "000000-0000-lost.ids").write_text("cut off")
    rows = token_files.read().orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, None, -6, 1, 2, 3, 4, 5, 5, 5, 2**62]
    expected = [(doc_id, [*library_ids(text), 2]) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    all_tokens = [token for row in rows for token in row.ids]
    assert all(
        all_tokens[row.start : row.start + row.n_tokens] == row.ids for row in rows
    )
    assert token_files.tokens(3, 700).tolist() == all_tokens[3:700]
    with pytest.raises(FileExistsError):
        token_files.write(odd_docs, byte_bpe, end_id=2)


def test_task_rolls_over_to_new_shard_when_full(spark, byte_bpe, tmp_path):
    docs_df = spark.range(12).selectExpr(
        "0 AS doc_id", "repeat(' word', 200000) AS text"
    )
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(docs_df, byte_bpe, end_id=2, shard_tokens=1)
    assert token_files.manifest().count() > 2
    offsets_df = token_files.read(with_ids=False).select("start")
    assert_same_rows(offsets_df, [(200_001 * index,) for index in range(12)])
    assert np.count_nonzero(token_files.tokens(0, 10**9) == 2) == 12


def test_empty_input_writes_no_shards(spark, no_docs, byte_bpe, tmp_path):
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(no_docs, byte_bpe, end_id=2)
    assert token_files.read().collect() == token_files.manifest().collect() == []
