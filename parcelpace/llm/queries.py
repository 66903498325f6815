"""Queries that run the corpus operators with production settings on the tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.llm.corpus import read_table
from parcelpace.llm.decontamination import find_contamination
from parcelpace.llm.licenses import scan_licenses
from parcelpace.llm.piece_encoding import encode_pieces
from parcelpace.llm.quality_rules import evaluate_quality
from parcelpace.llm.simhash import find_near_duplicate_groups
from parcelpace.llm.token_counts import count_tokens
from parcelpace.llm.token_files import TokenFiles
from parcelpace.llm.toxicity import score_toxicity, train_toxicity
from parcelpace.llm.window_model import WindowModel
from parcelpace.llm.workers import tokenizer_path
from parcelpace.storage.scratch import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
NUM_FOLDS = 5


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def toxicity_model(spark: SparkSession, folder: str) -> WindowModel:
    """Train a toxicity model on the labelled documents, holding out a fifth for evaluation."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and a ``held_out`` flag, which is null for a null id."""
    scores_df = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality statistics and pass/fail result, using per-language cutoffs."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    quality_df = evaluate_quality(docs, labels)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *count_columns, "base_failed", "kept"]
    return quality_df.select(
        *leading_columns, *quality_df.drop(*leading_columns).columns
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses mentioned in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def piece_segmentations(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's N-best SentencePiece segmentations and whether it round-trips."""
    docs = read_table(spark, folder, "documents")
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL_FILE, tokenizers))


def packed_token_ids(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write all documents as packed token ids, then read back their locations and checksums."""
    files = TokenFiles(spark, new_scratch_path(spark, "tokens"))
    docs = read_table(spark, folder, "documents")
    files.write(docs, tokenizer_path(BYTE_BPE_FILE, tokenizers), END_OF_DOCUMENT)
    return files.read(with_ids=False)


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts."""
    docs = read_table(spark, folder, "documents")
    return count_tokens(docs, tokenizer_path(BYTE_BPE_FILE, tokenizers))
