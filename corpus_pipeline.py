"""From raw documents to token ids: drop toxic, poor, repeated and leaked documents, then encode.

Each stage takes the session, the previous stage's output, and the corpus directory containing the
``labels`` and ``benchmark`` tables. All stages except the last only filter rows. See the operator
docstrings for how nulls, duplicates and empty tables are handled.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelpace import session_builder
from parcelpace.llm.corpus import read_table
from parcelpace.llm.decontamination import drop_contaminated
from parcelpace.llm.piece_encoding import encode_pieces
from parcelpace.llm.quality_rules import calibrate_quality, drop_low_quality
from parcelpace.llm.queries import PIECE_MODEL_FILE, toxicity_model
from parcelpace.llm.simhash import SimHashSettings, drop_near_duplicates
from parcelpace.llm.toxicity import drop_toxic
from parcelpace.llm.workers import tokenizer_path
from parcelpace.storage.files import SharedPath, TemporaryFolder
from parcelpace.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels; keep texts with no words."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and documents that fail quality rules calibrated on ``docs``."""
    return drop_low_quality(
        docs, calibrate_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and keep the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=3))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a benchmark item; keep texts with no words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's best SentencePiece segmentations; null or empty text yields no ids."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece_encoding", encode),
]


def _load_or_compute(
    spark: SparkSession, work_dir: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's output from ``work_dir``, computing and atomically committing it if missing."""
    output_path = SharedPath(spark, work_dir) / name
    if not output_path.exists():
        with TemporaryFolder(spark, work_dir, "draft") as staging_dir:
            compute().write.parquet(str(staging_dir / name))
            (staging_dir / name).rename(output_path)
    return spark.read.parquet(str(output_path))


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents, materializing each output to shared storage.

    Args:
        work_dir: A checkpoint directory dedicated to this corpus, on a file system with atomic
            renames. It stores each stage's output so a rerun resumes after the last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        compute = partial(stage, spark, docs, sf_dir)
        docs = (
            _load_or_compute(spark, work_dir, name, compute)
            if work_dir
            else materialize(compute())
        )
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--work", help="a folder that keeps finished stages for a repeated run"
    )
    args = parser.parse_args(argv)
    spark = session_builder("corpus pipeline").getOrCreate()
    run(spark, args.corpus, args.work).write.parquet(args.output)


if __name__ == "__main__":
    main()
