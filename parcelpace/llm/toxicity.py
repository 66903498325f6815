"""Toxicity scoring with a recurrent network applied to every window of each text.

The model is trained on a bounded sample of labelled documents, which also limits its size. It is
then broadcast, so scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from parcelpace.llm.corpus import get_consistent_labels, sanitize_text
from parcelpace.llm.simhash import fingerprint
from parcelpace.llm.window_model import NetworkSettings, WindowModel
from parcelpace.llm.workers import map_texts
from parcelpace.operators.frames import create_summary_df, union_all
from parcelpace.storage.files import SharedPath
from parcelpace.storage.scratch import materialize

THRESHOLD = 0.5

_NEAR_DUPLICATE_BITS = 14


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample. Documents are sampled by hash and never truncated.

    Attributes:
        documents_per_class: Maximum number of documents per class (toxic and non-toxic).
        total_bytes: Maximum sample size in bytes. Documents that would exceed it are skipped.
    """

    documents_per_class: int = 2000
    total_bytes: int = 16 << 20


def _select_sample_keys(candidates: list[Row], limits: SampleLimits) -> Iterator[int]:
    """Yield the sample keys of texts that fit the byte budget, skipping near-duplicates.

    Without deduplication, every rare word in a heavily duplicated toxic text would appear toxic.
    """
    remaining_bytes = limits.total_bytes
    selected_hashes = np.empty(0, np.int64)
    for sample_key, n_bytes, simhash in candidates:
        distances = np.bitwise_count((selected_hashes ^ simhash).view(np.uint64))
        if n_bytes <= remaining_bytes and (distances > _NEAR_DUPLICATE_BITS).all():
            remaining_bytes = remaining_bytes - n_bytes
            selected_hashes = np.append(selected_hashes, simhash)
            yield sample_key


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Sample distinct labelled texts in a deterministic order, independent of storage layout."""
    sampled_labels = union_all(
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("id"), "id")
        .limit(limits.documents_per_class)
        for label in (0, 1)
    )
    joined = texts.join(F.broadcast(sampled_labels), "id")
    candidates = materialize(
        joined.select(F.xxhash64("text").alias("draw"), "text", "label")
    )
    fingerprints = candidates.select(
        "draw", F.octet_length("text"), fingerprint("text")
    ).distinct()
    keys = zip(
        _select_sample_keys(
            fingerprints.orderBy("draw").take(2 * limits.documents_per_class), limits
        )
    )
    sample = candidates.join(
        F.broadcast(create_summary_df(candidates.sparkSession, keys, "draw long")),
        "draw",
    )
    deduplicated = sample.groupBy("draw", "text").agg(
        (F.max("label") == 1).alias("toxic")
    )
    return deduplicated.toArrow().sort_by("draw")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> WindowModel:
    """Train a toxicity model on labelled documents, using text as the only feature.

    Null, conflicting and unmatched labels are ignored, and near-duplicates count once. If either
    class has no examples, the model scores every text as 0.
    """
    valid_labels = materialize(get_consistent_labels(labels, id_column, label_column))
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sample = _sample_training_texts(texts, valid_labels, limits)
    positive_rate = valid_labels.agg(F.avg("label")).first()[0]
    examples = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    return WindowModel.fit(examples, is_toxic, positive_rate, settings)


def save_model(spark: SparkSession, model: WindowModel, path: str) -> None:
    """Save a model to a new file so that later crawls can be scored without labels."""
    SharedPath(spark, path).create_bytes(model.to_bytes())


def load_model(spark: SparkSession, path: str) -> WindowModel:
    """Load a model written by ``save_model``. It reproduces the original scores exactly."""
    return WindowModel.from_bytes(SharedPath(spark, path).read_bytes())


def toxicity(text: str | Column, model: WindowModel) -> Column:
    """Return the maximum window score (0 to 1) over the full text, or 0 if it has no words."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(
        text, lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )


def score_toxicity(
    docs: DataFrame,
    model: WindowModel,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    The output has one row per input row, including null and duplicate IDs, so empty input gives
    empty output. Other columns are ignored regardless of name.
    """
    scored = docs.select(id_column, toxicity(text_column, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: WindowModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return rows scoring below ``threshold`` unchanged, keeping duplicates and null/empty text."""
    return docs.filter(toxicity(text_column, model) < threshold)
