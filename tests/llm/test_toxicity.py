"""Tests for the toxicity RNN's gradients and held-out accuracy. All insults are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from parcelpace.llm import queries
from parcelpace.llm.corpus import read_table
from parcelpace.llm.recurrent import init_weights, window_logits
from parcelpace.llm.toxicity import (
    SampleLimits,
    drop_toxic,
    load_model,
    save_model,
    score_toxicity,
    train_toxicity,
)
from parcelpace.llm.window_model import NetworkSettings, WindowModel
from parcelpace.operators.frames import create_summary_df
from tests.compare import as_pandas, assert_same_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

INSULT = "grobblesnatch"
FAST_NETWORK_SETTINGS = NetworkSettings(steps=60)


def insert_insult(text: str, position: int) -> str:
    words = text.split()
    return " ".join([*words[:position], INSULT, *words[position:]])


def make_labels_df(spark, rows):
    return create_summary_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        insert_insult(generate_text(80, n), n) if n % 2 else generate_text(80, n)
        for n in range(80)
    ]
    labels = [(n, n % 2) for n in range(80)] + [(0, 1), (2, None), (None, 1), (999, 1)]
    return documents(spark, enumerate(texts)), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(examples) -> WindowModel:
    return train_toxicity(*examples, settings=FAST_NETWORK_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = (np.arange(5)[:, None] < [5, 3, 1, 5]).astype(float)
    gradients = {name: np.zeros_like(value) for name, value in weights.items()}
    _, backward = window_logits(weights, inputs, mask, learning=True)
    gradients["inputs"] = backward(logit_grads, gradients)
    for name, values in {**weights, "inputs": inputs}.items():
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(window_logits(weights, inputs, mask)[0] @ logit_grads)
            assert gradients[name][index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_model_learns_word_order():
    phrases = ["them kick", "kick them"]
    texts = [
        f"{generate_text(3, n)} {phrases[n % 2]} {generate_text(3, -n)}"
        for n in range(300)
    ]
    labels = np.arange(300) % 2 == 1
    settings = NetworkSettings(window=8, stride=4, steps=400, vector_rate=1.0)
    model = WindowModel.fit(pa.array(texts[:200]), labels[:200], 0.5, settings)
    assert ((model.scores(pa.array(texts[200:])) >= 0.5) == labels[200:]).mean() >= 0.95


def test_detects_insult_at_any_position_and_with_unseen_spelling(model):
    text = generate_text(130, "unseen")
    texts = [insert_insult(text, position) for position in range(131)] + [
        INSULT,
        f"{text} {INSULT}ers",
    ]
    assert (
        model.scores(pa.array(texts)).min() >= 0.5 > model.scores(pa.array([text]))[0]
    )


def test_save_model_preserves_scores_and_rejects_overwrite(spark, model, tmp_path):
    texts = pa.array(
        [
            insert_insult(generate_text(90, "new"), 70),
            generate_text(90, "new"),
            "",
            "서울 漢字",
        ]
    )
    untrained_model = WindowModel.fit(
        pa.array([], pa.string()), np.empty(0, bool), 0.5, FAST_NETWORK_SETTINGS
    )
    for name, original in {"taught": model, "untaught": untrained_model}.items():
        save_model(spark, original, f"{tmp_path}/{name}.npz")
        loaded = load_model(spark, f"{tmp_path}/{name}.npz")
        assert loaded.scores(texts).tolist() == original.scores(texts).tolist()
    with pytest.raises(FileExistsError):
        save_model(spark, untrained_model, f"{tmp_path}/taught.npz")


def test_held_out_accuracy_on_sample_corpus(spark, large):
    scores_df = queries.toxicity_scores(spark, large)
    results = as_pandas(
        scores_df.join(read_table(spark, large, "labels"), "doc_id", "left")
    )
    assert len(results) == read_table(spark, large, "documents").count()
    assert list(results.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in results.doc_id
    ]
    assert results.score.between(0, 1).all()
    assert (results.predicted == (results.score >= 0.5)).all()
    positive_rate_by_label = results[results.held_out].groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] >= 0.8
    assert positive_rate_by_label[0] <= 0.015


def test_training_excludes_held_out_labels(spark, small, monkeypatch):
    monkeypatch.setattr(queries, "train_toxicity", lambda docs, labels: labels)
    training_labels = queries.toxicity_model(spark, small).collect()
    assert {zlib.crc32(str(row.doc_id).encode()) % 5 for row in training_labels} == {
        1,
        2,
        3,
        4,
    }


def test_training_sample_is_bounded_and_independent_of_partitioning(
    examples, monkeypatch
):
    monkeypatch.setattr(WindowModel, "fit", lambda texts, *_: texts.tolist())
    docs_df, labels_df = examples
    sample = train_toxicity(docs_df, labels_df, SampleLimits(documents_per_class=5))
    assert len(sample) == 10
    assert (
        train_toxicity(
            docs_df.union(docs_df).repartition(7), labels_df, SampleLimits(5)
        )
        == sample
    )
    assert (
        1000
        < len(
            "".join(train_toxicity(docs_df, labels_df, SampleLimits(total_bytes=2000)))
        )
        <= 2000
    )


def test_training_sample_removes_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(WindowModel, "fit", lambda texts, *_: texts)
    near_duplicates = [
        (n, insert_insult(generate_text(400, "copied"), n)) for n in range(30)
    ]
    docs_df = documents(spark, [*near_duplicates, (30, generate_text(400, 30))])
    labels = [(n, 1) for n in range(31)]
    assert len(train_toxicity(docs_df, make_labels_df(spark, labels))) == 2


def test_edge_case_rows_are_scored_without_truncation_and_preserved(
    spark, model, no_docs
):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} {INSULT.upper()}!")])
    scores = score_toxicity(docs_df, model).collect()
    assert [row.doc_id for row in scores if row.predicted] == [9]
    assert {row.score for row in scores if row.doc_id in (1, 2, 3)} == {0.0}
    assert_same_rows(
        drop_toxic(docs_df, model), docs_df.where("doc_id IS DISTINCT FROM 9")
    )
    assert score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(5, 1)], [(5, 0)], [(1, 1), (2, 0)], [(1, 1), (5, 0)]]
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, odd_docs, labels):
    model = train_toxicity(odd_docs, make_labels_df(spark, labels))
    assert {row.score for row in score_toxicity(odd_docs, model).collect()} == {0.0}
