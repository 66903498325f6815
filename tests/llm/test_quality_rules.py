"""Test quality counts against reference SQL and verify the bound on the false rejection rate."""

import math

import numpy as np
import pytest

from parcelpace.llm.corpus import read_table
from parcelpace.llm.quality_rules import (
    calibrate_quality,
    drop_low_quality,
    evaluate_quality,
)
from parcelpace.llm.queries import quality_verdicts
from parcelpace.llm.risk_control import (
    RiskBound,
    binomial_cdf,
    choose_level,
    upper_bound,
)
from parcelpace.operators.frames import create_summary_df
from tests.compare import as_pandas, assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_reference_sql,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def make_labels_df(spark, rows):
    return create_summary_df(spark, rows, "doc_id bigint, quality int")


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(spark, small):
    result_df = quality_verdicts(spark, small)
    expected = run_reference_sql(
        "quality_counts", read_table(spark, small, "documents")
    )
    assert_same_rows(result_df.select(*BASE_COLUMNS), expected)
    labels_df = read_table(spark, small, "labels")
    labeled_pdf = as_pandas(
        result_df.where("NOT base_failed").join(labels_df, "doc_id")
    )
    retention_rates = labeled_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.99
    assert retention_rates[0] <= 0.1


def test_base_counts_match_reference_sql_on_edge_cases(spark):
    five_gram = "a b c d e "
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        generate_text(9, 0),
        generate_text(10, 0),
        "x " * 5,
        "x " * 6,
    ]
    texts += [
        five_gram * 2 + generate_text(40, 0),
        five_gram * 2 + generate_text(39, 0),
    ]
    texts += ["a\n\n \n \na\na \nb\r\nb\r\na", "#*$%&|<>@"]
    docs_df = documents(spark, enumerate(texts))
    result_df = evaluate_quality(docs_df, make_labels_df(spark, []))
    assert_same_rows(
        result_df.select(*BASE_COLUMNS), run_reference_sql("quality_counts", docs_df)
    )
    assert result_df.where("kept = base_failed OR level > 0").isEmpty()


def test_binomial_cdf_and_upper_bound_are_exact():
    for successes, trials, p in [
        (0, 59, 0.05),
        (3, 10, 0.5),
        (40, 900, 0.05),
        (7, 7, 0.2),
    ]:
        terms = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(successes + 1)
        )
        assert binomial_cdf(successes, trials, p) == pytest.approx(sum(terms))
    assert upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100))
    assert binomial_cdf(5, 80, upper_bound(5, 80, 0.025)) == pytest.approx(0.025)
    assert RiskBound(0.05, 0.95).fewest_labels(strata=1) == 59


def test_risk_bound_holds_simultaneously_for_all_strata():
    """Low-quality rows at every level force the strictest level that passes the binomial test."""
    rng = np.random.default_rng(1)
    bound = RiskBound(0.05, 0.9)
    num_strata = 8
    num_levels = 30
    probs = [0, *[0.0051] * num_levels, 1 - 0.0051 * num_levels]
    bad_counts = np.array([0, *[99] * num_levels, 0])

    def estimate_violation_rate(significance: float) -> float:
        samples = rng.multinomial(500, probs, (200, num_strata))
        levels = [
            [
                choose_level(good_counts, bad_counts, 0.05, significance)
                for good_counts in run
            ]
            for run in samples
        ]
        assert np.mean(levels) > 4
        return np.mean(0.0051 * np.max(levels, axis=1) > 0.05)

    assert (
        estimate_violation_rate(bound.significance(num_strata))
        <= 0.1
        < estimate_violation_rate(bound.significance(1))
    )


def test_calibrates_thresholds_per_stratum(spark):
    def generate_noisy_text(seed: int) -> str:
        return generate_text(40, seed).replace(" ", " $", 10)

    groups = [
        ("news", 1, 90),
        ("code", 1, 90),
        ("news", 0, 10),
        ("rare", 1, 5),
        (None, 0, 5),
    ]
    docs, labels = [], []
    for lang, quality, count in groups:
        for doc_id in range(len(docs), len(docs) + count):
            is_prose = quality and lang != "code"
            docs.append(
                (
                    doc_id,
                    (
                        generate_text(40, doc_id)
                        if is_prose
                        else generate_noisy_text(doc_id)
                    ),
                    lang,
                )
            )
            labels.append((doc_id, quality))
    docs += [(1000 + i, generate_text(40, "copied"), "rare") for i in range(100)]
    labels += [(1000 + i, 1) for i in range(100)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 0),
    ]
    docs_df = documents(spark, docs)
    labels = make_labels_df(spark, labels)

    calibration = calibrate_quality(docs_df, labels)
    strata = {row.stratum: row for row in calibration.strata.collect()}
    assert {name: row.n_good for name, row in strata.items()} == {
        "news": 89,
        "code": 90,
        None: 6,
    }
    assert strata["news"].level > strata["code"].level > calibration.pooled_level == 0
    assert all(row.risk_bound <= 0.05 for row in strata.values())

    rejected_df = (
        evaluate_quality(docs_df, labels)
        .where("NOT kept")
        .select("doc_id", "broken_rules")
    )
    assert_same_rows(rejected_df, [(doc_id, "symbols") for doc_id in range(180, 190)])
    filtered_df = drop_low_quality(docs_df, calibration)
    assert_same_rows(filtered_df, docs_df.where("doc_id NOT BETWEEN 180 AND 189"))


def test_filter_preserves_duplicates_and_columns_of_edge_case_rows(
    spark, odd_docs, capsys
):
    labels_df = make_labels_df(spark, [(5, 1), (5, 1), (None, 1)])
    filtered_df = drop_low_quality(odd_docs, calibrate_quality(odd_docs, labels_df))
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(filtered_df, odd_docs.where("length(text) > 10"))
    assert evaluate_quality(odd_docs, labels_df).count() == len(EDGE_CASE_ROWS)
    filtered_df.select("*").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark, no_docs):
    labels_df = make_labels_df(spark, [(1, 1)])
    assert evaluate_quality(no_docs, labels_df).collect() == []
    assert (
        drop_low_quality(no_docs, calibrate_quality(no_docs, labels_df)).collect() == []
    )
