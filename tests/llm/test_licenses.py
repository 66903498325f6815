"""Test license detection against Python and SQL references. All notices are synthetic."""

import random
import re

import pytest

from parcelpace.llm.corpus import read_table
from parcelpace.llm.licenses import Signature, scan_licenses, load_default_signatures
from parcelpace.llm.queries import license_labels
from tests.compare import assert_same_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents, run_reference_sql

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
NOTICES = {
    "Released under the MIT License.": "mit",
    "Sie kommt mit dem Zug und submit licenses.": "",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "See the GNU Lesser General Public License v2.1": "lgpl-2.1",
    "This is not licensed under the MIT license, but BSD-3-Clause.": "bsd-3-clause",
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
    "CC BY-NC 4.0 or CC0": "cc-by-nc-4.0,cc0-1.0",
    "Copyright (c) 2021 Nobody. ALL RIGHTS\nRESERVED": "copyright,reserved",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    " software": "mit",
    "Tous droits réservés; a public domain name": "reserved",
}


def reference_detections(words: list[str], signatures: list[Signature]) -> list[tuple]:
    hits = [
        (
            start,
            start + len(match[0].split()),
            signature.priority,
            -order,
            signature.label,
        )
        for order, signature in enumerate(signatures)
        for start in range(len(words))
        if (
            match := re.match(
                f"(?:{signature.pattern})(?![^ ])", " ".join(words[start:])
            )
        )
    ]

    def is_subsumed_by(a: tuple, b: tuple) -> bool:
        return b[2:4] > a[2:4] if a[:2] == b[:2] else b[0] <= a[0] and a[1] <= b[1]

    hits = [a for a in hits if not any(is_subsumed_by(a, b) for b in hits)]
    hits = [
        a
        for a in hits
        if not any(a[0] < b[1] and b[0] < a[1] and b[2] > a[2] for b in hits)
    ]
    return sorted((*hit[:3], hit[4]) for hit in hits if hit[4] != "-")


def test_overlap_resolution_matches_brute_force(spark):
    rules = [
        (50, "a b"),
        (50, "a [bc]"),
        (40, "a b c( d)?"),
        (60, "c d a"),
        (50, "b a"),
        (70, "d"),
    ]
    signatures = [Signature(f"rule{n}", *rule) for n, rule in enumerate(rules)]
    signatures.append(Signature("-", 100, "d d a"))
    rng = random.Random(2)
    texts = [
        rng.choices(["a", "b", "c", "d", "ab"], k=rng.randint(0, 300))
        for _ in range(60)
    ]
    result_df = scan_licenses(
        documents(spark, enumerate(map(", ".join, texts))), signatures
    )
    expected = [
        (n, reference_detections(words, signatures)) for n, words in enumerate(texts)
    ]
    assert_same_rows(result_df.select("doc_id", "detections"), expected)


def test_assigns_most_specific_label_to_common_notices(spark):
    rows = (
        scan_licenses(documents(spark, enumerate(NOTICES))).orderBy("doc_id").collect()
    )
    assert [",".join(hit.label for hit in row.detections) for row in rows] == list(
        NOTICES.values()
    )
    assert (rows[4].base_labels, rows[4].labels, rows[4].score) == (
        "gpl",
        "gpl,lgpl-2.1",
        0.8,
    )


def test_every_default_signature_has_a_keyword_and_compiles():
    signatures = load_default_signatures()
    assert len({signature.pattern for signature in signatures}) == len(signatures) > 200
    assert all(
        re.compile(s.pattern) and s.keyword and 0 < s.priority <= 100
        for s in signatures
    )
    with pytest.raises(ValueError, match="plain word"):
        Signature("mit", 50, "licen[cs]e mit").keyword


def test_base_phrases_match_reference_sql(spark, small):
    expected = run_reference_sql(
        "license_phrases", read_table(spark, small, "documents")
    )
    assert_same_rows(license_labels(spark, small).select(*BASE_COLUMNS), expected)

    texts = [text for _, text in EDGE_CASE_ROWS]
    texts += [*NOTICES, "cc cc_by CC-BY cc byé cc by", "cc by " * 500]
    docs_df = documents(spark, enumerate([*texts, f"{LONG_TEXT} all rights reserved"]))
    assert_same_rows(
        scan_licenses(docs_df).select(*BASE_COLUMNS),
        run_reference_sql("license_phrases", docs_df),
    )


def test_returns_one_unlabeled_row_per_edge_case_row(odd_docs, no_docs):
    result_df = scan_licenses(odd_docs).select(
        "doc_id", "first_word", "labels", "score"
    )
    assert_same_rows(
        result_df, [(doc_id, None, "", 0.0) for doc_id, _ in EDGE_CASE_ROWS]
    )
    assert scan_licenses(no_docs).collect() == []


def test_scan_tokenizes_once_without_python_udfs_or_shuffles(odd_docs, capsys):
    scan_licenses(odd_docs).explain()
    plan = capsys.readouterr().out
    assert plan.count("translate(") == 1
    assert not re.search("Python|Arrow|Exchange", plan)
