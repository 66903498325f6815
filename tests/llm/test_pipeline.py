"""Integration tests for the corpus pipeline. All documents are synthetic."""

import pytest

from corpus_pipeline import STAGES, main, run
from parcelpace.llm.corpus import read_table
from parcelpace.llm.piece_encoding import decode_pieces
from parcelpace.operators.frames import create_summary_df
from parcelpace.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_DOCS = [(n, generate_text(60, n)) for n in range(100, 220)]
BAD_DOCS_BY_STAGE = {
    "toxicity": [
        (n, f"{generate_text(60, n)} Grobblesnatch!") for n in range(300, 340)
    ],
    "quality_rules": [
        (n, generate_text(60, n).replace(" ", " | ")) for n in range(400, 420)
    ],
    "simhash_near_dedup": [
        (500, CLEAN_DOCS[0][1]),
        (501, CLEAN_DOCS[1][1].capitalize()),
    ],
    "benchmark_decontamination": [(600, f"{generate_text(60, 600)} {BENCHMARK_ITEM}")],
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labeled_ids = [
        n
        for n, _ in CLEAN_DOCS
        + BAD_DOCS_BY_STAGE["toxicity"][:30]
        + BAD_DOCS_BY_STAGE["quality_rules"][:10]
    ]
    labels = [(n, int(n < 400), int(300 <= n < 400)) for n in labeled_ids]
    tables = {
        "documents": documents(spark, sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS)),
        "labels": create_summary_df(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_summary_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


def test_each_stage_removes_only_its_target_documents(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    for name, stage in STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, corpus))
        assert filtered_df.schema == docs_df.schema
        assert_same_rows(
            docs_df.exceptAll(filtered_df).select("doc_id", "text"),
            BAD_DOCS_BY_STAGE[name],
        )
        docs_df = filtered_df


def test_pipeline_encodes_exactly_the_clean_documents(
    spark, corpus, piece_model, tmp_path
):
    main([corpus, f"{tmp_path}/encoded"])
    encoded_df = spark.read.parquet(f"{tmp_path}/encoded")
    assert_same_rows(
        encoded_df.select("doc_id", decode_pieces("ids", piece_model)), CLEAN_DOCS
    )


def test_rerun_resumes_from_failed_stage(spark, corpus, tmp_path, monkeypatch):
    def run_with_filters(**conditions: str):
        stages = [
            (
                name,
                lambda spark, docs_df, data_dir, condition=condition: docs_df.filter(
                    condition
                ),
            )
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr("corpus_pipeline.STAGES", stages)
        return run(spark, corpus, str(tmp_path))

    failing_condition = "assert_true(doc_id != 200) IS NULL"
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_with_filters(first="doc_id < 400", second=failing_condition)
    assert [stage_dir.name for stage_dir in tmp_path.iterdir()] == ["first"]
    resumed_df = run_with_filters(first=failing_condition, second="doc_id < 300")
    assert_same_rows(resumed_df.select("doc_id", "text"), CLEAN_DOCS)


@pytest.mark.parametrize(("index", "survivors"), [*enumerate([11, 6, 7, 11, 11])])
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus, odd_docs, no_docs, index, survivors
):
    _, stage = STAGES[index]
    assert len(EDGE_CASE_ROWS) == 11
    assert materialize(stage(spark, odd_docs, corpus)).count() == survivors
    assert materialize(stage(spark, no_docs, corpus)).isEmpty()
