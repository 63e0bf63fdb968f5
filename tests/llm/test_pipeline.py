"""Test the corpus pipeline on a synthetic corpus that includes a case for each stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import values

PASSAGE = generate_text(1_000, 120)
ITEM = generate_text(1_001, 25)
CLEAN_DOCS = [(n, generate_text(n, 150), "aa") for n in range(60)] + [
    (60, generate_text(60, 3_000), None)
]
DIRTY_DOCS = [
    (100, generate_text(100, 150).upper().replace(" ", "### "), "aa"),
    (101, None, None),
    (102, CLEAN_DOCS[1][1], "aa"),
    (103, CLEAN_DOCS[60][1] + " ri", "aa"),
    (104, f"{generate_text(104, 100)}\n{PASSAGE}", "aa"),
    (105, f"{PASSAGE}\n{generate_text(105, 100)}", "aa"),
    (106, f"{generate_text(106, 100)} {ITEM}", "aa"),
    CLEAN_DOCS[2],
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents_df(spark, CLEAN_DOCS + DIRTY_DOCS),
        "labels": spark.range(50).selectExpr("id AS doc_id", "1 AS quality"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.drop_near_copies, [0, 3, 4, 5, 6, 7]),
        (corpus_pipeline.cut_repeated_passages, [0, 0, 1, 2, 3, 4, 5, 6]),
        (corpus_pipeline.drop_contaminated, [0, 0, 1, 2, 3, 4, 5, 6, 7]),
        (corpus_pipeline.tokenize, [0, 0, 1, 2, 3, 4, 5, 6, 7]),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, data_dir, stage, kept
):
    edge_cases_df = make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), (0, None)])
    assert values(stage(spark, edge_cases_df, data_dir), "doc_id") == kept


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, small_dir, tmp_path, monkeypatch, capsys
):
    stage_calls = []

    def make_filter_stage(condition):
        def stage(spark, docs_df, sf_dir):
            stage_calls.append(condition)
            return docs_df.filter(condition)

        return stage

    first_filter = "doc_id >= 100"
    failing_filter = "isnull(raise_error('stopped'))"
    second_filter = "doc_id > 104"
    stages = [
        ("first", make_filter_stage(first_filter)),
        ("second", make_filter_stage(failing_filter)),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert not (tmp_path / "second").exists()

    stages[1] = "second", make_filter_stage(second_filter)
    corpus_pipeline.main([data_dir, str(tmp_path)])
    assert stage_calls == [first_filter, failing_filter, second_filter]
    assert capsys.readouterr().out == "first: 7 documents\nsecond: 2 documents\n"
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))


def test_all_stages_handle_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), data_dir).isEmpty()
