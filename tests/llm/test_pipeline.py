"""End-to-end tests of the corpus pipeline, with a synthetic test case for each stage."""

import textwrap

import pytest

import corpus_pipeline
from starload.runtime import materialize_as_table
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import create_df

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 200) for doc_id in range(40)}
INJECTED_DOCS = {
    100: generate_text(100, 50).upper(),
    101: CLEAN_DOCS[1],
    102: f"{generate_text(102, 40)}\n{CLEAN_DOCS[2]} too",
    103: f"two more {CLEAN_DOCS[3]} words here",
    104: f"{generate_text(104, 90)} {BENCHMARK_ITEM}",
    105: None,
    106: textwrap.fill(CLEAN_DOCS[4], 300),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = create_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    make_documents_df(spark, {}).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, data_dir):
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    docs_df, doc_ids, removed_ids = (
        make_documents_df(spark, CLEAN_DOCS | INJECTED_DOCS),
        {*CLEAN_DOCS, *INJECTED_DOCS},
        [],
    )
    for _, stage in filter_stages:
        docs_df = materialize_as_table(stage(spark, docs_df, data_dir))
        assert tuple(docs_df.columns) == corpus_pipeline.COLUMNS
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        removed_ids.append(doc_ids - rows_by_id.keys())
        doc_ids = set(rows_by_id)
    assert removed_ids == [{100, 105}, {101, 103}, {106}, {104}]
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == CLEAN_DOCS | {
        102: generate_text(102, 40)
    }
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())

    sampled_rows = mix_stage(spark, docs_df, data_dir).collect()
    assert 10 < len(sampled_rows) < 30 and all(
        row[:5] == rows_by_id[row.doc_id] for row in sampled_rows
    )


@pytest.mark.parametrize(
    ("stage", "kept"), list(enumerate([[], [1, 2], [1, 2], [1, 2], []]))
)
def test_each_stage_handles_empty_and_null_text(spark, data_dir, stage, kept):
    _, run_stage = corpus_pipeline.STAGES[stage]
    rows = run_stage(
        spark, make_documents_df(spark, {1: "", 2: None}), data_dir
    ).collect()
    assert sorted(row.doc_id for row in rows) == kept


def test_pipeline_handles_empty_corpus(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
