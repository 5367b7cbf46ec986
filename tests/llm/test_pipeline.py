"""Tests for the corpus pipeline. All texts and credentials are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    collect_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm import jobs
from tillflow.workspace import materialize

WHOLE_CORPUS_JOBS = [
    jobs.identify_languages,
    jobs.archive_pages,
    jobs.encode_and_decode,
    jobs.pack_documents,
    jobs.find_exact_duplicates,
    jobs.score_toxicity,
    jobs.scan_for_secrets,
    jobs.find_near_duplicates,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark):
    valid_rows = [
        (i, generate_text(lang, 80, i), lang)
        for i, lang in enumerate(list(SYLLABLES) * 10)
    ]
    long_text = generate_text("en", 20_000, 40)
    text_with_secret = f"{generate_text('en', 80, 41)} password=h4ppyDay"
    injected_rows = [(40, long_text), (41, text_with_secret), (50, "1 2 3"), (51, None)]
    injected_rows += [
        (60, valid_rows[0][1].replace(" ", "\n ")),
        (70, f"{long_text} the"),
    ]
    docs_df = with_conflicting_columns(documents(spark, valid_rows + injected_rows))

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [{50, 51}, {60}, {70}, set()], strict=True
    ):
        result_df = materialize(stage(spark, docs_df, ""), name)
        assert result_df.dtypes == docs_df.dtypes
        assert collect_doc_ids(result_df) == [
            doc_id for doc_id in collect_doc_ids(docs_df) if doc_id not in dropped_ids
        ]
        docs_df = result_df
    assert docs_df.filter("doc_id = 41").head().text == text_with_secret.replace(
        "h4ppyDay", "<SECRET>"
    )
    assert collect_doc_ids(
        pack(spark, docs_df, "").filter("start = 0")
    ) == collect_doc_ids(docs_df)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_keeps_valid_row_among_edge_cases(spark, name):
    null_rows = [
        (None, None, None, None),
        (None, generate_text("en", 30, 1), None, None),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS), *null_rows] * 2 + [
        (99, generate_text("en", 300, 2))
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    assert 99 in collect_doc_ids(
        stage(spark, with_conflicting_columns(documents(spark, rows)), "")
    )


def test_pipeline_packs_one_document_per_near_duplicate_cluster(spark, sample_extract):
    packed_ids = set(
        collect_doc_ids(corpus_pipeline.run(spark, sample_extract).select("doc_id"))
    )
    cluster_rows = jobs.find_near_duplicates(spark, sample_extract).collect()
    packed_cluster_ids = [
        row.component_id for row in cluster_rows if row.doc_id in packed_ids
    ]
    assert len(packed_cluster_ids) == len(set(packed_cluster_ids))
    assert len(packed_cluster_ids) >= 0.99 * len(
        {row.component_id for row in cluster_rows}
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    table_schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": "doc_id long, toxic int",
        "pages": "page_id long, url string, html string",
    }
    for name, schema in table_schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("job", WHOLE_CORPUS_JOBS)
def test_empty_corpus_returns_empty_result(spark, empty_corpus, job):
    assert not job(spark, empty_corpus).collect()
