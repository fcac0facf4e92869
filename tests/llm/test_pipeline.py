"""Test the corpus pipeline end to end and check that every job handles empty tables."""

import pytest

import corpus_pipeline
from adcadence.llm import jobs
from adcadence.llm.sentence_pieces import decode_ids
from tests.llm.corpus import generate_words, text, write_corpus
from tests.llm.test_toxicity import make_document
from tests.support import collect_sorted_rows


def test_handles_injected_cases_and_keeps_clean_documents(spark, tmp_path):
    benchmark_text = text(generate_words("item", 30))
    clean_docs = {
        doc_id: make_document(doc_id, False) for doc_id in range(200) if doc_id % 5
    }
    toxic_docs = {
        doc_id: make_document(doc_id, True) for doc_id in [*range(0, 200, 5), 300]
    }
    # The password below is a fake test credential.
    injected_docs = {
        301: clean_docs[1],
        302: clean_docs[2] + " one more",
        303: f"{make_document(303, False)} {benchmark_text}",
        304: "log in with password=madeup4test please",
        305: None,
        306: "",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (*entry, "en", "site")
            for entry in (clean_docs | toxic_docs | injected_docs).items()
        ],
        labels=[(doc_id, int(doc_id in toxic_docs)) for doc_id in range(200)],
        benchmark=[(1, benchmark_text)],
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)
    expected = clean_docs | {
        304: "log in with password=<SECRET> please",
        305: "",
        306: "",
    }
    assert (
        dict(collect_sorted_rows(encoded_df.select("doc_id", decode_ids("ids"))))
        == expected
    )


def test_all_stages_except_last_preserve_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    docs_df = jobs.read_corpus_table(spark, data_dir, "documents")
    results = [stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0] * 5
    assert [result.dtypes for result in results[:-1]] == [docs_df.dtypes] * 4


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicate_documents,
        jobs.near_duplicate_embeddings,
        jobs.document_secrets,
        jobs.url_verdicts,
        jobs.toxicity_scores,
        jobs.token_ids,
        jobs.document_languages,
        jobs.archived_pages,
        jobs.benchmark_overlaps,
        jobs.deduplicated_passages,
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
