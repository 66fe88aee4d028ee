"""All corpus jobs and the pipeline on stored tables: empty ones, and a few made-up rows with odd values."""

from __future__ import annotations

import pytest

import corpus_pipeline
from homemart.llm import embedding_dedup, language, likelihood, line_dedup, mixing, packing, personal_data, quality, secret_scan, simhash, toxicity

JOBS = [language.document_languages, toxicity.toxicity_scores, embedding_dedup.embedding_groups, line_dedup.line_dedup_digests,
        likelihood.document_likelihoods, simhash.document_fingerprint_groups, packing.packed_documents, quality.document_quality,
        personal_data.document_personal_data, mixing.source_mixture, secret_scan.document_secrets, corpus_pipeline.run]


def store(spark, folder, docs, labels, vectors):
    tables = {"documents": (docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
              "labels": (labels, "doc_id bigint, quality int, toxic int"), "embeddings": (vectors, "vec_id bigint, embedding array<float>, label int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    docs = [(i, f"Some made-up text with the number {i} in it", "en", "a", 40) for i in range(12)]
    docs += [docs[3], (20, None, None, None, None), (21, "", "en", "b", 0), (None, "A text without an id", "en", "b", 1), (22, "w " * 30000, None, "b", 1)]
    return {"empty": store(spark, tmp_path_factory.mktemp("empty"), [], [], []),
            "odd": store(spark, tmp_path_factory.mktemp("odd"), docs, [(1, 1, 0), (2, 1, 1), (2, 1, 0), (None, None, None)],
                         [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (None, None, None), (2, [], 1)])}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_on_empty_and_odd_tables(spark, folders, job):
    assert job(spark, folders["empty"]).count() == 0
    rows = job(spark, folders["odd"]).collect()
    if job not in (corpus_pipeline.run, packing.packed_documents):
        assert len(rows) == (4 if job is embedding_dedup.embedding_groups else 17)
    assert rows
