import hashlib

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import values

BENCHMARK_TEXT = generate_text(99, 30)


@pytest.fixture
def corpus(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, corpus):
    # The email address is synthetic.
    texts = [
        generate_text(1, 200).upper(),
        generate_text(1, 200),
        generate_text(1, 199),
        f"{generate_text(2, 100)} {BENCHMARK_TEXT}",
        f"{generate_text(3, 50)} jo@mail.example",
        generate_text(4, 100_000),
        None,
    ]
    documents(spark, texts).write.parquet(f"{corpus}/documents.parquet")
    expected_texts = {1: texts[1], 4: f"{generate_text(3, 50)} [EMAIL]", 5: texts[5]}
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]
    assert (
        values(corpus_pipeline.run(spark, corpus), "doc_id", "decoded_sha256")
        == expected
    )


@pytest.mark.parametrize(("number", "n_kept"), list(enumerate([3, 12, 13, 13, 13])))
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, number, n_kept):
    stage = corpus_pipeline.STAGES[number][1]
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, *[generate_text(1, 40)] * 3],
        ids=[*range(10), 10, 10, None],
    )
    docs = docs.selectExpr("*", "string(NULL) AS lang", "bigint(NULL) AS n_chars")
    result_df = stage(spark, docs, corpus)
    assert len(result_df.collect()) == n_kept
    assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs.dtypes
    assert stage(spark, docs.filter("false"), corpus).collect() == []


def test_redaction_updates_n_chars(spark, corpus):
    docs = documents(spark, ["from 192.0.2.1"]).selectExpr("*", "14L AS n_chars")
    redacted_df = corpus_pipeline.redact_personal_data(spark, docs, corpus)
    assert values(redacted_df, "text", "n_chars") == [("from [IP]", 9)]
