import re

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, get_executed_plan, values
from tillhouse.llm import queries

SPECIFIED_QUERIES = "quality_ledger url_verdicts repeated_passages benchmark_overlap license_labels".split()

SCHEMAS = {
    "quality_ledger": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    "url_verdicts": "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    "bpe_round_trip": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "near_duplicates": "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint",
    "warc_round_trip": "page_id:bigint,payload_bytes:bigint,payload_digest:string,"
    "record_type:string,refers_to:bigint",
    "repeated_passages": "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    "benchmark_overlap": "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    "license_labels": "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,"
    "last_word:bigint,base_labels:string,labels:string,score:double",
    "token_counts": "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    "personal_data": "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
}


@pytest.mark.parametrize("name", SCHEMAS)
def test_output_matches_schema_input_ids_and_reference_sql(
    spark, sample_snapshot, name
):
    result_df = getattr(queries, name)(spark, sample_snapshot)
    assert result_df.schema.simpleString().startswith(f"struct<{SCHEMAS[name]}")
    source_table = "pages" if result_df.columns[0] == "page_id" else "documents"
    input_ids = values(
        queries.table(spark, sample_snapshot, source_table), result_df.columns[0]
    )
    rows = result_df.collect()
    assert sorted(row[0] for row in rows) == input_ids
    if name in SPECIFIED_QUERIES:
        with duckdb.connect() as conn:
            for table in ("documents", "pages", "benchmark"):
                conn.read_parquet(f"{sample_snapshot}/{table}.parquet").create_view(
                    table
                )
            expected = conn.sql(queries.get_reference_sql(name))
            actual = [tuple(row[column] for column in expected.columns) for row in rows]
            assert_same_rows(actual, expected.fetchall())


@pytest.mark.parametrize(
    "name", ["url_verdicts", "benchmark_overlap", "license_labels"]
)
def test_sql_operator_plans_have_no_python_execution(
    spark, sample_snapshot, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans.append(get_executed_plan(getattr(queries, name)(spark, sample_snapshot)))
    assert len(plans) > 1
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
