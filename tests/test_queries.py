"""Test the output schemas of queries without a SQL cross-check on edge-case and empty inputs."""

import tomllib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.types import StructType
from tillhouse.plans import get_all_queries, cross_check
from tillhouse.sources.snapshot import TABLE_SCHEMAS

QUERIES = get_all_queries()
EXPECTED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("query_columns.toml").read_text()
)


def run_and_check_columns(spark, name, folder):
    result_df = QUERIES[name](spark, folder)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_COLUMNS[name]).simpleString()
    )
    return result_df


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(cross_check.names())))
def test_queries_without_cross_check_return_expected_schema(
    spark, awkward_snapshot, empty_snapshot, name
):
    edge_result_df, empty_result_df = (
        run_and_check_columns(spark, name, f)
        for f in (awkward_snapshot, empty_snapshot)
    )
    assert len(edge_result_df.collect()) >= max(len(empty_result_df.collect()), 1)
