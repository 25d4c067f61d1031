"""Test the physical plan properties that determine whether queries scale."""

import re
from collections import Counter

import pytest

from tests.support import (
    override_spark_conf,
    to_csv_text,
    get_executed_plan,
    sale,
    capture_task_metrics,
    values,
)
from tillhouse.jobs.ingest import ingest_rows
from tillhouse.model import ARRIVAL_ORDER, CUSTOMER, FIELD_TYPES
from tillhouse.operators.cleaning import clean
from tillhouse.operators.keys import get_first_per_key
from tillhouse.operators.members import with_dimension_values
from tillhouse.plans import get_all_queries
from tillhouse.plans.sandbox import NDS, create_sandbox
from tillhouse.quality.feed import find_ignored_corrections, find_duplicate_invoices
from tillhouse.sources.feed_csv import FeedFiles
from tillhouse.sources.rows import create_empty_df
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.synthetic import generate_feed

# These settings make Spark plan a few thousand rows as it would a large table.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def placeholder_feed(spark):
    """Return a skewed synthetic feed in which a third of the rows share one invoice ID."""
    return generate_feed(spark, 12_000).selectExpr(
        "* EXCEPT (invoice_id)", "if(line_no % 3 = 0, 'same', invoice_id) AS invoice_id"
    )


@pytest.mark.parametrize(
    "name",
    [
        "assign_sale_ids",
        "branch_measure_summary",
        "late_arrival_report",
        "load_retry_chains",
        "reconcile_nds_with_dds",
        "repeated_invoice_report",
        "scan_landing_folder",
    ],
)
def test_plan_avoids_single_partition_cross_joins_and_python_udfs(
    spark, sample_snapshot, name
):
    plan = get_executed_plan(get_all_queries()[name](spark, sample_snapshot))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_hot_key_is_partially_aggregated_before_shuffle(placeholder_feed):
    plan = get_executed_plan(
        get_first_per_key(placeholder_feed, ["invoice_id"], ARRIVAL_ORDER)
    )
    assert "partial_min" in plan.split("Exchange hashpartitioning")[1]


def test_ingest_shuffles_full_rows_only_once(spark, scratch, sample_snapshot, tmp_path):
    warehouse = create_sandbox(Snapshot(spark, sample_snapshot), *NDS)
    row_count = 12_000
    feed_df = scratch.stage(generate_feed(spark, row_count))
    with capture_task_metrics(spark, tmp_path) as tasks:
        ingest_rows(feed_df, warehouse)
    bytes_per_row = Counter()
    for stage, metrics in tasks:
        bytes_per_row[stage] += (
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"] / row_count
        )
    largest_shuffle, *other_shuffles = sorted(bytes_per_row.values(), reverse=True)
    assert largest_shuffle > 80 and sum(other_shuffles) < 35


def test_parsing_many_files_does_not_shuffle_lines(spark, scratch):
    header, record = to_csv_text([sale()]).splitlines()
    lines_df = spark.range(500_000).selectExpr(
        "format_string('sales_%08d.csv', id) AS file_name",
        "0L AS block",
        f"explode(array('{header}', '{record}')) AS line",
    )
    feed_files = FeedFiles.from_lines(
        lines_df, create_empty_df(spark, {"file_name": "string"}), scratch
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(feed_files.records())
    assert values(feed_files.records().groupBy("line_no", "shape").count()) == [
        (1, "ok", 500_000)
    ]


def test_cleaning_uses_hash_aggregation(placeholder_feed):
    assert "Sort" not in get_executed_plan(clean(placeholder_feed))


def test_ignored_corrections_use_skew_join_when_broadcast_is_disabled(
    spark, scratch, placeholder_feed
):
    with override_spark_conf(spark, LARGE_DATA_CONF):
        corrections_df = find_ignored_corrections(
            placeholder_feed, create_empty_df(spark, FIELD_TYPES), scratch
        )
        assert (
            sum(row.invoice_id == "same" for row in corrections_df.collect())
            == 12 * 333 - 1
        )
    assert "skew=true" in get_executed_plan(corrections_df)


def test_duplicate_invoice_check_bounds_rows_per_task(
    spark, scratch, placeholder_feed, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.quality.feed._ROWS_PER_TASK", 500, raising=False)
    feed_df = scratch.stage(placeholder_feed)
    with capture_task_metrics(spark, tmp_path) as tasks:
        report = values(
            find_duplicate_invoices(feed_df), "invoice_id", "row_count", "file_count"
        )
    assert report[-1] == ("same", 12 * 333, 12)
    # Each row is shuffled once by file and once by version; no task may read twice its share.
    assert (
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for _, metrics in tasks
        )
        < 2 * 1000
    )


def test_dimension_lookup_uses_skew_join_when_broadcast_is_disabled(spark):
    sales_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 1, id) AS customer_id"
    )
    customers_df = spark.range(60_000).selectExpr(
        "id AS customer_id", "string(id) AS gender"
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        joined_df = with_dimension_values(sales_df, {CUSTOMER: customers_df})
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)
