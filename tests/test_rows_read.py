"""Test that loads avoid rescanning processed data without missing any rows."""

from datetime import date, datetime
from functools import partial

import pytest

from tests.support import feed, make_file_rows, sale, capture_task_metrics, values
from tillhouse.jobs.backfill import backfill, build_backfill_report, split_by_day
from tillhouse.jobs.ingest import StagedBatch, build_file_report, ingest_rows
from tillhouse.plans.sandbox import stop_after
from tillhouse.sources.snapshot import FEED_ROWS_SCHEMA
from tillhouse.streaming.loads import stream_feed
from tillhouse.streaming.runner import watch_parquet
from tillhouse.warehouse import Warehouse

LARGE_ROW_COUNT = 3000


@pytest.fixture(autouse=True)
def ledgers_count_as_long(monkeypatch):
    monkeypatch.setattr("tillhouse.warehouse.flags._SHORT_LEDGER_BYTES", 0)


@pytest.fixture
def rows_read(spark, tmp_path_factory):
    def count_records_read(action):
        with capture_task_metrics(spark, tmp_path_factory.mktemp("events")) as tasks:
            action()
        return sum(metrics["Input Metrics"]["Records Read"] for _, metrics in tasks)

    return count_records_read


def night(day, row_count):
    """Build the rows of a synthetic sales file that landed on the given day of April 2024."""
    sales = [sale(f"{day}-{i}") for i in range(row_count)]
    return make_file_rows(f"{day}.csv", sales, datetime(2024, 4, day, 2))


def append_first_sale_copies(warehouse, copies=1, **overrides):
    """Append unflagged copies of the first sale; SQL `overrides` may use each copy's `id`."""
    sales_table = warehouse.nds.sales
    first_sale_df = sales_table.read().filter("invoice_id = '1-0'")
    overrides |= {
        "is_transferred": "false",
        "transferred_by": "NULL",
        "load_id": "NULL",
    }
    select_exprs = (
        f"{overrides.get(name, name)} AS {name}" for name in sales_table.columns
    )
    sales_table.append(
        first_sale_df.crossJoin(warehouse.spark.range(copies)).selectExpr(*select_exprs)
    )


def test_backfill_report_scans_sales_flags_and_facts_once_each(
    spark, warehouse, rows_read
):
    backfill(feed(spark, night(1, LARGE_ROW_COUNT)), warehouse)
    assert rows_read(build_backfill_report(warehouse).collect) < 3.5 * LARGE_ROW_COUNT


def test_split_by_day_lists_days_and_partitions_rows_in_one_scan(
    spark, scratch, rows_read
):
    def list_days(df):
        return [day for day, _ in split_by_day(df, "landed_at", scratch)]

    feed_df = scratch.stage(feed(spark, night(2, LARGE_ROW_COUNT), night(1, 1)))
    assert list_days(feed_df) == [date(2024, 4, 1), date(2024, 4, 2)]
    assert list_days(feed(spark)) == []
    assert list_days(
        feed(spark, make_file_rows("a.csv", [sale()], landed_at=None))
    ) == [None]
    assert rows_read(lambda: list_days(feed_df)) == LARGE_ROW_COUNT + 1


def test_resumed_stream_reads_only_invoice_ids_from_previous_batches(
    spark, warehouse, rows_read, tmp_path
):
    input_dir = str(tmp_path / "inbox")

    def process_batch(rows):
        feed(spark, rows).write.parquet(input_dir, mode="append")
        stream_df = watch_parquet(spark, input_dir, FEED_ROWS_SCHEMA)
        reopened_warehouse = Warehouse(spark, warehouse.store.uri)
        stream_feed(
            stream_df, reopened_warehouse, tmp_path / "checkpoint"
        ).awaitTermination()

    process_batch(night(1, LARGE_ROW_COUNT))
    assert rows_read(lambda: process_batch(night(2, 1))) < 2.5 * LARGE_ROW_COUNT
    assert values(warehouse.nds.sales.read(), "count_if(is_transferred)") == [
        LARGE_ROW_COUNT + 1
    ]
    assert warehouse.dds.sales.read().count() == LARGE_ROW_COUNT + 1


@pytest.fixture
def mixed_feed(spark, scratch):
    """Return a single-file synthetic feed with a duplicate sale and deliberately invalid rows."""
    edge_cases = [
        sale("0"),
        sale(None),
        sale("bad", total="lots"),
        sale("bad", total="lots"),
    ]
    rows = make_file_rows(
        "a.csv", [*edge_cases, *(sale(str(i)) for i in range(LARGE_ROW_COUNT))]
    )
    return scratch.stage(feed(spark, rows).coalesce(1))


def test_ingest_does_not_rescan_valid_rows_to_find_invalid_rows(
    warehouse, mixed_feed, rows_read
):
    run_ingest = partial(ingest_rows, mixed_feed, warehouse)
    # Expect three scans: validation, lookup value extraction and per-file counts.
    assert rows_read(partial(stop_after, "lookups", run_ingest)) < 3.5 * LARGE_ROW_COUNT
    assert run_ingest().sales_inserted == LARGE_ROW_COUNT
    assert values(warehouse["quarantine"].read(), "line_no") == [3, 4]
    counts = values(
        build_file_report(warehouse), "record_count", "valid_count", "rows_offered"
    )
    assert counts == [(LARGE_ROW_COUNT + 4, LARGE_ROW_COUNT + 1, LARGE_ROW_COUNT)]


def test_batch_is_staged_without_sorting(spark, scratch, mixed_feed, tmp_path):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    with capture_task_metrics(spark, tmp_path) as tasks:
        StagedBatch(mixed_feed, scratch)
    assert {metrics["Peak Execution Memory"] for _, metrics in tasks} == {0}
    assert spark.conf.get(conf_key) == original_value
