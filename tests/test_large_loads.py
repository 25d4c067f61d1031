"""Test that large-batch loads produce the same rows as small-batch loads while shuffling far less data."""

from collections import Counter
from functools import partial

import pytest

from tests.support import feed, capture_task_metrics, values
from tests.test_loads import MONDAY_ROWS, TUESDAY_ROWS, content
from tillhouse.jobs.backfill import backfill
from tillhouse.jobs.ingest import build_file_report, ingest_rows
from tillhouse.operators.keys import filter_by_row_numbers
from tillhouse.plans.sandbox import DDS, NDS, create_sandbox, stop_after
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.synthetic import generate_feed
from tillhouse.streaming.loads import stream_feed
from tillhouse.streaming.runner import watch_parquet

LARGE_ROW_COUNT = 120_000


def max_shuffle_write(task_metrics):
    bytes_by_stage = Counter()
    for stage_id, metrics in task_metrics:
        bytes_by_stage[stage_id] += metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
    return max(bytes_by_stage.values())


def test_filter_by_row_numbers_keeps_only_requested_rows(spark):
    df = spark.range(200).union(spark.range(2**33 - 2, 2**33 + 2)).toDF("row_no")
    row_numbers = [0, 31, 32, 63, 64, 127, 199, 2**33 - 1, 2**33]
    duplicated_df = spark.createDataFrame(
        [(row_no,) for row_no in row_numbers * 2], "row_no long"
    )
    assert values(filter_by_row_numbers(df, duplicated_df), "row_no") == row_numbers


def test_in_place_filtering_matches_shuffle_based_load(
    spark, awkward_snapshot, monkeypatch
):
    def run_load():
        snapshot = Snapshot(spark, awkward_snapshot)
        warehouse = create_sandbox(snapshot, *NDS, *DDS)
        ingest_rows(snapshot.feed(), warehouse)
        report = values(backfill(feed(spark, MONDAY_ROWS, TUESDAY_ROWS), warehouse))
        for layer in (warehouse.nds, warehouse.dds):
            sale_ids = values(layer.sales.read(), "sale_id")
            assert len(set(sale_ids)) == len(sale_ids)
        return report, content(warehouse)

    shuffle_result = run_load()
    monkeypatch.setattr("tillhouse.warehouse.layout.LARGE_BATCH", 1)
    monkeypatch.setattr("tillhouse.warehouse.flags._SHORT_LEDGER_BYTES", 0)
    assert run_load() == shuffle_result


def test_streaming_load_does_not_shuffle_full_rows(spark, warehouse, tmp_path):
    feed_df = generate_feed(spark, LARGE_ROW_COUNT)
    input_path = str(tmp_path / "inbox")
    feed_df.write.parquet(input_path)
    with capture_task_metrics(spark, tmp_path) as task_metrics:
        stream_df = watch_parquet(spark, input_path, dict(feed_df.dtypes))
        stream_feed(stream_df, warehouse, tmp_path / "checkpoint").awaitTermination()
    assert (
        warehouse.dds.sales.read().count()
        == feed_df.select("invoice_id").distinct().count()
    )
    assert max_shuffle_write(task_metrics) < 40 * LARGE_ROW_COUNT


def test_only_completed_attempt_records_file_counts(spark, warehouse):
    ingest = partial(ingest_rows, generate_feed(spark, LARGE_ROW_COUNT), warehouse)
    stop_after("sales", ingest)
    assert warehouse["loaded_files"].unused_folders() == []
    assert ingest().sales_inserted == 0
    assert values(build_file_report(warehouse), "sum(record_count)") == [
        LARGE_ROW_COUNT
    ]
