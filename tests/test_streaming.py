"""Test exactly-once processing when a stream fails after writing a micro-batch and replays it."""

import time
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    to_csv_text,
    feed,
    make_file_rows,
    make_measures,
    sale,
    values,
)
from tillhouse.jobs.ingest import build_file_report, ingest_rows
from tillhouse.jobs.totals import hourly_branch_revenue
from tillhouse.model import FIELD_TYPES
from tillhouse.plans.sandbox import PlannedStop
from tillhouse.sources.publication import open_publication
from tillhouse.sources.snapshot import FEED_ROWS_SCHEMA
from tillhouse.streaming import loads, monitors, runner
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.schemas import LOAD_STATUS_SCHEMA


@pytest.fixture
def die_once(monkeypatch):
    """Fail the test's first micro-batch just after its sink finishes writing."""
    failed_batch_ids = []

    def start_with_failure(stream_df, write_batch, *args):
        def write_then_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise PlannedStop

        return runner.start(stream_df, write_then_fail_once, *args)

    monkeypatch.setattr(loads, "start", start_with_failure)
    monkeypatch.setattr(monitors, "start", start_with_failure)


@pytest.fixture
def play(spark, tmp_path, die_once):
    """Stream batches, restarting after the injected failure and yielding after each batch."""

    def run_batches(start_stream, schema, *batches):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream_df = runner.watch_parquet(spark, input_dir, schema)
        start_query = partial(
            start_stream, stream_df, checkpoint=tmp_path / "checkpoint"
        )
        for batch_index, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(rows, schema), input_dir / f"{batch_index}.parquet"
            )
            if batch_index == 0:
                with pytest.raises(StreamingQueryException, match="PlannedStop"):
                    start_query().awaitTermination()
            start_query().awaitTermination()
            yield

    return run_batches


def test_invoices_are_deduplicated_across_batches(play, warehouse):
    batches = (
        make_file_rows("a.csv", [sale("1"), sale("2", total="lots")]),
        make_file_rows(
            "b.csv", [sale("1", total="1"), sale("2", total="2", sale_date="1/1/2000")]
        ),
    )
    facts = [
        values(warehouse.dds.named_sales(), "invoice_id", "total")
        for _ in play(
            partial(loads.stream_feed, warehouse=warehouse), FEED_ROWS_SCHEMA, *batches
        )
    ]
    assert facts == [[("1", 105)], [("1", 105), ("2", 2)]]
    assert warehouse["quarantine"].read().count() == 1


def test_counts_are_published_after_each_batch(spark, play, tmp_path):
    batches = make_file_rows("a.csv", [sale(), sale()]), make_file_rows(
        "b.csv", [sale(), sale(city="")]
    )
    start_stream = partial(monitors.stream_counts, folder=tmp_path / "counts")
    counts = [
        values(open_publication(spark, tmp_path / "counts").read(), "sale_count")
        for _ in play(start_stream, FEED_ROWS_SCHEMA, *batches)
    ]
    assert counts == [[2, 2, 2], [3, 3, 3]]


def test_late_sale_updates_its_hourly_window(spark, play, tmp_path):
    def make_sale_at(sale_date, sale_time):
        return make_measures() | {"sale_date": sale_date, "sale_time": sale_time}

    hourly_totals = hourly_branch_revenue(spark, tmp_path / "hours")
    start_stream = partial(monitors.stream_totals, lookups={}, totals=hourly_totals)
    first_batch = [
        make_sale_at(date(2024, 3, 10), "02:00:00"),
        make_sale_at(date(2025, 1, 1), "23:59:59"),
    ]
    counts = [
        values(hourly_totals.read(), "hour_start", "sale_count")
        for _ in play(
            start_stream,
            FIELD_TYPES,
            first_batch,
            [make_sale_at(date(2024, 3, 10), "02:59:59")],
        )
    ]
    earlier_hour = datetime(2024, 3, 10, 2)
    later_hour = datetime(2025, 1, 1, 23)
    assert counts == [
        [(earlier_hour, 1), (later_hour, 1)],
        [(earlier_hour, 2), (later_hour, 1)],
    ]


def test_late_event_does_not_reopen_completed_run(spark, play, tmp_path):
    def make_events(*rows):
        return [
            dict(
                zip(
                    LOAD_STATUS_SCHEMA,
                    (hour, load_id, datetime(2024, 1, 1, hour), status),
                )
            )
            for load_id, hour, status in rows
        ]

    first_batch = make_events(
        (1, 5, "completed"), (2, 1, "processing"), (3, 2, "processing")
    )
    second_batch = make_events(
        (1, 4, "processing"), (2, 6, "failed"), (3, 0, "fetching")
    )
    start_stream = partial(monitors.stream_open_runs, folder=tmp_path / "open")
    table = monitors.open_runs(spark, tmp_path / "open")
    open_runs = [
        values(table.read(), "load_id", "last_status", "event_count")
        for _ in play(start_stream, LOAD_STATUS_SCHEMA, first_batch, second_batch)
    ]
    assert open_runs == [
        [(2, "processing", 1), (3, "processing", 1)],
        [(3, "processing", 2)],
    ]


def test_loaded_file_is_not_reprocessed(warehouse, tmp_path, die_once):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    drain = partial(
        loads.drain_landing_folder, landing_dir, warehouse, tmp_path / "checkpoint"
    )
    (landing_dir / "a.csv").write_text(to_csv_text([sale("1")]))
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        drain()
    drain()

    (landing_dir / "a.csv").write_text(to_csv_text([sale("changed afterwards")]))
    (landing_dir / "_b.csv").write_text(to_csv_text([sale("1"), sale("2")]))
    drain()
    drain()

    assert values(warehouse["nds_sales"].read(), "invoice_id") == ["1", "2"]
    assert values(
        build_file_report(warehouse), "file_name", "record_count", "sales_inserted"
    ) == [
        ("_b.csv", 2, 1),
        ("a.csv", 1, 1),
    ]
    assert warehouse["load_history"].read().count() == 3


def wait_until(query, condition):
    deadline = time.monotonic() + 180
    while not condition():
        assert not query.awaitTermination(0.2) and time.monotonic() < deadline


def test_running_stream_loads_hidden_files_once_without_visible_files(
    warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    file_names = [".x.csv", "_x.csv", "a:b.csv", "_day=1.csv"]
    query = loads.stream_landing_folder(
        landing_dir, warehouse, tmp_path / "checkpoint", "1 second"
    )
    try:
        for batch_files in (file_names[:3], file_names[3:]):
            for name in batch_files:
                (tmp_path / "draft").write_text(
                    to_csv_text([sale(name), sale(f"{name} 2")])
                )
                (tmp_path / "draft").rename(landing_dir / name)
            wait_until(
                query,
                lambda: name in values(warehouse["loaded_files"].read(), "file_name"),
            )
    finally:
        query.stop()
    loaded_files = values(warehouse["loaded_files"].read(), "file_name", "record_count")
    assert loaded_files == [(name, 2) for name in sorted(file_names)]


def test_transfer_stream_processes_commits_from_concurrent_job(
    spark, warehouse, tmp_path, die_once
):
    start_query = partial(
        loads.stream_committed_sales, warehouse, tmp_path / "checkpoint"
    )
    ingest_rows(feed(spark, make_file_rows("a.csv", [sale("1"), sale("2")])), warehouse)
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        start_query().awaitTermination()

    query = start_query("1 second")
    try:
        concurrent_writer = Warehouse(spark, warehouse.store.uri)
        ingest_rows(
            feed(spark, make_file_rows("b.csv", [sale("3")])), concurrent_writer
        )
        wait_until(query, lambda: concurrent_writer.nds.sales.unflagged().isEmpty())
    finally:
        query.stop()
    assert values(concurrent_writer["fact_sales"].read(), "invoice_id") == [
        "1",
        "2",
        "3",
    ]
