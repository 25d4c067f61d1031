"""Test ingest and transfer output under interruption, replay and different batching."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.support import feed, make_file_rows, sale, values
from tillhouse.jobs.backfill import backfill
from tillhouse.jobs.ingest import InvalidFeedFileError, build_file_report, ingest_rows
from tillhouse.model import FIELDS
from tillhouse.operators.members import stack_members
from tillhouse.quality.feed import explode_rejection_reasons
from tillhouse.sources.table import WriteConflict
from tillhouse.warehouse import Warehouse

MONDAY_ROWS = make_file_rows(
    "a.csv",
    [
        sale("1", total="10.605", sale_date="2/1/2019", sale_time="6:00"),
        sale("1", total="10.6050", sale_date="2/1/2019", sale_time="6:00"),
        sale("2", branch="South"),
        sale("2", branch="Skipped"),
        sale("3", branch="Unrated", rating=""),
        sale("4", branch="Faulty", rating="99.95", sale_time="25:00"),
    ],
    datetime(2024, 4, 1, 2),
)
TUESDAY_ROWS = make_file_rows(
    "b.csv",
    [sale("1", total="1"), sale("4"), sale("5", gender="Man")],
    datetime(2024, 4, 2, 2),
)


def content(warehouse):
    """Collect all data written by a load, excluding surrogate keys and the audit log."""
    return {
        "sales": values(warehouse.nds.named_sales(), *FIELDS, "is_transferred"),
        "facts": values(warehouse.dds.named_sales(), *FIELDS),
        "lookups": values(stack_members(warehouse.nds.members()).drop("member_id")),
        "dimensions": values(stack_members(warehouse.dds.members()).drop("member_id")),
        "quarantine": values(explode_rejection_reasons(warehouse["quarantine"].read())),
        "files": values(build_file_report(warehouse)),
    }


def get_run_history(warehouse):
    history = values(
        warehouse["load_history"].read(), "load_id", "dag_id", "status", "row_count"
    )
    return [row[1:] for row in history]


def test_strict_load_commits_files_before_first_invalid_file(spark, warehouse):
    feed_df = feed(
        spark,
        make_file_rows("0.csv", [sale("0", branch="Early")]),
        MONDAY_ROWS,
        TUESDAY_ROWS,
    )
    with pytest.raises(InvalidFeedFileError):
        ingest_rows(feed_df, warehouse, strict=True)

    assert values(warehouse["nds_sales"].read(), "invoice_id") == ["0"]
    assert values(warehouse["nds_branch"].read(), "branch_name") == ["Early"]
    assert values(warehouse["loaded_files"].read(), "file_name") == ["0.csv"]
    assert not warehouse["quarantine"].exists()
    [run] = warehouse["load_history"].read().collect()
    assert (run.status, run.row_count) == ("failed", None)
    assert "record 6 of a.csv" in run.error_message


def test_run_status_is_in_progress_while_running_and_after_interrupt(warehouse):
    with pytest.raises(KeyboardInterrupt), warehouse.audit.run("ingest"):
        raise KeyboardInterrupt
    with warehouse.audit.run("transfer") as run:
        assert values(warehouse["load_history"].read(), "status") == ["in_progress"] * 2
        run.row_count = 7

    history_df = warehouse["load_history"].read()
    assert values(
        history_df, "load_id", "status", "row_count", "end_time >= start_time"
    ) == [
        (1, "in_progress", None, None),
        (2, "success", 7, True),
    ]
    assert values(
        warehouse["load_status"].read(), "load_status_id", "load_id", "status"
    ) == [
        (1, 1, "processing"),
        (2, 2, "processing"),
        (3, 2, "completed"),
    ]


def test_audit_log_supports_concurrent_writes_and_compaction(spark, warehouse):
    def log_runs(stage):
        thread_warehouse = Warehouse(spark, warehouse.store.uri)
        for _ in range(5):
            with thread_warehouse.run(stage):
                pass

    with warehouse.run("fetch"), ThreadPoolExecutor(2) as pool:
        list(pool.map(log_runs, ["ingest", "transfer"]))
        assert "load_history" in Warehouse(spark, warehouse.store.uri).compact(
            most_small_writes=2
        )
    history = values(warehouse["load_history"].read(), "load_id", "status")
    assert history == [(load_id, "success") for load_id in range(1, 12)]
    assert values(warehouse["load_status"].read(), "load_status_id") == list(
        range(1, 23)
    )


def test_backfill_merges_feeds_with_same_date_and_size_into_one_report_row(
    spark, warehouse
):
    backfill(feed(spark, make_file_rows("a.csv", [sale("1"), sale("2")])), warehouse)
    report_df = backfill(
        feed(spark, make_file_rows("b.csv", [sale("3"), sale("4")])), warehouse
    )
    assert values(warehouse["fact_sales"].read(), "invoice_id") == ["1", "2", "3", "4"]
    assert values(report_df) == [(date(2024, 4, 1), 4, 4, 4, 4, 4, 420)]


def test_concurrent_ingests_raise_write_conflict_on_later_commit(spark, warehouse):
    def run_concurrent_ingest(step):
        if step == "lookups":
            ingest_rows(
                feed(spark, TUESDAY_ROWS), Warehouse(spark, warehouse.store.uri)
            )

    with pytest.raises(WriteConflict):
        ingest_rows(
            feed(spark, TUESDAY_ROWS), warehouse, after_step=run_concurrent_ingest
        )
    assert values(warehouse["nds_sales"].read(), "invoice_id") == ["1", "4", "5"]
    assert get_run_history(warehouse) == [
        ("ingest.sales", "failed", None),
        ("ingest.sales", "success", 3),
    ]
