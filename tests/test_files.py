"""Test fetching, reading and archiving files on disk. All response bodies and URLs are synthetic."""

import csv
import io
import random
import urllib.error
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import override_spark_conf, to_csv_text, make_dataframe, sale, values
from tillhouse.functions.csv_text import split_fields
from tillhouse.jobs.fetch import fetch
from tillhouse.jobs.ingest import ingest_folder
from tillhouse.jobs.nightly import DownloadsFailedError, StageFailedError, run_nightly
from tillhouse.model import FIELDS
from tillhouse.plans.sandbox import stop_after
from tillhouse.quality.feed import explode_rejection_reasons
from tillhouse.quality.load_log import mismatches
from tillhouse.sources import http
from tillhouse.sources.feed_csv import FeedFiles
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.rows import create_local_df
from tillhouse.sources.snapshot import FEED_FILES_SCHEMA


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing [1] 100%"
    folder.mkdir()
    return folder


@pytest.fixture
def archive(tmp_path):
    return tmp_path / "archive"


def deliveries(spark, *responses):
    columns = ("delivery_id", "file_name", "http_status", "body")
    rows = [
        dict(zip(columns, (n, *response), strict=True))
        for n, response in enumerate(responses, 1)
    ]
    return make_dataframe(spark, rows, FEED_FILES_SCHEMA)


def read_files(folder):
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def test_fetch_saves_raw_bytes_audits_requests_and_is_rerunnable(
    spark, warehouse, landing
):
    body = "\ufeffé,b\r\n\r\n1,2"
    deliveries_df = deliveries(
        spark,
        ("a.csv", 200, "old"),
        ("a.csv", 200, body),
        ("a.csv", 503, "busy"),
        ("held/b.gz", 204, None),
        ("../outside.csv", 200, "x"),
    )
    result = fetch(deliveries_df, landing, warehouse)

    assert (result.records_saved, result.failed_deliveries) == (1, 2)
    history_df = warehouse["load_history"].read()
    events_df = warehouse["load_status"].read()
    delivery_events_df = result.outcomes.select("delivery_id", "load_id").join(
        events_df, "load_id"
    )
    sorted_events = values(
        delivery_events_df, "delivery_id", "load_status_id", "status", "message"
    )
    assert [event[2:] for event in sorted_events] == [
        *[("fetching", None), ("completed", None)] * 2,
        *[("fetching", None), ("failed", "the source answered with status 503")],
        *[("fetching", None), ("completed", None)],
        *[("fetching", None), ("failed", "the file name is not a plain relative path")],
    ]
    assert history_df.count() == 6
    assert mismatches(history_df, events_df).isEmpty()

    fetch(deliveries_df, landing, warehouse)
    assert read_files(landing) == {"a.csv": body.encode(), "held/b.gz": b""}
    assert not (landing.parent / "outside.csv").exists()
    assert len(set(values(warehouse["load_status"].read(), "load_status_id"))) == 24


@pytest.mark.parametrize("name", ["big.csv", "_big.csv"])
def test_line_numbers_are_preserved_across_file_splits(
    spark, scratch, landing, monkeypatch, name
):
    monkeypatch.setattr("tillhouse.sources.landing._HIDDEN_BLOCK_BYTES", 2000)
    rng = random.Random(1)
    sales = [
        sale(str(n), city="".join(rng.choices('a é,"', k=rng.randint(1, 6))))
        for n in range(400)
    ]
    lines = to_csv_text(sales, FIELDS[::-1]).splitlines()
    blank_lines = (rng.choice(["", "", "\n", "  \r\n"]) for _ in lines)
    body = "\n" * 5000 + "".join(
        f"{line}\r\n{blank}" for line, blank in zip(lines, blank_lines)
    )
    (landing / name).write_bytes(body.encode())

    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        records_df = FeedFiles.waiting_in(
            LandingFolder(spark, landing), scratch
        ).records()

    expected = [(n, *row[::-1]) for n, row in enumerate(csv.reader(lines[1:]), 1)]
    assert values(records_df, "line_no", *FIELDS) == expected


CSV_FIELDS_STRATEGY = st.lists(st.text('a é,"\\', max_size=5), min_size=1, max_size=4)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(CSV_FIELDS_STRATEGY, min_size=20),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_split_fields_round_trips_quoted_csv(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = create_local_df(
        spark, list(enumerate(buffer.getvalue().splitlines())), "n int, line string"
    )
    assert [
        fields for _, fields in values(lines_df, "n", split_fields("line"))
    ] == records


def test_archiving_is_idempotent_on_retry(spark, landing, archive):
    (landing / "a.csv").write_text("content")
    folder = LandingFolder(spark, landing)
    for _ in range(2):
        folder.archive(
            create_local_df(spark, [("a.csv",)], "file_name string"), archive, load_id=1
        )
    assert (read_files(landing), read_files(archive)) == ({}, {"a_tar.csv": b"content"})


def test_files_are_archived_only_after_sales_are_written(warehouse, landing, archive):
    first_csv = to_csv_text([sale("1")]) + "x," * 17 + "x\n"
    second_csv = to_csv_text([sale("2")])
    (landing / "a.csv").write_text(first_csv)
    (landing / "notes.txt").write_text("stays")
    ingest = partial(ingest_folder, landing, archive, warehouse)

    stop_after("lookups", ingest)
    assert set(read_files(landing)) == {"a.csv", "notes.txt"}
    ingest()
    (landing / "a.csv").write_text(second_csv)
    second_load = ingest()

    assert ingest().rows_read == 0
    assert values(warehouse["nds_sales"].read(), "invoice_id") == ["1", "2"]
    assert set(read_files(landing)) == {"notes.txt"}
    assert read_files(archive) == {
        "a_tar.csv": second_csv.encode(),
        f"before-load-{second_load.load_id}/a_tar.csv": first_csv.encode(),
    }
    reasons = values(
        explode_rejection_reasons(warehouse["quarantine"].read()), "line_no", "reason"
    )
    assert reasons.count((2, "long_record")) == 1


def test_file_arriving_during_load_is_deferred(
    warehouse, landing, archive, monkeypatch
):
    (landing / "a.csv").write_text(to_csv_text([sale("1")]))
    original_loadable = LandingFolder.loadable

    def list_then_add_file(folder, scratch):
        listed_files = original_loadable(folder, scratch)
        (landing / "b.csv").write_text(to_csv_text([sale("2")]))
        return listed_files

    monkeypatch.setattr(LandingFolder, "loadable", list_then_add_file)
    ingest_folder(landing, archive, warehouse)

    assert values(warehouse["nds_sales"].read(), "invoice_id") == ["1"]
    assert set(read_files(landing)) == {"b.csv"}


def test_failed_stage_is_reported_and_aborts_nightly_run(
    spark, warehouse, landing, archive
):
    deliveries_df = deliveries(
        spark,
        ("a.csv", 200, to_csv_text([sale("1")])),
        ("b.csv", 200, to_csv_text([sale("2", total="lots"), sale("3")])),
    )
    run_pipeline = partial(run_nightly, deliveries_df, landing, archive, warehouse)
    alerts = []

    with pytest.raises(StageFailedError):
        run_pipeline(strict=True, on_failure=alerts.append)
    assert [alert.stage for alert in alerts] == ["ingest"]
    assert (set(read_files(landing)), set(read_files(archive))) == (
        {"b.csv"},
        {"a_tar.csv"},
    )
    assert "transfer.sales" not in values(warehouse["load_history"].read(), "dag_id")

    assert run_pipeline().transfer.facts_inserted == 2
    assert run_pipeline().transfer.facts_inserted == 0


def test_failed_downloads_are_reported_after_downstream_stages(
    spark, warehouse, landing, archive
):
    responses = (
        ("a.csv", 200, to_csv_text([sale("1")])),
        ("b.csv", 500, ""),
        ("a.csv", None, None),
    )
    alerts = []

    def record_alert(failure):
        alerts.append((failure.stage, warehouse["fact_sales"].read().count()))

    with pytest.raises(
        DownloadsFailedError, match="2 of 3 downloads failed, .* delivery 2"
    ):
        run_nightly(
            deliveries(spark, *responses),
            landing,
            archive,
            warehouse,
            on_failure=record_alert,
        )
    assert alerts == [("fetch", 1)]


def test_all_requests_fail_when_landing_path_is_unwritable(spark, warehouse, tmp_path):
    (tmp_path / "a file").write_text("")
    with pytest.raises(Exception, match="a file"):
        fetch(
            deliveries(spark, ("a.csv", 200, "x")),
            tmp_path / "a file" / "landing",
            warehouse,
        )
    assert (
        values(warehouse["load_history"].read(), "status", "row_count")
        == [("failed", None)] * 2
    )
    assert warehouse["deliveries"].read().isEmpty()


def test_requests_run_on_executors_and_preserve_response_bytes(
    spark, scratch, warehouse, landing
):
    responses = {
        "http://a.invalid/1": (200, b"\xff\n1\n"),
        "http://a.invalid/2": (None, None),
    }
    requests = [(n, f"{n}.csv", url) for n, url in enumerate(responses, 1)]
    deliveries_df = http.request_deliveries(
        create_local_df(
            spark, requests, "delivery_id int, file_name string, url string"
        ),
        scratch,
        get=responses.get,
    )
    outcomes_df = fetch(deliveries_df, landing, warehouse).outcomes
    assert values(outcomes_df, "delivery_id", "status", "byte_count", "row_count") == [
        (1, "success", 4, 1),
        (2, "failed", None, None),
    ]
    assert read_files(landing) == {"1.csv": b"\xff\n1\n"}


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (urllib.error.HTTPError("", 429, "", None, io.BytesIO()), 429),
        (TimeoutError(), None),
    ],
)
def test_http_get_returns_no_body_on_http_error_or_timeout(monkeypatch, error, status):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr("urllib.request.urlopen", failing_urlopen)
    assert http.http_get("https://feed.invalid/") == (status, None)
