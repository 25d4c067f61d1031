import gzip
import io
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, pages, generate_text
from tests.support import values
from tillhouse.llm.warc import archives, index, records

URLS = [
    None,
    "",
    "http://é.example/a b\r\nWARC-Type: x",
    "https://www.b.example/",
    "no scheme",
]


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(0, 300_000),
        *["<p>hot</p>"] * 20,
    ]
    bodies += EDGE_CASE_TEXTS
    rows = [
        (page_id, URLS[page_id % len(URLS)], html)
        for page_id, html in enumerate(bodies)
    ]
    archives_df = archives.write_archives(
        pages(spark, rows), str(tmp_path), archive_bytes=2000
    )
    captures_df = index.resolve_revisits(index.build_capture_index(archives_df))

    payloads = [(html or "").encode() for html in bodies]
    assert values(archives.read_payloads(captures_df)) == list(enumerate(payloads))
    for page_id, capture in collect_by_id(captures_df.select("page_id", "*")).items():
        first_page_id = payloads.index(payloads[page_id])
        assert capture.record_type == (
            "response" if first_page_id == page_id else "revisit"
        )
        assert capture.response[:2] == (first_page_id, len(payloads[page_id]))
        assert capture.payload_digest == records.payload_digest(payloads[page_id])
    stored_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert stored_bytes.count(b"<p>hot</p>") == 1
    assert archives_df.count() == len(list(tmp_path.iterdir())) > 3


def test_capture_index_is_sorted_across_runs_and_ranges(spark, tmp_path):
    rows = [(i, f"http://h{i % 3 and i % 41}.example/", str(i)) for i in range(600)]
    capture_time = F.expr(
        "timestampadd(HOUR, page_id * 7 % 50, timestamp_ntz'2024-03-10 00:30:00')"
    )
    pages_df = pages(spark, rows).withColumn("seen", capture_time)
    archives_df = archives.write_archives(pages_df, str(tmp_path), captured_at="seen")
    captures = sorted(index.build_capture_index(archives_df, run_length=20).collect())

    assert [capture.position for capture in captures] == list(range(600))
    sort_keys = [
        (capture.url_key, capture.timestamp, capture.record_id) for capture in captures
    ]
    assert sort_keys == sorted(sort_keys)
    assert (
        min(key[1] for key in sort_keys)
        == f"{datetime(2024, 3, 10, 0, 30):%Y%m%d%H%M%S}"
    )
    visit_counts = Counter()
    for capture in captures:
        visit_counts[capture.url_key] += 1
        assert capture.visit == visit_counts[capture.url_key]


def test_write_is_idempotent_with_null_and_duplicate_ids(spark, tmp_path):
    pages_df = pages(
        spark, [(None, "a", "x"), (5, "b", "x"), (5, "b", "x"), (5, "c", "x")]
    )
    first_df, second_df = (
        archives.write_archives(pages_df, str(tmp_path)) for _ in range(2)
    )
    assert values(first_df) == values(second_df)
    captures_df = index.resolve_revisits(index.build_capture_index(second_df))
    assert values(captures_df, "page_id", "record_type", "response.page_id") == [
        (None, "revisit", 5),
        (5, "response", 5),
        (5, "response", 5),
        (5, "revisit", 5),
    ]


def test_empty_input_produces_empty_index(spark, tmp_path):
    archives_df = archives.write_archives(pages(spark, []), str(tmp_path))
    assert index.resolve_revisits(index.build_capture_index(archives_df)).count() == 0


def test_payload_digest_url_key_and_truncated_record():
    assert records.payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert (
        records.url_key("HTTPS://me@www.Example.com:443?b=2&a=1#top")
        == "com,example)/?a=1&b=2"
    )
    gzip_member = records.build_capture_record(
        {"page_id": 1, "url": None, "date": ""}, b"x", None
    ).compressed()
    with pytest.raises(ValueError, match="ends inside"):
        list(records.read_records(io.BytesIO(gzip_member + gzip_member[:-3])))


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(index.loser_tree_merge(runs)) == sorted(
        item for run in runs for item in run
    )
