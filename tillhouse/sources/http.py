"""Download feed files over HTTP on the executors."""

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.sources.scratch import Scratch

HttpResponse = tuple[int | None, bytes | None]

_DELIVERIES_SCHEMA = (
    "delivery_id bigint, file_name string, http_status int, body binary"
)


def http_get(url: str, timeout_seconds: float = 300) -> HttpResponse:
    """Return the response status and body, or `(None, None)` if no response was received."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


def request_deliveries(
    requests_df: DataFrame,
    scratch: Scratch,
    max_connections: int = 8,
    get: Callable[[str], HttpResponse] = http_get,
) -> DataFrame:
    """Send one request per (`delivery_id`, `file_name`, `url`) row and return the deliveries.

    Responses are staged because repeating a request may return different data. URLs are dropped
    because they often contain credentials.
    """

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, url in enumerate(batch["url"].to_pylist()):
                status, body = get(url)
                yield (
                    batch.slice(index, 1)
                    .drop_columns("url")
                    .append_column("http_status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.binary()))
                )

    return scratch.stage(
        requests_df.selectExpr("bigint(delivery_id) AS delivery_id", "file_name", "url")
        .repartition(max_connections, "delivery_id")
        .mapInArrow(send_requests, _DELIVERIES_SCHEMA)
    )
