"""Write pages to WARC archives with payload deduplication, and read payloads back."""

import hashlib
import itertools
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import slice_by_size
from tillhouse.llm.frames import Workspace, null_to_empty
from tillhouse.llm.warc import records
from tillhouse.operators.skew import salted_left_join
from tillhouse.sources import files

MAX_ARCHIVE_BYTES = 1 << 30

_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str | None = None,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each page; return `archive` (its URI), `n_records` and `n_bytes` per file.

    The payload is `html` in UTF-8. Among pages with identical payloads, the smallest id gets a
    response record and the rest get revisit records. `captured_at` names a `timestamp_ntz` column
    in UTC; without it, records are dated to the Unix epoch. Files roll over once they reach
    `archive_bytes`. Each is published only when complete and named by its content hash, so task
    retries are idempotent.

    Null HTML becomes an empty payload, and a null URL becomes `about:blank`. Pages are never
    truncated. Null ids sort last, ties on id are broken by date and URL, and a duplicate row
    produces the same record twice. Empty input produces no archives.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    workspace = Workspace(pages.sparkSession)
    capture_time = F.col(captured_at) if captured_at else F.lit(None)
    timestamp_str = F.substring(
        capture_time.cast("timestamp_ntz").cast("string"), 1, 19
    )
    warc_date = F.concat(F.translate(timestamp_str, " ", "T"), F.lit("Z"))
    page = F.struct(
        F.isnull("page_id").alias("anonymous"),
        "page_id",
        F.coalesce(warc_date, F.lit(_UNKNOWN_DATE)).alias("date"),
        "url",
    )
    payloads_df = pages.select(
        page.alias("page"), null_to_empty("html").cast("binary").alias("payload")
    )
    # Deduplicate on SHA-256: the SHA-1 digest in the headers is vulnerable to collision attacks.
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    first_pages = payloads_df.groupBy("content").agg(
        F.min("page").alias("original"), F.count("*").alias("n")
    )
    originals, n_repeated = workspace.stage_counted(
        first_pages.filter("n > 1").drop("n")
    )
    # With no duplicate payloads, limit(0) lets the optimizer eliminate the join and its shuffle.
    originals = originals if n_repeated else originals.limit(0)
    records_df = salted_left_join(
        payloads_df, originals, "content", spread_by="page"
    ).selectExpr("page", "payload", "nullif(original, page) AS original")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        members = (
            records.build_capture_record(*(cell.as_py() for cell in row)).compressed()
            for row in rows
        )
        for file_index, first_member in enumerate(members):
            name = f"{TaskContext.get().partitionId():06}-{file_index:04}"
            archive_info = _write_archive(
                itertools.chain([first_member], members), folder, name, archive_bytes
            )
            yield pa.RecordBatch.from_pylist([archive_info])

    sorted_records = records_df.sortWithinPartitions("page.page_id", "page", "payload")
    return workspace.stage(
        sorted_records.mapInArrow(
            write_partition, "archive string, n_records long, n_bytes long"
        )
    )


def read_payloads(captures: DataFrame) -> DataFrame:
    """Return `page_id` and `payload` for each row of `index.resolve_revisits`, using random access.

    The payload is null for a revisit whose response record is not in any of the archives.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(batch["length"].fill_null(0).to_numpy()):
                payloads = pa.array(
                    _read_payloads_at(batch[chunk].to_pylist()), pa.binary()
                )
                yield pa.record_batch(
                    {"page_id": batch["page_id"][chunk], "payload": payloads}
                )

    locations = captures.select(
        "page_id", "response.archive", "response.offset", "response.length"
    )
    sorted_locations = locations.sortWithinPartitions("archive", "offset")
    return sorted_locations.mapInArrow(read_partition, "page_id long, payload binary")


def _write_archive(
    members: Iterator[bytes], folder: str, name: str, target_bytes: int
) -> dict:
    """Write gzip members to one file until it reaches `target_bytes` or the input is exhausted."""
    filesystem, path = files.resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.part"
    digest = hashlib.sha256()
    n_records = n_bytes = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        for member in members:
            sink.write(member)
            digest.update(member)
            n_records, n_bytes = n_records + 1, n_bytes + len(member)
            if n_bytes >= target_bytes:
                break
    name = f"{name}-{digest.hexdigest()[:16]}.warc.gz"
    filesystem.move(temp_path, f"{path}/{name}")
    return {"archive": f"{folder}/{name}", "n_records": n_records, "n_bytes": n_bytes}


def _read_payloads_at(locations: list[dict]) -> Iterator[bytes | None]:
    for archive, archive_locations in itertools.groupby(
        locations, lambda location: location["archive"]
    ):
        if archive is None:
            yield from (None for _ in archive_locations)
            continue
        filesystem, path = files.resolve_filesystem(archive)
        with filesystem.open_input_file(path) as source:
            for location in archive_locations:
                [(_, _, record)] = records.read_records(
                    pa.BufferReader(
                        source.read_at(location["length"], location["offset"])
                    )
                )
                yield record.payload
