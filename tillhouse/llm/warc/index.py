"""Build a sorted index of WARC archives using an external merge sort.

Tasks read the archives and sort their captures into runs of bounded length. Sampled keys split the
key space into ranges of roughly equal size, and each range merges its slices of all runs with a
loser tree. The full sort key is unique, so even the captures of a single hot URL are spread across
as many ranges as needed.
"""

import itertools
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import to_list_array
from tillhouse.llm.frames import Workspace
from tillhouse.llm.warc import records
from tillhouse.operators.skew import salted_left_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources import files
from tillhouse.sources.rows import to_arrow_table

_SAMPLES_PER_RANGE = 16

_CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "record_id": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.string(),
    }
)
_SORT_KEY = _CAPTURE_SCHEMA.names[:5]
_RUN_SCHEMA = pa.schema(
    {"range": pa.int64(), "captures": pa.list_(pa.struct(_CAPTURE_SCHEMA))}
)
_MERGED_SCHEMA = pa.schema(
    [*_CAPTURE_SCHEMA, *((name, pa.int64()) for name in ("range", "position", "visit"))]
)


def build_capture_index(archives: DataFrame, run_length: int = 100_000) -> DataFrame:
    """Return one row per response or revisit record in the files listed in the `archive` column.

    `position` is a 0-based global row number ordered by `url_key` and `timestamp`, with ties broken
    by record id, archive and offset. `visit` numbers the captures of each URL from 1. A response's
    digest and size are computed from the stored payload; a revisit has its declared digest and a
    null size. A corrupt archive raises an error, and empty input returns no rows. Each task holds
    about `run_length` captures in memory, and the driver holds sixteen sampled keys per range.
    """
    spark = archives.sparkSession
    workspace = Workspace(archives.sparkSession)
    archive_paths = archives.select("archive").repartition(max(1, archives.count()))
    runs, metrics = workspace.stage_measured(
        archive_paths.mapInArrow(
            lambda batches: _runs(batches, run_length), from_arrow_schema(_RUN_SCHEMA)
        ),
        captures="coalesce(sum(size(captures)), 0)",
    )
    n_ranges = max(get_shuffle_partitions(spark), metrics["captures"] // run_length + 1)
    range_bounds = _compute_range_bounds(runs, metrics["captures"], n_ranges)
    run_slices = runs.mapInArrow(
        lambda batches: _partition_runs(batches, range_bounds), runs.schema
    )
    merged = run_slices.groupBy("range").applyInArrow(
        _merge, from_arrow_schema(_MERGED_SCHEMA)
    )
    return _assign_global_positions(workspace.stage(merged), workspace)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add a `response` struct with the payload record's `page_id`, `payload_bytes` and location.

    A response resolves to itself. A revisit resolves to the response it refers to, or to null if
    that response is not in `captures`.
    """
    response = F.struct("page_id", "payload_bytes", "archive", "offset", "length")
    responses = captures.where("record_type = 'response'").withColumn(
        "response", response
    )
    responses_by_id = (
        responses.groupBy("record_id")
        .agg(F.min("response"))
        .toDF("refers_to", "response")
    )
    revisits = captures.where("record_type = 'revisit'")
    return responses.unionByName(
        salted_left_join(revisits, responses_by_id, "refers_to", spread_by="position")
    )


def loser_tree_merge[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """K-way merge sorted runs with a loser tree, using one comparison per tree level per item.

    Each internal node stores the run that lost its comparison, so the winning run's next item only
    needs to be compared along the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(iterators)

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = n_runs + winner
        while node := node >> 1:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _runs(
    batches: Iterator[pa.RecordBatch], run_length: int
) -> Iterator[pa.RecordBatch]:
    archives = (path for batch in batches for path in batch["archive"].to_pylist())
    captures = (capture for archive in archives for capture in _read_captures(archive))
    for chunk in itertools.batched(captures, run_length):
        run = sorted(chunk, key=lambda capture: capture[: len(_SORT_KEY)])
        yield pa.RecordBatch.from_pylist([{"captures": run}], _RUN_SCHEMA)


def _read_captures(archive: str) -> Iterator[tuple]:
    """Yield the captures in one archive as tuples matching `_CAPTURE_SCHEMA`."""
    filesystem, path = files.resolve_filesystem(archive)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        for offset, length, record in records.read_records(stream):
            if (record_type := record.header("WARC-Type")) not in (
                "response",
                "revisit",
            ):
                continue
            url, page_id = record.header("WARC-Target-URI"), record.header(
                records.PAGE_ID_HEADER
            )
            timestamp = re.sub(r"\D", "", record.header("WARC-Date"))[:14]
            sort_key = (
                records.url_key(url),
                timestamp,
                record.header("WARC-Record-ID"),
                archive,
                offset,
            )
            if record_type == "response":
                payload = record.payload
                payload_fields = records.payload_digest(payload), len(payload), None
            else:
                digest = (record.header("WARC-Payload-Digest") or "").removeprefix(
                    "sha1:"
                )
                payload_fields = digest, None, record.header("WARC-Refers-To")
            yield *sort_key, length, url, page_id and int(
                page_id
            ), record_type, *payload_fields


def _keys(captures: pa.StructArray) -> list[tuple]:
    return list(zip(*(np.asarray(captures.field(name)).tolist() for name in _SORT_KEY)))


def _compute_range_bounds(
    runs: DataFrame, n_captures: int, n_ranges: int
) -> list[tuple]:
    """Sample bounds for about `n_ranges` equal ranges. Bounds affect balance, not correctness."""
    keys = runs.select(F.inline("captures")).select(*_SORT_KEY)
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(n_captures, 1))
    sample = sorted(map(tuple, keys.sample(fraction, seed=0).collect()))
    return sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _partition_runs(
    batches: Iterator[pa.RecordBatch], range_bounds: list[tuple]
) -> Iterator[pa.RecordBatch]:
    """Split each run into one sorted slice per range that it overlaps."""
    for run in (row.values for batch in batches for row in batch["captures"]):
        range_ids = [bisect_left(range_bounds, key) for key in _keys(run)]
        ranges, starts = np.unique(range_ids, return_index=True)
        yield pa.record_batch(
            [ranges, to_list_array(run, np.append(starts, len(run)))], _RUN_SCHEMA.names
        )


def _merge(stretches: pa.Table) -> pa.Table:
    """Merge the sorted run slices of one range. `position` and `visit` are local to the range."""
    runs = stretches["captures"].combine_chunks()
    captures = runs.flatten()
    offsets = runs.offsets.to_numpy() - runs.offsets[0].as_py()
    entries = [(key, idx) for idx, key in enumerate(_keys(captures))]
    merged = list(
        loser_tree_merge(
            [entries[start:end] for start, end in itertools.pairwise(offsets)]
        )
    )
    url_groups = itertools.groupby(key[0] for key, _ in merged)
    visits = [visit for _, group in url_groups for visit, _ in enumerate(group, 1)]
    index_columns = (
        pa.repeat(stretches["range"][0], len(merged)),
        np.arange(len(merged)),
        visits,
    )
    return pa.table(
        [*captures.take([idx for _, idx in merged]).flatten(), *index_columns],
        schema=_MERGED_SCHEMA,
    )


def _assign_global_positions(merged: DataFrame, workspace: Workspace) -> DataFrame:
    """Add cumulative range offsets to `position`, and to `visit` for URLs that span ranges."""
    range_stats = merged.groupBy("range").agg(
        F.count("*"), F.max("url_key"), F.max_by("visit", "position")
    )
    offsets = []
    position = 0
    url_key = None
    visits = 0
    for range_id, row_count, last_key, last_visit in sorted(range_stats.collect()):
        offsets.append(
            {"range": range_id, "before": position, "open": url_key, "visits": visits}
        )
        visits = last_visit + (visits if last_key == url_key else 0)
        position, url_key = position + row_count, last_key
    schema = "range long, before long, open string, visits long"
    offsets_df = merged.sparkSession.createDataFrame(
        to_arrow_table(offsets, schema), schema
    )
    return merged.join(workspace.stage(offsets_df), "range").selectExpr(
        "position + before AS position",
        "visit + IF(url_key = open, visits, 0) AS visit",
        *_CAPTURE_SCHEMA.names,
    )
