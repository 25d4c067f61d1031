"""Split a corpus into blocks of a few megabytes and count duplicate fingerprints across them.

Texts are written once, bucketed by block, and never shuffled. Each block pre-aggregates its
fingerprints, truncates them to four-byte keys, and shuffles the partial counts to buckets of
bounded size. Only the totals of duplicate keys are returned to the blocks. Hot keys do not cause
skew, because a bucket receives at most one entry per block for each fingerprint.
"""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    BATCH_BYTES,
    counts_to_offsets,
    pack_binary,
    sums,
    slice_texts,
    unpack_binary,
)
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import Scratch

PARTIAL_COUNTS_SCHEMA = "bucket long, block long, keys binary, counts binary"

# A word and its separator take at least two bytes, so a bucket holds at most 8 million keys.
_TEXT_BYTES_PER_BUCKET = 16 << 20


class DocumentBlocks:
    """Documents bucketed by block, with a `FingerprintCounter` sized for the corpus."""

    def __init__(
        self, docs: DataFrame, scratch: Scratch, block_bytes: int = BATCH_BYTES
    ):
        spark = docs.sparkSession
        observation = Observation()
        blocks_df = _assign_block_ids(docs, block_bytes).observe(
            observation, F.sum(F.octet_length("text")).alias("n")
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        writer = blocks_df.write.bucketBy(
            min(get_shuffle_partitions(spark), max_buckets), "block"
        )
        table_name = f"tillhouse_blocks_{uuid.uuid4().hex}"
        writer.saveAsTable(
            table_name, "parquet", path=scratch.folder("blocks"), compression="zstd"
        )
        # The DataFrame retains the bucketing metadata, and dropping the table leaves its files.
        self._rows = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        buckets_for_size = (observation.get["n"] or 0) // _TEXT_BYTES_PER_BUCKET
        self.census = FingerprintCounter(
            max(buckets_for_size, 2 * get_shuffle_partitions(spark))
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func(docs)` to each block, a table of `doc_id`, `text` and `block`."""
        return self._rows.groupBy("block").applyInArrow(
            lambda docs: func(_sort_by_doc_id(docs)), schema
        )

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with `other_df` on `block` and apply `func(docs, other)` to each group."""
        cogrouped = self._rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda docs, other: func(_sort_by_doc_id(docs), other), schema
        )


class FingerprintCounter:
    """Counts fingerprints across all blocks.

    Fingerprints that collide on bucket and four-byte key (about one in a thousand) are counted
    together. Counts may therefore be too high but never too low, and are the same in every block.
    """

    def __init__(self, num_buckets: int):
        self.buckets = num_buckets

    def bucket_of(self, fingerprints: np.ndarray) -> np.ndarray:
        return self._keys(fingerprints) >> 32

    def tally(self, docs: pa.Table, fingerprints: np.ndarray) -> pa.Table:
        """Return a block's fingerprint counts, one `PARTIAL_COUNTS_SCHEMA` row per bucket."""
        keys, counts = np.unique(self._keys(fingerprints), return_counts=True)
        buckets, bucket_sizes = np.unique(keys >> 32, return_counts=True)
        offsets = counts_to_offsets(bucket_sizes)
        return pa.table(
            {
                "bucket": buckets,
                "block": pa.repeat(docs["block"][0], len(buckets)),
                "keys": pack_binary(keys.astype(np.uint32), offsets),
                "counts": pack_binary(counts.astype(np.uint32), offsets),
            }
        )

    def repeated(self, tallies: DataFrame) -> DataFrame:
        """Return global counts of duplicate keys for each block, as `PARTIAL_COUNTS_SCHEMA` rows."""
        return tallies.groupBy("bucket").applyInArrow(
            _merge_partial_counts, PARTIAL_COUNTS_SCHEMA
        )

    def counts(
        self, fingerprints: np.ndarray, duplicate_counts: pa.Table
    ) -> np.ndarray:
        """Look up the global count of each of a block's fingerprints, defaulting to 1."""
        keys, offsets = unpack_binary(duplicate_counts["keys"], np.uint32)
        duplicate_keys = (
            np.repeat(duplicate_counts["bucket"].to_numpy(), np.diff(offsets)) << 32
            | keys
        )
        totals = np.append(
            unpack_binary(duplicate_counts["counts"], np.uint32)[0].astype(np.int64), 1
        )
        return totals[pd.Index(duplicate_keys).get_indexer(self._keys(fingerprints))]

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints % np.uint64(self.buckets << 32)).astype(np.int64)


def _merge_partial_counts(tallies: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(tallies["keys"], np.uint32)
    key_codes = pd.factorize(keys)[0]
    totals = np.bincount(key_codes, unpack_binary(tallies["counts"], np.uint32)[0])[
        key_codes
    ]
    is_duplicate = totals > 1
    sizes = sums(is_duplicate, offsets)
    totals = np.minimum(totals[is_duplicate], np.iinfo(np.uint32).max).astype(np.uint32)
    result = tallies.select(["bucket", "block"])
    result = result.append_column(
        "keys", pack_binary(keys[is_duplicate], counts_to_offsets(sizes))
    )
    return result.append_column(
        "counts", pack_binary(totals, counts_to_offsets(sizes))
    ).filter(sizes > 0)


def _assign_block_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"], block_bytes)
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            yield block.append_column("block", pa.repeat(block_id, len(block)))

    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts_df.mapInArrow(
        split_into_blocks, "doc_id long, text string, block long"
    )


def _sort_by_doc_id(docs: pa.Table) -> pa.Table:
    """Sort a block by `doc_id` (nulls last), then `text`, so every pass sees the same order."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
