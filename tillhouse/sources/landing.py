"""List, read, write and archive feed files in the landing folder.

A file is *loadable* if it is at the top level of the folder and its name ends in '.csv'. The first
non-blank line is the header, and each subsequent one is a record. Files are only written, read
and moved on executors, and reads of large files are split across tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from io import BufferedReader
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.csv_text import MOJIBAKE_BOM, BOM
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources import files
from tillhouse.sources.rows import to_ddl, create_empty_df
from tillhouse.sources.scratch import Scratch

SUFFIX = ".csv"
ARCHIVE_SUFFIX = "_tar.csv"

# One row per line. `block` is the byte offset of the input split that the line was read from.
LINES_SCHEMA = {"file_name": "string", "block": "bigint", "line": "string"}

# Matches file names that Spark's file sources may skip or can't open. `scan` excludes all of
# them, and `hidden_lines` reads exactly these files.
_IS_HIDDEN = "RLIKE '^[_.]|:'"
_HIDDEN_BLOCK_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class FileListing:
    """A staged table of `file_name` and `size`, with its file count and hidden-file block count."""

    files: DataFrame
    count: int
    hidden_blocks: int

    @property
    def names(self) -> DataFrame:
        return self.files.select("file_name")


class LandingFolder:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.uri = files.qualify_path(spark, folder)

    def loadable(self, scratch: Scratch) -> FileListing:
        """List the loadable files currently in the folder."""
        return _stage_listing(self._entries(), scratch)

    def overlooked(self, loaded_files_df: DataFrame, scratch: Scratch) -> FileListing:
        """List the hidden or empty files that aren't loaded yet and that `scan` may miss."""
        is_hidden = f"file_name {_IS_HIDDEN}"
        unscannable_df = self._entries().where(
            f"{is_hidden} OR size <= {len(BOM.encode())}"
        )
        already_loaded_df = loaded_files_df.where(f"{is_hidden} OR record_count <= 1")
        return _stage_listing(
            unscannable_df.join(already_loaded_df, "file_name", "left_anti"), scratch
        )

    def lines(self, listing: FileListing) -> DataFrame:
        """Read the lines of the listed files and any new arrivals, in order within each block."""
        if not listing.count:
            return create_empty_df(self.spark, LINES_SCHEMA)
        return self.scan(self.spark.read).union(self.hidden_lines(listing))

    def scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read lines from loadable files with Spark's text source, in batch or streaming mode."""
        # Recursive lookup disables partition discovery for subfolders named like 'a=b'.
        text_df = reader.text(
            files.escape_glob(self.uri),
            lineSep="\n",
            pathGlobFilter=f"*{SUFFIX}",
            recursiveFileLookup=True,
        )
        depth = len([part for part in self.uri.split("/") if part]) + 1
        return text_df.where(f"""size(split(_metadata.file_path, '/+')) = {depth}
                AND NOT _metadata.file_name {_IS_HIDDEN}""").selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS block",
            "value AS line",
        )

    def hidden_lines(self, listing: FileListing) -> DataFrame:
        """Read lines from the files that `scan` excludes by name."""
        if not listing.hidden_blocks:
            return create_empty_df(self.spark, LINES_SCHEMA)
        uri, block_bytes = self.uri, _HIDDEN_BLOCK_BYTES

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, folder = files.resolve_filesystem(uri)
            for name, offset in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                with BufferedReader(
                    filesystem.open_input_file(f"{folder}/{name}")
                ) as source:
                    for chunk in batched(
                        _read_lines_in_range(source, offset, offset + block_bytes),
                        10_000,
                    ):
                        size = len(chunk)
                        yield pa.record_batch(
                            [[name] * size, [offset] * size, chunk], list(LINES_SCHEMA)
                        )

        blocks_df = listing.files.where(f"file_name {_IS_HIDDEN}").selectExpr(
            "file_name", f"explode(sequence(0, size, {block_bytes})) AS block"
        )
        num_partitions = min(listing.hidden_blocks, get_shuffle_partitions(self.spark))
        return blocks_df.repartition(num_partitions).mapInArrow(
            read_blocks, to_ddl(LINES_SCHEMA)
        )

    def with_marks(self, names_df: DataFrame) -> DataFrame:
        """Add a `mark` column with each file's BOM type: 'real', 'garbled' or 'none'.

        Spark's text source silently strips a valid BOM, so this reads each file's leading bytes.
        """
        uri = self.uri
        boms = {"real": BOM.encode(), "garbled": MOJIBAKE_BOM.encode()}

        @F.pandas_udf("string")
        def detect_bom(file_names: pd.Series) -> pd.Series:
            filesystem, folder = files.resolve_filesystem(uri)
            prefixes = file_names.map(
                lambda name: files.read_bytes(filesystem, f"{folder}/{name}", 8)
            )
            return prefixes.map(
                lambda prefix: next(
                    (k for k, v in boms.items() if prefix.startswith(v)), "none"
                )
            )

        return names_df.withColumn("mark", detect_bom("file_name"))

    def save(self, contents_df: DataFrame) -> None:
        """Write each row's `body`, byte for byte, under its unique `file_name`."""

        def save_file(
            filesystem: fs.FileSystem, folder: str, name: str, content: bytes | None
        ) -> None:
            files.write_bytes(filesystem, f"{folder}/{name}", content or b"")

        self._for_each(
            contents_df.selectExpr("file_name", "CAST(body AS binary)"), save_file
        )

    def archive(self, names_df: DataFrame, archive_folder: str, load_id: int) -> None:
        """Move the named files to the archive, which must be on the same file system.

        On a name collision, the existing archived file is moved to `before-load-<load_id>/`.
        """
        _, archive_path = files.resolve_filesystem(
            files.qualify_path(self.spark, archive_folder)
        )

        def archive_file(
            filesystem: fs.FileSystem, folder: str, name: str, new_name: str
        ) -> None:
            source = f"{folder}/{name}"
            target = f"{archive_path}/{new_name}"
            backup_path = f"{archive_path}/before-load-{load_id}/{new_name}"
            if not files.exists(filesystem, source):
                return  # Already moved by a previous task attempt.
            if files.exists(filesystem, target) and not files.exists(
                filesystem, backup_path
            ):
                files.move(filesystem, target, backup_path)
            files.move(filesystem, source, target)

        renames_df = names_df.selectExpr(
            "file_name", f"{archive_name('file_name')} AS archive_name"
        )
        self._for_each(renames_df, archive_file)

    def _entries(self) -> DataFrame:
        """Return the `file_name` and `size` of each loadable file, listed on an executor."""
        uri = self.uri

        def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = (
                (e.base_name, e.size) for e in files.list_folder(uri) if e.is_file
            )
            for chunk in batched(
                (entry for entry in entries if entry[0].endswith(SUFFIX)), 10_000
            ):
                yield pa.record_batch([*map(list, zip(*chunk))], ["file_name", "size"])

        return self.spark.range(0, 1, 1, 1).mapInArrow(
            list_files, "file_name string, size bigint"
        )

    def _for_each(self, df: DataFrame, action: Callable[..., None]) -> None:
        """Call `action(filesystem, folder, *row)` per row on executors. It must be idempotent."""
        uri = self.uri

        def apply_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, folder = files.resolve_filesystem(uri)
            for batch in batches:
                for row in batch.to_pylist():
                    action(filesystem, folder, *row.values())
            return iter(())

        df.mapInArrow(apply_action, "unused int").write.format("noop").mode(
            "append"
        ).save()


def is_loadable_sql(file_name: str) -> str:
    """Return a SQL predicate that checks whether a file at this relative path is loadable."""
    return f"(endswith({file_name}, '{SUFFIX}') AND NOT contains({file_name}, '/'))"


def archive_name(file_name: str) -> str:
    """Return a SQL expression for a loadable file's name in the archive."""
    return f"concat(left({file_name}, length({file_name}) - {len(SUFFIX)}), '{ARCHIVE_SUFFIX}')"


def _stage_listing(entries_df: DataFrame, scratch: Scratch) -> FileListing:
    hidden_blocks_expr = (
        f"sum(if(file_name {_IS_HIDDEN}, size DIV {_HIDDEN_BLOCK_BYTES} + 1, 0))"
    )
    staged_df, metrics = scratch.stage_measured(
        entries_df, count="count(*)", blocks=hidden_blocks_expr
    )
    return FileListing(staged_df, metrics["count"], metrics["blocks"] or 0)


def _read_lines_in_range(source: BufferedReader, start: int, end: int) -> Iterator[str]:
    """Yield the lines that begin in the byte range [start, end)."""
    offset = source.seek(start - 1) + len(source.readline()) if start else 0
    while offset < end and (line := source.readline()):
        yield line.removesuffix(b"\n").decode(
            "utf-8" if offset else "utf-8-sig", "replace"
        )
        offset += len(line)
