"""Parquet tables with atomic writes.

Appending to or overwriting a plain folder leaves partial data behind when a job fails. Here every
write goes to a new subfolder, and becomes visible once the store's next numbered commit file
references it. Data files are never deleted, so concurrent readers are unaffected.

    _commits/000000002.json
    nds_sales/write=5f1c09aa73e2/is_transferred=false/part-00000.parquet
"""

import io
import json
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources import files
from tillhouse.sources.rows import to_arrow_table, to_ddl, create_empty_df

_SMALL_BYTES = 64 * 1024 * 1024
_PROVISIONAL_SUFFIX = "-provisional"


class WriteConflict(RuntimeError):
    """A concurrent job modified a table after it was read. Nothing was committed; safe to retry."""


@dataclass(frozen=True)
class TableState:
    """A snapshot of a table's metadata.

    `revision` counts the commits that changed its data. `borrowed` is the SQL predicate applied to
    its external rows, if any. For a ledger, `covers` lists the folders whose rows it fully records.
    """

    revision: int = 0
    folders: list[str] = field(default_factory=list)
    highest_ids: dict[str, int] = field(default_factory=dict)
    borrowed: str | None = None
    covers: list[str] = field(default_factory=list)


@dataclass
class PendingWrite:
    """An uncommitted write, with each affected table's state before and after the commit."""

    folders: list[str]
    measured: dict
    changes: dict[str, tuple[TableState, TableState]]


class TableStore:
    """The tables in a folder that share one commit log."""

    def __init__(
        self, spark: SparkSession, folder: str, commits_folder: str = "_commits"
    ):
        self.spark = spark
        self.uri = files.qualify_path(spark, folder)
        self._commits = f"{self.uri}/{commits_folder}"
        self._lock = threading.RLock()
        self._number = self._pins = 0
        self._newest: dict[str, TableState] = {}
        self._pinned: dict[str, TableState] = {}

    def states(self) -> dict[str, TableState]:
        with self._lock:
            return self._pinned if self._pins else self._catch_up()

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Pin all tables to one snapshot for the block. This instance's own commits stay visible."""
        with self._lock:
            self._pinned = self.states()
            self._pins += 1
        try:
            yield
        finally:
            with self._lock:
                self._pins -= 1

    def commit(self, *writes: PendingWrite, same_rows: bool = False) -> None:
        """Commit the writes atomically, or raise `WriteConflict` if their tables' data has changed.

        Set `same_rows` for layout-only rewrites, which never conflict with concurrent appends.
        """
        changes = {
            name: (before, after)
            for write in writes
            for name, (before, after) in write.changes.items()
            if after != before or not before.revision
        }
        with self._lock:
            while changes:
                latest = self._catch_up()
                updated = {
                    name: self._applied(name, *changes[name], same_rows)
                    for name in changes
                }
                content = json.dumps(latest | updated, default=vars).encode()
                if files.create_new(self.spark, self._file(self._number + 1), content):
                    self._pinned = self._pinned | updated
                    return

    def _applied(
        self, name: str, before: TableState, after: TableState, same_rows: bool
    ) -> TableState:
        current = self._newest.get(name, TableState())
        removed = set(before.folders) - set(after.folders)
        if not removed <= set(current.folders) or not (
            same_rows or current.revision == before.revision
        ):
            raise WriteConflict(f"another job has changed {self.uri}/{name}")
        folders = sorted(
            set(current.folders) - removed | set(after.folders) - set(before.folders)
        )
        if same_rows:
            return replace(current, folders=folders, borrowed=after.borrowed)
        return replace(after, folders=folders, revision=current.revision + 1)

    def _catch_up(self) -> dict[str, TableState]:
        """Load the latest commit, using exponential search to avoid listing the folder."""
        version, step = self._number, 1
        while step:
            found = files.exists(*files.resolve_filesystem(self._file(version + step)))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        if version > self._number:
            manifest = json.loads(
                files.read_bytes(*files.resolve_filesystem(self._file(version)))
            )
            self._number, self._newest = version, {
                name: TableState(**s) for name, s in manifest.items()
            }
        return self._newest

    def _file(self, version: int) -> str:
        return f"{self._commits}/{version:09d}.json"


class Table:
    """A table in a store, with its schema declared by `columns` (name to SQL type)."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        columns: Mapping[str, str],
        partition_by: str | None = None,
    ):
        self.store, self.spark = store, store.spark
        self.name, self.uri = name, f"{store.uri}/{name}"
        self.columns = dict(columns)
        self.partition_by = partition_by
        self.ids = [
            name
            for name in columns
            if name.endswith("_id") and columns[name] == "bigint"
        ]
        self._borrowed: DataFrame | None = None

    def exists(self) -> bool:
        return self.state().revision > 0

    def state(self) -> TableState:
        return self.store.states().get(self.name, TableState())

    def locations(self) -> list[str]:
        """Return the URIs of the table's data folders, for tools that read the files directly."""
        return [f"{self.uri}/{folder}" for folder in self.state().folders]

    def unused_folders(self) -> list[str]:
        """Return the folders of replaced or uncommitted writes, for a retention job to remove."""
        referenced = {folder.split("/")[0] for folder in self.state().folders}
        unreferenced = {
            entry.base_name for entry in files.list_folder(self.uri)
        } - referenced
        return sorted(
            f"{self.uri}/{name}" for name in unreferenced if name.startswith("write=")
        )

    def highest_id(self, *columns: str) -> int:
        """Return the maximum ever written to these id columns (at least 0), from metadata only."""
        max_ids = self.state().highest_ids
        return max(max_ids.get(column, 0) for column in columns)

    def read(self) -> DataFrame:
        """Read the current snapshot; later commits don't affect the result."""
        return self.read_without(())

    def read_without(self, folders: Collection[str]) -> DataFrame:
        """Read the rows as stored, excluding the given data folders."""
        state, excluded = self.state(), set(folders)
        stored_df = self.read_folders(
            [folder for folder in state.folders if folder not in excluded]
        )
        if state.borrowed and self._borrowed is None:
            raise ValueError(
                f"{self.uri} borrows rows that only the object that made it knows"
            )
        return (
            self._borrowed.filter(state.borrowed).union(stored_df)
            if state.borrowed
            else stored_df
        )

    def read_key(self, column: str) -> DataFrame:
        """Read an immutable column as stored, bypassing any subclass's `read` override."""
        return Table.read(self).select(column)

    def written_since(self, previous_state: TableState) -> DataFrame:
        """Read the rows added or rewritten since `previous_state`, as stored."""
        return self.read_folders(
            sorted(set(self.state().folders) - set(previous_state.folders))
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given data folders, whether or not they are committed."""
        if not folders:
            return create_empty_df(self.spark, self.columns)
        options = {"basePath": self.uri} if self.partition_by else {}
        paths = [files.escape_glob(f"{self.uri}/{folder}") for folder in folders]
        return self._conform(
            self.spark.read.load(paths, "parquet", to_ddl(self.columns), **options)
        )

    def append(self, df: DataFrame) -> int:
        """Append `df` and return the number of rows written."""
        self.store.commit(write := self.prepare(df))
        return write.measured["size"]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self.store.commit(self.prepare_replacement(df))

    def compact(self, most_small_writes: int) -> bool:
        """Merge small writes into one if there are more than `most_small_writes`; skip large ones."""
        folders = [
            folder
            for folder in self.state().folders
            if not folder.endswith(_PROVISIONAL_SUFFIX)
        ]
        if len(folders) > most_small_writes:
            folders = [
                f
                for f in folders
                if files.get_folder_size(f"{self.uri}/{f}") < _SMALL_BYTES
            ]
        if len(folders) <= most_small_writes:
            return False
        write = self.prepare(self.read_folders(folders).hint("rebalance"), folders)
        self.store.commit(write, same_rows=True)
        return True

    def prepare(
        self,
        df: DataFrame,
        replaces: Collection[str] = (),
        provisional: bool = False,
        **aggregates: str,
    ) -> PendingWrite:
        """Stage `df` in place of the `replaces` folders, computing SQL aggregates during the write.

        Compaction skips `provisional` writes, so that the writer can still replace them.
        """
        before = self.state()
        folder = _make_folder_name(provisional)
        observation = Observation()
        aggregates |= {"size": "count(*)"} | {name: f"max({name})" for name in self.ids}
        metric_exprs = (F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        observed_df = self._conform(df).observe(observation, *metric_exprs)
        observed_df.write.parquet(f"{self.uri}/{folder}", partitionBy=self.partition_by)
        metrics = observation.get
        if self.partition_by:
            entries = files.list_folder(f"{self.uri}/{folder}")
            folders = [
                f"{folder}/{entry.base_name}" for entry in entries if not entry.is_file
            ]
        else:
            folders = [folder] if metrics["size"] else []
        return self._write(before, sorted(folders), metrics, replaces)

    def prepare_replacement(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> PendingWrite:
        """Stage an overwrite of the whole table, or of the given partitions only."""
        with self.store.pinned():
            folders = self.state().folders
            if partitions is not None:
                folders = [
                    folder
                    for folder in folders
                    if folder.rpartition("=")[2] in partitions
                ]
            write = self.prepare(df, folders)
        before, after = write.changes[self.name]
        if after.borrowed:
            exclusions = (
                f" AND NOT string({self.partition_by}) <=> '{p}'"
                for p in partitions or ()
            )
            predicate = (
                None if partitions is None else after.borrowed + "".join(exclusions)
            )
            write.changes[self.name] = before, replace(after, borrowed=predicate)
        return write

    def prepare_row(
        self, replaces: Collection[str] = (), provisional: bool = False, **values
    ) -> PendingWrite:
        """Stage a single row without a Spark job, so it works even if the cluster is unavailable."""
        before = self.state()
        folder = _make_folder_name(provisional)
        buffer = io.BytesIO()
        pq.write_table(to_arrow_table([values], to_ddl(self.columns)), buffer)
        files.write_bytes(
            *files.resolve_filesystem(f"{self.uri}/{folder}/row.parquet"),
            buffer.getvalue(),
        )
        return self._write(before, [folder], values, replaces)

    def prepare_nothing(self, replaces: Collection[str] = ()) -> PendingWrite:
        """Stage a metadata-only write that creates the table or removes folders from it."""
        return self._write(self.state(), [], {}, replaces)

    def prepare_borrowing(
        self, df: DataFrame, highest_ids: Mapping[str, int | None]
    ) -> PendingWrite:
        """Stage a temporary table that references external rows without copying or modifying them."""
        self._borrowed = self._conform(df)
        max_ids = {name: max(highest_ids.get(name) or 0, 0) for name in self.ids}
        return PendingWrite(
            [], {}, {self.name: (TableState(), TableState(0, [], max_ids, "true"))}
        )

    def _write(
        self,
        before: TableState,
        folders: list[str],
        metrics: dict,
        replaces: Collection[str],
    ) -> PendingWrite:
        if not set(replaces) <= set(before.folders):
            raise WriteConflict(f"another job has changed {self.uri}")
        retained_folders = [
            folder for folder in before.folders if folder not in replaces
        ]
        max_ids = {
            n: max(before.highest_ids.get(n, 0), metrics.get(n) or 0) for n in self.ids
        }
        after = replace(before, folders=retained_folders + folders, highest_ids=max_ids)
        return PendingWrite(folders, metrics, {self.name: (before, after)})

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(f"CAST(`{n}` AS {t}) AS `{n}`" for n, t in self.columns.items())
        )


def _make_folder_name(provisional: bool) -> str:
    return f"write={uuid.uuid4().hex[:12]}{_PROVISIONAL_SUFFIX if provisional else ''}"
