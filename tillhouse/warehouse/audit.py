"""Record every load attempt as one row in `load_history`, with its events in `load_status`."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.sources.table import Table, PendingWrite, WriteConflict

log = logging.getLogger(__name__)


@dataclass
class Run:
    """An in-progress run. The job sets `row_count` before it finishes."""

    load_id: int
    row_count: int | None = None


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class AuditLog:
    """Writes the two audit tables. Closing a run replaces only that run's own row."""

    def __init__(self, history: Table, events: Table, feed: str):
        self._store = history.store
        self._history = history
        self._events = events
        self._feed = feed

    def last_load_id(self) -> int:
        """Return the highest run id in use, counting orphaned events so their ids aren't reused."""
        return max(
            self._history.highest_id("load_id"), self._events.highest_id("load_id")
        )

    @contextmanager
    def run(
        self, stage: str, task: str = "load", first_event: str = "processing"
    ) -> Iterator[Run]:
        """Open a run, then mark it successful, or failed with the error if the block raises.

        If the process is killed, its run stays 'in_progress'.
        """
        run = Run(0)
        base_row = {
            "dag_id": f"{stage}.{self._feed}",
            "task_id": task,
            "start_time": utc_now(),
        }

        def prepare_entry(event: str, message: str, **state) -> list[PendingWrite]:
            history_write = self._history.prepare_row(
                load_id=run.load_id, **base_row, **state
            )
            return [history_write, self._event(run, event, message)]

        def prepare_start() -> list[PendingWrite]:
            run.load_id = self.last_load_id() + 1
            return prepare_entry(
                first_event, f"{stage} began", status="in_progress", provisional=True
            )

        def close_run(event: str, message: str, **outcome) -> None:
            outcome |= {"end_time": utc_now(), "replaces": start_write.folders}
            self._record(partial(prepare_entry, event, message, **outcome))

        start_write = self._record(prepare_start)
        try:
            yield run
        except Exception as error:
            close_run(
                "failed",
                describe(error),
                status="failed",
                error_message=describe(error),
            )
            raise
        success_message = f"{stage} handled {run.row_count} rows"
        close_run(
            "completed", success_message, status="success", row_count=run.row_count
        )

    @contextmanager
    def requests(self, outcomes_df: DataFrame, parent_run: Run) -> Iterator[None]:
        """Record one fetch run per row in bulk, wrapping the block that saves the responses.

        `outcomes_df` holds each run's `load_id` (greater than the parent's) and its final `status`,
        `row_count` and `error_message`. If the block raises, every run is marked failed.
        """
        runs_df = outcomes_df.withColumns(
            {
                "dag_id": F.lit(f"fetch.{self._feed}"),
                "task_id": F.lit("download"),
                "start_time": _utc_now_column(),
                "run_no": F.col("load_id") - parent_run.load_id,
            }
        )
        null_columns = dict.fromkeys(
            ("end_time", "row_count", "error_message"), F.lit(None)
        )
        with self._store.pinned():
            if self.last_load_id() > parent_run.load_id:
                raise WriteConflict(
                    "another job has taken the ids meant for the requests"
                )
            in_progress_df = runs_df.withColumns(
                {"status": F.lit("in_progress"), **null_columns}
            )
            start_write, events_write = self._runs(in_progress_df)
            self._store.commit(start_write, events_write)
        try:
            yield
        except Exception as error:
            failure_columns = {
                "end_time": _utc_now_column(),
                "status": F.lit("failed"),
                "row_count": F.lit(None),
                "error_message": F.coalesce("error_message", F.lit(describe(error))),
            }
            self._record(
                partial(self._runs, runs_df.withColumns(failure_columns), start_write)
            )
            raise
        self._record(
            partial(
                self._runs,
                runs_df.withColumn("end_time", _utc_now_column()),
                start_write,
            )
        )

    def _record(
        self, prepare_writes: Callable[[], list[PendingWrite]], attempts: int = 20
    ) -> PendingWrite:
        """Commit runs and their events, retrying on write conflicts. Return the history write."""
        try:
            with self._store.pinned():
                self._store.commit(*(writes := prepare_writes()))
        except WriteConflict:
            if attempts == 1:
                raise
            return self._record(prepare_writes, attempts - 1)
        return writes[0]

    def _event(self, run: Run, status: str, message: str) -> PendingWrite:
        log.info("run %d %s: %s", run.load_id, status, message)
        return self._events.prepare_row(
            load_status_id=self._events.highest_id("load_status_id") + 1,
            load_id=run.load_id,
            status_time=utc_now(),
            status=status,
            message=message,
        )

    def _runs(
        self, runs_df: DataFrame, previous_write: PendingWrite | None = None
    ) -> list[PendingWrite]:
        """Stage a history row and an event per run, replacing the history in `previous_write`."""
        events_df = runs_df.selectExpr(
            f"run_no + {self._events.highest_id('load_status_id')}L AS load_status_id",
            "load_id",
            "coalesce(end_time, start_time) AS status_time",
            """CASE status WHEN 'in_progress' THEN 'fetching' WHEN 'success' THEN 'completed'
                ELSE 'failed' END AS status""",
            "error_message AS message",
        )
        replaced_folders = previous_write.folders if previous_write else ()
        prepare_history = partial(
            self._history.prepare,
            runs_df,
            replaced_folders,
            provisional=not previous_write,
        )
        return run_concurrently(
            runs_df.sparkSession,
            [prepare_history, partial(self._events.prepare, events_df)],
        )


def _utc_now_column():
    return F.lit(utc_now().isoformat()).cast("timestamp_ntz")


def describe(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
