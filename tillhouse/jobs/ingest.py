"""Stage 2: load feed rows or feed files into the normalized store.

Incomplete rows are dropped and invalid rows are quarantined. Valid rows are deduplicated to the
first row per invoice and inserted unless the invoice already exists; existing sales are never
updated. The steps, in commit order, are 'opened', 'lookups', 'sales' and 'files'.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.jobs import StepListener, noop_listener
from tillhouse.model import ARRIVAL_ORDER, FIELDS
from tillhouse.operators import cleaning
from tillhouse.operators.keys import ROW_NUMBER_EXPR
from tillhouse.operators.members import with_dimension_keys
from tillhouse.session import unsorted_writes
from tillhouse.sources.feed_csv import FeedFiles
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.table import PendingWrite
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.audit import Run
from tillhouse.warehouse.layout import LARGE_BATCH

_FILE_COUNT_COLUMNS = ("record_count", "valid_count", "rows_offered")


@dataclass(frozen=True)
class IngestResult:
    """Summary of an ingest run.

    `rows_offered` counts valid rows excluding duplicates, and is logged as the run's row count.
    """

    load_id: int
    rows_read: int
    rows_offered: int
    sales_inserted: int


class InvalidFeedFileError(ValueError):
    """Raised when a strict load encounters an invalid row.

    Earlier files are loaded; this file and later ones remain pending.
    """

    def __init__(self, file_name: str, line_no: int):
        super().__init__(
            f"record {line_no} of {file_name} has a value that can't be stored"
        )
        self.file_name = file_name
        self.line_no = line_no


def ingest_rows(
    feed: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    after_step: StepListener = noop_listener,
    task: str = "load",
) -> IngestResult:
    """Load rows with `file_name`, `line_no` and the 17 string fields in one audited run.

    In `strict` mode, raise `InvalidFeedFileError` at the first invalid row instead of quarantining.
    """
    with warehouse.run("ingest", task) as run, Scratch(
        warehouse.spark, dense=True
    ) as scratch:
        after_step("opened")
        batch = StagedBatch(feed, scratch, strict=strict)
        result = batch.load(warehouse, run, after_step)
        batch.raise_if_bad()
    return result


def ingest_folder(
    landing_folder: str,
    archive_folder: str,
    warehouse: Warehouse,
    strict: bool = False,
    after_step: StepListener = noop_listener,
) -> IngestResult:
    """Load the pending files in the landing folder, then move them to the archive."""
    landing = LandingFolder(warehouse.spark, landing_folder)
    with warehouse.run("ingest") as run, Scratch(
        warehouse.spark, dense=True
    ) as scratch:
        after_step("opened")
        pending_files = FeedFiles.waiting_in(landing, scratch)
        batch = StagedBatch(
            pending_files.records(), scratch, pending_files.names, strict
        )
        result = batch.load(warehouse, run, after_step)
        landing.archive(batch.file_names, archive_folder, run.load_id)
        batch.raise_if_bad()
    return result


def build_file_report(warehouse: Warehouse, per_run: bool = False) -> DataFrame:
    """Return each loaded file's latest row counts, with the count and revenue of its stored sales.

    With `per_run`, a file name loaded in multiple runs gets one row per run.
    """
    key_columns = ["file_name", "load_id"] if per_run else ["file_name"]
    counts = (
        warehouse["loaded_files"]
        .read()
        .groupBy(*key_columns)
        .agg(*(F.max_by(name, "load_id").alias(name) for name in _FILE_COUNT_COLUMNS))
    )
    sales_totals = (
        warehouse.nds.sales.read()
        .filter("file_name IS NOT NULL")
        .groupBy(*key_columns)
        .agg(F.count("*").alias("sales"), F.sum("total").alias("revenue"))
    )
    return counts.join(sales_totals, key_columns, "left").selectExpr(
        *counts.columns,
        "coalesce(sales, 0) AS sales_inserted",
        "coalesce(revenue, 0) AS total_sum",
    )


class StagedBatch:
    """Feed rows that have been validated and staged, before anything is written to the store.

    Pass `file_names` to list the batch's files when some may be empty. A strict batch is truncated
    before its first invalid file, so loading the batch is equivalent to loading file by file.
    """

    def __init__(
        self,
        feed: DataFrame,
        scratch: Scratch,
        file_names: DataFrame | None = None,
        strict: bool = False,
    ):
        columns = [
            c
            for c in (*ARRIVAL_ORDER, *FIELDS, cleaning.LAYOUT_PROBLEM)
            if c in feed.columns
        ]
        self._scratch = scratch
        # Partition by validation status so the quarantine and sales writes scan only their own rows.
        with unsorted_writes(
            feed.sparkSession, folders=len(cleaning.VALIDATION_STATUSES)
        ):
            self._rows, metrics = scratch.stage_measured(
                cleaning.with_validation_status(feed.selectExpr(*columns)).selectExpr(
                    "*", ROW_NUMBER_EXPR
                ),
                partition_by="verdict",
                size="count(*)",
                first_fault="min(if(verdict = 'faulty', struct(file_name, line_no), NULL))",
                last_faulty_file="max(if(verdict = 'faulty', file_name, NULL))",
            )
        self.file_names = file_names
        self._size = metrics["size"]
        self._bad_file = self._faulty_files = None
        if metrics["first_fault"] and not strict:
            self._faulty_files = (
                metrics["first_fault"].file_name,
                metrics["last_faulty_file"],
            )
        elif metrics["first_fault"]:
            self._bad_file = InvalidFeedFileError(*metrics["first_fault"])
            is_earlier_file = F.col("file_name") < self._bad_file.file_name
            self._rows = self._rows.filter(is_earlier_file)
            self.file_names = (
                None if file_names is None else file_names.filter(is_earlier_file)
            )

    def load(
        self, warehouse: Warehouse, run: Run, after_step: StepListener = noop_listener
    ) -> IngestResult:
        """Write the batch within an open run, marking its files as loaded in the final commit.

        A large batch already saturates the cluster, so per-file counts are deferred until its sales
        are stored. An attempt that fails earlier then avoids computing counts it cannot commit.
        """
        warehouse.create_tables("nds")
        count_per_file = partial(self._count_per_file, warehouse, run)
        writes = [
            partial(self._insert_sales, warehouse, run, after_step),
            partial(self._quarantine_faults, warehouse, run),
        ]
        if self._size < LARGE_BATCH:
            inserted_count, _, file_counts = run_concurrently(
                warehouse.spark, [*writes, count_per_file]
            )
        else:
            inserted_count, _ = run_concurrently(warehouse.spark, writes)
            file_counts = count_per_file()
        warehouse.store.commit(file_counts)
        after_step("files")
        run.row_count = file_counts.measured["offered"]
        return IngestResult(run.load_id, self._size, run.row_count, inserted_count)

    def raise_if_bad(self) -> None:
        if self._bad_file:
            raise self._bad_file

    def _insert_sales(
        self, warehouse: Warehouse, run: Run, after_step: StepListener
    ) -> int:
        nds = warehouse.nds
        valid_df = self._rows.filter("verdict = 'valid'").selectExpr(
            *ARRIVAL_ORDER, *FIELDS, "row_no"
        )
        lookups = nds.add_members(valid_df, self._scratch)
        after_step("lookups")
        new_sales = nds.unseen_sales(valid_df, order=ARRIVAL_ORDER, size=self._size)
        transfer_defaults = "false AS is_transferred", "NULL AS transferred_by"
        sales = with_dimension_keys(cleaning.cast_to_storage_types(new_sales), lookups)
        inserted_count = nds.sales.append(
            sales.selectExpr("*", *transfer_defaults, f"{run.load_id}L AS load_id")
        )
        after_step("sales")
        return inserted_count

    def _count_per_file(self, warehouse: Warehouse, run: Run) -> PendingWrite:
        deduplicated_df = cleaning.count_duplicates(self._rows)
        if self.file_names is not None:
            deduplicated_df = deduplicated_df.unionByName(
                self.file_names, allowMissingColumns=True
            )
        counts = deduplicated_df.groupBy("file_name").agg(
            F.expr("coalesce(sum(repeats), 0) AS record_count"),
            F.expr("sum(if(verdict = 'valid', repeats, 0)) AS valid_count"),
            F.expr("count_if(verdict = 'valid') AS rows_offered"),
            F.expr(f"{run.load_id}L AS load_id"),
        )
        return warehouse["loaded_files"].prepare(
            counts, offered="coalesce(sum(rows_offered), 0)"
        )

    def _quarantine_faults(self, warehouse: Warehouse, run: Run) -> None:
        if not self._faulty_files:
            return
        quarantine = warehouse["quarantine"]
        # The range filter lets Parquet min/max statistics skip data from other nightly loads.
        existing_df = quarantine.read().filter(
            F.col("file_name").between(*self._faulty_files)
        )
        join_key_expr = f"struct({', '.join([*ARRIVAL_ORDER, *FIELDS])}) AS whole_row"
        invalid_df = cleaning.with_rejection_reasons(
            self._rows.filter("verdict = 'faulty'")
        )
        quarantine.append(
            invalid_df.selectExpr("*", join_key_expr, f"{run.load_id}L AS load_id")
            .join(existing_df.selectExpr(join_key_expr), "whole_row", "left_anti")
            .hint("rebalance")
        )
