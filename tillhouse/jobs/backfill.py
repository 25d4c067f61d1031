"""Backfill missed nightly runs.

Each run records its date in the audit log's task ID, and every sale, transfer flag and fact
references the run that wrote it. The report is computed from this lineage, so retries do not
change the result.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs import StepListener, noop_listener
from tillhouse.jobs.ingest import ingest_rows
from tillhouse.jobs.transfer import transfer
from tillhouse.sources.scratch import Scratch
from tillhouse.warehouse import Warehouse

_TASK_PREFIX = "backfill "


def backfill(
    feed: DataFrame, warehouse: Warehouse, after_step: StepListener = noop_listener
) -> DataFrame:
    """Run one ingest and one transfer per `landed_at` date, and return the backfill report.

    Ingestion is idempotent, so every day is ingested even when resuming an interrupted backfill.
    The first transfer clears the store's backlog. Any remaining sales have null or unknown keys
    that no ingest can resolve, so later transfers read only sales written since the previous one.
    """
    completed_nights = _get_completed_nights(warehouse)
    sales, checkpoint = warehouse.nds.sales, None
    with Scratch(warehouse.spark, dense=True) as scratch:
        for day, day_df in split_by_day(feed, "landed_at", scratch):
            task = f"{_TASK_PREFIX}{day}"
            ingest_result = ingest_rows(
                day_df, warehouse, after_step=after_step, task=task
            )
            # Rerunning a completed night's transfer would pick up a later, interrupted night's sales.
            if ingest_result.sales_inserted or day not in completed_nights:
                state = sales.state()
                new_sales = sales.written_since(checkpoint) if checkpoint else None
                transfer(warehouse, new_sales, after_step=after_step, task=task)
                checkpoint = state
    return build_backfill_report(warehouse)


def build_backfill_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per backfilled night, including nights from earlier backfills.

    Each row has counts summed over the night's runs and fact table totals as of its last transfer.
    """
    runs = _runs(warehouse)
    sales = warehouse.nds.sales.read()
    facts = warehouse.dds.sales.read()
    # The unpartitioned window is safe because its input has only one row per run.
    fact_stats = (
        facts.groupBy("load_id")
        .agg(F.count("*").alias("facts_inserted"), F.sum("total").alias("total"))
        .join(runs.filter("is_transfer").select("load_id"), "load_id", "full")
        .selectExpr(
            "load_id",
            "facts_inserted",
            "coalesce(sum(facts_inserted) OVER (ORDER BY load_id), 0) AS fact_count",
            "coalesce(sum(total) OVER (ORDER BY load_id), 0) AS fact_total",
        )
    )
    # In a single scan, attribute each sale to the run that inserted it and the run that flagged it.
    sale_counts = (
        sales.filter("load_id IS NOT NULL OR transferred_by IS NOT NULL")
        .selectExpr(
            "stack(2, load_id, false, transferred_by, true) AS (load_id, is_flag)"
        )
        .groupBy("load_id")
        .agg(
            F.expr("count_if(NOT is_flag) AS sales_inserted"),
            F.expr("count_if(is_flag) AS rows_transferred"),
        )
    )
    count_columns = ("sales_inserted", "rows_transferred", "facts_inserted")
    transfer_id_sql = "if(is_transfer, load_id, NULL)"
    nightly_stats = (
        runs.join(sale_counts, "load_id", "left")
        .join(fact_stats, "load_id", "left")
        .groupBy("run_date")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns),
            F.expr(f"max_by(fact_count, {transfer_id_sql}) AS fact_count"),
            F.expr(
                f"CAST(max_by(fact_total, {transfer_id_sql}) AS decimal(20,2)) AS fact_total"
            ),
        )
    )
    read_counts = (
        warehouse["loaded_files"]
        .read()
        .join(runs, "load_id")
        .groupBy("run_date", "file_name")
        .agg(F.max_by("record_count", "load_id").alias("records"))
        .groupBy("run_date")
        .agg(F.sum("records").alias("rows_read"))
    )
    return read_counts.join(nightly_stats, "run_date")


def split_by_day(
    df: DataFrame, timestamp_column: str, scratch: Scratch
) -> Iterator[tuple[date, DataFrame]]:
    """Yield a (date, DataFrame) pair for each calendar day in `timestamp_column`, in date order.

    The data is staged once, partitioned by day, so each day's job scans only its own partition.
    """
    partitioned_df, metrics = scratch.stage_measured(
        df.selectExpr("*", f"date({timestamp_column}) AS day"),
        partition_by="day",
        days="collect_set(struct(day))",
    )
    for (day,) in sorted(metrics["days"]):
        yield day, partitioned_df.filter(F.col("day") == day).drop("day")


def _runs(warehouse: Warehouse) -> DataFrame:
    history = warehouse["load_history"].read()
    return history.filter(F.col("task_id").startswith(_TASK_PREFIX)).selectExpr(
        "load_id",
        f"try_cast(substring(task_id, {len(_TASK_PREFIX) + 1}) AS date) AS run_date",
        "startswith(dag_id, 'transfer.') AS is_transfer",
        "status",
    )


def _get_completed_nights(warehouse: Warehouse) -> set[date]:
    """Return the run dates that have a successful transfer and no sales pending transfer."""
    runs = _runs(warehouse)
    transferred = runs.filter("is_transfer AND status = 'success'").select("run_date")
    pending = runs.join(
        warehouse.nds.sales.unflagged().select("load_id").distinct(), "load_id"
    )
    return {
        day for (day,) in transferred.subtract(pending.select("run_date")).collect()
    }
