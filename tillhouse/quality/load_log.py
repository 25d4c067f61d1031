"""Load health checks and metrics derived from the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import seconds_between
from tillhouse.operators.ordering import with_next_value
from tillhouse.operators.skew import salted_left_join
from tillhouse.sources.scratch import Scratch

STAGES = ("fetch", "ingest", "transfer")
STAGE_SLA_SECONDS = 3600


def aggregate_run_events(events_df: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events, which may arrive out of order, to one row per run.

    The latest event by timestamp, with ties broken by ID, is `last` and determines the `status`.
    """
    return (
        events_df.filter("load_id IS NOT NULL")
        .groupBy("load_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min("status_time").alias("start_time"),
            F.max(F.struct("status_time", "load_status_id", "status", "message")).alias(
                "last"
            ),
        )
        .selectExpr(
            "*",
            """CASE last.status WHEN 'completed' THEN 'success' WHEN 'failed' THEN 'failed'
                ELSE 'in_progress' END AS status""",
        )
    )


def build_history_from_events(events_df: DataFrame) -> DataFrame:
    """Reconstruct the load history from the status events alone."""
    return aggregate_run_events(events_df).selectExpr(
        "load_id",
        "event_count",
        "start_time",
        "if(status = 'in_progress', NULL, last.status_time) AS end_time",
        "status",
        "if(status = 'failed', last.message, NULL) AS error_message",
    )


def mismatches(history_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return runs that differ in status between the two audit tables or are missing from one."""
    event_status_df = aggregate_run_events(
        events_df.withColumn("message", F.lit(""))
    ).selectExpr("load_id", "status AS event_status", "event_count")
    return (
        history_df.selectExpr("load_id", "status AS history_status")
        .join(event_status_df, "load_id", "full")
        .filter("NOT history_status <=> event_status")
        .fillna({"event_count": 0})
    )


def daily_health(history_df: DataFrame) -> DataFrame:
    """Summarize run outcomes, rows processed and durations per day and stage."""
    duration_expr = seconds_between("start_time", "end_time")
    return history_df.groupBy(
        F.expr("date(start_time) AS run_date"),
        F.expr("substring_index(dag_id, '.', 1) AS stage"),
    ).agg(
        F.expr("count(*) AS run_count"),
        F.expr("count_if(status = 'success') AS success_count"),
        F.expr("count_if(status = 'failed') AS failed_count"),
        F.expr("count_if(status NOT IN ('success', 'failed')) AS open_count"),
        F.expr("count_if(status = 'success' AND row_count = 0) AS empty_count"),
        F.expr(
            "coalesce(sum(row_count) FILTER (WHERE status = 'success'), 0) AS rows_handled"
        ),
        F.expr(
            f"try_divide(double(sum({duration_expr})), count(end_time)) AS mean_seconds"
        ),
        F.expr(f"double(max({duration_expr})) AS max_seconds"),
    )


def retry_chains(history_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each task's chains of unsuccessful runs, with the success that ended each, if any.

    Runs belong to the same chain if they share the same next successful run.
    """
    task_keys = ["dag_id", "task_id"]
    order_cols = ["start_time", "load_id"]
    success_expr = "if(status = 'success', struct(load_id, end_time), NULL)"
    duration_expr = seconds_between("first.start_time", "recovery.end_time")
    return (
        with_next_value(
            history_df.drop("row_count"),
            "recovery",
            success_expr,
            task_keys,
            order_cols,
            scratch,
        )
        .filter("status != 'success'")
        .groupBy(*task_keys, "recovery")
        .agg(
            F.count("*").alias("attempts"),
            F.min(F.struct(*order_cols)).alias("first"),
            F.max(F.struct(*order_cols, "error_message")).alias("last"),
        )
        .selectExpr(
            "first.load_id AS first_load_id",
            *task_keys,
            "first.start_time AS first_start",
            "attempts",
            "last.error_message AS last_error",
            "recovery.load_id AS recovered_by",
            f"double({duration_expr}) AS recovery_seconds",
        )
    )


def summarize_nightly_outcomes(history_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Report, per feed and day, when all three stages completed or which stage it stopped at.

    A stage completes with its earliest successful run that started once the previous stage had
    completed.
    """
    group_keys = ["feed", "run_date"]
    runs_df = history_df.filter(f"dag_id RLIKE '^({'|'.join(STAGES)})[.]'").selectExpr(
        "substring_index(dag_id, '.', 1) AS stage",
        "substring(dag_id, instr(dag_id, '.') + 1) AS feed",
        "date(start_time) AS run_date",
        "load_id",
        "start_time",
        "if(status = 'success', end_time, NULL) AS end_time",
    )
    summary_df = runs_df.groupBy(*group_keys).agg(
        F.count("*").alias("run_count"), F.min("start_time").alias("began_at")
    )
    completed_df = None
    for stage in STAGES:
        success_df = runs_df.filter(f"stage = '{stage}' AND end_time IS NOT NULL")
        if completed_df is not None:
            success_df = salted_left_join(
                success_df, completed_df, *group_keys, spread_by="load_id"
            )
            success_df = success_df.filter("done_at <= start_time")
        completed_df = scratch.stage(
            success_df.groupBy(*group_keys).agg(F.min("end_time").alias("done_at"))
        )
        summary_df = summary_df.join(
            completed_df.withColumnRenamed("done_at", f"{stage}_at"), group_keys, "left"
        )
    stopped_at_cases = " ".join(
        f"WHEN {stage}_at IS NULL THEN '{stage}'" for stage in STAGES
    )
    return summary_df.selectExpr(
        *group_keys,
        "run_count",
        f"CASE {stopped_at_cases} END AS stopped_at",
        "transfer_at AS finished_at",
        f"double({seconds_between('began_at', 'transfer_at')}) AS elapsed_seconds",
    )


def overdue_runs(
    history_df: DataFrame, limit_seconds: float = STAGE_SLA_SECONDS
) -> DataFrame:
    """Return runs that exceed the SLA, measuring open runs up to the log's latest timestamp."""
    as_of_time = history_df.selectExpr("max(greatest(start_time, end_time))").scalar()
    return (
        history_df.withColumn("until", F.coalesce("end_time", as_of_time))
        .selectExpr(
            "load_id",
            "dag_id",
            "start_time",
            "status",
            "end_time IS NULL AS is_open",
            f"double({seconds_between('start_time', 'until')}) AS elapsed_seconds",
        )
        .filter(F.col("elapsed_seconds") > limit_seconds)
    )
