"""Query the audit log."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import load_log
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.snapshot import Snapshot


def load_history_from_events(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Aggregate status events into one row per run with its current state."""
    return load_log.build_history_from_events(
        Snapshot(spark, snapshot_folder)["load_status"]
    )


def audit_log_mismatches(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Find runs whose load history does not match their status events."""
    snapshot = Snapshot(spark, snapshot_folder)
    return load_log.mismatches(snapshot["load_history"], snapshot["load_status"])


def load_daily_health(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Summarize run outcomes, processed row counts and durations per day and stage."""
    return load_log.daily_health(Snapshot(spark, snapshot_folder)["load_history"])


def load_retry_chains(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Report each task's consecutive unsuccessful attempts and its time to recovery."""
    return load_log.retry_chains(
        Snapshot(spark, snapshot_folder)["load_history"], Scratch(spark)
    )


def nightly_chain_outcomes(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Report whether each feed's three nightly stages succeeded in order, or where they stopped."""
    return load_log.summarize_nightly_outcomes(
        Snapshot(spark, snapshot_folder)["load_history"], Scratch(spark)
    )


def overdue_loads(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Find runs that took, or have been in progress for, more than an hour."""
    return load_log.overdue_runs(Snapshot(spark, snapshot_folder)["load_history"])
