"""Validate constraints on the stored tables and reconcile them with each other."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import DATE
from tillhouse.operators.members import with_dimension_values
from tillhouse.quality import constraints, reconciliation
from tillhouse.sources.publication import publish
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.snapshot import Snapshot


def check_foreign_keys(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Write all orphaned rows and return null and orphan counts for each of the 13 foreign keys."""
    table_constraints = _build_constraints(Snapshot(spark, snapshot_folder))
    orphans = publish(
        constraints.orphans(table_constraints), Scratch(spark).folder("orphans")
    )
    return constraints.summarize_foreign_keys(table_constraints, orphans.read())


def check_table_constraints(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Count violations of each not-null, length and uniqueness constraint on the 16 tables."""
    return constraints.count_column_violations(
        _build_constraints(Snapshot(spark, snapshot_folder))
    )


def stranded_sales(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Return the sales that can never be transferred, with the reason for each."""
    snapshot = Snapshot(spark, snapshot_folder)
    return reconciliation.stranded_sales(snapshot["nds_sales"], snapshot.lookups())


def reconcile_nds_with_dds(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Report invoice-level mismatches between the normalized store and the star schema."""
    snapshot = Snapshot(spark, snapshot_folder)
    return reconciliation.invoice_issues(
        with_dimension_values(snapshot["nds_sales"], snapshot.lookups()),
        with_dimension_values(snapshot["fact_sales"], snapshot.dimensions()),
    )


def reconcile_daily_totals(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Compute daily control totals for the transferred sales and the fact table."""
    snapshot = Snapshot(spark, snapshot_folder)
    return reconciliation.compute_daily_control_totals(
        snapshot["nds_sales"], snapshot["fact_sales"], snapshot.dimensions(DATE)
    )


def recompute_sale_measures(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Recompute each sale's amounts from price and quantity, and flag stored values that differ."""
    return reconciliation.recompute_measures(
        Snapshot(spark, snapshot_folder)["nds_sales"]
    )


def _build_constraints(snapshot: Snapshot) -> list[constraints.TableConstraints]:
    return constraints.build_warehouse_constraints(snapshot.read_all())
