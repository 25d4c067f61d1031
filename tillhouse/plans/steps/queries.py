"""Run a single load step or data repair in isolation."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import upkeep
from tillhouse.jobs.preview import assign_new_invoice_ids, resolve_keys
from tillhouse.model import ARRIVAL_ORDER, CUSTOMER, DATE, LOOKUPS, TIME, Dimension
from tillhouse.operators.cleaning import filter_valid_rows
from tillhouse.operators.members import stack_members
from tillhouse.plans.sandbox import create_sandbox
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.snapshot import Snapshot
from tillhouse.warehouse import schemas
from tillhouse.warehouse.layout import Layer


def merge_nds_lookups(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Insert new feed values into the four unique lookup tables and return all their members."""
    snapshot = Snapshot(spark, snapshot_folder)
    lookups = [lookup for lookup in LOOKUPS if lookup != CUSTOMER]
    layer = create_sandbox(
        snapshot, *(f"nds_{d.name}" for d in lookups)
    ).nds.narrowed_to(*lookups)
    prev_max_key = _add_members(layer, filter_valid_rows(snapshot.feed()))
    return stack_members(layer.members()).selectExpr(
        "dim_name AS lookup_name",
        "member_value",
        "member_id",
        f"member_id > {prev_max_key} AS is_new",
    )


def append_nds_customers(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Append each feed file's customer classes to the customer lookup and return the new rows."""
    snapshot = Snapshot(spark, snapshot_folder)
    return upkeep.append_customer_classes(
        snapshot.feed(), create_sandbox(snapshot, "nds_customer")
    )


def resolve_nds_keys(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Look up the five NDS foreign keys for each valid feed row."""
    snapshot = Snapshot(spark, snapshot_folder)
    valid_df = filter_valid_rows(snapshot.feed())
    return resolve_keys(
        valid_df, snapshot.lookups(), Scratch(spark), *ARRIVAL_ORDER, "invoice_id"
    )


def assign_sale_ids(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Assign contiguous sale IDs to the feed's new invoices in arrival order."""
    snapshot = Snapshot(spark, snapshot_folder)
    return assign_new_invoice_ids(
        snapshot.feed(), snapshot["nds_sales"], Scratch(spark)
    )


def repair_transfer_flags(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Recompute `is_transferred` from the fact table and return each sale's old and new flag."""
    warehouse = create_sandbox(
        Snapshot(spark, snapshot_folder), "nds_sales", "fact_sales"
    )
    before_df = warehouse.nds.sales.read().selectExpr(
        "sale_id", "is_transferred AS old_flag"
    )
    upkeep.repair_flags(warehouse)
    return before_df.join(warehouse.nds.sales.read(), "sale_id").selectExpr(
        "sale_id",
        "invoice_id",
        "old_flag",
        "is_transferred",
        "NOT old_flag <=> is_transferred AS changed",
    )


def compact_nds_customers(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Deduplicate the customer lookup; return each sale's old key, new key and customer class."""
    warehouse = create_sandbox(
        Snapshot(spark, snapshot_folder), "nds_sales", "nds_customer"
    )
    before_df = warehouse.nds.sales.read().selectExpr(
        "sale_id", "customer_id AS old_customer_id"
    )
    upkeep.deduplicate_customers(warehouse)
    after_df = warehouse.nds.narrowed_to(CUSTOMER).named_sales()
    return before_df.join(
        after_df.select("sale_id", CUSTOMER.key, *CUSTOMER.fields), "sale_id"
    )


def _add_members(layer: Layer, sales_df: DataFrame) -> int:
    """Insert new dimension members and return the previous max key, which all new keys exceed."""
    prev_max_key = layer.highest_key()
    with Scratch(sales_df.sparkSession) as scratch:
        layer.add_members(sales_df, scratch)
    return prev_max_key
