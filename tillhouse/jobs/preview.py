"""Resolve dimension keys and assign IDs for a batch without writing to the warehouse."""

from pyspark.sql import DataFrame

from tillhouse.functions.labels import null_count
from tillhouse.model import ARRIVAL_ORDER
from tillhouse.operators.cleaning import filter_valid_rows
from tillhouse.operators.keys import get_first_per_key
from tillhouse.operators.members import (
    Members,
    deduplicate_members,
    stack_members,
    unstack_members,
    with_dimension_keys,
)
from tillhouse.operators.ordering import number_rows
from tillhouse.sources.scratch import Scratch


def resolve_keys(
    sales: DataFrame, members: Members, scratch: Scratch, *passthrough_columns: str
) -> DataFrame:
    """Look up each sale's current dimension keys and count the missing ones in `unresolved`.

    A value stored under multiple IDs resolves to the lowest, which prevents join fan-out.
    """
    unique_members = unstack_members(
        scratch.stage(deduplicate_members(stack_members(members))), members
    )
    keys = [dimension.key for dimension in members]
    return with_dimension_keys(sales, unique_members).selectExpr(
        *passthrough_columns, *keys, f"{null_count(keys)} AS unresolved"
    )


def assign_new_invoice_ids(
    feed: DataFrame, stored_sales: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign consecutive IDs to new invoices in arrival order, after the highest stored ID."""
    invoices = filter_valid_rows(feed).select("invoice_id", *ARRIVAL_ORDER)
    unique_invoices = get_first_per_key(invoices, ["invoice_id"], ARRIVAL_ORDER)
    new_invoices = unique_invoices.join(stored_sales, "invoice_id", "left_anti")
    max_sale_id = stored_sales.selectExpr("coalesce(max(sale_id), 0)").first()[0]
    return number_rows(
        new_invoices, "sale_id", ARRIVAL_ORDER, scratch, start=max_sale_id + 1
    )
