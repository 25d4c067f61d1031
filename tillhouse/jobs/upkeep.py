"""Set up, repair, compact and rebuild a warehouse."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.model import CUSTOMER, DIMENSIONS, FIELDS
from tillhouse.operators.cleaning import filter_valid_rows
from tillhouse.operators.keys import with_surrogate_keys
from tillhouse.operators.members import (
    unstack_members,
    extract_members,
    with_dimension_keys,
    with_dimension_values,
)
from tillhouse.operators.ordering import number_rows
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.snapshot import Snapshot
from tillhouse.warehouse import Warehouse, schemas
from tillhouse.warehouse.layout import to_storage_columns, with_default_lineage

log = logging.getLogger(__name__)


def import_snapshot(snapshot: Snapshot, warehouse: Warehouse) -> None:
    """Create any missing tables and import a snapshot's rows, preserving their IDs.

    Each layer is imported atomically and only if it is empty, so a rerun resumes a partial import.
    """
    warehouse.create_tables()
    for layer, table_names in schemas.LAYER_SCHEMAS.items():
        tables = [warehouse[name] for name in table_names]
        if any(table.locations() for table in tables):
            log.warning("the %s tables hold rows already and take nothing over", layer)
            continue
        copy_tasks = (
            partial(t.prepare, with_default_lineage(snapshot.stored(t.name)))
            for t in tables
        )
        tables[0].store.commit(*run_concurrently(warehouse.spark, copy_tasks))


def get_table_stats(warehouse: Warehouse) -> DataFrame:
    """Return each table's layer, row count and maximum ID."""
    table_stats = (
        warehouse[name]
        .read()
        .selectExpr(
            f"'{name}' AS table_name",
            f"'{layer}' AS layer",
            "count(*) AS row_count",
            f"max({next(iter(columns))}) AS last_id",
        )
        for layer, tables in schemas.LAYER_SCHEMAS.items()
        for name, columns in tables.items()
    )
    return reduce(DataFrame.union, table_stats)


def rebuild_star(warehouse: Warehouse) -> None:
    """Rebuild the star schema from all sales whose keys resolve, ignoring their transfer flags.

    Dimension members and facts are numbered from 1 in sorted order, so the result is deterministic.
    All eight tables are replaced atomically, so readers see either the old version or the new one.
    """
    dds = warehouse.dds
    with warehouse.store.pinned(), Scratch(warehouse.spark) as scratch:
        sales = with_dimension_values(*warehouse.nds.read(), "inner").selectExpr(
            *FIELDS
        )
        facts = number_rows(sales, "sale_id", ["invoice_id"], scratch)
        members = number_rows(
            extract_members(facts, DIMENSIONS).distinct(),
            "member_id",
            ["member_value", "gender"],
            scratch,
            within="dim_name",
        )
        dimensions = unstack_members(scratch.stage(members), DIMENSIONS)
        replacements = {
            dds.member_tables[d]: to_storage_columns(d, df)
            for d, df in dimensions.items()
        }
        replacements[dds.sales] = with_default_lineage(
            with_dimension_keys(facts, dimensions)
        )
        writes = run_concurrently(
            warehouse.spark,
            (
                partial(table.prepare_replacement, df)
                for table, df in replacements.items()
            ),
        )
        warehouse.store.commit(*writes)


def repair_flags(warehouse: Warehouse) -> None:
    """Set each sale's `is_transferred` flag to whether its invoice exists in the fact table.

    Only IDs are shuffled to find mismatched flags, and nothing is written if there are none.
    """
    with warehouse.store.pinned(), Scratch(warehouse.spark) as scratch:
        sales = warehouse.nds.sales.read()
        fact_invoices = (
            warehouse.dds.sales.read()
            .selectExpr("invoice_id", "true AS has_fact")
            .distinct()
        )
        mismatches = (
            sales.join(fact_invoices, "invoice_id", "left")
            .fillna({"has_fact": False})
            .filter("NOT is_transferred <=> has_fact")
        )
        repairs, repair_count = scratch.stage_counted(
            mismatches.select("sale_id", "has_fact")
        )
        if repair_count:
            flag = F.coalesce("has_fact", "is_transferred")
            repaired_sales = sales.join(repairs, "sale_id", "left").withColumns(
                {
                    "is_transferred": flag,
                    "transferred_by": F.when(flag, F.col("transferred_by")),
                }
            )
            warehouse.nds.sales.replace(repaired_sales)


def append_customer_classes(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append one customer row per file and class in the valid feed rows, even if the class exists.

    This maintains a customer lookup with no unique key, whereas regular loads add only new classes.
    Return the appended rows with their `file_name` and an `is_repeat` flag for duplicate classes.
    """
    table = warehouse.nds.member_tables[CUSTOMER]
    class_columns = list(CUSTOMER.fields)
    existing_customers = table.read()
    scratch = Scratch(warehouse.spark)
    file_classes = (
        filter_valid_rows(feed).select("file_name", *class_columns).distinct()
    )
    new_customers = scratch.stage(
        with_surrogate_keys(
            file_classes,
            CUSTOMER.key,
            file_classes.columns,
            warehouse.nds.highest_key(),
        )
    )
    table.append(new_customers)
    first_occurrences = (
        new_customers.groupBy(*class_columns)
        .agg(F.min("file_name").alias("file_name"), F.lit(False).alias("is_repeat"))
        .join(
            existing_customers.select(*class_columns).distinct(),
            class_columns,
            "left_anti",
        )
    )
    return new_customers.join(
        first_occurrences, ["file_name", *class_columns], "left"
    ).fillna({"is_repeat": True})


def deduplicate_customers(warehouse: Warehouse) -> None:
    """Keep only the lowest ID per customer class and remap sales to it in one atomic commit."""
    sales = warehouse.nds.sales
    table = warehouse.nds.member_tables[CUSTOMER]
    with warehouse.store.pinned(), Scratch(warehouse.spark) as scratch:
        customers = table.read()
        class_columns = list(CUSTOMER.fields)
        canonical_ids = scratch.stage(
            customers.groupBy(*class_columns).agg(F.min("customer_id").alias("kept_id"))
        )
        id_mapping, duplicate_count = scratch.stage_counted(
            customers.join(canonical_ids, class_columns)
            .filter("customer_id != kept_id")
            .drop(*class_columns)
        )
        if duplicate_count:
            remapped = sales.read().join(id_mapping, "customer_id", "left")
            remapped = remapped.withColumn(
                "customer_id", F.coalesce("kept_id", "customer_id")
            )
            unique_customers = canonical_ids.withColumnRenamed("kept_id", "customer_id")
            writes = sales.prepare_replacement(remapped), table.prepare_replacement(
                unique_customers
            )
            warehouse.store.commit(*writes)
