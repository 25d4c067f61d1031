"""The tables and layers of a warehouse stored under one root folder."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.calendar import date_attributes, time_attributes
from tillhouse.model import DATE, DIMENSIONS, LOOKUPS, TIME, Dimension
from tillhouse.operators.keys import (
    get_first_per_key,
    filter_by_row_numbers,
    with_surrogate_keys,
)
from tillhouse.operators.members import (
    Members,
    merge_members,
    unstack_members,
    with_dimension_values,
)
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.table import TableStore, Table, WriteConflict
from tillhouse.warehouse import schemas
from tillhouse.warehouse.audit import AuditLog, Run
from tillhouse.warehouse.flags import FlaggedSales

_ATTRIBUTE_EXPRS = {
    DATE: date_attributes("sale_date"),
    TIME: time_attributes("sale_time"),
}

# Below this row count, a batch's cost is dominated by Spark job overhead rather than data volume.
LARGE_BATCH = 100_000
_MAX_MASK_BITS = 2**27


class Warehouse:
    """All tables under `folder`. Supports any number of concurrent readers.

    If two jobs write the same table concurrently, the later commit raises a `WriteConflict`.
    `feed` identifies the feed in the audit log, where runs are named `<stage>.<feed>`.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: str = "sales"):
        self.spark = spark
        self.store = TableStore(spark, folder)
        # Audit tables use a separate commit log, so jobs on different tables can run concurrently.
        audit_store = TableStore(spark, folder, "_audit_commits")
        self._tables = {
            name: Table(
                audit_store if name in schemas.LAYER_SCHEMAS["audit"] else self.store,
                name,
                columns,
            )
            for name, columns in schemas.TABLE_SCHEMAS.items()
        }
        self._tables["nds_sales"] = FlaggedSales(self.store, self["transferred_sales"])
        self.nds = Layer(self["nds_sales"], {d: self[f"nds_{d.name}"] for d in LOOKUPS})
        self.dds = Layer(
            self["fact_sales"], {d: self[f"dim_{d.name}"] for d in DIMENSIONS}
        )
        self.audit = AuditLog(self["load_history"], self["load_status"], feed)

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    @contextmanager
    def run(
        self, stage: str, task: str = "load", first_event: str = "processing"
    ) -> Iterator[Run]:
        """Open an audited run that reads a snapshot taken at its start, plus its own writes."""
        with self.audit.run(stage, task, first_event) as run, self.store.pinned():
            yield run

    def create_tables(self, *layers: str) -> None:
        """Create any missing tables in the given layers ('nds', 'dds', 'audit'); defaults to all."""
        for layer in layers or schemas.LAYER_SCHEMAS:
            tables = [self[name] for name in schemas.LAYER_SCHEMAS[layer]]
            tables[0].store.commit(
                *(t.prepare_nothing() for t in tables if not t.exists())
            )

    def compact(self, most_small_writes: int = 64) -> list[str]:
        """Compact the tables that have too many small writes and return their names.

        A table is skipped if a concurrent job is replacing the same rows.
        """
        compacted = []
        for name, table in self._tables.items():
            with suppress(WriteConflict):
                compacted += [name] if table.compact(most_small_writes) else []
        return compacted

    def read_all(self) -> dict[str, DataFrame]:
        """Read every table from a consistent snapshot."""
        with self.store.pinned():
            return {name: table.read() for name, table in self._tables.items()}

    def register_views(self) -> None:
        """Register each table's current snapshot as a temp view with the same name."""
        for name, df in self.read_all().items():
            df.createOrReplaceTempView(name)


class Layer:
    """A sales table and the dimension member tables that its foreign keys reference."""

    def __init__(self, sales: Table, member_tables: dict[Dimension, Table]):
        self.sales = sales
        self.member_tables = member_tables

    def narrowed_to(self, *dimensions: Dimension) -> "Layer":
        return Layer(self.sales, {d: self.member_tables[d] for d in dimensions})

    def members(self) -> Members:
        return {
            d: to_member_columns(d, table.read())
            for d, table in self.member_tables.items()
        }

    def read(self) -> tuple[DataFrame, Members]:
        """Read the sales and dimension members from a consistent snapshot."""
        with self.sales.store.pinned():
            return self.sales.read(), self.members()

    def named_sales(self) -> DataFrame:
        """Return all sales with their dimension values, which are null for null or unmatched keys."""
        return with_dimension_values(*self.read())

    def add_members(self, sales: DataFrame, scratch: Scratch) -> Members:
        """Insert the new dimension members found in `sales` and return all members, deduplicated."""
        merged_df, new_counts = scratch.stage_measured(
            merge_members(self.members(), sales, above=self.highest_key()),
            **{
                d.name: f"count_if(is_new AND dim_name = '{d.name}')"
                for d in self.member_tables
            },
        )
        changed_dimensions = [
            dimension for dimension in self.member_tables if new_counts[dimension.name]
        ]
        self.append_members(
            unstack_members(merged_df.filter("is_new"), changed_dimensions)
        )
        return unstack_members(merged_df, self.member_tables)

    def unseen_sales(
        self, batch_df: DataFrame, order: Sequence[str], size: int
    ) -> DataFrame:
        """Return the batch's first row for each invoice not yet stored, with a new `sale_id`.

        `batch_df` must be staged with a `row_no` column and have `size` rows. For a large batch,
        only the invoice ids and ordering columns are shuffled; the selected rows are read in place.
        A batch that is small, or too large to broadcast a row bitmap, is shuffled in full, once.
        Only invoice ids are read from the store, and a large batch prefilters them by hash.
        """
        stored_df = self.sales.read_key("invoice_id")
        max_sale_id = self.sales.highest_id("sale_id")

        def deduplicate(df: DataFrame, existing_df: DataFrame) -> DataFrame:
            first_rows_df = get_first_per_key(df, ["invoice_id"], order)
            return first_rows_df.join(existing_df, "invoice_id", "left_anti")

        if not LARGE_BATCH <= size <= _MAX_MASK_BITS:
            new_sales_df = deduplicate(batch_df.drop("row_no"), stored_df)
            return with_surrogate_keys(
                new_sales_df, "sale_id", ["invoice_id"], max_sale_id
            )
        bucket_expr = f"pmod(xxhash64(invoice_id), {min(8 * size, _MAX_MASK_BITS)})"
        candidates_df = (
            filter_by_row_numbers(stored_df, batch_df, bucket_expr)
            if 2 * size <= _MAX_MASK_BITS
            else stored_df
        )
        batch_keys_df = batch_df.select("invoice_id", *order, "row_no")
        new_sales_df = filter_by_row_numbers(
            batch_df, deduplicate(batch_keys_df, candidates_df)
        )
        return with_surrogate_keys(
            new_sales_df.drop("row_no"), "sale_id", [], max_sale_id
        )

    def append_members(self, members: Members) -> None:
        append_tasks = (
            partial(
                self.member_tables[dimension].append, to_storage_columns(dimension, df)
            )
            for dimension, df in members.items()
        )
        run_concurrently(self.sales.spark, append_tasks)

    def highest_key(self) -> int:
        """Return the highest key in use, counting orphaned keys on sales so they aren't reused."""
        return max(
            self.sales.highest_id(*(dimension.key for dimension in self.member_tables)),
            *(
                table.highest_id(dimension.key)
                for dimension, table in self.member_tables.items()
            ),
        )


def with_default_lineage(df: DataFrame) -> DataFrame:
    """Add any missing lineage columns as nulls. This only affects sales and fact tables."""
    missing_columns = (
        name for name in schemas.LINEAGE_SCHEMA if name not in df.columns
    )
    return df.selectExpr("*", *(f"NULL AS {name}" for name in missing_columns))


def to_member_columns(dimension: Dimension, stored_df: DataFrame) -> DataFrame:
    """Rename a member table's columns to the field names used on sales."""
    name_pairs = zip(dimension.columns, dimension.fields, strict=True)
    return stored_df.selectExpr(
        dimension.key, *(f"{column} AS {field}" for column, field in name_pairs)
    )


def to_storage_columns(dimension: Dimension, members_df: DataFrame) -> DataFrame:
    """Map members to their table's schema, including derived date and time attributes."""
    columns = dict(zip(dimension.columns, dimension.fields, strict=True))
    columns |= _ATTRIBUTE_EXPRS.get(dimension, {})
    return members_df.selectExpr(
        dimension.key, *(f"{sql} AS {name}" for name, sql in columns.items())
    )
