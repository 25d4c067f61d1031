"""Temporary warehouses seeded from a snapshot, and fault injection for testing recovery."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import Scratch
from tillhouse.sources.snapshot import Snapshot
from tillhouse.warehouse import Warehouse, schemas
from tillhouse.warehouse.layout import with_default_lineage

NDS, DDS, AUDIT = (
    tuple(schemas.LAYER_SCHEMAS[layer]) for layer in ("nds", "dds", "audit")
)


class PlannedStop(RuntimeError):
    """Raised to interrupt a load deliberately when testing recovery."""


def create_sandbox(snapshot: Snapshot, *table_names: str) -> Warehouse:
    """Create a warehouse with the named tables seeded from the snapshot.

    No data is copied, regardless of table size. The max IDs are computed in a single pass.
    """
    warehouse = Warehouse(snapshot.spark, Scratch(snapshot.spark).folder("warehouse"))
    if not table_names:
        return warehouse
    seed_dfs = {
        name: with_default_lineage(snapshot.stored(name)) for name in table_names
    }
    ids = (
        seed_dfs[name].selectExpr(f"'{name}' AS name", *warehouse[name].ids)
        for name in table_names
    )
    ids = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), ids)
    max_ids = ids.groupBy("name").agg(
        *(F.expr(f"max({c}) AS {c}") for c in ids.columns[1:])
    )
    max_ids = {row.name: row.asDict() for row in max_ids.collect()}
    for name in table_names:
        table = warehouse[name]
        table.store.commit(
            table.prepare_borrowing(seed_dfs[name], max_ids.get(name, {}))
        )
    return warehouse


def stop_after(step: str, load: Callable[..., object]) -> None:
    """Run `load(after_step=...)` and interrupt it as soon as the named step is committed."""

    def on_step_committed(committed_step: str) -> None:
        if committed_step == step:
            raise PlannedStop(f"stopped on purpose after step '{step}'")

    with suppress(PlannedStop):
        load(after_step=on_step_committed)
