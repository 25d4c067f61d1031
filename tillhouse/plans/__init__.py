"""Predefined queries over a snapshot folder. Each is a function of `(spark, snapshot_folder)`.

Queries that write data use a sandbox under the session's shared folder and return the output read
back from it, so any job can run against a snapshot without modifying it. The `.sql` files next to
the queries are DuckDB reference implementations; see `cross_check`.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "loads",
    "steps",
    "feed",
    "checks",
    "load_log",
    "analysis",
    "reports",
    "streams",
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions keyed by name, in `AREAS` order."""
    modules = [import_module(f"{__name__}.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
