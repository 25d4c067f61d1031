"""Aggregate tables maintained by incremental merges."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import hour_start, year_month
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.table import TableStore, Table

# A column's SQL type and the SQL expression that computes it from sales.
ColumnDefinition = tuple[str, str]

_BRANCH = {"branch": ("string", "branch")}
_SALE_COUNT = {"sale_count": ("bigint", "count(*)")}
_TOTAL_SUM = {"total_sum": ("decimal(20,2)", "sum(total)")}


class RunningTotals:
    """Sums per key, partitioned by sale month. A merge rewrites only the affected partitions.

    Each increment's name is committed atomically with the updated sums, so a replayed increment
    is skipped. Each row records the first and last increments that contributed to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Mapping[str, ColumnDefinition],
        sums: Mapping[str, ColumnDefinition],
    ):
        self._keys = {**keys, "sale_month": ("string", year_month("sale_date"))}
        self._sums = sums
        self._shown = [*keys, *sums]
        columns = {
            name: sql_type for name, (sql_type, _) in {**self._keys, **sums}.items()
        }
        columns |= {"first_increment": "string", "last_increment": "string"}
        self._store = TableStore(spark, folder)
        self.table = Table(self._store, "sums", columns, "sale_month")
        self._increments = Table(self._store, "increments", {"name": "string"})

    def read(self) -> DataFrame:
        return self.table.read().select(*self._shown)

    def merge(self, sales: DataFrame, increment: str) -> bool:
        """Merge a named increment of sales into the totals, including late-arriving sales.

        Return False without making changes if the increment has already been merged.
        """
        key_exprs = (
            F.expr(f"{sql} AS {name}") for name, (_, sql) in self._keys.items()
        )
        agg_exprs = (
            F.expr(f"{sql} AS {name}") for name, (_, sql) in self._sums.items()
        )
        with self._store.pinned(), Scratch(self.table.spark) as scratch:
            if not self._increments.read().filter(F.col("name") == increment).isEmpty():
                return False
            increment_totals, metrics = scratch.stage_measured(
                sales.groupBy(*key_exprs).agg(*agg_exprs),
                months="collect_set(sale_month)",
            )
            existing_totals = self.table.read().filter(
                F.col("sale_month").isin(metrics["months"])
            )
            has_new_sales = F.expr("bool_or(last_increment IS NULL)")
            merged_totals = (
                existing_totals.unionByName(increment_totals, allowMissingColumns=True)
                .groupBy(*self._keys)
                .agg(
                    *(F.sum(name).alias(name) for name in self._sums),
                    F.coalesce(F.max("first_increment"), F.lit(increment)).alias(
                        "first_increment"
                    ),
                    F.when(has_new_sales, increment)
                    .otherwise(F.max("last_increment"))
                    .alias("last_increment"),
                )
                .hint("rebalance", "sale_month")
            )
            partition_overwrite = self.table.prepare_replacement(
                merged_totals, metrics["months"]
            )
            self._store.commit(
                partition_overwrite, self._increments.prepare_row(name=increment)
            )
        self._increments.compact(most_small_writes=64)
        return True

    def effect_of(self, increment: str) -> DataFrame:
        """Return all rows with the `merge_action` applied by `increment`, which must be the latest."""
        action = (
            F.when(F.col("first_increment") == increment, "inserted")
            .when(F.col("last_increment") == increment, "updated")
            .otherwise("unchanged")
        )
        return self.table.read().select(*self._shown, action.alias("merge_action"))


def daily_branch_summary(spark: SparkSession, folder: str) -> RunningTotals:
    """Return running totals of sales, units, revenue and income per branch and day."""
    sums = {
        **_SALE_COUNT,
        "quantity_sum": ("bigint", "sum(quantity)"),
        **_TOTAL_SUM,
        "income_sum": ("decimal(20,2)", "sum(gross_income)"),
    }
    return RunningTotals(
        spark, folder, _BRANCH | {"sale_date": ("date", "sale_date")}, sums
    )


def hourly_branch_revenue(spark: SparkSession, folder: str) -> RunningTotals:
    """Return running totals of sales and revenue per branch and hour."""
    hour_key = {"hour_start": ("timestamp_ntz", hour_start("sale_date", "sale_time"))}
    return RunningTotals(spark, folder, _BRANCH | hour_key, _SALE_COUNT | _TOTAL_SUM)
