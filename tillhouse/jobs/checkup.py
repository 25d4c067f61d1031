"""Run all data quality checks on the tables and load log of a live warehouse."""

from tillhouse.model import DATE
from tillhouse.operators.members import only, with_dimension_values
from tillhouse.quality import constraints, load_log, reconciliation
from tillhouse.sources.publication import Publication, publish, publish_all
from tillhouse.sources.scratch import Scratch
from tillhouse.warehouse import Warehouse


def check_warehouse(warehouse: Warehouse, folder: str) -> dict[str, Publication]:
    """Publish each check's findings under `folder`, in a table named after the check."""
    with warehouse.store.pinned():
        tables = warehouse.read_all()
        (sales, lookups), (facts, dimensions) = (
            warehouse.nds.read(),
            warehouse.dds.read(),
        )
    history = tables["load_history"]
    events = tables["load_status"]
    rules = constraints.build_warehouse_constraints(tables)
    orphans = publish(constraints.orphans(rules), f"{folder}/orphans")
    with Scratch(warehouse.spark) as scratch:
        findings = {
            "constraints": constraints.count_column_violations(rules),
            "foreign_keys": constraints.summarize_foreign_keys(rules, orphans.read()),
            "stranded_sales": reconciliation.stranded_sales(sales, lookups),
            "invoice_issues": reconciliation.invoice_issues(
                with_dimension_values(sales, lookups),
                with_dimension_values(facts, dimensions),
            ),
            "daily_totals": reconciliation.compute_daily_control_totals(
                sales, facts, only(dimensions, DATE)
            ),
            "log_mismatches": load_log.mismatches(history, events),
            "daily_health": load_log.daily_health(history),
            "retry_chains": load_log.retry_chains(history, scratch),
            "overdue_runs": load_log.overdue_runs(history),
        }
        return {"orphans": orphans} | publish_all(findings, folder)
