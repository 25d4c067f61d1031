"""Test that data quality checks report exactly the injected violations."""

from datetime import date

import pytest

from tests import awkward
from tests.support import feed, make_file_rows, sale, values, write_snapshot
from tillhouse.model import ARRIVAL_ORDER
from tillhouse.operators.cleaning import clean
from tillhouse.plans.checks.queries import check_table_constraints
from tillhouse.quality import constraints, reconciliation
from tillhouse.quality.feed import compare_date_parsing, find_specification_violations
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.synthetic import CATEGORY_VALUES, generate_feed


def test_counts_column_constraint_violations(spark, tmp_path):
    valid_tables = awkward.TABLES
    sales = valid_tables["nds_sales"]
    facts = valid_tables["fact_sales"]
    invalid_tables = {
        "nds_sales": [*sales, sales[0], sales[0] | {"sale_id": 9000, "total": None}],
        "fact_sales": [*facts, facts[0] | {"sale_id": 9000, "invoice_id": "x" * 21}],
        "nds_branch": [{"branch_id": n, "branch_name": "Eleven long"} for n in (1, 2)],
        "dim_members": [
            *valid_tables["dim_members"],
            valid_tables["dim_members"][2] | {"member_id": 9000},
        ],
    }
    report_df = check_table_constraints(
        spark, write_snapshot(tmp_path, valid_tables | invalid_tables)
    )
    assert values(report_df.filter("NOT passed").drop("passed")) == [
        ("dim_customer", "unique", "customer_type,gender", 1),
        ("fact_sales", "max_length", "invoice_id", 1),
        ("nds_branch", "max_length", "branch_name", 2),
        ("nds_branch", "unique", "branch_name", 1),
        ("nds_sales", "not_null", "total", 1),
        ("nds_sales", "unique", "invoice_id", 2),
        ("nds_sales", "unique", "sale_id", 1),
    ]


def test_checks_date_and_time_dimension_constraints(warehouse):
    date_attributes = {
        "sale_date": date(2024, 1, 3),
        "quarter": 1,
        "month": 1,
        "day": 3,
    }
    warehouse.store.commit(
        warehouse["dim_date"].prepare_row(
            date_id=1, **date_attributes, day_of_week="Wednesday!!"
        ),
        warehouse["dim_time"].prepare_row(
            time_id=1, sale_time="09:05:00", hour=9, minute=5
        ),
    )
    rules = constraints.build_warehouse_constraints(warehouse.read_all())
    report_df = constraints.count_column_violations(
        [r for r in rules if r.name in ("dim_date", "dim_time")]
    )
    assert values(report_df.filter("NOT passed").drop("passed")) == [
        ("dim_date", "max_length", "day_of_week", 1),
        ("dim_date", "not_null", "year", 1),
        ("dim_time", "not_null", "second", 1),
    ]


def test_orphan_report_includes_table_row_column_and_value(spark, awkward_snapshot):
    snapshot = Snapshot(spark, awkward_snapshot)
    rules = constraints.build_warehouse_constraints(snapshot.read_all())
    assert values(constraints.orphans(rules).filter("row_id <= 30")) == [
        ("fact_sales", 30, "customer_id", 12),
        ("load_status", 10, "load_id", 8),
        ("nds_sales", 15, "payment_id", 0),
    ]


def test_strict_date_parsing_error_includes_invalid_value(spark):
    def make_feed(*dates):
        return feed(
            spark,
            make_file_rows("a.csv", [sale(sale_date=raw_date) for raw_date in dates]),
        )

    assert compare_date_parsing(make_feed("1/2/2024", "NA"), strict=True).count() == 1
    with pytest.raises(ValueError, match="'2024-01-02'"):
        compare_date_parsing(make_feed("1/2/2024", "2024-01-02"), strict=True)


def test_generated_feed_meets_specification_and_is_deterministic(spark):
    feed_df = generate_feed(spark, 2500, seed=3)
    sales_df = clean(feed_df).selectExpr("*", "line_no AS sale_id")

    assert values(sales_df.groupBy("file_name").count(), "count") == [500, 1000, 1000]
    assert find_specification_violations(feed_df).isEmpty()
    assert (
        reconciliation.recompute_measures(sales_df).filter("mismatches != ''").isEmpty()
    )
    assert set(values(feed_df, "product_line")) == set(CATEGORY_VALUES["product_line"])
    first_rows = values(feed_df, *ARRIVAL_ORDER, "invoice_id", "total")[:10]
    assert (
        values(generate_feed(spark, 10, seed=3), *ARRIVAL_ORDER, "invoice_id", "total")
        == first_rows
    )
    assert (
        values(generate_feed(spark, 10, seed=4), *ARRIVAL_ORDER, "invoice_id", "total")
        != first_rows
    )
