"""Test warehouse setup, repair, publishing, import and export."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import make_dataframe, make_measures, values
from tillhouse.jobs import upkeep
from tillhouse.jobs.dashboard import publish_mart, refresh_dashboard
from tillhouse.jobs.ingest import ingest_folder
from tillhouse.jobs.totals import daily_branch_summary
from tillhouse.model import FIELD_TYPES, FIELDS, HEADERS
from tillhouse.operators.members import stack_members, with_dimension_values
from tillhouse.plans.sandbox import NDS, create_sandbox
from tillhouse.sources import files
from tillhouse.sources.feed_csv import write_feed_csv
from tillhouse.sources.snapshot import Snapshot
from tillhouse.warehouse import Warehouse, schemas


@pytest.fixture
def snapshot(spark, awkward_snapshot):
    return Snapshot(spark, awkward_snapshot)


def test_snapshot_import_is_idempotent(spark, snapshot, warehouse):
    upkeep.import_snapshot(snapshot, warehouse)
    upkeep.import_snapshot(snapshot, warehouse)
    warehouse.register_views()
    assert values(spark.table("nds_sales"), *schemas.SALE_SCHEMA) == values(
        snapshot["nds_sales"]
    )
    assert values(spark.table("dim_time")) == [(17, "09:05:00", 9, 5, 0)]


def test_star_schema_rebuild_is_atomic(spark, snapshot, monkeypatch):
    warehouse = create_sandbox(snapshot)
    upkeep.import_snapshot(snapshot, warehouse)
    reader = Warehouse(spark, warehouse.store.uri)
    original_create_new = files.create_new
    observed_states = [values(reader.dds.named_sales(), *FIELDS)]

    def commit_and_record_state(*args):
        created = original_create_new(*args)
        observed_states.append(values(reader.dds.named_sales(), *FIELDS))
        return created

    monkeypatch.setattr(files, "create_new", commit_and_record_state)
    upkeep.rebuild_star(warehouse)
    before_df = with_dimension_values(snapshot["fact_sales"], snapshot.dimensions())
    after_df = with_dimension_values(snapshot["nds_sales"], snapshot.lookups(), "inner")
    assert observed_states == [values(before_df, *FIELDS), values(after_df, *FIELDS)]


def test_repairs_are_idempotent_and_change_only_target_columns(snapshot):
    warehouse = create_sandbox(snapshot, *NDS, "fact_sales")
    rows_before = values(warehouse.nds.named_sales(), "sale_id", "branch_id", *FIELDS)
    results = []
    for _ in range(2):
        upkeep.repair_flags(warehouse)
        upkeep.deduplicate_customers(warehouse)
        results.append(values(warehouse.nds.sales.read()))

    assert results[0] == results[1]
    assert (
        values(warehouse.nds.named_sales(), "sale_id", "branch_id", *FIELDS)
        == rows_before
    )
    assert values(warehouse["nds_customer"].read(), "customer_id") == [2, 5, 6]


def test_compaction_preserves_rows_and_reduces_directory_count(warehouse):
    for _ in range(3):
        with warehouse.audit.run("ingest"):
            pass
    events = values(warehouse["load_status"].read())
    assert warehouse.compact(most_small_writes=3) == ["load_status"]
    assert len(warehouse["load_status"].locations()) == 1
    assert values(warehouse["load_status"].read()) == events


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    def make_sales_df(*days):
        return make_dataframe(
            spark, [make_measures() | {"sale_date": day} for day in days], FIELD_TYPES
        )

    summary = daily_branch_summary(spark, tmp_path)
    summary.merge(make_sales_df(date(2024, 1, 5), date(2024, 2, 5)), "first")
    january_dirs = [
        path for path in summary.table.locations() if path.endswith("2024-01")
    ]

    assert summary.merge(make_sales_df(date(2024, 2, 5), date(2024, 2, 6)), "late")
    assert not daily_branch_summary(spark, tmp_path).merge(
        make_sales_df(date(2024, 2, 5)), "late"
    )

    assert january_dirs[0] in summary.table.locations()
    assert values(
        summary.effect_of("late"), "sale_date", "sale_count", "merge_action"
    ) == [
        (date(2024, 1, 5), 1, "unchanged"),
        (date(2024, 2, 5), 2, "updated"),
        (date(2024, 2, 6), 1, "inserted"),
    ]


def test_mart_month_partition_can_be_read_directly(spark, snapshot, tmp_path):
    for _ in range(2):
        mart = publish_mart(snapshot["fact_sales"], snapshot.dimensions(), tmp_path)
    assert spark.read.parquet(f"{tmp_path}/current/sale_month=2024-04").count() == 5
    assert spark.read.parquet(mart.uri).count() == snapshot["fact_sales"].count()


def test_csv_export_overwrites_previous_export_and_round_trips(
    spark, sample_snapshot, warehouse, tmp_path
):
    sample = Snapshot(spark, sample_snapshot)
    sales_df = with_dimension_values(
        sample["nds_sales"], sample.lookups(), "inner"
    ).repartition(3)
    write_feed_csv(sales_df, tmp_path / "export")
    whole_minute_df = sales_df.filter("endswith(sale_time, ':00') AND is_transferred")
    export_uri = write_feed_csv(whole_minute_df, tmp_path / "export").uri

    csv_contents = [
        path.read_text()
        for path in Path(files.resolve_filesystem(export_uri)[1]).glob("*.csv")
    ]
    assert [text.split("\n")[0] for text in csv_contents] == [
        ",".join(HEADERS.values())
    ] * 3
    exported_df = spark.read.csv(f"{tmp_path}/export/current", header=True)
    assert exported_df.count() == whole_minute_df.count()
    ingest_folder(export_uri, tmp_path / "archive", warehouse)
    assert values(warehouse.nds.named_sales(), *FIELDS) == values(
        whole_minute_df, *FIELDS
    )
