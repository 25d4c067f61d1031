"""Test data builders and assertion helpers."""

import csv
import io
import json
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.model import FIELDS, HEADERS, MEASURES
from tillhouse.sources import snapshot
from tillhouse.sources.rows import to_ddl

DEFAULT_SALE = {
    "invoice_id": "001-10-1000",
    "branch": "North",
    "city": "Ashby",
    "customer_type": "Club",
    "gender": "Woman",
    "product_line": "Tea",
    "unit_price": "20.00",
    "quantity": "5",
    "tax_5_percent": "5",
    "total": "105",
    "sale_date": "3/31/2024",
    "sale_time": "9:05",
    "payment": "Cash",
    "cost_of_goods_sold": "100.00",
    "gross_margin_percentage": "4.76",
    "gross_income": "5",
    "rating": "7.0",
}


def sale(invoice_id=DEFAULT_SALE["invoice_id"], **changes):
    return DEFAULT_SALE | {"invoice_id": invoice_id} | changes


def make_measures(**changes):
    raw_sale = DEFAULT_SALE | changes
    return {
        name: (int if name == "quantity" else Decimal)(raw_sale[name])
        for name in MEASURES
    }


def make_file_rows(file_name, sales, landed_at=datetime(2024, 4, 1, 2)):
    lineage = {"file_name": file_name, "landed_at": landed_at}
    return [
        lineage | {"line_no": line_no} | row for line_no, row in enumerate(sales, 1)
    ]


def to_csv_text(sales, fields=FIELDS, **dialect):
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n"} | dialect)
    writer.writerow(HEADERS.get(field, field) for field in fields)
    writer.writerows([row[field] for field in fields] for row in sales)
    return buffer.getvalue()


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_dataframe(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def feed(spark, *files):
    return make_dataframe(
        spark, [row for rows in files for row in rows], snapshot.FEED_ROWS_SCHEMA
    )


def write_snapshot(folder: Path, tables) -> str:
    for name, schema in snapshot.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or as scalars if exactly one column is specified."""
    rows = sorted(map(tuple, df.selectExpr(*columns or "*").collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def get_executed_plan(df) -> str:
    """Return the physical plan. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def capture_task_metrics(spark, folder: Path):
    """Record Spark's event log and yield a list that is filled with (stage ID, task metrics) on exit."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    task_metrics = []
    settings = spark_context.getConf().set("spark.eventLog.compress", "false")
    settings.set("spark.eventLog.rolling.enabled", "false")
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        log_dir_uri,
        settings,
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty(60_000)
    spark_context.addSparkListener(listener)
    try:
        yield task_metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    task_metrics += [
        (event["Stage ID"], event["Task Metrics"])
        for event in events
        if "Task Metrics" in event
    ]


@contextmanager
def override_spark_conf(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _sort_key(row):
    return [(value is not None, value) for value in row]
