"""Stage 1: save the source's HTTP responses to the landing folder.

A *delivery* is the response to one request: `delivery_id`, `file_name`, `http_status` and `body`.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import record_count
from tillhouse.operators.keys import with_surrogate_keys
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.scratch import Scratch
from tillhouse.warehouse import Warehouse

_ERROR_MESSAGE_SQL = """CASE
    WHEN http_status IS NULL THEN 'the source did not answer'
    WHEN http_status >= 400 THEN concat('the source answered with status ', http_status)
    WHEN arrays_overlap(split(file_name, '/'), array('', '.', '..'))
        THEN 'the file name is not a plain relative path' END"""


@dataclass(frozen=True)
class FetchResult:
    """Summary of a fetch run.

    `outcomes` holds each delivery's status, size and record count, and whether it was saved.
    """

    load_id: int
    records_saved: int
    requests: int
    failed_deliveries: int
    first_failed_id: int | None
    outcomes: DataFrame = field(repr=False)

    def complaint(self) -> str | None:
        """Return an alert message summarizing failed downloads, or None if there were none."""
        if not self.failed_deliveries:
            return None
        failure_ratio = f"{self.failed_deliveries} of {self.requests}"
        return f"{failure_ratio} downloads failed, the first being delivery {self.first_failed_id}"


def fetch(
    deliveries: DataFrame, landing_folder: str, warehouse: Warehouse
) -> FetchResult:
    """Save the latest successful delivery per file name, and audit every request as a run.

    A failed delivery is logged as a failed run and is not saved. Other deliveries are unaffected.
    """
    deliveries_table = warehouse["deliveries"]
    with warehouse.run("fetch", task="land", first_event="fetching") as run:
        write = deliveries_table.prepare(
            with_surrogate_keys(
                _get_delivery_outcomes(deliveries),
                "load_id",
                ["delivery_id"],
                above=run.load_id,
            ),
            records="coalesce(sum(if(kept, row_count, 0)), 0)",
            failures="count(error_message)",
            first_failure="min(nvl2(error_message, delivery_id, NULL))",
        )
        outcomes = deliveries_table.read_folders(write.folders)
        with warehouse.audit.requests(outcomes, run):
            land(deliveries, landing_folder)
            warehouse.store.commit(write)
        run.row_count = write.measured["records"]
    metrics = (write.measured[name] for name in ("size", "failures", "first_failure"))
    return FetchResult(run.load_id, run.row_count, *metrics, outcomes)


def land(deliveries: DataFrame, landing_folder: str) -> LandingFolder:
    """Save the latest successful delivery per file name, without an audit trail.

    Failed or superseded deliveries are rare. Anti-joining on their IDs almost always lets Spark
    use a broadcast join, which avoids shuffling the response bodies.
    """
    landing = LandingFolder(deliveries.sparkSession, landing_folder)
    excluded = deliveries.join(
        get_latest_successful_deliveries(deliveries), "delivery_id", "left_anti"
    )
    with Scratch(landing.spark) as scratch:
        excluded_ids = scratch.stage(excluded.select("delivery_id"))
        landing.save(deliveries.join(excluded_ids, "delivery_id", "left_anti"))
    return landing


def get_latest_successful_deliveries(
    deliveries: DataFrame, *group_columns: str
) -> DataFrame:
    """Return the highest successful `delivery_id` per file name, without reading response bodies."""
    successful = deliveries.filter(f"{_ERROR_MESSAGE_SQL} IS NULL")
    return successful.groupBy(*group_columns, "file_name").agg(
        F.max("delivery_id").alias("delivery_id")
    )


def _get_delivery_outcomes(deliveries: DataFrame) -> DataFrame:
    latest = get_latest_successful_deliveries(deliveries).selectExpr(
        "delivery_id", "true AS kept"
    )
    return (
        deliveries.selectExpr("*", f"{_ERROR_MESSAGE_SQL} AS error_message")
        .selectExpr(
            "delivery_id",
            "file_name",
            "error_message",
            "nvl2(error_message, 'failed', 'success') AS status",
            "nvl2(error_message, NULL, coalesce(octet_length(body), 0)) AS byte_count",
            f"nvl2(error_message, NULL, {record_count('string(body)')}) AS row_count",
        )
        .join(latest, "delivery_id", "left")
        .fillna({"kept": False})
    )
