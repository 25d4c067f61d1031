"""Orchestrate the nightly job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.jobs.fetch import FetchResult, fetch
from tillhouse.jobs.ingest import IngestResult, ingest_folder
from tillhouse.jobs.transfer import TransferResult, transfer
from tillhouse.warehouse import Warehouse


@dataclass(frozen=True)
class NightlyResult:
    fetch: FetchResult
    ingest: IngestResult
    transfer: TransferResult


class StageFailedError(RuntimeError):
    """Raised when a stage of the nightly job fails."""

    def __init__(self, stage: str, reason: object):
        super().__init__(f"the {stage} stage failed: {reason}")
        self.stage = stage


class DownloadsFailedError(StageFailedError):
    """Raised when all stages ran but some downloads failed. `night` holds the stage results."""

    def __init__(self, result: NightlyResult):
        super().__init__("fetch", result.fetch.complaint())
        self.night = result


def run_nightly(
    deliveries: DataFrame,
    landing_folder: str,
    archive_folder: str,
    warehouse: Warehouse,
    strict: bool = False,
    on_failure: Callable[[StageFailedError], None] | None = None,
) -> NightlyResult:
    """Fetch, ingest and transfer, each as an audited run.

    A stage failure aborts the job. Download failures are reported only after the successful
    downloads have been loaded into the star schema. In both cases the error is passed to
    `on_failure` for alerting and then raised.
    """

    def notify_failure(failure: StageFailedError) -> StageFailedError:
        if on_failure:
            on_failure(failure)
        return failure

    @contextmanager
    def stage(name: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            raise notify_failure(StageFailedError(name, error)) from error

    with stage("fetch"):
        fetch_result = fetch(deliveries, landing_folder, warehouse)
    with stage("ingest"):
        ingest_result = ingest_folder(landing_folder, archive_folder, warehouse, strict)
    with stage("transfer"):
        result = NightlyResult(fetch_result, ingest_result, transfer(warehouse))
    with stage("compaction"):
        warehouse.compact()
    if fetch_result.failed_deliveries:
        raise notify_failure(DownloadsFailedError(result))
    return result
