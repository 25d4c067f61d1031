"""Publish results for downstream tools as plain files at a stable path, `<folder>/current`.

Each version is written to a staging folder and then swapped in, so `current` never contains mixed
or partial results. The previous version moves to `<folder>/_earlier` for a retention job to
delete. Other folder contents are untouched, as is any `current` that this module didn't publish.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.rows import to_ddl

# Marks a published version and stores the metadata needed to read it. Parquet and CSV readers
# ignore files with a leading underscore.
_MARKER_FILE = "_published.json"


@dataclass(frozen=True)
class Publication:
    spark: SparkSession
    uri: str
    columns: dict[str, str]
    file_format: str
    options: dict[str, str]

    def __str__(self) -> str:
        return self.uri

    def read(self) -> DataFrame:
        """Read the current version using the published schema."""
        path = files.escape_glob(self.uri)
        schema = to_ddl(self.columns)
        df = self.spark.read.load(path, self.file_format, schema, **self.options)
        return df.select(*(f"`{name}`" for name in self.columns))


def publish(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
    **options: str,
) -> Publication:
    """Publish `rows` to `<folder>/current`, replacing any previous version."""
    spark = rows.sparkSession
    root = files.qualify_path(spark, folder)
    version_id = uuid.uuid4().hex[:12]
    current_uri = f"{root}/current"
    staging_uri = f"{root}/_draft-{version_id}"
    current_exists = files.exists(*files.resolve_filesystem(current_uri))
    if current_exists and not is_published(spark, folder):
        raise FileExistsError(f"{current_uri} exists and is not an earlier publication")

    rows.write.save(staging_uri, file_format, partitionBy=partition_by, **options)
    metadata = {
        "columns": dict(rows.dtypes),
        "file_format": file_format,
        "options": options,
    }
    files.write_bytes(
        *files.resolve_filesystem(f"{staging_uri}/{_MARKER_FILE}"),
        json.dumps(metadata).encode(),
    )
    if current_exists:
        files.make_folder(f"{root}/_earlier")
        files.rename(spark, current_uri, f"{root}/_earlier/before-{version_id}")
    files.rename(spark, staging_uri, current_uri)
    return Publication(spark, current_uri, **metadata)


def publish_all(
    results: Mapping[str, DataFrame], folder: str
) -> dict[str, Publication]:
    """Publish multiple DataFrames concurrently, each to `<folder>/<name>`."""
    spark = next(iter(results.values())).sparkSession
    writes = (partial(publish, df, f"{folder}/{name}") for name, df in results.items())
    return dict(zip(results, run_concurrently(spark, writes), strict=True))


def is_published(spark: SparkSession, folder: str) -> bool:
    return files.exists(
        *files.resolve_filesystem(
            f"{files.qualify_path(spark, folder)}/current/{_MARKER_FILE}"
        )
    )


def open_publication(spark: SparkSession, folder: str) -> Publication:
    """Open the folder's latest publication. Raise `FileNotFoundError` if there is none."""
    current_uri = f"{files.qualify_path(spark, folder)}/current"
    metadata = json.loads(
        files.read_bytes(*files.resolve_filesystem(f"{current_uri}/{_MARKER_FILE}"))
    )
    return Publication(spark, current_uri, **metadata)
