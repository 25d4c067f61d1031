"""Profile and validate the pending feed before it is loaded."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.fetch import land
from tillhouse.operators import cleaning
from tillhouse.operators.members import with_dimension_values
from tillhouse.quality import feed
from tillhouse.sources.feed_csv import FeedFiles
from tillhouse.sources.publication import publish
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.snapshot import Snapshot


def scan_landing_folder(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Land the feed files, parse each using its own header, and return all records as text."""
    scratch = Scratch(spark)
    landing = land(
        Snapshot(spark, snapshot_folder)["feed_files"], scratch.folder("landing")
    )
    return (
        FeedFiles.waiting_in(landing, scratch).records().drop(cleaning.LAYOUT_PROBLEM)
    )


def check_csv_layouts(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Land the feed files and report header and record layout mismatches for each file."""
    scratch = Scratch(spark)
    landing = land(
        Snapshot(spark, snapshot_folder)["feed_files"], scratch.folder("landing")
    )
    return feed.validate_csv_layouts(landing, scratch)


def clean_feed_rows(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Write the valid, deduplicated rows as a typed table."""
    cleaned_df = cleaning.clean(Snapshot(spark, snapshot_folder).feed())
    return publish(cleaned_df, Scratch(spark).folder("cleaned")).read()


def quarantine_bad_values(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Quarantine the rejected rows and return each missing or invalid field with its reason."""
    rejected_df = feed.get_rejected_rows(Snapshot(spark, snapshot_folder).feed())
    return feed.explode_rejection_reasons(
        publish(rejected_df, Scratch(spark).folder("rejected")).read()
    )


def feed_column_profile(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Return the missing, invalid and distinct value counts and maximum length of each field."""
    return feed.profile_columns(Snapshot(spark, snapshot_folder).feed())


def feed_file_row_counts(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Count each file's rows by load outcome: dropped, rejected, skipped or inserted."""
    snapshot = Snapshot(spark, snapshot_folder)
    return feed.count_rows_by_file(
        snapshot.feed(), snapshot["nds_sales"], Scratch(spark)
    )


def repeated_invoice_report(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Find invoices that appear more than once, as exact duplicates or conflicting versions."""
    return feed.find_duplicate_invoices(Snapshot(spark, snapshot_folder).feed())


def ignored_corrections(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Find invoice updates that are skipped because the load keeps only the first version."""
    snapshot = Snapshot(spark, snapshot_folder)
    stored_sales = with_dimension_values(snapshot["nds_sales"], snapshot.lookups())
    return feed.find_ignored_corrections(snapshot.feed(), stored_sales, Scratch(spark))


def check_feed_specification(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Find values that would load but violate the source's specified format or range."""
    return feed.find_specification_violations(Snapshot(spark, snapshot_folder).feed())


def check_strict_dates(
    spark: SparkSession, snapshot_folder: str, strict: bool = False
) -> DataFrame:
    """Compare month/day/year parsing with the load's parsing; `strict` fails on other formats."""
    return feed.compare_date_parsing(
        Snapshot(spark, snapshot_folder)["feed_rows"], strict
    )


def late_arrival_report(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Summarize the arrival delay, in days, of the sales in each nightly feed."""
    return feed.summarize_late_arrivals(Snapshot(spark, snapshot_folder).feed())
