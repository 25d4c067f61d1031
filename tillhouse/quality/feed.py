"""Check the feed's data quality and preview how a load would handle it."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import parsing
from tillhouse.functions.labels import differing_fields
from tillhouse.model import ARRIVAL_ORDER, FIELDS
from tillhouse.operators.cleaning import (
    count_duplicates,
    cast_to_storage_types,
    filter_valid_rows,
    with_rejection_reasons,
    with_validation_status,
)
from tillhouse.operators.keys import get_first_per_key
from tillhouse.sources.feed_csv import KNOWN_HEADERS_EXPR, FeedFiles
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.scratch import Scratch

# Value constraints declared by the source, as SQL predicates on the stored (typed) values.
SPECIFICATION = {
    "invoice_id": r"RLIKE r'\A(?!000)[0-9]{3}-[1-9][0-9]-[1-9][0-9]{3}\z'",
    "unit_price": "BETWEEN 10 AND 100",
    "quantity": "BETWEEN 1 AND 10",
    "sale_time": "BETWEEN '06:00:00' AND '23:55:00'",
    "rating": "BETWEEN 4 AND 10",
}

_VERSION_EXPR = f"struct({', '.join(FIELDS)})"
_ROWS_PER_TASK = 250_000


def get_rejected_rows(feed_df: DataFrame) -> DataFrame:
    """Return incomplete or invalid rows with all their columns and rejection `reasons`."""
    return with_rejection_reasons(
        with_validation_status(feed_df).filter("verdict != 'valid'")
    )


def explode_rejection_reasons(rejected_df: DataFrame) -> DataFrame:
    """Explode rejected or quarantined rows to one row per reason, with the offending raw value."""
    value_cases = " ".join(f"WHEN '{field}' THEN {field}" for field in FIELDS)
    return rejected_df.selectExpr("*", "inline(reasons)").selectExpr(
        *ARRIVAL_ORDER,
        "field_name",
        "reason",
        f"CASE field_name {value_cases} END AS raw_value",
    )


def profile_columns(feed_df: DataFrame) -> DataFrame:
    """Return each field's null, missing, invalid and distinct value counts, and its max length.

    Values are grouped first, so each distinct value is validated only once.
    """
    error_cases = " ".join(
        f"WHEN '{field}' THEN {parsing.value_error_reason(field, 'text')}"
        for field in FIELDS
    )
    zero_counts_df = feed_df.sparkSession.sql(f"SELECT explode(array{FIELDS}), NULL, 0")
    return (
        feed_df.unpivot([], list(FIELDS), "field_name", "text")
        .groupBy("field_name", "text")
        .agg(F.count("*").alias("size"))
        .union(zero_counts_df)  # Report every field even if the feed is empty
        .selectExpr(
            "*",
            f"{parsing.is_missing('text')} AS missing",
            f"CASE field_name {error_cases} END AS fault",
        )
        .groupBy("field_name")
        .agg(
            F.expr("sum(size) AS row_count"),
            F.expr("sum(if(text IS NULL, size, 0)) AS null_count"),
            F.expr("sum(if(missing, size, 0)) AS missing_count"),
            F.expr("sum(if(missing OR fault IS NULL, 0, size)) AS fault_count"),
            F.expr("count_if(NOT missing) AS distinct_count"),
            F.expr("max(if(missing, NULL, length(text))) AS max_length"),
        )
    )


def count_rows_by_file(
    feed_df: DataFrame, stored_sales_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count the rows that a load would drop, reject, skip and insert for each file."""
    invoice_counts_df = scratch.stage(
        count_duplicates(with_validation_status(feed_df), "invoice_id")
        .groupBy("file_name", "invoice_id")
        .agg(
            F.expr("sum(repeats) AS rows_read"),
            F.expr("sum(if(verdict = 'incomplete', repeats, 0)) AS incomplete_rows"),
            F.expr("sum(if(verdict = 'incomplete', 0, repeats - 1)) AS copy_rows"),
            F.expr("count_if(verdict = 'faulty') AS faulty_rows"),
            F.expr("count_if(verdict = 'valid') AS rows_offered"),
        )
    )
    valid_df = invoice_counts_df.filter("rows_offered > 0")
    stored_ids_df = stored_sales_df.select("invoice_id")
    existing_df = valid_df.join(stored_ids_df, "invoice_id", "left_semi")
    first_seen_df = valid_df.groupBy("invoice_id").agg(
        F.min("file_name").alias("file_name")
    )
    new_df = first_seen_df.join(stored_ids_df, "invoice_id", "left_anti")
    count_dfs = [
        invoice_counts_df.drop("invoice_id"),
        existing_df.selectExpr("file_name", "rows_offered AS stored_rows"),
        new_df.selectExpr("file_name", "1L AS inserted_rows"),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    return (
        combined_df.groupBy("file_name")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in combined_df.columns[1:]
            )
        )
        .selectExpr(
            "* EXCEPT (rows_offered, inserted_rows)",
            "rows_offered - stored_rows - inserted_rows AS repeated_rows",
            "inserted_rows",
            "rows_offered",
        )
    )


def find_duplicate_invoices(feed_df: DataFrame) -> DataFrame:
    """Return invoices with multiple valid rows, their file and version counts and first occurrence.

    Most invoices occur once, so an aggregation task holds nearly every row it reads in memory.
    The rows are therefore repartitioned first, with a partition count based on the row count.
    Salting by file and version (`share`) prevents skew from a placeholder invoice ID.
    """
    parallelism = feed_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, feed_df.count() // _ROWS_PER_TASK + 1)
    position_expr = "struct(file_name AS first_file, line_no AS first_line)"
    count_cols = ("row_count", "file_count", "version_count")
    return (
        cast_to_storage_types(filter_valid_rows(feed_df))
        .selectExpr(*ARRIVAL_ORDER, "invoice_id", f"{_VERSION_EXPR} AS version")
        .selectExpr("*", "explode(array(true, false)) AS per_file")
        .selectExpr(
            "invoice_id",
            "if(per_file, file_name, NULL) AS file_name",
            "if(per_file, line_no, NULL) AS line_no",
            "if(per_file, NULL, version) AS version",
        )
        .selectExpr(
            "*", f"pmod(xxhash64(file_name, version), {4 * num_partitions}) AS share"
        )
        .repartition(num_partitions, "invoice_id", "share")
        .groupBy("invoice_id", "share", "file_name", "version")
        .agg(F.count("*").alias("size"), F.min("line_no").alias("line_no"))
        .groupBy("invoice_id", "share")
        .agg(
            F.expr("sum(size) FILTER (WHERE file_name IS NOT NULL) AS row_count"),
            F.expr("count(file_name) AS file_count"),
            F.expr("count_if(file_name IS NULL) AS version_count"),
            F.expr(
                f"min({position_expr}) FILTER (WHERE file_name IS NOT NULL) AS first"
            ),
        )
        .repartition(num_partitions, "invoice_id")
        .groupBy("invoice_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.min("first").alias("first"),
        )
        .filter("row_count > 1")
        .selectExpr("* EXCEPT (first)", "first.*")
    )


def find_ignored_corrections(
    feed_df: DataFrame, sales_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return valid rows that differ from the invoice version the NDS already has or will retain.

    Both sides of the final join are staged, so Spark can broadcast the retained versions if there
    are few, or otherwise split a skewed placeholder invoice ID across many tasks.
    """
    incoming_df = scratch.stage(
        cast_to_storage_types(filter_valid_rows(feed_df)).selectExpr(
            *ARRIVAL_ORDER, "invoice_id", f"{_VERSION_EXPR} AS offered"
        )
    )
    stored_df = sales_df.selectExpr("invoice_id", f"{_VERSION_EXPR} AS stored")
    retained_df = scratch.stage(
        incoming_df.groupBy("invoice_id")
        .agg(
            F.count("*").alias("size"),
            F.min(F.struct(*ARRIVAL_ORDER, "offered")).alias("first"),
        )
        .join(stored_df, "invoice_id", "left")
        .filter("size > 1 OR stored != first.offered")
        .selectExpr(
            "invoice_id",
            "nvl2(stored, 'store', 'feed') AS kept_from",
            "coalesce(stored, first.offered) AS kept",
        )
    )
    return (
        incoming_df.join(retained_df, "invoice_id")
        .filter("offered != kept")
        .selectExpr(
            *ARRIVAL_ORDER,
            "invoice_id",
            "kept_from",
            f"{differing_fields('offered', 'kept', FIELDS)} AS changed_fields",
            "offered.total - kept.total AS total_change",
        )
    )


def find_specification_violations(feed_df: DataFrame) -> DataFrame:
    """Return the fields of valid rows that would load but violate the source's specification."""
    checks = ", ".join(
        f"'{field}', if({parsing.to_stored_value(field)} {rule}, NULL, {field})"
        for field, rule in SPECIFICATION.items()
    )
    return (
        filter_valid_rows(feed_df)
        .selectExpr(
            *ARRIVAL_ORDER,
            f"stack({len(SPECIFICATION)}, {checks}) AS (field_name, raw_value)",
        )
        .filter("raw_value IS NOT NULL")
    )


def compare_date_parsing(feed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each distinct date string both as month/day/year and with the load's lenient parser.

    In `strict` mode, raise a `ValueError` with an example if any string isn't month/day/year.
    """
    parsed_df = (
        feed_df.filter(f"NOT {parsing.is_missing('sale_date')}")
        .groupBy(F.col("sale_date").alias("date_text"))
        .agg(F.count("*").alias("row_count"))
        .selectExpr(
            "*",
            f"{parsing.to_strict_date('date_text')} AS strict_date",
            f"{parsing.to_date('date_text')} AS flexible_date",
        )
    )
    if strict:
        invalid_df = parsed_df.filter("strict_date IS NULL")
        sample, invalid_count = invalid_df.selectExpr(
            "min(date_text)", "sum(row_count)"
        ).first()
        if invalid_count:
            raise ValueError(
                f"{invalid_count} dates are not month/day/year, for example {sample!r}"
            )
    return parsed_df


def summarize_late_arrivals(feed_df: DataFrame) -> DataFrame:
    """Summarize the delay in days from sale to each invoice's first arrival, per landing date."""
    sales_df = cast_to_storage_types(filter_valid_rows(feed_df)).selectExpr(
        *ARRIVAL_ORDER,
        "invoice_id",
        "total",
        "date(landed_at) AS landed_date",
        "datediff(date(landed_at), sale_date) AS days_late",
    )
    cumulative_share_expr = """sum(sale_count) OVER (PARTITION BY landed_date ORDER BY days_late)
        / sum(sale_count) OVER (PARTITION BY landed_date)"""
    return (
        get_first_per_key(sales_df, ["invoice_id"], ARRIVAL_ORDER)
        .groupBy("landed_date", "days_late")
        .agg(F.count("*").alias("sale_count"), F.sum("total").alias("total_sum"))
        .selectExpr("*", f"{cumulative_share_expr} AS share_within")
    )


def validate_csv_layouts(landing: LandingFolder, scratch: Scratch) -> DataFrame:
    """Report how each pending file's header and records deviate from the expected CSV layout."""
    pending_files = FeedFiles.waiting_in(landing, scratch)
    record_counts_df = (
        pending_files.records()
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("count_if(shape = 'short') AS short_records"),
            F.expr("count_if(shape = 'long') AS long_records"),
        )
    )
    missing_headers_expr = (
        f"array_except({KNOWN_HEADERS_EXPR}, coalesce(header, array()))"
    )
    extra_headers_expr = (
        "transform(coalesce(extra_places, array()), place -> header[place - 1])"
    )
    positions_expr = "array_remove(places, 0)"
    return (
        landing.with_marks(pending_files.names)
        .join(pending_files.headers(), "file_name", "left")
        .join(record_counts_df, "file_name", "left")
        .selectExpr(
            "file_name",
            "mark",
            f"array_join({missing_headers_expr}, '|') AS absent_headers",
            f"array_join({extra_headers_expr}, '|') AS extra_headers",
            f"NOT {positions_expr} <=> sort_array({positions_expr}) AS reordered",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in record_counts_df.columns[1:]
            ),
        )
    )
