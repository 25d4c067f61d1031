"""Validate, deduplicate and cast raw feed rows into typed sales.

A feed row is *incomplete* if a field is missing, otherwise *faulty* if a field can't be stored, and
otherwise *valid*. A *duplicate* matches an earlier row in the same file, comparing numbers by value
and all other fields as text.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import parsing
from tillhouse.model import ARRIVAL_ORDER, FIELDS, MEASURES

# Column added by CSV sources: 'incomplete' or 'long_record' if a record doesn't match its header,
# otherwise null.
LAYOUT_PROBLEM = "layout_problem"

VALIDATION_STATUSES = ("valid", "incomplete", "faulty")

REASONS_TYPE = "array<struct<field_name:string,reason:string>>"

_DEDUP_HASH_COLUMNS = ("identity_high", "identity_low")


def with_validation_status(df: DataFrame) -> DataFrame:
    """Add the validation status as a `verdict` column: 'valid', 'incomplete' or 'faulty'."""
    layout_problem = _layout_problem_sql(df)
    any_missing = " OR ".join(parsing.is_missing(field) for field in FIELDS)
    initial_status = f"""CASE
        WHEN {layout_problem} IS NULL AND {parsing.passes_fast_validation()} THEN 'valid'
        WHEN {layout_problem} = 'incomplete' OR {any_missing} THEN 'incomplete'
        WHEN {layout_problem} IS NOT NULL OR {_any_invalid_sql(f for f in FIELDS if f not in MEASURES)}
            THEN 'faulty' END"""
    final_status = (
        f"coalesce(first_look, if({_any_invalid_sql(MEASURES)}, 'faulty', 'valid'))"
    )
    # Exploding a single-element array prevents the optimizer from inlining these long expressions
    # into every filter and aggregate that references `verdict`.
    return df.selectExpr(
        "*", f"explode(array({initial_status})) AS first_look"
    ).selectExpr("* EXCEPT (first_look)", f"explode(array({final_status})) AS verdict")


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the valid rows without casting or deduplicating them."""
    return with_validation_status(df).filter("verdict = 'valid'").drop("verdict")


def cast_to_storage_types(valid_df: DataFrame) -> DataFrame:
    """Cast the fields of valid rows to their storage types."""
    return valid_df.selectExpr(
        *(f"{parsing.to_stored_value(name)} AS {name}" for name in valid_df.columns)
    )


def count_duplicates(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each distinct row's file, `extra_columns`, `verdict` and occurrence count (`repeats`).

    Incomplete rows are not checked for duplicates and are counted together.
    """
    hashed_df = _with_dedup_hash(validated_df, is_valid="verdict = 'valid'")
    dedup_keys = (
        F.expr(f"if(verdict = 'incomplete', NULL, {name})")
        for name in _DEDUP_HASH_COLUMNS
    )
    group_columns = ["file_name", *extra_columns, "verdict"]
    counts = hashed_df.groupBy(*group_columns, *dedup_keys).agg(
        F.count("*").alias("repeats")
    )
    return counts.select(*group_columns, "repeats")


def clean(df: DataFrame) -> DataFrame:
    """Return the valid rows, deduplicated within each file and cast to their storage types."""
    valid_df = _with_dedup_hash(filter_valid_rows(df), is_valid="true")
    sales = cast_to_storage_types(
        valid_df.select(*ARRIVAL_ORDER, *FIELDS, *_DEDUP_HASH_COLUMNS)
    )
    grouped = sales.groupBy("file_name", *FIELDS, *_DEDUP_HASH_COLUMNS)
    return grouped.agg(F.min("line_no").alias("line_no")).select(
        *ARRIVAL_ORDER, *FIELDS
    )


def with_rejection_reasons(rejected_df: DataFrame) -> DataFrame:
    """Keep all feed fields and add `reasons`, with a (field_name, reason) per validation error."""
    error_exprs = {field: parsing.validation_error(field, field) for field in FIELDS}
    error_exprs["record"] = _layout_problem_sql(rejected_df)
    error_structs = ", ".join(
        f"named_struct('field_name', '{name}', 'reason', {sql})"
        for name, sql in error_exprs.items()
    )
    return rejected_df.selectExpr(
        *ARRIVAL_ORDER,
        *FIELDS,
        f"filter(array({error_structs}), f -> f.reason IS NOT NULL) AS reasons",
    )


def _with_dedup_hash(df: DataFrame, is_valid: str) -> DataFrame:
    """Add a 128-bit hash of the deduplication key, to be shuffled instead of the full key."""

    def to_double_sql(column: str) -> str:
        return f"if({is_valid} OR {parsing.is_number(column)}, double({column}), NULL)"

    # Double precision distinguishes nearly all rows. Using a single lambda for the rest keeps the
    # generated code small enough for the JVM to compile.
    measures = ", ".join(MEASURES)
    max_length = f"greatest({', '.join(f'octet_length({name})' for name in MEASURES)})"
    has_exponent = " OR ".join(
        f"contains(concat({measures}), '{letter}')" for letter in "eE"
    )
    fits_double = f"{is_valid} AND {max_length} <= 15 AND NOT ({has_exponent})"
    tiebreakers = f"transform(array({measures}), text -> {parsing.precision_tiebreaker('text', to_double_sql('text'))})"
    normalized_df = df.selectExpr(
        "*",
        f"array({', '.join(map(to_double_sql, MEASURES))}) AS doubles",
        f"if({fits_double}, array_repeat('', {len(MEASURES)}), {tiebreakers}) AS rests",
    )
    hash_inputs = ", ".join(
        [*(field for field in FIELDS if field not in MEASURES), "doubles", "rests"]
    )
    hash_exprs = (
        f"xxhash64('{name}', {hash_inputs}) AS {name}" for name in _DEDUP_HASH_COLUMNS
    )
    return normalized_df.selectExpr("*", *hash_exprs)


def _any_invalid_sql(fields: Iterable[str]) -> str:
    return " OR ".join(
        f"{parsing.value_error_reason(field, field)} IS NOT NULL" for field in fields
    )


def _layout_problem_sql(df: DataFrame) -> str:
    return LAYOUT_PROBLEM if LAYOUT_PROBLEM in df.columns else "string(NULL)"
