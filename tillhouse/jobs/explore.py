"""Exploratory analysis of a feed's valid rows, without deduplication or rounding."""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.analysis.categories import build_dictionaries, encode
from tillhouse.analysis.components import Components
from tillhouse.analysis.moments import Moments, correlations, measure
from tillhouse.analysis.segments import fit_segments
from tillhouse.concurrency import run_concurrently
from tillhouse.functions.parsing import to_stored_value
from tillhouse.model import ARRIVAL_ORDER, CATEGORIES, FEATURES, FIELDS, MEASURES
from tillhouse.operators.cleaning import filter_valid_rows
from tillhouse.sources.publication import Publication, publish, publish_all
from tillhouse.sources.scratch import Scratch

FREQUENCY_FIELDS = ("branch", "city", "product_line")


def explore(feed: DataFrame, folder: str) -> dict[str, Publication]:
    """Run the full analysis and publish its tables under `folder`.

    The tables are `dictionaries`, `count_by_<field>`, `correlations`, `segments`, `components` and
    `sales`, which contains every row with its category codes, segment and two component scores.
    """
    spark = feed.sparkSession
    with Scratch(spark) as scratch:
        sales = scratch.stage(_prepare_analysis_rows(feed))
        dictionaries = publish(
            build_dictionaries(sales, scratch), f"{folder}/dictionaries"
        )
        entries = dictionaries.read()
        encoded = encode(sales, entries)
        moments, segments = run_concurrently(
            spark,
            [partial(_compute_variable_moments, encoded), partial(fit_segments, sales)],
        )
        components = Components.of(moments.select(FEATURES))
        results = {
            "sales": components.project(segments.assign(encoded).drop("centre")),
            "correlations": correlations(spark, moments),
            "segments": segments.describe(spark),
            "components": components.describe(spark),
        }
        for field in FREQUENCY_FIELDS:
            results[f"count_by_{field}"] = entries.filter(
                f"field_name = '{field}'"
            ).selectExpr(f"category AS {field}", "row_count AS sale_count")
        return {"dictionaries": dictionaries} | publish_all(results, folder)


def encode_feed(feed: DataFrame, folder: str) -> dict[str, Publication]:
    """Publish only the `dictionaries` and encoded `sales` tables under `folder`."""
    with Scratch(feed.sparkSession) as scratch:
        sales = scratch.stage(_prepare_analysis_rows(feed))
        dictionaries = publish(
            build_dictionaries(sales, scratch), f"{folder}/dictionaries"
        )
        encoded = publish(encode(sales, dictionaries.read()), f"{folder}/sales")
    return {"dictionaries": dictionaries, "sales": encoded}


def correlate_feed(feed: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the eight measures and six encoded categorical columns."""
    with Scratch(feed.sparkSession) as scratch:
        sales = scratch.stage(
            _prepare_analysis_rows(feed).selectExpr(*MEASURES, *CATEGORIES)
        )
        dictionaries = scratch.stage(build_dictionaries(sales, scratch))
        moments = _compute_variable_moments(encode(sales, dictionaries))
    return correlations(feed.sparkSession, moments)


def _prepare_analysis_rows(feed: DataFrame) -> DataFrame:
    field_exprs = {
        f: f"double({f})" if f in MEASURES else to_stored_value(f) for f in FIELDS
    }
    return filter_valid_rows(feed).selectExpr(
        *ARRIVAL_ORDER, *(f"{sql} AS {f}" for f, sql in field_exprs.items())
    )


def _compute_variable_moments(encoded: DataFrame) -> Moments:
    code_exprs = (f"{field}_code AS {field}" for field in CATEGORIES)
    return measure(encoded.selectExpr(*MEASURES, *code_exprs), [*MEASURES, *CATEGORIES])
