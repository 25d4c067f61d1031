"""Read feed CSV files using per-file headers, and export sales in the feed format."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions import parsing
from tillhouse.functions.calendar import format_feed_date, format_feed_time
from tillhouse.functions.csv_text import MOJIBAKE_BOM, split_fields
from tillhouse.model import ARRIVAL_ORDER, FIELDS, HEADERS
from tillhouse.operators.cleaning import LAYOUT_PROBLEM
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.publication import Publication, publish
from tillhouse.sources.scratch import Scratch

KNOWN_HEADERS_EXPR = f"array{tuple(HEADERS.values())}"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}


@dataclass(frozen=True)
class FeedFiles:
    """The headers and records of the files in `names`.

    Files are scanned once. Each task numbers the lines within its block, and a summary with one
    row per block maps those positions to line numbers and identifies the file's layout. This
    avoids sorting the lines and lets files of any size be split across tasks. Headers are
    deduplicated, which keeps the summary narrow enough to broadcast even with very many files.
    """

    names: DataFrame
    _lines: DataFrame
    _blocks: DataFrame
    _layouts: DataFrame

    @classmethod
    def waiting_in(cls, landing: LandingFolder, scratch: Scratch) -> "FeedFiles":
        """Read the loadable files in the landing folder, excluding any that arrive after listing."""
        listing = landing.loadable(scratch)
        lines_df = scratch.stage(_with_positions(landing.lines(listing)))
        summary_df = _summarize_blocks(lines_df).join(listing.names, "file_name")
        return cls(
            listing.names, lines_df, *_stage_blocks_and_layouts(summary_df, scratch)
        )

    @classmethod
    def from_lines(
        cls, lines_df: DataFrame, extra_names_df: DataFrame, scratch: Scratch
    ) -> "FeedFiles":
        """Build from raw lines, plus the names of additional files that may have no lines."""
        lines_df = scratch.stage(_with_positions(lines_df))
        blocks_df, layouts_df = _stage_blocks_and_layouts(
            _summarize_blocks(lines_df), scratch
        )
        return cls(
            blocks_df.select("file_name").union(extra_names_df).distinct(),
            lines_df,
            blocks_df,
            layouts_df,
        )

    def headers(self) -> DataFrame:
        """Return each file's `header` names and column positions.

        `places` locates the 17 feed columns and `extra_places` any others. Positions are 1-based,
        with 0 for a missing column. Files without a header are omitted.
        """
        headers_df = self._blocks.filter("holds_header").join(self._layouts, "layout")
        return headers_df.select("file_name", "header", "places", "extra_places")

    def records(self) -> DataFrame:
        """Parse each record into a feed row with its `shape` ('short', 'ok' or 'long')."""
        split_df = (
            self._lines.join(self._blocks, ["file_name", "block"])
            .filter("position + shift > 0")
            .join(self._layouts, "layout")
            .selectExpr(
                "file_name",
                "position + shift AS line_no",
                f"{split_fields('line')} AS cells",
                "width",
                "places",
                "extra_places",
            )
        )
        has_missing_extra = (
            f"exists(extra_places, p -> {parsing.is_missing('get(cells, p - 1)')})"
        )
        return split_df.selectExpr(
            *ARRIVAL_ORDER,
            *(
                f"nullif(get(cells, places[{index}] - 1), '') AS {field}"
                for index, field in enumerate(FIELDS)
            ),
            """CASE WHEN size(cells) < width THEN 'short' WHEN size(cells) > width THEN 'long'
                ELSE 'ok' END AS shape""",
            f"""CASE WHEN size(cells) < width OR {has_missing_extra} THEN 'incomplete'
                WHEN size(cells) > width THEN 'long_record' END AS {LAYOUT_PROBLEM}""",
        )


def _with_positions(lines_df: DataFrame) -> DataFrame:
    """Assign non-blank lines a `position` that is consecutive within each block."""
    strip_cr_expr = "if(endswith(line, char(13)), left(line, length(line) - 1), line)"
    return lines_df.selectExpr(
        "file_name", "block", f"{strip_cr_expr} AS line"
    ).selectExpr(
        "*", "if(trim(line) = '', NULL, monotonically_increasing_id()) AS position"
    )


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Return each block's file header and the offset (`shift`) from position to line number."""
    # A line containing only a mojibake BOM is not the header.
    is_header_candidate = f"rtrim(line) NOT IN ('', '{MOJIBAKE_BOM}')"
    running_window = "OVER (PARTITION BY file_name ORDER BY block)"
    return (
        lines_df.groupBy("file_name", "block")
        .agg(
            F.expr("count(position) AS size"),
            F.expr("min(position) AS start"),
            F.expr(
                f"min(position) FILTER (WHERE {is_header_candidate}) AS head_position"
            ),
            F.expr(
                f"min_by(line, position) FILTER (WHERE {is_header_candidate}) AS head"
            ),
        )
        .selectExpr("*", f"sum(size) {running_window} - size - start AS to_ordinal")
        .selectExpr(
            "file_name",
            "block",
            f"to_ordinal - min(head_position + to_ordinal) {running_window} AS shift",
            f"first(head) IGNORE NULLS {running_window} AS header_line",
            f"head IS NOT NULL AND count(head) {running_window} = 1 AS holds_header",
        )
        .selectExpr("*", "unhex(sha2(header_line, 256)) AS layout")
    )


def _stage_blocks_and_layouts(
    summary_df: DataFrame, scratch: Scratch
) -> list[DataFrame]:
    summary_df = scratch.stage(summary_df)
    dfs = summary_df.drop("header_line"), _get_distinct_layouts(summary_df)
    return run_concurrently(
        summary_df.sparkSession, [partial(scratch.stage, df) for df in dfs]
    )


def _get_distinct_layouts(summary_df: DataFrame) -> DataFrame:
    header_expr = f"regexp_replace(header_line, '^{MOJIBAKE_BOM}', '')"
    return (
        summary_df.filter("holds_header")
        .select("layout", "header_line")
        .distinct()
        .selectExpr("layout", f"{split_fields(header_expr)} AS header")
        .selectExpr(
            "*",
            f"transform({KNOWN_HEADERS_EXPR}, name -> int(array_position(header, name))) AS places",
        )
        .selectExpr("*", "size(header) AS width")
        .selectExpr("*", "array_except(sequence(1, width), places) AS extra_places")
    )


def format_as_feed(sales_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert the 17 sales fields from their storage types to feed-formatted strings."""
    format_exprs = {
        "sale_date": format_feed_date("sale_date"),
        "sale_time": format_feed_time("sale_time"),
    }
    return sales_df.selectExpr(
        *passthrough_cols, *(f"string({format_exprs.get(f, f)}) AS {f}" for f in FIELDS)
    )


def write_feed_csv(sales_df: DataFrame, folder: str) -> Publication:
    """Export sales from the storage schema to feed CSVs, replacing any export in `folder`.

    Files are written to the `current` subfolder, each with a header row and a unique name.
    """
    export_df = format_as_feed(sales_df).toDF(*HEADERS.values())
    return publish(export_df, folder, file_format="csv", **_CSV_OPTIONS)


def read_feed_csv(export: Publication) -> DataFrame:
    """Read an export's 17 fields as strings. Exports have no nulls, so empty strings are kept."""
    return export.read().toDF(*FIELDS).fillna("")
