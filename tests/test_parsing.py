"""Test the feed parsing and validation SQL against Python's decimal and datetime modules.

The malformed inputs are synthetic.
"""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

import pytest

from tests.support import feed, make_file_rows, sale, values
from tillhouse.functions import parsing
from tillhouse.model import FIELDS
from tillhouse.operators.cleaning import (
    clean,
    count_duplicates,
    cast_to_storage_types,
    filter_valid_rows,
    with_validation_status,
)


def stored_values(spark, field, raw_values):
    """Map each raw string to its stored value, omitting strings that fail validation."""
    feed_df = feed(
        spark, make_file_rows("a.csv", [sale(**{field: text}) for text in raw_values])
    )
    parsed_rows = values(
        cast_to_storage_types(filter_valid_rows(feed_df)), "line_no", field
    )
    return {raw_values[line_no - 1]: value for line_no, value in parsed_rows}


@pytest.mark.parametrize(
    ("field", "step", "lowest", "highest"),
    [
        ("total", "0.01", "-99999999.99", "99999999.99"),
        ("quantity", "1", "-2147483648", "2147483647"),
        ("gross_margin_percentage", "0.01", "-999.99", "999.99"),
        ("rating", "0.1", "-99.9", "99.9"),
    ],
)
def test_numbers_are_rounded_once_and_range_checked(
    spark, field, step, lowest, highest
):
    integers = [
        "",
        "0",
        "007",
        "89",
        "2147483647",
        "2147483648",
        *("9" * n for n in range(1, 11)),
    ]
    fractions = [
        "",
        ".",
        ".005",
        ".4999",
        ".5",
        ".949",
        ".95",
        ".995",
        ".994" + "9" * 60,
    ]
    exponents = ["", "e0", "E+1", "e-2", "e40", "e", " "]
    raw_values = [
        "".join(parts)
        for parts in product(["", "-", " +"], integers, fractions, exponents)
    ]

    expected = {}
    for text in raw_values:
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            value = Decimal(text).quantize(
                Decimal(step), ROUND_HALF_UP, Context(prec=200)
            )
            if Decimal(lowest) <= value <= Decimal(highest):
                expected[text] = value

    assert stored_values(spark, field, raw_values) == expected


def test_extreme_exponents_are_handled_without_expansion(spark):
    tiny = ["1e-999999999", "0e999999999", "-1E-99999999999999"]
    huge = ["1e2147483647", "-1e999999999", "1e99999999999999"]
    assert stored_values(spark, "total", tiny + huge) == dict.fromkeys(
        tiny, Decimal("0.00")
    )


def test_accepts_only_valid_calendar_dates(spark):
    expected, raw_values = {}, []
    for year, month, day in product([1900, 2000, 2023, 2024], range(14), range(33)):
        date_strings = [f"{month}/{day}/{year}", f"{month:02}/{day:02}/{year}"]
        date_strings.append(f"{year}-{month:02}-{day:02}")
        raw_values += date_strings
        try:
            expected |= dict.fromkeys(date_strings, date(year, month, day))
        except ValueError:
            continue
    assert stored_values(spark, "sale_date", raw_values) == expected


def test_parses_12_and_24_hour_times(spark):
    formats = {"": "%H:%M", ":07": "%H:%M:%S", " AM": "%I:%M %p", " pm": "%I:%M %p"}
    expected, raw_values = {}, []
    for hour, width, minute, suffix in product(
        range(26), [1, 2], ["00", "59", "60"], formats
    ):
        raw_values.append(text := f"{hour:0{width}}:{minute}{suffix}")
        try:
            expected[text] = f"{datetime.strptime(text, formats[suffix]):%H:%M:%S}"
        except ValueError:
            continue
    assert stored_values(spark, "sale_time", raw_values) == expected


def test_any_missing_field_marks_row_incomplete(spark):
    sales = [
        sale(**{f: token}) for f in FIELDS for token in (None, *parsing.MISSING_TOKENS)
    ]
    assert set(
        values(
            with_validation_status(feed(spark, make_file_rows("a.csv", sales))),
            "verdict",
        )
    ) == {"incomplete"}


def test_distinct_numbers_outside_double_range_are_not_duplicates(spark):
    totals = ["0", "0e5", "1e-400", "2e-400", "1e400", "1e401", "1e401"]
    feed_df = feed(
        spark, make_file_rows("a.csv", [sale(total=total) for total in totals])
    )
    assert values(count_duplicates(with_validation_status(feed_df)), "repeats") == [
        1,
        1,
        1,
        2,
        2,
    ]


def test_equal_numbers_outside_double_range_are_duplicates_in_any_notation(spark):
    totals = [
        "1e-400",
        "1.0e-400",
        " +0.010E-398 ",
        "100e-0402",
        "-1e-400",
        "1e400",
        "10.e+399",
    ]
    feed_df = feed(
        spark, make_file_rows("a.csv", [sale(total=total) for total in totals])
    )
    assert values(count_duplicates(with_validation_status(feed_df)), "repeats") == [
        1,
        2,
        4,
    ]
    assert values(clean(feed_df), "line_no") == [1, 5]


def test_deduplication_compares_exact_numeric_values(spark):
    totals = ["10.0", "10.00", " +1e1 ", "010." + "0" * 40, "10.001"]
    totals += [
        "10." + "0" * 30 + "1",
        "1000" + "0" * 28 + "10e-32",
        "10." + "0" * 30 + "2",
    ]
    sales = [sale(total=total) for total in totals]
    feed_df = feed(
        spark, make_file_rows("a.csv", sales), make_file_rows("b.csv", sales[:1])
    )

    expected = [("a.csv", 1), ("a.csv", 5), ("a.csv", 6), ("a.csv", 8), ("b.csv", 1)]
    assert values(clean(feed_df), "file_name", "line_no") == expected
    assert values(count_duplicates(with_validation_status(feed_df)), "repeats") == [
        1,
        1,
        1,
        2,
        4,
    ]
