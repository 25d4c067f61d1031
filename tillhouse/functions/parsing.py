"""Validate and parse raw feed fields.

No expression here raises on malformed input or depends on the session's time zone or locale.
"""

from tillhouse.model import MEASURE_TYPES, MAX_TEXT_LENGTHS

# Strings that represent a missing value in a feed.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Accepted number, date and time formats.
NUMBER = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
MONTH_FIRST_DATE = "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_24_HOURS = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
TIME_12_HOURS = "(?:0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]"

# Matches any valid month and day except February 29, given a leading-zero pattern and a separator.
_MONTH_DAY_TEMPLATE = (
    "(?:(?:{zero}[1-9]|1[0-2]){separator}(?:1[0-9]|2[0-8]|{zero}[1-9])"
    "|(?:{zero}[13-9]|1[0-2]){separator}(?:29|30)"
    "|(?:{zero}[13578]|1[02]){separator}31)"
)
_FAST_PATH_DATE_PATTERNS = (
    _MONTH_DAY_TEMPLATE.format(zero="0?", separator="/") + "/[12][0-9]{3}",
    "[12][0-9]{3}-" + _MONTH_DAY_TEMPLATE.format(zero="0", separator="-"),
)

# Integer parts that can't overflow each type, even if the fractional part rounds up.
_FAST_PATH_DIGIT_PATTERNS = {
    "decimal(10,2)": "[0-9]{1,7}+",
    "int": "[0-9]{1,9}+",
    "decimal(5,2)": "[0-9]{1,2}+",
    "decimal(3,1)": "[0-8]?[0-9]",
}


def is_missing(text: str) -> str:
    """Check whether the text is null, empty or a missing-value token."""
    return f"({text} IS NULL OR {text} IN {MISSING_TOKENS})"


def matches_any(text: str, *patterns: str) -> str:
    """Check whether the text fully matches any of the patterns, ignoring surrounding spaces."""
    return rf"({text} RLIKE r'\A *+(?:{'|'.join(patterns)}) *+\z')"


def is_number(text: str) -> str:
    """Check whether the text is ASCII digits with an optional sign, decimal point and exponent."""
    return matches_any(text, NUMBER)


def to_measure(number: str, data_type: str) -> str:
    """Cast a numeric string below 1e12 to `data_type`, returning null on overflow.

    The value is rounded once, half away from zero.
    """
    # Casting '1e-999999999' to a decimal would expand every zero and stall the task.
    is_negligible = f"""(contains({number}, 'e') OR contains({number}, 'E'))
        AND abs(try_cast({number} AS double)) < 1e-9"""
    text = f"if({is_negligible}, '0', {number})"
    if data_type == "int":
        return f"try_cast(try_cast({text} AS decimal(10,0)) AS int)"
    return f"try_cast({text} AS {data_type})"


def to_date(text: str, patterns: tuple[str, ...] = (MONTH_FIRST_DATE, ISO_DATE)) -> str:
    """Parse a valid date that matches one of the patterns; return null for any other input."""
    return f"if({matches_any(text, *patterns)}, {_parse_date(text)}, NULL)"


def to_strict_date(text: str) -> str:
    """Parse a month/day/year date; return null for any other input."""
    return to_date(text, (MONTH_FIRST_DATE,))


def _parse_date(date: str) -> str:
    year = f"substring_index(rtrim({date}), '/', -1)"
    month_and_day = f"replace(substring_index(ltrim({date}), '/', 2), '/', '-')"
    iso_date = (
        f"if(contains({date}, '/'), concat({year}, '-', {month_and_day}), {date})"
    )
    return f"try_cast({iso_date} AS date)"


def to_time(time: str) -> str:
    """Normalize a time string in any accepted format to HH:mm:ss."""
    raw_hour = f"try_cast(substring_index({time}, ':', 1) AS int)"
    am_pm = f"substring(rtrim({time}), -2, 1)"
    hour = f"""CASE
        WHEN {am_pm} IN ('A', 'a') THEN {raw_hour} % 12
        WHEN {am_pm} IN ('P', 'p') THEN {raw_hour} % 12 + 12
        ELSE {raw_hour} END"""
    colon_pos = f"instr({time}, ':')"
    minutes_and_seconds = f"""if(substring({time}, {colon_pos} + 3, 1) = ':',
        substring({time}, {colon_pos}, 6), concat(substring({time}, {colon_pos}, 3), ':00'))"""
    return f"concat(lpad(CAST({hour} AS string), 2, '0'), {minutes_and_seconds})"


def value_error_reason(field: str, text: str) -> str:
    """Return the reason a non-missing value is invalid for the field, or null if it is valid."""
    if field in MAX_TEXT_LENGTHS:
        return (
            f"if(length(rtrim({text})) > {MAX_TEXT_LENGTHS[field]}, 'too_long', NULL)"
        )
    if field == "sale_date":
        return f"if({to_date(text)} IS NULL, 'unreadable', NULL)"
    if field == "sale_time":
        return (
            f"if({matches_any(text, TIME_24_HOURS, TIME_12_HOURS)}, NULL, 'unreadable')"
        )
    return f"""CASE
        WHEN NOT {is_number(text)} THEN 'unreadable'
        WHEN abs(try_cast({text} AS double)) >= 1e12
            OR {to_measure(text, MEASURE_TYPES[field])} IS NULL THEN 'overflow' END"""


def validation_error(field: str, text: str) -> str:
    """Return 'missing' or the value's error reason, or null if it is valid for the field."""
    return f"if({is_missing(text)}, 'missing', {value_error_reason(field, text)})"


def passes_fast_validation() -> str:
    """Build a cheap predicate that accepts most valid rows and no invalid ones.

    A single regex matches all numbers, the date and the time without any casts, so typical rows
    can skip per-field validation.
    """
    patterns = {
        field: f"-?+{_FAST_PATH_DIGIT_PATTERNS[data_type]}(?:[.][0-9]*+)?+"
        for field, data_type in MEASURE_TYPES.items()
    } | {
        "sale_date": "|".join(_FAST_PATH_DATE_PATTERNS),
        "sale_time": f"{TIME_24_HOURS}|{TIME_12_HOURS}",
    }
    concatenated = "concat({})".format(", ';', ".join(patterns))
    checks = [
        f"octet_length({field}) <= {max_length} AND {field} NOT IN {MISSING_TOKENS}"
        for field, max_length in MAX_TEXT_LENGTHS.items()
    ]
    checks.append(
        matches_any(concatenated, ";".join(f"(?:{part})" for part in patterns.values()))
    )
    return " AND ".join(checks)


def to_stored_value(field: str) -> str:
    """Convert a validated field to its storage type and format."""
    if field in MEASURE_TYPES:
        return to_measure(field, MEASURE_TYPES[field])
    if field == "sale_date":
        return _parse_date(field)
    if field == "sale_time":
        return to_time(field)
    return field


def precision_tiebreaker(text: str, unrounded: str) -> str:
    """Return the key to compare alongside `unrounded` when testing two measures for equality.

    The key is empty for up to 15 significant digits, which a double always distinguishes. It holds
    the digits of a longer number; the sign, digits and exponent of one outside a double's range;
    or the raw text if it is not numeric.
    """
    digits = (
        f"regexp_extract(replace({text}, '.', ''), '^[ +0-]*+([1-9][0-9]{{14,}}[1-9])')"
    )
    out_of_range = (
        f"abs({unrounded}) NOT BETWEEN 1e-307 AND 1e308 AND {text} RLIKE '^[^eE]*[1-9]'"
    )
    return f"""CASE
        WHEN {unrounded} IS NULL THEN {text}
        WHEN {out_of_range} THEN {_to_scientific_notation(text)}
        WHEN octet_length({text}) > 15 THEN {digits}
        ELSE '' END"""


def _to_scientific_notation(number: str) -> str:
    """Normalize a non-zero number to canonical scientific notation, such as '-.125e-400'."""
    sign = f"if(startswith(ltrim({number}), '-'), '-', '')"
    digits = f"trim(LEADING '0' FROM regexp_replace({number}, '[eE].*|[^0-9]', ''))"
    shift = f"length({digits}) - length(regexp_extract({number}, '[.]([0-9]*)'))"
    raw_exponent = f"coalesce(nullif(regexp_extract({number}, '[eE]([^ ]*)'), ''), '0')"
    exponent = f"string(try_cast({raw_exponent} AS decimal(37,0)) + {shift})"
    significand = f"trim(TRAILING '0' FROM {digits})"
    return f"coalesce(concat({sign}, '.', {significand}, 'e', {exponent}), {number})"
