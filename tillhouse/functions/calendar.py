"""Extract and format date and time parts, independently of the time zone and locale."""

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def weekday_number(date: str) -> str:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({date}) + 1)"


def year_month(date: str) -> str:
    """Format the date as yyyy-MM."""
    return f"substring_index(CAST({date} AS string), '-', 2)"


def date_attributes(date: str) -> dict[str, str]:
    """Return the date dimension's derived columns. Weekday names are padded to a fixed width."""
    return {
        "year": f"year({date})",
        "quarter": f"quarter({date})",
        "month": f"month({date})",
        "day": f"day({date})",
        "day_of_week": f"rpad(element_at(array{WEEKDAYS}, {weekday_number(date)}), 9)",
    }


def time_attributes(time: str) -> dict[str, str]:
    """Return the time dimension's derived columns for an HH:mm:ss string."""
    positions = {"hour": 1, "minute": 4, "second": 7}
    return {
        part: f"CAST(substring({time}, {pos}, 2) AS int)"
        for part, pos in positions.items()
    }


def hour_of(time: str) -> str:
    """Extract the hour from an HH:mm:ss string."""
    return time_attributes(time)["hour"]


def hour_start(date: str, time: str) -> str:
    """Combine the date and time into a TIMESTAMP_NTZ truncated to the hour."""
    return f"make_timestamp_ntz(year({date}), month({date}), day({date}), {hour_of(time)}, 0, 0)"


def seconds_between(start: str, end: str) -> str:
    """Return the exact number of seconds between two TIMESTAMP_NTZ values as a decimal."""
    return f"CAST({end} - {start} AS decimal(20,6))"


def format_feed_date(date: str) -> str:
    """Convert a date to the feed format: M/d/yyyy."""
    return f"concat(month({date}), '/', day({date}), '/', lpad(year({date}), 4, '0'))"


def format_feed_time(time: str) -> str:
    """Convert an HH:mm:ss string to the feed format: H:mm."""
    return f"concat({hour_of(time)}, substring({time}, 3, 3))"
