"""Timestamp expressions that are independent of the session time zone.

`date_trunc`, `date_format` and `timestampdiff` convert TIMESTAMP_NTZ values through the session
time zone, shifting any that fall in a daylight-saving gap. These expressions operate only on
wall-clock time.
"""

from datetime import datetime

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_MINUTE_TIMESTAMP_PATTERN = (
    f"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE_PATTERN}"
)
_SECONDS_PATTERN = ":[0-5][0-9](?:[.][0-9]+)?"
_UTC_OFFSET_PATTERN = f"(?:Z|[+-]{_HOUR_MINUTE_PATTERN})"


def time_literal(timestamp: datetime) -> str:
    """Build a TIMESTAMP_NTZ literal from `timestamp`, dropping any time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"


def day_start(time: str) -> str:
    """Truncate a timestamp to the day."""
    return f"CAST(date({time}) AS TIMESTAMP_NTZ)"


def hour_start(time: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"({day_start(time)} + make_dt_interval(0, hour({time})))"


def month_start(time: str) -> str:
    """Truncate a timestamp to the month."""
    return f"CAST(trunc(date({time}), 'MONTH') AS TIMESTAMP_NTZ)"


def micros_between(start: str, end: str) -> str:
    """Compute the exact number of microseconds from `start` to `end`."""
    return f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"


def format_timestamp(time: str) -> str:
    """The time written like `2024-02-15 06:00:00`, with fractions cut off."""
    return f"substring_index(string({time}), '.', 1)"


def format_rfc3339(time: str) -> str:
    """Format a timestamp as RFC 3339, appending `Z` without converting to UTC."""
    return f"concat(replace(string({time}), ' ', 'T'), 'Z')"


def parse_rfc3339(text: str) -> str:
    """Parse an RFC 3339 timestamp, dropping its UTC offset; null if invalid."""
    return _parse_timestamp(
        text, f"({_MINUTE_TIMESTAMP_PATTERN}{_SECONDS_PATTERN}){_UTC_OFFSET_PATTERN}"
    )


def parse_minute_timestamp(text: str) -> str:
    """Parse a timestamp formatted exactly like `2024-02-16T10:15`; null if invalid."""
    return _parse_timestamp(text, f"({_MINUTE_TIMESTAMP_PATTERN})")


def _parse_timestamp(text: str, pattern: str) -> str:
    # The regex enforces the format because casts are lenient; the cast rejects invalid dates.
    return rf"try_cast(regexp_extract({text}, r'\A{pattern}\z', 1) AS TIMESTAMP_NTZ)"
