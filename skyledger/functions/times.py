"""SQL expressions for `timestamp_ntz` arithmetic.

`date_trunc`, `date_format`, `timestampdiff` and `unix_micros` convert through the session time zone, which
shifts values around daylight saving transitions. These expressions are independent of the time zone.
"""

from datetime import datetime, timedelta

EPOCH = datetime(1970, 1, 1)


def timestamp(value: datetime) -> str:
    """Return `value` as a SQL `TIMESTAMP_NTZ` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def interval(duration: timedelta) -> str:
    """Return `duration` as a SQL interval literal."""
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def seconds_between(start: str, end: str) -> str:
    """Compute the number of seconds from `start` to `end`, truncated toward zero."""
    return f"(({end} - {start}) div INTERVAL '1' SECOND)"


def time_bucket(timestamp_expr: str, width: timedelta) -> str:
    """Compute the index of the fixed-width time bucket containing the timestamp, counted from the epoch."""
    microsecond = timedelta(microseconds=1)
    micros = f"(({timestamp_expr} - {timestamp(EPOCH)}) div {interval(microsecond)})"
    return f"(({micros} - pmod({micros}, {width // microsecond})) div {width // microsecond})"


def hour_start(timestamp_expr: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"(CAST(date({timestamp_expr}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp_expr})))"


def month_start(timestamp_expr: str) -> str:
    """Truncate a timestamp to the first day of its month, as a date."""
    return f"trunc(date({timestamp_expr}), 'MONTH')"
