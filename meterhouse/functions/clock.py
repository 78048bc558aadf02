"""SQL expressions for arithmetic on wall-clock timestamps (`timestamp_ntz`).

`timestampdiff`, `date_trunc` and `unix_micros` convert through the session time zone, which shifts timestamps
that fall in a daylight saving time gap. These helpers avoid that conversion.
"""

from datetime import datetime

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_literal(timestamp: datetime) -> str:
    """Return a `TIMESTAMP_NTZ` literal. `F.lit` would convert the value to an instant in the local time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from `start` to `end`, truncating both to whole seconds first: 0.9 to 1.1 gives 1."""
    return f"(unix_timestamp({end}) - unix_timestamp({start}))"


def to_epoch_micros(time: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return f"(({time} - {_EPOCH}) div INTERVAL '0.000001' SECOND)"


def from_epoch_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp, or null if outside the years 1 to 9999."""
    # BETWEEN would add an intermediate projection that blocks pushdown of variant paths to the scan.
    in_range = f"{micros} >= -62135596800000000 AND {micros} <= 253402300799999999"
    return f"IF({in_range}, {_EPOCH} + {micros} * INTERVAL '0.000001' SECOND, NULL)"


def start_of_hour(time: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"CAST(CAST({time} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({time}))"


def iso_weekday(day: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({day}) + 1)"


def in_rush_hour(time: str) -> str:
    """Check whether a timestamp falls on Monday to Friday between 16:00 (inclusive) and 20:00 (exclusive)."""
    return f"(weekday({time}) < 5 AND hour({time}) BETWEEN 16 AND 19)"


def is_overnight(time: str) -> str:
    """Check whether a timestamp falls between 20:00 (inclusive) and 06:00 (exclusive)."""
    return f"(hour({time}) NOT BETWEEN 6 AND 19)"
