"""Defaults shared by the jobs."""

from datetime import datetime

# Default wall-clock time that job functions treat as "now". A fixed value makes results reproducible.
# Scheduled runs use the CLI, which passes the current time instead.
AS_OF = datetime(2025, 4, 15)


def now() -> datetime:
    """Return the current local time, truncated to seconds. The machine must use the time zone of the trip data."""
    return datetime.now().replace(microsecond=0)
