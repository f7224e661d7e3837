"""Date and time arithmetic on timezone-naive timestamps, independent of the session time zone."""

import math
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, get, lit, month, split

DateTimeLike = str | date

# English names of weekdays (from Monday), months and northern meteorological seasons (from December).
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
SEASON_NAMES = ("Winter", "Spring", "Summer", "Fall")

MICROS_PER_HOUR = 3_600_000_000


def to_naive_utc(moment: DateTimeLike) -> datetime:
    """Convert an ISO string, date or datetime to a naive datetime. Timezone-aware values are converted to UTC first."""
    parsed = datetime.fromisoformat(str(moment))
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def timestamp(moment: DateTimeLike) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(str(to_naive_utc(moment))).cast("timestamp_ntz")


def add_hours(ts: Column, hours: Column | int) -> Column:
    """Add a whole number of hours to ``ts``."""
    return ts + expr("INTERVAL 1 HOUR") * hours


def periods_between(start: Column, end: Column, period: str) -> Column:
    """Count the whole periods, such as ``"60 days"``, between two dates or timestamps."""
    elapsed = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return call_function("div", elapsed, expr(f"INTERVAL {period}"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return periods_between(start, end, "1 microsecond")


def epoch_micros(ts: Column) -> Column:
    """Convert a date or naive timestamp to epoch microseconds. ``unix_micros`` would use the session time zone."""
    return micros_between(timestamp("1970-01-01"), ts)


def season(ts: Column | str) -> Column:
    """Return the meteorological season, from 1 (December to February) to 4 (September to November)."""
    return (month(ts) % 12 / 3).cast("int") + 1


def calendar_name(index: Column, names: Sequence[str], first: int = 1) -> Column:
    """Look up the name for a calendar index, where ``first`` is the index of the first name."""
    return get(split(lit(",".join(names)), ","), index - first)


def cycle_angle(value: Column, period: int) -> Column:
    """Convert ``value`` to an angle in radians for cyclical encoding with the given ``period``."""
    return value * (2 * math.pi) / period
