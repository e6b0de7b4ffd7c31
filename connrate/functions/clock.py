"""Date and time expressions for on-time reports.

Reports use local times without a time zone, so times are represented as whole minutes since
midnight on the flight date. Every day has 1,440 minutes, regardless of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
MINUTES_PER_HALF_DAY = 720

# Matches the report date format, M/d/yyyy h:mm:ss a, e.g. "1/5/2024 12:00:00 AM".
_DATE_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
    r" (?:0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]\z"
)


def parse_flight_date(column: str = "fl_date") -> Column:
    """Parse a report's date string to a date, or null if it is not a valid date and time."""
    iso_text = F.regexp_replace(column, _DATE_PATTERN, "$3-$1-$2")
    return F.when(F.col(column).rlike(_DATE_PATTERN), iso_text.try_cast("date"))


def hhmm_to_minutes(column: str) -> Column:
    """Convert an hhmm number to minutes since midnight (2400 becomes 1440), or null if invalid."""
    return F.expr(
        f"CASE WHEN {column} >= 0 AND {column} <= 2400 AND {column} % 100 < 60"
        f" THEN int({column} div 100) * 60 + {column} % 100 END"
    )


def lands_next_day(
    departure: str = "crs_dep_time", arrival: str = "crs_arr_time"
) -> Column:
    """Flag overnight flights, where arrival hhmm is less than departure hhmm. False on nulls."""
    return F.expr(f"coalesce({arrival} < {departure}, false)")


def arrival_minutes(
    departure: str = "crs_dep_time", arrival: str = "crs_arr_time"
) -> Column:
    """Return the scheduled arrival in minutes since the start of the flight date."""
    day_offset = F.when(lands_next_day(departure, arrival), MINUTES_PER_DAY).otherwise(
        0
    )
    return hhmm_to_minutes(arrival) + day_offset


def timestamp_at(minutes: str, day: str = "flight_date") -> Column:
    """Add the SQL expression ``minutes`` to the start of ``day``, returning a ``timestamp_ntz``."""
    return F.expr(
        f"CAST({day} AS timestamp_ntz) + INTERVAL 1 SECOND * bigint(60 * ({minutes}))"
    )


def hour_of_day(minutes: str) -> Column:
    """Convert minutes since midnight to the hour of day (0 to 23)."""
    return F.expr(f"int(pmod({minutes}, {MINUTES_PER_DAY}) div 60)")


def wrap_clock_difference(minutes: str) -> Column:
    """Wrap a time-of-day difference to the range -720 to 719 minutes."""
    return F.expr(
        f"pmod(int({minutes}) + {MINUTES_PER_HALF_DAY}, {MINUTES_PER_DAY}) - {MINUTES_PER_HALF_DAY}"
    )


def flight_month() -> Column:
    """Truncate the flight date to the first day of its month."""
    return F.expr("trunc(flight_date, 'month') AS flight_month")


def travel_month() -> Column:
    """Return the month number (1 to 12) of the flight date."""
    return F.expr("month(flight_date) AS travel_month")
