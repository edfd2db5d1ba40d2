"""Zone-free time helpers for ``timestamp_ntz`` wall-clock values.

``date_trunc`` on a ``timestamp_ntz`` goes through the session time zone and
can move values that fall into a daylight-saving gap; these helpers rebuild
the truncated value from its wall-clock fields instead, so results do not
depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST_MILLIS = 253_402_300_799_999


def minute_of(ts: Column) -> Column:
    """A ``timestamp_ntz`` truncated to the minute, independent of the session zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0))


def utc_hour_of_millis(millis: Column) -> Column:
    """Epoch milliseconds as the UTC wall-clock hour, a ``timestamp_ntz``; null beyond the year 9999."""
    return F.timestamp_add("HOUR", F.when(millis <= LAST_MILLIS, F.floor(millis / F.lit(3_600_000))),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
