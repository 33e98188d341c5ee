"""Wall-clock time handling for logs, independent of the session time zone.

Log times are wall-clock readings with the zone ignored, held as
``timestamp_ntz``.  Several built-ins (``date_format``, ``date_trunc``,
``timestamp_diff``) pass such values through the session zone, which moves
readings that fall in a daylight-saving gap.  The helpers here work on the
text form and on seconds counted as if the wall clock were UTC, so they give
the same answer in every session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the time token in access logs, e.g. 16/Sep/2014:13:42:55.
LOG_TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss"

EPOCH_NTZ = "1970-01-01 00:00:00"


def _epoch() -> Column:
    return F.lit(EPOCH_NTZ).cast("timestamp_ntz")


def from_seconds(secs: Column) -> Column:
    """The wall-clock ``timestamp_ntz`` that many seconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", secs, _epoch())


def parse_wall_clock(text: Column, fmt: str) -> Column:
    """Parse text in ``fmt`` as a wall-clock ``timestamp_ntz``; unreadable or impossible gives null."""
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))
    return from_seconds(F.unix_seconds(instant))


def parse_log_time(c: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a ``d/MMM/yyyy:HH:mm:ss`` text.

    The zone written in the log is ignored.  Impossible dates (30 Feb) and
    unreadable text give null.
    """
    return parse_wall_clock(c, LOG_TIME_FORMAT)


def seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a wall-clock ``timestamp_ntz`` (no zone applied)."""
    return F.unix_seconds(F.try_to_timestamp(F.concat(ts.cast("string"), F.lit(" +0000")),
                                             F.lit("yyyy-MM-dd HH:mm:ss Z")))


def hour_start(ts: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` truncated to its hour."""
    return from_seconds(F.floor(seconds(ts) / 3600) * 3600)


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` (wall clock, truncated toward zero)."""
    diff = seconds(end) - seconds(start)
    return (F.signum(diff) * F.floor(F.abs(diff) / 3600)).cast("bigint")


def hour_key(ts: Column) -> Column:
    """``yyyyMMddHH`` text of a wall-clock timestamp."""
    return F.translate(F.substr(ts.cast("string"), F.lit(1), F.lit(13)), "- ", "")


def day_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` text of a wall-clock timestamp."""
    return F.substr(ts.cast("string"), F.lit(1), F.lit(10))
