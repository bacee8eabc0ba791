"""Time differences of wall-clock (TIMESTAMP_NTZ) values that never depend on a time zone.

Subtracting two TIMESTAMP_NTZ values gives a day-time interval; its fields are summed into
microseconds. ``timestamp_diff`` instead converts both values through the session time
zone, which moves a wall-clock time that falls into a daylight-saving gap by an hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    iv = _col(end) - _col(start)

    def field(name: str) -> Column:
        return F.extract(F.lit(name), iv).cast("bigint")

    whole_minutes = (field("DAY") * 24 + field("HOUR")) * 60 + field("MINUTE")
    seconds = (F.extract(F.lit("SECOND"), iv) * F.lit(1_000_000)).cast("bigint")
    return whole_minutes * F.lit(60_000_000) + seconds


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock value, read as if it were UTC."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def from_epoch_micros(micros: Column | str) -> Column:
    """The wall-clock value ``micros`` microseconds after 1970-01-01 00:00:00 (inverse of epoch_micros)."""
    m = _col(micros)
    days = F.floor(m / F.lit(86_400_000_000)).cast("int")
    rest = (m - days.cast("bigint") * F.lit(86_400_000_000)).cast("decimal(20,0)") / F.lit(1_000_000)
    interval = F.make_dt_interval(days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + interval
