"""Time arithmetic on zone-less timestamps, exact to the microsecond.

All helpers are plain column expressions, so they run inside whole-stage codegen and do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` column (long).

    Built from the value's own fields (day number, hour, minute, seconds with fraction).
    ``timestamp_diff`` would pass through the session time zone and shift values that
    fall in a daylight-saving gap.
    """
    t = _col(ts)
    return (F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
            + F.hour(t).cast("long") * F.lit(3_600_000_000)
            + F.minute(t).cast("long") * F.lit(60_000_000)
            + (F.date_part(F.lit("SECOND"), t) * F.lit(MICROS_PER_SECOND)).cast("long"))


def epoch_seconds(ts: Column | str) -> Column:
    """Floored epoch second of a ``timestamp_ntz`` column (long); exact before 1970 too."""
    m = epoch_micros(ts)
    # m - pmod(m, 10^6) is an exact multiple of 10^6, so the division is exact.
    return ((m - F.pmod(m, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("long")


def ntz_from_micros(micros: Column) -> Column:
    """``timestamp_ntz`` from epoch microseconds."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def ntz_from_seconds(seconds: Column) -> Column:
    """``timestamp_ntz`` from epoch seconds."""
    return ntz_from_micros(seconds * F.lit(MICROS_PER_SECOND))


def add_micros(ts: Column | str, micros: Column) -> Column:
    """``ts`` plus a whole number of microseconds."""
    return F.timestamp_add("MICROSECOND", micros, _col(ts))


def event_time(ts: Column | str) -> Column:
    """Instant (``timestamp``) with the same epoch microseconds as a zone-less value.

    Watermarks need an instant type; this conversion ignores the session time zone.
    """
    return F.timestamp_micros(epoch_micros(ts))


def ntz_from_instant(ts: Column | str) -> Column:
    """Zone-less timestamp with the same epoch microseconds as an instant."""
    return ntz_from_micros(F.unix_micros(_col(ts)))
