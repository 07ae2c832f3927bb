"""Time functions over zone-less timestamps that hold UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def reference_time(date, hour) -> Column:
    """Run start from a YYYYMMDD integer date and an hour; minutes are zero."""
    d = _c(date)
    return F.make_timestamp_ntz(
        (d / 10000).cast("int"), ((d / 100).cast("int") % 100), d % 100, _c(hour), F.lit(0), F.lit(0)
    )


def valid_time(start, lead_hours) -> Column:
    """Run start plus lead hours."""
    return F.timestamp_add("HOUR", _c(lead_hours), _c(start))


def zone_or_utc(zone) -> Column:
    """The zone when the JVM knows it, else 'UTC'. Null, empty and unknown names all
    fall back, so later conversions can never raise on a bad zone."""
    known = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), _c(zone))
    return F.when(known.isNotNull(), _c(zone)).otherwise(F.lit("UTC"))


def local_time(ts_utc, zone) -> Column:
    """Wall-clock time in `zone` (daylight saving applied) of a UTC instant."""
    return F.convert_timezone(F.lit("UTC"), zone_or_utc(zone), _c(ts_utc))


def local_time_known(ts_utc, zone) -> Column:
    """Like `local_time` for a zone already checked with `zone_or_utc`; skips the
    check, which matters on columns with many rows per zone."""
    return F.convert_timezone(F.lit("UTC"), _c(zone), _c(ts_utc))


def utc_offset_hours(zone, now) -> Column:
    """The zone's offset from UTC at `now`, in whole hours truncated toward zero."""
    now_c = _c(now)
    seconds = F.timestamp_diff("SECOND", now_c, local_time(now_c, zone))
    return (seconds / 3600).cast("int")


def utc_offset_label(zone, now) -> Column:
    """'UTC+2', 'UTC-3', 'UTC+0': the signed whole-hour offset of the zone at `now`."""
    return F.format_string("UTC%+d", utc_offset_hours(zone, now))
