"""Strict parsing of the log time formats into zone-free timestamps.

Every parser validates the exact digit layout first and builds the value
with ``try_make_timestamp_ntz``: an impossible date or time gives NULL, and
the session time zone never shifts a local wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HMS = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# yyyyMMdd, HH:mm:ss, yyyyMMddHHmmss and yyyy-MM-dd HH:mm:ss
DATE8 = r"^[0-9]{8}\z"
TIME_HMS = "^" + _HMS + r"\z"
PACKED14 = r"^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
DATETIME_DASHED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} " + _HMS + r"\z"

FARTHEST_DAY = 100_000_000  # days from 1970, beyond every year that yyyyMMdd can hold


def _num(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).try_cast("int")


def _ntz(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    return F.try_make_timestamp_ntz(y, mo, d, h, mi, s)


def date_time_ts(date8: Column, hms: Column) -> Column:
    """``yyyyMMdd`` plus ``HH:mm:ss`` as timestamp_ntz, NULL when invalid."""
    ok = date8.rlike(DATE8) & hms.rlike(TIME_HMS)
    ts = _ntz(_num(date8, 1, 4), _num(date8, 5, 2), _num(date8, 7, 2),
              _num(hms, 1, 2), _num(hms, 4, 2), _num(hms, 7, 2))
    return F.when(ok, ts)


def packed_ts(packed: Column) -> Column:
    """``yyyyMMddHHmmss`` (exactly 14 digits) as timestamp_ntz, NULL when invalid."""
    ts = _ntz(_num(packed, 1, 4), _num(packed, 5, 2), _num(packed, 7, 2),
              _num(packed, 9, 2), _num(packed, 11, 2), _num(packed, 13, 2))
    return F.when(packed.rlike(PACKED14), ts)


def dashed_ts(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as timestamp_ntz, NULL when invalid."""
    ts = _ntz(_num(text, 1, 4), _num(text, 6, 2), _num(text, 9, 2),
              _num(text, 12, 2), _num(text, 15, 2), _num(text, 18, 2))
    return F.when(text.rlike(DATETIME_DASHED), ts)


def date8(text: Column) -> Column:
    """``yyyyMMdd`` as a date, NULL when invalid."""
    ts = _ntz(_num(text, 1, 4), _num(text, 5, 2), _num(text, 7, 2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(DATE8), F.to_date(ts))


def epoch_seconds(ts_ntz: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-free timestamp (no zone shift)."""
    return (F.unix_date(F.to_date(ts_ntz)).cast("long") * 86400
            + F.hour(ts_ntz) * 3600 + F.minute(ts_ntz) * 60
            + F.second(ts_ntz))


def epoch_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-free timestamp."""
    # Whole seconds plus the sub-second part taken from the microsecond field.
    frac = F.date_format(ts_ntz, "SSSSSS").cast("long")
    return epoch_seconds(ts_ntz) * 1_000_000 + frac


def from_epoch_seconds(seconds: Column) -> Column:
    """Zone-free timestamp of seconds since 1970-01-01 00:00:00."""
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")))


def day_number(epoch_ms: Column, utc_offset_hours: int) -> Column:
    """Integer ``yyyyMMdd`` of epoch milliseconds at a fixed UTC offset.

    NULL for days that no such integer can hold.
    """
    local_seconds = F.floor(epoch_ms / 1000).cast("long") + utc_offset_hours * 3600
    days = F.floor(local_seconds / 86400)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.when(F.abs(days) < FARTHEST_DAY, days).cast("int"))
    return (F.year(day).cast("long") * 10000 + F.month(day) * 100 + F.dayofmonth(day)).try_cast("int")


def truncate_hour(ts_ntz: Column) -> Column:
    """Zone-free timestamp truncated to the hour.

    ``date_trunc`` returns a zoned timestamp and would shift local times that
    fall into a daylight-saving gap of the session zone, so the hour is
    rebuilt from its fields instead.
    """
    return F.make_timestamp_ntz(F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz),
                                F.hour(ts_ntz), F.lit(0), F.lit(0))


def as_instant(ts_ntz: Column) -> Column:
    """A zone-free timestamp as a ``timestamp`` instant with the same epoch
    value (needed for watermarks), independent of the session zone."""
    return F.timestamp_micros(epoch_micros(ts_ntz))


def instant_to_local(ts: Column) -> Column:
    """Inverse of :func:`as_instant`."""
    micros = F.unix_micros(ts)
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (micros / F.lit(1_000_000)).cast("decimal(18,6)")))
