"""Zone-free time parsing and truncation.

All timestamps here are TIMESTAMP_NTZ, built as a DATE plus a day-time
interval, so the result never depends on the session time zone; malformed
or impossible text yields null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_SECONDS = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$"
_ISO_FRACTION = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
_US_DATE_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _at(day: Column, hours: Column, minutes: Column, seconds: Column) -> Column:
    """A DATE plus a time of day as TIMESTAMP_NTZ (no zone is involved)."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours, minutes, seconds)


def parse_report_time(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text to TIMESTAMP_NTZ; null if it does not parse."""
    text = _c(c)
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    h, m, sec = _int(text, 12, 2), _int(text, 15, 2), _int(text, 18, 2)
    ok = text.rlike(_ISO_SECONDS) & day.isNotNull() & (h <= 23) & (m <= 59) & (sec <= 59)
    return F.when(ok, _at(day, h, m, sec.cast("decimal(8,6)")))


def parse_iso_time(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds; null if it does not parse.

    Digits beyond the microsecond are dropped.
    """
    text = _c(c)
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    h, m = _int(text, 12, 2), _int(text, 15, 2)
    sec = F.substring(text, 18, 9).try_cast("decimal(8,6)")
    ok = text.rlike(_ISO_FRACTION) & day.isNotNull() & (h <= 23) & (m <= 59) & (sec < 60)
    return F.when(ok, _at(day, h, m, sec))


def floor_hour(ts: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, independent of the session zone."""
    t = _c(ts)
    return _at(F.to_date(t), F.hour(t), F.lit(0), F.lit(0).cast("decimal(8,6)"))


def parse_flight_date(c: Column | str) -> Column:
    """Flight date text as DATE.

    Accepts ``yyyy-MM-dd`` and ``M/d/yyyy h:mm:ss a`` (the time part is ignored);
    impossible dates and any other text give null.
    """
    text = _c(c)
    iso = F.try_to_date(text, "yyyy-MM-dd")
    us = F.try_to_date(F.substring_index(text, " ", 1), "M/d/yyyy")
    return F.coalesce(
        F.when(text.rlike(_ISO_DATE), iso), F.when(text.rlike(_US_DATE_TIME), us)
    )


def hhmm_valid(hhmm: Column | str) -> Column:
    """True when an HHMM time is 2400 or has hour 0-23 and minute 0-59; null is not valid."""
    t = _c(hhmm)
    ok = (t == 2400) | (t.between(0, 2359) & (t % 100 <= 59))
    return F.coalesce(ok, F.lit(False))


def scheduled_departure(date: Column, hhmm: Column | str) -> Column:
    """Departure TIMESTAMP_NTZ from a DATE and an HHMM time.

    2400 means 23:59 of the same date. A null date or an invalid time gives null.
    """
    t = _c(hhmm)
    hour = F.when(t == 2400, F.lit(23)).otherwise(F.floor(t / 100)).cast("int")
    minute = F.when(t == 2400, F.lit(59)).otherwise(t % 100).cast("int")
    return F.when(
        date.isNotNull() & hhmm_valid(t),
        _at(date, hour, minute, F.lit(0).cast("decimal(8,6)")),
    )


def day_of_week(ts: Column | str) -> Column:
    """Weekday counting from Monday 0 to Sunday 6."""
    return F.weekday(_c(ts))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    t = _c(ts)
    return {"hour": F.hour(t), "month": F.month(t), "day_of_week": day_of_week(t)}


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ wall-clock time, zone-free."""
    t = _c(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
