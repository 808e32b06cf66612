"""Identifier and code builders: station ids, airport codes, file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def padded_wban(wban: Column | str) -> Column:
    """WBAN left-padded with zeros to five characters; longer values are never cut."""
    w = _c(wban)
    return F.when(F.length(w) >= 5, w).otherwise(F.lpad(w, 5, "0"))


def station_id(usaf: Column | str, wban: Column | str) -> Column:
    """Combined station identifier: USAF followed by the padded WBAN."""
    return F.concat(_c(usaf), padded_wban(wban))


def icao_to_iata(icao: Column | str) -> Column:
    """Three-letter code from an ICAO code: one leading 'K' removed, others unchanged."""
    return F.regexp_replace(_c(icao), "^K", "")


def airport_from_file_name(file_name: Column | str) -> Column:
    """Airport of a weather file: its name up to the first '_' (the whole name if none)."""
    return F.substring_index(_c(file_name), "_", 1)


def source_path(year: Column | str, station: Column | str) -> Column:
    """Archive path of a station-year file: ``<year>/<station_id>.csv``."""
    return F.format_string("%d/%s.csv", _c(year), _c(station))


def target_file(icao: Column | str, year: Column | str) -> Column:
    """Local name of a downloaded station-year file: ``<icao>_<year>.csv``."""
    return F.format_string("%s_%d.csv", _c(icao), _c(year))


def archive_month(file_name: Column | str) -> Column:
    """First day of the month an on-time archive covers, from ``T_ONTIME_REPORTING_<yyyy>_<m>.zip``."""
    name = _c(file_name)
    pattern = r"T_ONTIME_REPORTING_(\d{4})_(\d{1,2})\.zip$"
    year = F.regexp_extract(name, pattern, 1).try_cast("int")
    month = F.regexp_extract(name, pattern, 2).try_cast("int")
    ts = F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.when(name.rlike(pattern), ts).cast("date")
