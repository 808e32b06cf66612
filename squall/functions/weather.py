"""Column builders that decode packed weather report cells.

A packed cell holds comma-separated subfields, for example ``+0056,1`` for
temperature or ``270,1,N,0046,1`` for wind. Every decoder is a plain Column
expression, so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers of the packed fields, as decoded numbers.
TEMPERATURE_MISSING = 9999.0
WIND_SPEED_MISSING = 9999.0
VISIBILITY_MISSING = 999999.0
CEILING_UNLIMITED = 99999.0
PRECIP_MISSING = 9999.0

# Ceiling reported instead of the unlimited marker, in metres.
CEILING_UNLIMITED_AS_M = 30000.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def packed_text(c: Column | str, i: int) -> Column:
    """Subfield ``i`` (from 0) of a comma-packed cell as text; null if absent."""
    return F.get(F.split(_c(c), ","), i)


_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def finite_number(text: Column) -> Column:
    """Text as a double; null unless it is a finite number in plain decimal notation."""
    x = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(x) < float("inf")), x)


def packed_field(c: Column | str, i: int) -> Column:
    """Subfield ``i`` of a packed cell as a number, null if absent or not numeric."""
    return finite_number(packed_text(c, i))


def temperature(tmp: Column | str) -> Column:
    """Degrees Celsius from TMP tenths; null above 100 (the +9999 marker)."""
    x = packed_field(tmp, 0) / 10.0
    return F.when(x <= 100.0, x)


def dew_point(dew: Column | str) -> Column:
    """Dew point in degrees Celsius from DEW tenths; null above 100."""
    return temperature(dew)


def wind_speed(wnd: Column | str) -> Column:
    """Wind speed in m/s from the fourth WND subfield in tenths; null above 100."""
    x = packed_field(wnd, 3) / 10.0
    return F.when(x <= 100.0, x)


def visibility(vis: Column | str) -> Column:
    """Visibility in metres; null above 100000 (the 999999 marker)."""
    x = packed_field(vis, 0)
    return F.when(x <= 100000.0, x)


def ceiling(cig: Column | str) -> Column:
    """Ceiling height in metres; the unlimited marker 99999 becomes 30000."""
    x = packed_field(cig, 0)
    return F.when(x == CEILING_UNLIMITED, F.lit(CEILING_UNLIMITED_AS_M)).otherwise(x)


def precipitation(aa1: Column | str, marker_as_missing: bool = False) -> Column:
    """Precipitation depth in mm from the second AA1 subfield in tenths.

    Null or above 1000 becomes 0. The missing marker 9999 scales to 999.9 and
    passes that test; with ``marker_as_missing`` it becomes null instead.
    """
    raw = packed_field(aa1, 1)
    x = raw / 10.0
    value = F.when(x <= 1000.0, x).otherwise(F.lit(0.0))
    if marker_as_missing:
        return F.when(raw == PRECIP_MISSING, F.lit(None).cast("double")).otherwise(value)
    return value


def weather_code(aw1: Column | str) -> Column:
    """Present-weather code, the first AW1 subfield."""
    return packed_field(aw1, 0)


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def weather_flags(aw1: Column | str) -> dict[str, Column]:
    """0/1 fog, rain, snow and thunder flags from the present-weather code.

    Fog 10-49; rain 50-69 and 80-84; snow 70-79 and 85-89; thunder 90 and up.
    Bounds are inclusive; a missing or unparseable code sets no flag.
    """
    code = weather_code(aw1)
    return {
        "is_fog": _flag(code.between(10, 49)),
        "is_rain": _flag(code.between(50, 69) | code.between(80, 84)),
        "is_snow": _flag(code.between(70, 79) | code.between(85, 89)),
        "is_thunder": _flag(code >= 90),
    }


def decoded_measures(marker_as_missing: bool = False) -> dict[str, Column]:
    """All ten measures from the packed columns TMP, DEW, WND, VIS, CIG, AA1, AW1."""
    out = {
        "temp_c": temperature("TMP"),
        "dew_point_c": dew_point("DEW"),
        "wind_speed_ms": wind_speed("WND"),
        "visibility_m": visibility("VIS"),
        "ceiling_m": ceiling("CIG"),
        "precip_depth_mm": precipitation("AA1", marker_as_missing),
    }
    out.update(weather_flags("AW1"))
    return out


# Which subfield each packed column is decoded from, and its missing marker
# (None where the field has none).
FIELD_SUBFIELDS = {
    "TMP": (0, TEMPERATURE_MISSING),
    "DEW": (0, TEMPERATURE_MISSING),
    "WND": (3, WIND_SPEED_MISSING),
    "VIS": (0, VISIBILITY_MISSING),
    "CIG": (0, CEILING_UNLIMITED),
    "AA1": (1, PRECIP_MISSING),
    "AW1": (0, None),
}


def is_sentinel(field: str) -> Column:
    """True when the decoded subfield of ``field`` is its missing marker."""
    sub, marker = FIELD_SUBFIELDS[field]
    if marker is None:
        return F.lit(False)
    x = packed_field(field, sub)
    if field in ("TMP", "DEW"):
        x = F.abs(x)
    return F.coalesce(x == marker, F.lit(False))


def is_unparsed(field: str) -> Column:
    """True for a non-null cell whose needed subfield is absent or not numeric."""
    sub, _ = FIELD_SUBFIELDS[field]
    return F.col(field).isNotNull() & packed_field(field, sub).isNull()
