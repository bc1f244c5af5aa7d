"""Column expressions that turn the published strings into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation. Callers choose whether a value that does not parse fails the query
(`strict=True`, an ANSI cast) or becomes NULL (`try_cast`); the quarantine check in
`wardcast.operators.cleaning.validate_raw_deals` lists such values beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast import presets


def _as_long(c: Column, strict: bool) -> Column:
    return c.cast("long") if strict else c.try_cast("long")


def to_long(c: Column | str, strict: bool = True) -> Column:
    """Integer of a digit string; NULL stays NULL, bad text fails when strict."""
    return _as_long(F.col(c) if isinstance(c, str) else c, strict)


def top_coded_to_null(c: Column | str, sentinel: str = presets.AREA_TOP_CODE, strict: bool = True):
    """(value, flag): the top-code becomes NULL with flag 1, anything else is cast with flag 0."""
    c = F.col(c) if isinstance(c, str) else c
    value = _as_long(F.nullif(c, F.lit(sentinel)), strict)
    flag = F.when(c == F.lit(sentinel), 1).otherwise(0).cast("int")
    return value, flag


def parse_building_year(c: Column | str, pre_war: str = presets.PRE_WAR, strict: bool = True):
    """(year, flag): the pre-war label is NULL with flag 1, else the first four characters as a year."""
    c = F.col(c) if isinstance(c, str) else c
    value = _as_long(F.substring(F.nullif(c, F.lit(pre_war)), 1, 4), strict)
    flag = F.when(c == F.lit(pre_war), 1).otherwise(0).cast("int")
    return value, flag


def parse_range_minutes(
    c: Column | str,
    ranges: dict[str, int] = presets.TIME_RANGES,
    open_range: str = presets.TIME_OPEN_RANGE,
    mark: str = presets.RANGE_MARK,
    strict: bool = True,
):
    """(minutes, range_flag, open_flag) of a walking time given as minutes or as a range."""
    c = F.col(c) if isinstance(c, str) else c
    minutes = None
    for text, value in ranges.items():
        cond = c == F.lit(text)
        minutes = F.when(cond, F.lit(value).cast("long")) if minutes is None else minutes.when(cond, F.lit(value).cast("long"))
    minutes = minutes.otherwise(_as_long(c, strict))
    range_flag = F.when(c.contains(mark), 1).otherwise(0).cast("int")
    open_flag = F.when(c == F.lit(open_range), 1).otherwise(0).cast("int")
    return minutes, range_flag, open_flag


def parse_period_year(c: Column | str, strict: bool = True) -> Column:
    """Year of `2014年第2四半期`: its first four characters."""
    c = F.col(c) if isinstance(c, str) else c
    return _as_long(F.substring(c, 1, 4), strict)


def parse_period_quarter(c: Column | str) -> Column:
    """Quarter of `2014年第2四半期`: character 7 when it is 2, 3 or 4, otherwise 1 (NULL included)."""
    c = F.col(c) if isinstance(c, str) else c
    q = F.substring(c, 7, 1)
    return F.when(q.isin("2", "3", "4"), q.cast("long")).otherwise(F.lit(1).cast("long"))


def ward_from_address(c: Column | str, start: int = 7, marker: str = "区") -> Column:
    """Ward of an address: from character `start` up to and including the first marker at or after it."""
    c = F.col(c) if isinstance(c, str) else c
    tail = F.substring(c, start, 1 << 30)
    pos = F.instr(tail, marker)
    return F.when(pos > 0, F.substring(tail, 1, pos)).otherwise(F.lit(None).cast("string"))


def quarter_start(year: Column | str, quarter: Column | str) -> Column:
    """First day of a quarter."""
    year = F.col(year) if isinstance(year, str) else year
    quarter = F.col(quarter) if isinstance(quarter, str) else quarter
    return F.make_date(year.cast("int"), (quarter * 3 - 2).cast("int"), F.lit(1))


def haversine_km(lat1, lng1, lat2, lng2, radius: float = presets.EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points in degrees; NULL when any input is NULL."""
    cols = [F.col(x) if isinstance(x, str) else (x if isinstance(x, Column) else F.lit(float(x))) for x in (lat1, lng1, lat2, lng2)]
    p1, l1, p2, l2 = (F.radians(x) for x in cols)
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    # `least` skips NULLs, so guard the NULL case explicitly.
    capped = F.when(a.isNull(), F.lit(None).cast("double")).otherwise(F.least(a, F.lit(1.0)))
    return F.lit(2.0 * radius) * F.asin(F.sqrt(capped))


def safe_divide(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den.cast("double"))
