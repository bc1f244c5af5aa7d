"""Column expressions: parsers for the published strings, dates and distances."""

from wardcast.functions.parsing import (
    haversine_km,
    parse_building_year,
    parse_period_quarter,
    parse_period_year,
    parse_range_minutes,
    quarter_start,
    top_coded_to_null,
    ward_from_address,
)

__all__ = [
    "haversine_km",
    "parse_building_year",
    "parse_period_quarter",
    "parse_period_year",
    "parse_range_minutes",
    "quarter_start",
    "top_coded_to_null",
    "ward_from_address",
]
