"""Column expressions.  All run inside the JVM and whole-stage code generation."""

from blotter.functions.codes import code_to_int, digits_to_int, has_prefix, is_firearm
from blotter.functions.dates import (
    DATE_FORMAT,
    parse_date,
    parse_timestamp,
    with_calendar,
)
from blotter.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km, is_located
from blotter.functions.labels import (
    age_band,
    day_segment,
    descent_group,
    has_victim,
    in_time_range,
)

__all__ = [
    "DATE_FORMAT",
    "EARTH_RADIUS_KM",
    "age_band",
    "code_to_int",
    "day_segment",
    "descent_group",
    "digits_to_int",
    "grid_cell",
    "has_prefix",
    "has_victim",
    "haversine_km",
    "in_time_range",
    "is_firearm",
    "is_located",
    "parse_date",
    "parse_timestamp",
    "with_calendar",
]
