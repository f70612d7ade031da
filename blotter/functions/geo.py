"""Great-circle distance and map-grid helpers on latitude/longitude degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._util import col

# Earth radius in kilometres used for every distance the jobs report.
EARTH_RADIUS_KM = 6373.0


def haversine_term(
    rlat1: Column, rlon1: Column, cos1: Column, rlat2: Column, rlon2: Column, cos2: Column
) -> Column:
    """h = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2) from radians and latitude cosines."""
    return F.pow(F.sin((rlat2 - rlat1) / 2), 2) + cos1 * cos2 * F.pow(F.sin((rlon2 - rlon1) / 2), 2)


def distance_from_term(h: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """d = 2R · atan2(√h, √(1−h)), with h clamped to [0, 1] against rounding; NULL stays NULL."""
    h = F.when(h > 1, F.lit(1.0)).when(h < 0, F.lit(0.0)).otherwise(h)
    return F.lit(radius) * (2 * F.atan2(F.sqrt(h), F.sqrt(1 - h)))


def haversine_km(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km between two points given in degrees.

    h = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2) and d = 2R · atan2(√h, √(1−h)).
    h is clamped to [0, 1] against rounding; a NULL coordinate gives NULL.
    """
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    l1, l2 = F.radians(col(lon1)), F.radians(col(lon2))
    return distance_from_term(haversine_term(p1, l1, F.cos(p1), p2, l2, F.cos(p2)), radius)


def is_located(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """Both coordinates present and non-zero (0 marks a report with no position)."""
    la, lo = col(lat), col(lon)
    return F.coalesce(
        la.isNotNull() & lo.isNotNull() & (la != 0) & (lo != 0), F.lit(False)
    )


def grid_cell(c: Column | str, cells_per_degree: int = 100) -> Column:
    """Integer index of the grid cell along one axis: floor(degrees × cells)."""
    return F.floor(col(c) * cells_per_degree).try_cast("int")
