"""Nearest-site search: for each point, the site or sites at the least distance.

Two exact plans, chosen by the number of sites:

* Few sites (police stations): the site list is computed once as a scalar
  subquery and shipped with the tasks; every point measures all sites with
  higher-order array functions.  The point table is never shuffled.
* Many sites (geocoded map points): points and sites are bucketed on a
  grid.  A first pass over the 3 x 3 block of cells around each point gives
  an upper bound on its nearest distance; a second pass visits every cell
  that the bound's box touches, so no nearer site is missed.  Points with no
  site in their block retry on a grid of four-times-wider cells.  Work per
  point stays proportional to the sites near it.

Both keep every site tied at the least distance.  Distinct points are
searched once and joined back, so a location repeated in a third of all rows
costs one search.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import (
    EARTH_RADIUS_KM,
    distance_from_term,
    haversine_km,
    haversine_term,
)
from blotter.operators.joins import fits_broadcast, lookup
from blotter.sources.workspace import shared_root

log = logging.getLogger(__name__)

# Up to this many sites are measured from every point directly.
DIRECT_SITE_LIMIT = 256

# Up to this many sites fit in a list that is shipped with the tasks.
LISTED_SITE_LIMIT = 100_000

# Grid cell edge, in degrees, for the bucketed search.
CELL_DEGREES = 0.01

_PLAT, _PLON = "_p_lat", "_p_lon"


def _site_struct(
    sites: DataFrame, lat: str, lon: str, keep: Sequence[str], positioned_only: bool = True
) -> DataFrame:
    """Sites as structs of the kept columns and their trigonometric terms."""
    rlat, rlon = F.radians(F.col(lat)), F.radians(F.col(lon))
    fields = [F.col(c).alias(c) for c in keep]
    if positioned_only:
        sites = sites.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    return sites.select(
        F.struct(
            *fields,
            F.col(lat).alias(_PLAT),
            F.col(lon).alias(_PLON),
            rlat.alias("_rlat"),
            rlon.alias("_rlon"),
            F.cos(rlat).alias("_cos"),
        ).alias("s")
    )


def _measure_listed(
    listed_col: str, keep: Sequence[str], lat: str, lon: str, dist_col: str
) -> Column:
    """Distances from the row's point to every listed site, each computed once.

    The first pass computes each site's haversine term h; the second turns
    h into a distance.  Lambdas are evaluated without common-subexpression
    elimination, so splitting keeps h from being recomputed.
    """
    rlat, rlon = F.radians(F.col(lat)), F.radians(F.col(lon))
    cos_lat = F.cos(rlat)
    terms = F.transform(
        listed_col,
        lambda s: F.struct(
            *[s[c].alias(c) for c in keep],
            haversine_term(rlat, rlon, cos_lat, s["_rlat"], s["_rlon"], s["_cos"]).alias("_h"),
        ),
    )
    return F.transform(
        terms,
        lambda t: F.struct(*[t[c].alias(c) for c in keep], distance_from_term(t["_h"]).alias(dist_col)),
    )


def pair_with_sites(
    points: DataFrame,
    sites: DataFrame,
    site_lat: str,
    site_lon: str,
    keep: Sequence[str],
    lat: str = "lat",
    lon: str = "lon",
    dist_col: str = "distance_km",
    max_sites: int = LISTED_SITE_LIMIT,
) -> DataFrame:
    """Every point paired with every site, with the distance between them.

    Sites with a NULL coordinate are paired too (distance NULL).  The site
    table must be small: its size is checked against ``max_sites``.
    """
    _require_small(sites, max_sites)
    arr = _site_struct(sites, site_lat, site_lon, keep, positioned_only=False)
    listed = points.withColumn("_sites", arr.select(F.collect_list("s")).scalar())
    measured = _measure_listed("_sites", keep, lat, lon, dist_col)
    return listed.select(*points.columns, F.inline(measured))


def _require_small(sites: DataFrame, max_sites: int) -> None:
    if not fits_broadcast(sites, max_sites):
        raise ValueError(
            f"site table has more than {max_sites} rows; use nearest_sites for large site tables"
        )


def nearest_site_table(
    points: DataFrame,
    sites: DataFrame,
    site_lat: str,
    site_lon: str,
    keep: Sequence[str],
    lat: str = "lat",
    lon: str = "lon",
    dist_col: str = "distance_km",
    max_direct_sites: int = DIRECT_SITE_LIMIT,
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """One row per distinct positioned point of ``points`` and each site at its least distance.

    Columns ``lat, lon, keep..., dist_col``.  The distinct points and the
    result are checkpointed (both are bounded by the number of distinct
    points, not rows), so later joins and reuse do not repeat the search.
    """
    shared_root(points.sparkSession)
    distinct_points = (
        points.select(F.col(lat).alias(_PLAT), F.col(lon).alias(_PLON))
        .where(F.col(_PLAT).isNotNull() & F.col(_PLON).isNotNull())
        .distinct()
        .checkpoint()
    )
    if fits_broadcast(sites, max_direct_sites):
        found = _nearest_direct(
            distinct_points, sites, site_lat, site_lon, keep, _PLAT, _PLON, dist_col, max_direct_sites
        )
    else:
        found = _nearest_by_grid(
            distinct_points, sites, site_lat, site_lon, keep, dist_col, cell_degrees
        )
    return found.withColumnsRenamed({_PLAT: lat, _PLON: lon}).checkpoint()


def nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    site_lat: str,
    site_lon: str,
    keep: Sequence[str],
    lat: str = "lat",
    lon: str = "lon",
    dist_col: str = "distance_km",
    max_direct_sites: int = DIRECT_SITE_LIMIT,
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """Each point row with its nearest site(s) among sites with a position.

    Returns the columns of ``points`` plus ``keep`` and ``dist_col``; one row
    per (point row, site at the least distance).  Rows whose own position
    is NULL, and all rows when there are no sites, give no row.  Small site
    tables are measured from every row where it is read; large ones are
    searched once per distinct point (``nearest_site_table``) and joined back.
    A stream is always measured where it is read.
    """
    if points.isStreaming or fits_broadcast(sites, max_direct_sites):
        limit = LISTED_SITE_LIMIT if points.isStreaming else max_direct_sites
        return _nearest_direct(points, sites, site_lat, site_lon, keep, lat, lon, dist_col, limit)
    table = nearest_site_table(
        points, sites, site_lat, site_lon, keep, lat, lon, dist_col, max_direct_sites, cell_degrees
    )
    return lookup(points, table, [lat, lon], "inner")


def with_site_distances(
    points: DataFrame,
    sites: DataFrame,
    site_lat: str,
    site_lon: str,
    keep: Sequence[str],
    lat: str = "lat",
    lon: str = "lon",
    dist_col: str = "distance_km",
    out_col: str = "_sites",
    where: Column | None = None,
    max_sites: int = LISTED_SITE_LIMIT,
) -> DataFrame:
    """Add ``out_col``: an array of (keep..., dist_col), one per positioned site.

    The site list is a scalar subquery, computed once and shipped with the
    tasks; its size is checked against ``max_sites`` first.  Each row then
    measures every site without any join or shuffle.  With ``where``, only
    rows meeting the condition are measured (others get NULL).
    """
    _require_small(sites, max_sites)
    arr = _site_struct(sites, site_lat, site_lon, keep).select(F.collect_list("s")).scalar()
    listed = points.withColumn(out_col, arr if where is None else F.when(where, arr))
    return listed.withColumn(out_col, _measure_listed(out_col, keep, lat, lon, dist_col))


def least_distance(measured: Column, dist_col: str = "distance_km") -> Column:
    """The smallest distance in an array made by ``with_site_distances`` (NULL when empty)."""
    return F.array_min(F.transform(measured, lambda m: m[dist_col]))


def _nearest_direct(points, sites, site_lat, site_lon, keep, lat, lon, dist_col, max_sites):
    with_sites = with_site_distances(
        points, sites, site_lat, site_lon, keep, lat, lon, dist_col, max_sites=max_sites
    )
    with_least = with_sites.withColumn("_least", least_distance(F.col("_sites"), dist_col))
    nearest = F.filter("_sites", lambda m: m[dist_col] == F.col("_least"))
    return with_least.select(*points.columns, F.inline(nearest))


def _cells(df: DataFrame, lat: str, lon: str, cell: float) -> DataFrame:
    return df.withColumns(
        {
            "_c_lat": F.floor(F.col(lat) / cell),
            "_c_lon": F.floor(F.col(lon) / cell),
        }
    )


def _measure(candidates: DataFrame, sites_by_cell: DataFrame, dist_col: str) -> DataFrame:
    pairs = candidates.join(sites_by_cell, ["_c_lat", "_c_lon"])
    across = F.col("_turned") - F.col(_PLON)
    pairs = pairs.where((across > -180) & (across <= 180)).drop("_turned")
    return pairs.withColumn(
        dist_col, haversine_km(F.col(_PLAT), F.col(_PLON), F.col("_s_lat"), F.col("_s_lon"))
    )


def _neighbour_block(points: DataFrame) -> DataFrame:
    """Each point with the 3 x 3 block of cells around its own cell."""
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return (
        points.select(_PLAT, _PLON, "_c_lat", "_c_lon", F.explode(offsets).alias("_di"))
        .select("*", F.explode(offsets).alias("_dj"))
        .select(
            _PLAT,
            _PLON,
            (F.col("_c_lat") + F.col("_di")).alias("_c_lat"),
            (F.col("_c_lon") + F.col("_dj")).alias("_c_lon"),
        )
    )


def _bounding_cells(bounds: DataFrame, cell: float) -> DataFrame:
    """Every cell that the box of radius ``_bound`` km around each point touches.

    Latitude half-width is bound/R radians; longitude half-width is
    asin(sin(bound/R) / cos φ), or the whole circle when that exceeds 1 (near
    the poles).  A small pad absorbs rounding.
    """
    ang = F.col("_bound") / F.lit(EARTH_RADIUS_KM)
    dlat = F.degrees(ang) + F.lit(1e-9)
    ratio = F.try_divide(F.sin(ang), F.cos(F.radians(F.col(_PLAT))))
    dlon = F.when(ratio < 1, F.degrees(F.asin(ratio)) + F.lit(1e-9)).otherwise(F.lit(180.0))
    box = bounds.select(
        _PLAT,
        _PLON,
        "_bound",
        F.floor((F.col(_PLAT) - dlat) / cell).alias("_lat0"),
        F.floor((F.col(_PLAT) + dlat) / cell).alias("_lat1"),
        F.floor((F.col(_PLON) - dlon) / cell).alias("_lon0"),
        F.floor((F.col(_PLON) + dlon) / cell).alias("_lon1"),
    )
    return box.select(
        _PLAT, _PLON, "_bound", "_lon0", "_lon1",
        F.explode(F.sequence("_lat0", "_lat1")).alias("_c_lat"),
    ).select(
        _PLAT, _PLON, "_bound", "_c_lat",
        F.explode(F.sequence("_lon0", "_lon1")).alias("_c_lon"),
    )


def _nearest_by_grid(points, sites, site_lat, site_lon, keep, dist_col, cell):
    """Exact nearest sites of distinct points (columns _p_lat, _p_lon) on grids.

    Level 0 uses cells of ``cell`` degrees.  A point first measures the
    sites in the 3 x 3 block around its cell, which bounds its nearest
    distance; it then measures every site in the cells that the bound's box
    touches, which finds the nearest sites and all ties exactly.  Points
    with no site in their block move to the next level, whose cells are four
    times wider, so a far-off point needs a few levels, not an ever larger
    block of fine cells.  Sites also stand a full turn east and west of their
    place, so a search finds them across the 180th meridian.
    """
    site_rows = sites.where(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull()).select(
        *[F.col(c) for c in keep],
        F.col(site_lat).alias("_s_lat"),
        F.col(site_lon).alias("_s_lon"),
        F.explode(F.array(*(F.col(site_lon) + turn for turn in (0, -360, 360)))).alias("_turned"),
    )
    empty = points.select(
        _PLAT, _PLON, *[F.lit(None).alias(c) for c in keep], F.lit(None).cast("double").alias(dist_col)
    ).limit(0)
    if site_rows.isEmpty():
        return empty
    shared_root(points.sparkSession)
    remaining = points
    found = []
    level = 0
    while True:
        by_cell = _cells(site_rows, "_s_lat", "_turned", cell)
        located = _cells(remaining, _PLAT, _PLON, cell)
        bounds = (
            _measure(_neighbour_block(located), by_cell, dist_col)
            .groupBy(_PLAT, _PLON)
            .agg(F.min(dist_col).alias("_bound"))
            .checkpoint()
        )
        measured = _measure(_bounding_cells(bounds, cell), by_cell, dist_col).where(
            F.col(dist_col) <= F.col("_bound") * (1 + 1e-12)
        )
        per_point = Window.partitionBy(_PLAT, _PLON)
        best = measured.withColumn("_least", F.min(dist_col).over(per_point)).where(
            F.col(dist_col) == F.col("_least")
        )
        found.append(best.select(_PLAT, _PLON, *[F.col(c) for c in keep], dist_col))
        remaining = remaining.join(bounds, [_PLAT, _PLON], "left_anti").checkpoint()
        if remaining.isEmpty() or cell >= 360:
            break
        level += 1
        cell *= 4
        log.info("nearest-site search: level %d with %.4f-degree cells", level, cell)
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
