"""Planning views: monthly count forecasts and new station sites."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date
from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km
from blotter.operators.nearest import least_distance, with_site_distances
from blotter.plans.stations import firearm_located
from blotter.sources.workspace import shared_root


def _month_index(year, month):
    return year * 12 + (month - 1)


def monthly_area_series(incidents: DataFrame) -> DataFrame:
    """Counts per (area, month index) of occurrence.

    Rows without a date are left out, and so are occurrences dated after their
    report, which would otherwise move the forecast into the future.  Without a
    readable report date, the latest one of all incidents is the limit.
    """
    d, reported = parse_date("date_occ"), parse_date("date_rptd")
    latest = incidents.agg(F.max(reported)).first()[0]
    return (
        incidents.where(d <= F.coalesce(reported, F.lit(latest).cast("date"), d))
        .groupBy("area", _month_index(F.year(d), F.month(d)).alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_count_forecast(incidents: DataFrame, horizon: int = 6) -> DataFrame:
    """Next ``horizon`` months' incident counts per area, by seasonal naive with trend.

    A month's forecast is the same calendar month a year earlier, scaled by
    the area's last twelve months over the twelve before (bounded to
    [0.5, 2]).  The last complete month is the one before the latest month
    seen; forecasts start after it.  ``backtest_error`` is the mean absolute
    error of the same method over the area's last ``horizon`` observed
    months, forecast from the data before them.  The monthly series (one
    row per area and month, bounded by the calendar) is checkpointed once
    and every step reads it.
    """
    shared_root(incidents.sparkSession)
    series = monthly_area_series(incidents).checkpoint()
    latest = series.agg(F.max("m")).first()[0]
    if latest is None:
        return incidents.sparkSession.createDataFrame(
            [],
            "area int, year int, month int, forecast_count double, backtest_error double",
        )
    last = latest - 1
    areas = series.select("area").distinct()

    def forecast_from(origin):
        recent = series.where((F.col("m") > origin - 12) & (F.col("m") <= origin))
        before = series.where((F.col("m") > origin - 24) & (F.col("m") <= origin - 12))
        trend = (
            recent.groupBy("area").agg(F.sum("n").alias("_recent"))
            .join(before.groupBy("area").agg(F.sum("n").alias("_before")), "area", "left")
            .select(
                "area",
                F.least(
                    F.greatest(F.coalesce(F.col("_recent") / F.col("_before"), F.lit(1.0)), F.lit(0.5)),
                    F.lit(2.0),
                ).alias("_trend"),
            )
        )
        targets = areas.select(
            "area", F.explode(F.sequence(F.lit(origin + 1), F.lit(origin + horizon))).alias("m")
        )
        seasonal = series.select("area", (F.col("m") + 12).alias("m"), F.col("n").alias("_same"))
        return (
            targets.join(seasonal, ["area", "m"], "left")
            .join(trend, "area", "left")
            .select(
                "area",
                "m",
                (F.coalesce("_same", F.lit(0)) * F.coalesce("_trend", F.lit(1.0))).alias("forecast"),
            )
        )

    backtest = (
        forecast_from(last - horizon)
        .join(series, ["area", "m"], "left")
        .groupBy("area")
        .agg(F.avg(F.abs(F.col("forecast") - F.coalesce("n", F.lit(0)))).alias("backtest_error"))
    )
    ahead = forecast_from(last).join(backtest, "area", "left")
    return ahead.select(
        "area",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        F.round("forecast", 1).alias("forecast_count"),
        "backtest_error",
    ).orderBy("area", "year", "month")


def station_site_selection(
    history: DataFrame,
    stations: DataFrame,
    sites: int = 3,
    cells_per_degree: int = 100,
    max_km: float = 200.0,
) -> DataFrame:
    """Greedy choice of new station sites that most cut the distance to the nearest station.

    Candidates are the firearm-weighted centres of every grid cell holding
    located firearm incidents.  Each round picks the candidate that most
    reduces the total nearest-station distance of all located firearm rows,
    adds it as a station and repeats.  Incidents over ``max_km`` from every
    station have mistyped coordinates and are left out.

    A candidate can only help rows nearer to it than to their current nearest
    station, so each row meets only the candidates inside the box of its
    current nearest distance.  The box is looked up in cells at least half as
    wide as itself, at most nine of them however far the station is; a
    candidate is listed once for every cell width.  Rows are collapsed to
    distinct points weighted by their counts first.
    """
    shared_root(history.sparkSession)
    cell = 1.0 / cells_per_degree
    points = (
        firearm_located(history)
        .groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    measured = with_site_distances(points, stations, "y", "x", ())
    current = measured.select("lat", "lon", "w", least_distance(F.col("_sites")).alias("d"))
    current = current.where(F.col("d") <= max_km).checkpoint()
    total_w = current.agg(F.sum("w")).first()[0] or 0
    candidates = (
        current.groupBy(
            F.floor(F.col("lat") / cell).alias("_cy"), F.floor(F.col("lon") / cell).alias("_cx")
        )
        .agg(
            (F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("c_lat"),
            (F.sum(F.col("lon") * F.col("w")) / F.sum("w")).alias("c_lon"),
        )
    )
    widths = F.sequence(F.lit(0), F.lit(math.ceil(math.log2(180 / cell))))
    width = F.lit(cell) * F.pow(F.lit(2.0), F.col("_level"))
    candidates = (
        candidates.select("c_lat", "c_lon", F.explode(widths).alias("_level"))
        .withColumns({"_cy": F.floor(F.col("c_lat") / width), "_cx": F.floor(F.col("c_lon") / width)})
        .checkpoint()
    )
    chosen = []
    for rank in range(1, sites + 1):
        ang = F.col("d") / F.lit(EARTH_RADIUS_KM)
        dlat = F.degrees(ang)
        ratio = F.try_divide(F.sin(ang), F.cos(F.radians("lat")))
        dlon = F.when(ratio < 1, F.degrees(F.asin(ratio))).otherwise(F.lit(180.0))
        level = F.greatest(F.ceil(F.log2(F.greatest(dlat, dlon) / cell)), F.lit(0)).cast("int")
        boxes = current.where(F.col("d") > 0).select(
            "lat", "lon", "w", "d", dlat.alias("_dlat"), dlon.alias("_dlon"), level.alias("_level")
        )
        probes = boxes.select(
            "lat", "lon", "w", "d", "_level", "_dlon",
            F.explode(
                F.sequence(
                    F.floor((F.col("lat") - F.col("_dlat")) / width), F.floor((F.col("lat") + F.col("_dlat")) / width)
                )
            ).alias("_cy"),
        ).select(
            "lat", "lon", "w", "d", "_level", "_cy",
            F.explode(
                F.sequence(
                    F.floor((F.col("lon") - F.col("_dlon")) / width), F.floor((F.col("lon") + F.col("_dlon")) / width)
                )
            ).alias("_cx"),
        )
        gains = (
            probes.join(candidates, ["_level", "_cy", "_cx"])
            .withColumn("_nd", haversine_km("lat", "lon", "c_lat", "c_lon"))
            .where(F.col("_nd") < F.col("d"))
            .groupBy("c_lat", "c_lon")
            .agg(F.sum((F.col("d") - F.col("_nd")) * F.col("w")).alias("_gain"))
        )
        best = gains.orderBy(F.desc("_gain"), "c_lat", "c_lon").limit(1).collect()
        if not best:
            break
        site = best[0]
        chosen.append((rank, site.c_lat, site.c_lon, site._gain / total_w))
        current = current.withColumn(
            "d", F.least("d", haversine_km("lat", "lon", F.lit(site.c_lat), F.lit(site.c_lon)))
        ).checkpoint()
    after = current.agg((F.sum(F.col("d") * F.col("w")) / F.sum("w")).alias("mean_km")).first()[0]
    spark = history.sparkSession
    picked = spark.createDataFrame(
        chosen, "site_rank int, site_lat double, site_lon double, mean_km_saved double"
    )
    return picked.withColumn("mean_km_after_all", F.lit(after)).orderBy("site_rank")

