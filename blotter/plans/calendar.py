"""Counts over time: busiest months, monthly series, rollups, rolling and yearly change."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm
from blotter.functions.dates import parse_date
from blotter.operators.ranking import top_n_per_group
from blotter.plans import duckdb_sql as sql

ARREST_STATUSES = ("AA", "JA")


def _occurred(df: DataFrame) -> DataFrame:
    """Rows of a raw extract with ``occurred_on`` parsed from ``date_occ``."""
    return df.withColumn("occurred_on", parse_date("date_occ"))


def monthly_counts(enriched: DataFrame, date_col: str = "date_occ") -> DataFrame:
    """Row count per (year, month) of a date column; a NULL date is its own group."""
    d = F.col(date_col)
    return enriched.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("incident_count")
    )


def top_months_per_year(enriched: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest occurrence months of each year, ties kept.

    ``month_rank`` is 1 plus the number of the year's months with a strictly
    larger count.  The window runs over at most 13 aggregated rows per year.
    """
    ranked = top_n_per_group(monthly_counts(enriched), ["year"], "incident_count", n, "month_rank")
    return ranked.select(
        "year", "month", "incident_count", F.col("month_rank").cast("int")
    ).orderBy("year", "month_rank", "month")


TOP_MONTHS_SPARK_SQL = """
WITH monthly AS (
  SELECT year(date_occ) AS year, month(date_occ) AS month, count(*) AS incident_count
  FROM {view}
  GROUP BY year(date_occ), month(date_occ)
)
SELECT year, month, incident_count
FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY incident_count DESC) AS month_rank
  FROM monthly
)
WHERE month_rank <= {n}
ORDER BY year, incident_count DESC, month
"""


def top_months_per_year_sql(
    spark: SparkSession, enriched: DataFrame, n: int = 3, view: str | None = None
) -> DataFrame:
    """The busiest-months question through Spark SQL over a named temporary view.

    Without ``view`` a name unique to the call is used and dropped once the
    query is analysed (the returned DataFrame keeps its resolved plan), so
    concurrent calls in one session never see each other's tables.
    """
    name = view or f"enriched_incidents_{uuid.uuid4().hex}"
    enriched.createOrReplaceTempView(name)
    result = spark.sql(TOP_MONTHS_SPARK_SQL.format(view=name, n=int(n)))
    if view is None:
        spark.catalog.dropTempView(name)
    return result


def monthly_counts_by_area(incidents: DataFrame) -> DataFrame:
    """Row count per (area, occurrence year, month); a NULL date is one group per area."""
    d = parse_date("date_occ")
    return incidents.groupBy(
        "area", F.year(d).alias("year"), F.month(d).alias("month")
    ).agg(F.count(F.lit(1)).alias("incident_count"))


def monthly_counts_rollup(incidents: DataFrame) -> DataFrame:
    """Counts per (area, year, month) with subtotals per area-year, area and overall.

    ``level`` tells subtotals from NULL-date groups: 0 is a month, 1 an
    area-year, 2 an area and 3 the grand total.  One ROLLUP aggregation.
    """
    d = parse_date("date_occ")
    rolled = (
        incidents.select("area", F.year(d).alias("year"), F.month(d).alias("month"))
        .rollup("area", "year", "month")
        .agg(F.count(F.lit(1)).alias("incident_count"), F.grouping_id().alias("_gid"))
    )
    level = (
        F.when(F.col("_gid") == 0, 0)
        .when(F.col("_gid") == 1, 1)
        .when(F.col("_gid") == 3, 2)
        .otherwise(3)
    )
    return rolled.select(level.alias("level"), "area", "year", "month", "incident_count")


def daily_counts_rolling_7d(incidents: DataFrame) -> DataFrame:
    """Daily counts per area with the mean over the seven calendar days ending that day.

    Days without rows count as zero.  The range window runs over one row per
    (area, day), so its size is bounded by the calendar, not by the data.
    """
    daily = (
        _occurred(incidents)
        .where(F.col("occurred_on").isNotNull())
        .groupBy("area", "occurred_on")
        .agg(F.count(F.lit(1)).alias("daily_count"))
    )
    week = (
        Window.partitionBy("area")
        .orderBy(F.unix_date("occurred_on"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("avg_7d", F.sum("daily_count").over(week) / F.lit(7.0))


def weekly_spikes_by_area(incidents: DataFrame, weeks: int = 8, deviations: int = 3) -> DataFrame:
    """Weeks (from Monday) in which an area had far more incidents than in the ``weeks`` before.

    Far more is over ``deviations`` sample standard deviations above the mean.
    Weeks without rows count as 0, and a week with fewer than ``weeks`` earlier
    ones since the area's first is not compared.  The frame is a range of week
    numbers over one row per area and week, so empty weeks need no row of their
    own, and the comparison is made in whole numbers, where it is exact.
    """
    days = _occurred(incidents).where(F.col("occurred_on").isNotNull())
    week = F.floor((F.unix_date("occurred_on") + 3) / 7).cast("long")  # 1970-01-01 was a Thursday
    counts = days.groupBy("area", week.alias("week")).agg(F.count("*").alias("incident_count"))
    own = Window.partitionBy("area").orderBy("week")
    before, n = own.rangeBetween(-weeks, -1), F.col("incident_count").cast("decimal(18,0)")
    framed = counts.select(
        "*",
        n.alias("n"),
        F.min("week").over(own).alias("first_week"),
        F.coalesce(F.sum(n).over(before), F.lit(0)).cast("decimal(18,0)").alias("total"),
        F.coalesce(F.sum(n * n).over(before), F.lit(0)).cast("decimal(36,0)").alias("squares"),
    )
    above, total = F.col("n") * weeks - F.col("total"), F.col("total")
    # n - mean > d * deviation, squared and multiplied by weeks² * (weeks - 1)
    far = above * above * (weeks - 1) > (F.col("squares") * weeks - total * total) * (deviations**2 * weeks)
    return framed.where((F.col("week") - F.col("first_week") >= weeks) & (above > 0) & far).select(
        "area",
        F.date_from_unix_date((F.col("week") * 7 - 3).cast("int")).alias("week_start"),
        "incident_count",
        (total.cast("double") / weeks).alias("baseline_mean"),
    )


def year_over_year_change_by_area(incidents: DataFrame) -> DataFrame:
    """Yearly counts per area with the previous calendar year's count and the change.

    The previous year's count comes from a one-year range window over the
    aggregated (area, year) rows, so a missing year gives NULL rather than
    an older year's count, and no join back is needed.
    """
    yearly = (
        _occurred(incidents)
        .where(F.col("occurred_on").isNotNull())
        .groupBy("area", F.year("occurred_on").alias("year"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    previous = Window.partitionBy("area").orderBy("year").rangeBetween(-1, -1)
    with_prior = yearly.withColumn("prior_count", F.max("incident_count").over(previous))
    return with_prior.select(
        "area",
        "year",
        "incident_count",
        "prior_count",
        ((F.col("incident_count") - F.col("prior_count")) / F.col("prior_count")).alias(
            "change_ratio"
        ),
    )


def weekday_hour_counts(incidents: DataFrame) -> DataFrame:
    """Counts by ISO weekday (1 Monday .. 7 Sunday) and hour of occurrence."""
    d = parse_date("date_occ")
    t = F.col("time_occ")
    hour = F.when((t >= 0) & (t <= 2359), F.floor(t / 100).cast("int"))
    return incidents.groupBy(
        (F.weekday(d) + 1).alias("weekday"), hour.alias("hour")
    ).agg(F.count(F.lit(1)).alias("incident_count"))


def _delays(incidents: DataFrame) -> DataFrame:
    occ, rptd = parse_date("date_occ"), parse_date("date_rptd")
    return incidents.select(
        F.year(occ).alias("year"), F.datediff(rptd, occ).alias("delay")
    ).where(F.col("delay").isNotNull())


def report_delay_by_year(incidents: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Days from occurrence to report, per occurrence year."""
    return _delays(incidents).groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("delay").alias("avg_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.count_if(F.col("delay") > late_after_days).alias("late_rows"),
    )


def approx_report_delay_quantiles(incidents: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile reporting delay per occurrence year.

    ``percentile_approx`` keeps a bounded summary per group and returns
    observed values whose rank is within ``1/accuracy`` of the exact rank.
    """
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        _delays(incidents)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "year",
            "rows",
            F.col("_q")[0].alias("p50_days"),
            F.col("_q")[1].alias("p90_days"),
            F.col("_q")[2].alias("p99_days"),
        )
    )


def late_report_adjusted_counts(incidents: DataFrame) -> DataFrame:
    """Reports per occurrence month, with how many to expect once late ones are in.

    Among months old enough to tell, the reports that arrive ``k`` months after
    the occurrence add a share to those that came earlier.  A month's count grows
    by the shares of all delays it has not reached yet.  Rows that repeat a number
    in the same months are one report; rows without a readable date, or reported
    before they occurred, are left out.

    A delay is never longer than its month's age.  So the earlier reports of
    months at least ``k`` old are all reports with a shorter delay, less all of
    younger months: two running totals over one row per number of months.
    """
    occurred, reported = (F.trunc(parse_date(c), "month") for c in ("date_occ", "date_rptd"))
    months = incidents.select("dr_no", occurred.alias("month"), reported.alias("reported"))
    delay = F.months_between("reported", "month").cast("int")
    counts = (
        months.where("reported >= month").distinct().groupBy("month", "reported").agg(F.count("*").alias("n"))
        .withColumn("latest", F.max("reported").over(Window.partitionBy()))
    )
    age = F.months_between("latest", "month").cast("int")
    zero, no_month = F.lit(0).cast("long"), F.lit(None).cast("date")
    sides = F.array(
        F.struct(delay.alias("months"), F.col("n").alias("late"), zero.alias("reports"), no_month.alias("month")),
        F.struct(age.alias("months"), zero.alias("late"), F.col("n").alias("reports"), F.col("month").alias("month")),
    )
    steps = counts.select(F.inline(sides)).groupBy("months").agg(
        F.sum("late").alias("late"), F.sum("reports").alias("reported_count"), F.max("month").alias("month")
    )
    shorter = Window.orderBy("months").rowsBetween(Window.unboundedPreceding, -1)
    longer = Window.orderBy(F.col("months").desc()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.sum(F.col("late") - F.col("reported_count")).over(shorter)
    growth = F.when(earlier > 0, 1 + F.col("late") / earlier).otherwise(1.0)
    to_come = F.coalesce(F.product("growth").over(longer), F.lit(1.0))
    grown = steps.withColumn("growth", growth).withColumn("expected_count", F.col("reported_count") * to_come)
    return grown.where(F.col("month").isNotNull()).select("month", "reported_count", "expected_count")


def premise_trend_by_year(incidents: DataFrame) -> DataFrame:
    """Counts per premise description (as stored) and occurrence year."""
    return incidents.groupBy(
        "premis_desc", F.year(parse_date("date_occ")).alias("year")
    ).agg(F.count(F.lit(1)).alias("incident_count"))


def status_mix_by_area_year(incidents: DataFrame) -> DataFrame:
    """Incidents, arrests (status AA or JA) and the arrest share per area and report year."""
    arrest = F.col("status").isin(*ARREST_STATUSES)
    return (
        incidents.groupBy("area", F.year(parse_date("date_rptd")).alias("year"))
        .agg(F.count(F.lit(1)).alias("incidents"), F.count_if(arrest).alias("arrests"))
        .withColumn("arrest_share", F.col("arrests") / F.col("incidents"))
    )


def firearm_share_by_area_year(incidents: DataFrame) -> DataFrame:
    """Incidents, firearm incidents and their share per area and occurrence year."""
    return (
        incidents.groupBy("area", F.year(parse_date("date_occ")).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(is_firearm("weapon_used_cd")).alias("firearm_incidents"),
        )
        .withColumn("firearm_share", F.col("firearm_incidents") / F.col("incidents"))
    )


_OCC = sql.strict_date("date_occ")
_RPTD = sql.strict_date("date_rptd")

TOP_MONTHS_PER_YEAR_SQL = f"""
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, incident_count,
       CAST(month_rank AS INTEGER) AS month_rank
FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY incident_count DESC) AS month_rank
  FROM (SELECT year(date_occ) AS year, month(date_occ) AS month, count(*) AS incident_count
        FROM {sql.ENRICHED} GROUP BY ALL)
) WHERE month_rank <= 3
"""

TOP_MONTHS_PER_YEAR_SQL_VIEW_SQL = f"""
SELECT year, month, incident_count FROM ({TOP_MONTHS_PER_YEAR_SQL})
"""

MONTHLY_COUNTS_BY_AREA_SQL = f"""
SELECT area, CAST(year({_OCC}) AS INTEGER) AS year, CAST(month({_OCC}) AS INTEGER) AS month,
       count(*) AS incident_count
FROM {sql.INCIDENTS} GROUP BY ALL
"""

MONTHLY_COUNTS_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(area, y, m) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       area, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, count(*) AS incident_count
FROM (SELECT area, year({_OCC}) AS y, month({_OCC}) AS m FROM {sql.INCIDENTS})
GROUP BY ROLLUP (area, y, m)
"""

DAILY_COUNTS_ROLLING_7D_SQL = f"""
WITH daily AS (
  SELECT area, {_OCC} AS occurred_on, count(*) AS daily_count
  FROM {sql.INCIDENTS} WHERE {_OCC} IS NOT NULL GROUP BY ALL
)
SELECT a.area, a.occurred_on, a.daily_count,
       (SELECT sum(b.daily_count) FROM daily b
        WHERE b.area = a.area AND b.occurred_on BETWEEN a.occurred_on - INTERVAL 6 DAY AND a.occurred_on) / 7.0 AS avg_7d
FROM daily a
"""

YEAR_OVER_YEAR_CHANGE_BY_AREA_SQL = f"""
WITH yearly AS (
  SELECT area, CAST(year({_OCC}) AS INTEGER) AS year, count(*) AS incident_count
  FROM {sql.INCIDENTS} WHERE {_OCC} IS NOT NULL GROUP BY ALL
)
SELECT a.area, a.year, a.incident_count, p.incident_count AS prior_count,
       (a.incident_count - p.incident_count) / p.incident_count AS change_ratio
FROM yearly a LEFT JOIN yearly p ON p.area = a.area AND p.year = a.year - 1
"""

WEEKDAY_HOUR_COUNTS_SQL = f"""
SELECT CAST(isodow({_OCC}) AS INTEGER) AS weekday,
       CAST(CASE WHEN time_occ BETWEEN 0 AND 2359 THEN time_occ // 100 END AS INTEGER) AS hour,
       count(*) AS incident_count
FROM {sql.INCIDENTS} GROUP BY ALL
"""

_DELAYS = (
    f"(SELECT CAST(year({_OCC}) AS INTEGER) AS year, CAST({_RPTD} - {_OCC} AS INTEGER) AS delay "
    f"FROM {sql.INCIDENTS} WHERE {_OCC} IS NOT NULL AND {_RPTD} IS NOT NULL)"
)

REPORT_DELAY_BY_YEAR_SQL = f"""
SELECT year, count(*) AS rows, avg(delay) AS avg_delay_days, max(delay) AS max_delay_days,
       count(*) FILTER (WHERE delay > 30) AS late_rows
FROM {_DELAYS} GROUP BY year
"""

PREMISE_TREND_BY_YEAR_SQL = f"""
SELECT premis_desc, CAST(year({_OCC}) AS INTEGER) AS year, count(*) AS incident_count
FROM {sql.INCIDENTS} GROUP BY ALL
"""

STATUS_MIX_BY_AREA_YEAR_SQL = f"""
SELECT area, CAST(year({_RPTD}) AS INTEGER) AS year, count(*) AS incidents,
       count(*) FILTER (WHERE status IN ('AA', 'JA')) AS arrests,
       count(*) FILTER (WHERE status IN ('AA', 'JA')) / count(*) AS arrest_share
FROM {sql.INCIDENTS} GROUP BY ALL
"""

FIREARM_SHARE_BY_AREA_YEAR_SQL = f"""
SELECT area, CAST(year({_OCC}) AS INTEGER) AS year, count(*) AS incidents,
       count(*) FILTER (WHERE {sql.firearm('weapon_used_cd')}) AS firearm_incidents,
       count(*) FILTER (WHERE {sql.firearm('weapon_used_cd')}) / count(*) AS firearm_share
FROM {sql.INCIDENTS} GROUP BY ALL
"""

WEEKLY_SPIKES_BY_AREA_SQL = f"""
WITH w AS (SELECT area, CAST(date_trunc('week', {sql.strict_date('date_occ')}) AS DATE) AS week_start, count(*) AS n
           FROM {sql.INCIDENTS} WHERE {sql.strict_date('date_occ')} IS NOT NULL GROUP BY ALL),
span AS (SELECT area, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
         FROM w GROUP BY area),
filled AS (SELECT area, week_start, coalesce(n, 0) AS n FROM span LEFT JOIN w USING (area, week_start)),
framed AS (SELECT *, count(*) OVER f AS weeks, avg(n) OVER f AS mean, stddev_samp(n) OVER f AS deviation
           FROM filled WINDOW f AS (PARTITION BY area ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT area, week_start, n AS incident_count, mean AS baseline_mean FROM framed WHERE weeks = 8 AND n - mean > 3 * deviation
"""

LATE_REPORT_ADJUSTED_COUNTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT dr_no, date_trunc('month', {sql.strict_date('date_occ')})::DATE AS month,
         date_trunc('month', {sql.strict_date('date_rptd')})::DATE AS reported
  FROM {sql.INCIDENTS}),
l AS (SELECT month, date_diff('month', month, reported) AS lag,
             date_diff('month', month, (SELECT max(reported) FROM r WHERE reported >= month)) AS age
      FROM r WHERE reported >= month),
k AS (SELECT unnest(range(0, (SELECT max(age) FROM l))) AS k),
g AS (SELECT k, count(*) FILTER (WHERE lag <= k + 1) / nullif(count(*) FILTER (WHERE lag <= k), 0) AS g
      FROM k JOIN l ON age >= k + 1 GROUP BY k),
m AS (SELECT month, age, count(*) AS n FROM l GROUP BY month, age)
SELECT month, n AS reported_count,
       CAST(n * coalesce((SELECT product(coalesce(g, 1)) FROM g WHERE k >= m.age), 1) AS DOUBLE) AS expected_count
FROM m
"""
