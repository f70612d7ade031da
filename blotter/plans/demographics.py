"""Victim demographics, ZIP income bands and the income/incident relationship."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.codes import digits_to_int
from blotter.functions.dates import parse_date
from blotter.functions.labels import age_band, day_segment, descent_group, has_victim
from blotter.operators.joins import lookup
from blotter.operators.ranking import extremes, fill_missing, first_per_key
from blotter.plans import duckdb_sql as sql
from blotter.sources.workspace import shared_root

# Column names and descent codes of the per-area descent pivot.
PIVOT_GROUPS = {
    "white": ("W",),
    "black": ("B",),
    "hispanic": ("H", "L", "M"),
    "unknown": ("A", "C", "D", "F", "G", "I", "J", "K", "O", "P", "S", "U", "V", "X", "Z"),
}


def clean_income(income: DataFrame) -> DataFrame:
    """The income table with ``income``: the digits of ``median_income`` as an integer."""
    return income.select(
        "zip_code", "community", "median_income", digits_to_int("median_income").alias("income")
    )


def income_top_bottom_k(income: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest- and lowest-income rows, tagged 'top' and 'bottom'.

    Rows are income rows, not ZIPs; NULL incomes never enter 'top' and are
    lowest for 'bottom'; ties go by zip_code, then community.
    """
    ranked = extremes(clean_income(income), "income", ["zip_code", "community"], k)
    return ranked.select("band", "zip_code", "community", "income")


def geocode_first_zip(geocodes: DataFrame) -> DataFrame:
    """Geocode rows holding the lowest ZIP text of their point, ties and NULL kept."""
    return first_per_key(geocodes.select("lat", "lon", "zipcode"), ["lat", "lon"], "zipcode")


def victims(incidents: DataFrame) -> DataFrame:
    """Rows with a recorded victim, with the victim's ``descent`` group."""
    with_group = incidents.withColumn("descent", descent_group("vict_descent"))
    return with_group.where(has_victim("descent", "vict_sex"))


def descent_by_income_extremes(
    history: DataFrame,
    geocodes: DataFrame,
    income: DataFrame,
    year: int = 2015,
    k: int = 3,
    strategy: str | None = None,
) -> DataFrame:
    """Victim descent counts for one year in the richest and poorest ZIP rows.

    The ``k`` highest- and lowest-income rows pick the band ZIPs; a point's
    ZIP is its lowest geocode ZIP.  Geocode rows are cut to band ZIPs before
    they meet the incidents, so the incidents join a small table and are not
    shuffled.  A band ZIP without incidents gets one row ('none', 0).
    """
    bands = income_top_bottom_k(income, k).select(
        "band", F.col("zip_code").alias("zip")
    ).distinct()
    points = lookup(
        geocode_first_zip(geocodes).withColumnRenamed("zipcode", "zip"), bands, ["zip"]
    )
    occurred = parse_date("date_occ")
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    incidents = victims(
        history.where((occurred >= start) & (occurred < end))
    ).select("lat", "lon", "descent")
    counts = (
        lookup(incidents, points, ["lat", "lon"], "inner", strategy)
        .groupBy("band", "zip", "descent")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    # At most 2k band ZIPs times five descent groups (NULL included): safe to broadcast.
    filled = fill_missing(
        bands,
        F.broadcast(counts),
        ["band", "zip"],
        "incident_count",
        {"descent": "none", "incident_count": 0},
    )
    return filled.select("band", "zip", "descent", "incident_count")


def incidents_per_zip(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Incident rows attributed to ZIPs through each point's lowest geocode ZIP.

    One row per (incident row, lowest-ZIP geocode row at its point); points
    with no geocode row, or whose lowest ZIP is NULL, give none.
    """
    first = geocode_first_zip(geocodes).where(F.col("zipcode").isNotNull())
    return lookup(incidents, first.withColumnRenamed("zipcode", "zip"), ["lat", "lon"])


def descent_by_zip(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Victim descent counts per ZIP over all years; a NULL descent is a group."""
    return (
        incidents_per_zip(victims(incidents).select("lat", "lon", "descent"), geocodes)
        .groupBy("zip", "descent")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


def zip_profiles(enriched: DataFrame, income: DataFrame) -> DataFrame:
    """Per ZIP code: incidents, commonest offence, busiest part of the day and range of incomes.

    The enriched table is read once, into counts per ZIP, offence and part of
    the day; everything else comes from these.  Ties go to the lowest offence
    code and the alphabetically first part of the day.
    """
    shared_root(enriched.sparkSession)
    counts = (
        enriched.where(F.col("zipcode").isNotNull())
        .groupBy(F.col("zipcode").alias("zip"), "crm_cd", day_segment("time_occ").alias("segment"))
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )

    def commonest(column: str, name: str) -> DataFrame:
        sums = counts.where(F.col(column).isNotNull()).groupBy("zip", column).agg(F.sum("n").alias("n"))
        return sums.groupBy("zip").agg(F.min(F.struct((-F.col("n")).alias("cost"), column))[column].alias(name))

    amount = digits_to_int("median_income")
    incomes = income.groupBy(F.col("zip_code").alias("zip")).agg(
        F.min(amount).alias("income_low"), F.max(amount).alias("income_high")
    )
    return (
        counts.groupBy("zip")
        .agg(F.sum("n").alias("incident_count"))
        .join(commonest("crm_cd", "top_offence"), "zip", "left")
        .join(commonest("segment", "busiest_segment"), "zip", "left")
        .join(incomes, "zip", "left")
    )


def zip_incomes(income: DataFrame) -> DataFrame:
    """One income per ZIP: the highest of its rows; ZIPs with no income left out."""
    return (
        clean_income(income)
        .groupBy(F.col("zip_code").alias("zip"))
        .agg(F.max("income").alias("income"))
        .where(F.col("income").isNotNull())
    )


def zip_incident_counts(incidents: DataFrame, geocodes: DataFrame, income: DataFrame) -> DataFrame:
    """Income and incident count of every ZIP with an income (0 when no incidents)."""
    counts = (
        incidents_per_zip(incidents.select("lat", "lon"), geocodes)
        .groupBy("zip")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    joined = zip_incomes(income).join(counts, ["zip"], "left")
    return joined.select("zip", "income", F.coalesce("incident_count", F.lit(0)).alias("incident_count"))


def incidents_by_income_quintile(
    incidents: DataFrame, geocodes: DataFrame, income: DataFrame
) -> DataFrame:
    """Incidents per ZIP averaged within ZIP income quintiles.

    With n ZIPs and r a ZIP's income rank (ties share the lowest rank), the
    quintile is 1 + floor(5(r-1)/n).  The ranking window runs over one row
    per ZIP, a fixed-size table.
    """
    per_zip = zip_incident_counts(incidents, geocodes, income)
    everyone = Window.partitionBy()
    ranked = per_zip.withColumns(
        {
            "_r": F.rank().over(Window.orderBy("income")),
            "_n": F.count(F.lit(1)).over(everyone),
        }
    ).withColumn("quintile", (1 + F.floor(5 * (F.col("_r") - 1) / F.col("_n"))).cast("int"))
    return (
        ranked.groupBy("quintile")
        .agg(F.count(F.lit(1)).alias("zip_count"), F.sum("incident_count").alias("incident_count"))
        .withColumn("incidents_per_zip", F.col("incident_count") / F.col("zip_count"))
    )


def income_incident_correlation(
    incidents: DataFrame, geocodes: DataFrame, income: DataFrame
) -> DataFrame:
    """Pearson correlation across ZIPs of income and incident count.

    Computed as the population covariance over the product of the
    population standard deviations, so it is NULL, not an error, when either
    quantity does not vary and the coefficient is undefined.
    """
    per_zip = zip_incident_counts(incidents, geocodes, income)
    x, y = F.col("income").cast("double"), F.col("incident_count").cast("double")
    return per_zip.agg(
        F.count(F.lit(1)).alias("zip_count"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("correlation"),
    )


def descent_pivot_by_area(incidents: DataFrame) -> DataFrame:
    """Row counts per area of each descent group, one column per group.

    Conditional counts in one aggregation rather than a pivot, so the
    columns are fixed and no extra pass finds the pivot values.
    """
    d = F.col("vict_descent")
    known = [F.count_if(d.isin(*codes)).alias(name) for name, codes in PIVOT_GROUPS.items()]
    every_code = [c for codes in PIVOT_GROUPS.values() for c in codes]
    missing = F.count_if(~F.coalesce(d.isin(*every_code), F.lit(False))).alias("missing")
    return incidents.groupBy("area").agg(*known, missing)


def victim_age_bands_by_sex(incidents: DataFrame) -> DataFrame:
    """Victim counts by sex (as stored) and ten-year age band; ages 90+ share a band."""
    return (
        incidents.where(F.col("vict_age") > 0)
        .groupBy("vict_sex", age_band("vict_age").alias("age_band"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


_INCOME = f"(SELECT zip_code, community, median_income, {sql.digits_int('median_income')} AS income FROM zip_income)"

CLEAN_INCOME_SQL = f"SELECT * FROM {_INCOME}"

INCOME_TOP_BOTTOM_K_SQL = f"""
(SELECT 'top' AS band, zip_code, community, income FROM {_INCOME}
 WHERE income IS NOT NULL ORDER BY income DESC, zip_code ASC NULLS FIRST, community ASC NULLS FIRST LIMIT 3)
UNION ALL
(SELECT 'bottom' AS band, zip_code, community, income FROM {_INCOME}
 ORDER BY income ASC NULLS FIRST, zip_code ASC NULLS FIRST, community ASC NULLS FIRST LIMIT 3)
"""

GEOCODE_FIRST_ZIP_SQL = f"SELECT * FROM {sql.FIRST_ZIP}"



def _victims_sql(src: str) -> str:
    return (
        f"(SELECT *, {sql.descent('vict_descent')} AS descent FROM {src} "
        f"WHERE {sql.descent('vict_descent')} IS NOT NULL OR vict_sex IN ('F','M','X'))"
    )


DESCENT_BY_INCOME_EXTREMES_SQL = f"""
WITH bands AS (SELECT DISTINCT band, zip_code AS zip FROM ({INCOME_TOP_BOTTOM_K_SQL})),
inc AS (SELECT * FROM {_victims_sql('incident_history')}
        WHERE {sql.strict_date('date_occ')} >= DATE '2015-01-01' AND {sql.strict_date('date_occ')} < DATE '2016-01-01'),
counts AS (
  SELECT b.band, b.zip, i.descent, count(*) AS incident_count
  FROM inc i JOIN {sql.FIRST_ZIP} g ON i.lat = g.lat AND i.lon = g.lon
  JOIN bands b ON g.zipcode = b.zip GROUP BY ALL
)
SELECT b.band, b.zip, CASE WHEN c.incident_count IS NULL THEN 'none' ELSE c.descent END AS descent,
       coalesce(c.incident_count, 0) AS incident_count
FROM bands b LEFT JOIN counts c ON b.band = c.band AND b.zip = c.zip
"""

DESCENT_BY_ZIP_SQL = f"""
SELECT g.zipcode AS zip, i.descent, count(*) AS incident_count
FROM {_victims_sql(sql.INCIDENTS)} i JOIN {sql.FIRST_ZIP} g ON i.lat = g.lat AND i.lon = g.lon
WHERE g.zipcode IS NOT NULL GROUP BY ALL
"""

_ZIP_COUNTS = f"""(
  WITH zi AS (SELECT zip_code AS zip, max({sql.digits_int('median_income')}) AS income
              FROM zip_income GROUP BY 1 HAVING max({sql.digits_int('median_income')}) IS NOT NULL),
  zc AS (SELECT g.zipcode AS zip, count(*) AS n FROM {sql.INCIDENTS} i
         JOIN {sql.FIRST_ZIP} g ON i.lat = g.lat AND i.lon = g.lon WHERE g.zipcode IS NOT NULL GROUP BY 1)
  SELECT zi.zip, zi.income, coalesce(zc.n, 0) AS incident_count FROM zi LEFT JOIN zc ON zi.zip = zc.zip
)"""

INCIDENTS_BY_INCOME_QUINTILE_SQL = f"""
SELECT CAST(1 + floor(5 * (r - 1) / n) AS INTEGER) AS quintile, count(*) AS zip_count,
       CAST(sum(incident_count) AS BIGINT) AS incident_count, sum(incident_count) / count(*) AS incidents_per_zip
FROM (SELECT *, rank() OVER (ORDER BY income) AS r, count(*) OVER () AS n FROM {_ZIP_COUNTS})
GROUP BY 1
"""

INCOME_INCIDENT_CORRELATION_SQL = f"""
SELECT count(*) AS zip_count, corr(CAST(income AS DOUBLE), CAST(incident_count AS DOUBLE)) AS correlation
FROM {_ZIP_COUNTS}
"""

DESCENT_PIVOT_BY_AREA_SQL = f"""
SELECT area,
  count(*) FILTER (WHERE vict_descent = 'W') AS white,
  count(*) FILTER (WHERE vict_descent = 'B') AS black,
  count(*) FILTER (WHERE vict_descent IN ('H','L','M')) AS hispanic,
  count(*) FILTER (WHERE vict_descent IN ('A','C','D','F','G','I','J','K','O','P','S','U','V','X','Z')) AS unknown,
  count(*) FILTER (WHERE NOT coalesce(vict_descent IN ('W','B','H','L','M','A','C','D','F','G','I','J','K','O','P','S','U','V','X','Z'), false)) AS missing
FROM {sql.INCIDENTS} GROUP BY area
"""

VICTIM_AGE_BANDS_BY_SEX_SQL = f"""
SELECT vict_sex, CAST(least(floor(vict_age / 10) * 10, 90) AS INTEGER) AS age_band, count(*) AS incident_count
FROM {sql.INCIDENTS} WHERE vict_age > 0 GROUP BY ALL
"""

ZIP_PROFILES_SQL = f"""
WITH e AS (SELECT g.zipcode AS zip, i.crm_cd, CASE WHEN time_occ >= 500 AND time_occ < 1200 THEN 'Morning'
             WHEN time_occ >= 1200 AND time_occ < 1700 THEN 'Afternoon' WHEN time_occ >= 1700 AND time_occ < 2100 THEN 'Evening'
             WHEN time_occ IS NOT NULL THEN 'Night' END AS segment
           FROM {sql.INCIDENTS} i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon WHERE g.zipcode IS NOT NULL),
o AS (SELECT zip, crm_cd FROM e GROUP BY zip, crm_cd QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, crm_cd) = 1),
s AS (SELECT zip, segment FROM e WHERE segment IS NOT NULL GROUP BY zip, segment
      QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, segment) = 1),
m AS (SELECT zip_code AS zip, min({sql.digits_int('median_income')}) AS low, max({sql.digits_int('median_income')}) AS high
      FROM zip_income GROUP BY 1)
SELECT zip, count(*) AS incident_count, any_value(o.crm_cd) AS top_offence, any_value(segment) AS busiest_segment,
       any_value(low) AS income_low, any_value(high) AS income_high
FROM (SELECT zip FROM e) LEFT JOIN o USING (zip) LEFT JOIN s USING (zip) LEFT JOIN m USING (zip) GROUP BY zip
"""
