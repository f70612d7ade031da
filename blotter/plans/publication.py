"""Tables prepared for readers outside the team: anonymous records, code lists and a yearly digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.codes import WHOLE_NUMBER, has_prefix
from blotter.functions.dates import parse_date
from blotter.functions.geo import is_located
from blotter.functions.labels import DAY_SEGMENTS, NIGHT, day_segment, descent_group
from blotter.functions.text import normalise_text
from blotter.operators.joins import lookup
from blotter.operators.nearest import least_distance, with_site_distances
from blotter.plans import duckdb_sql as sql
from blotter.plans.incidents import enrich, write_enriched
from blotter.plans.segments import STREET
from blotter.sources.files import write_parquet
from blotter.sources.schemas import CODE_COLUMNS, INCIDENT_COLUMNS

# --- anonymous records -------------------------------------------------------

# Reports that must share all details shown of a victim.
MIN_REPORTS = 5

# The details shown at each level, from most to least.
LEVELS = (
    ("area", "year", "age_band", "sex", "descent"),
    ("area", "year", "age_band", "sex"),
    ("area", "year"),
)


def release_levels(details: DataFrame, min_reports: int = MIN_REPORTS) -> DataFrame:
    """The level at which each group of equal details can be published.

    ``details`` has ``dr_no`` and the columns of the first level.  A group goes
    out at the first level where at least ``min_reports`` report numbers agree in
    all that is shown; groups already out no longer count for the others.  Groups
    that no level can hide have no row.

    A group needs no more than ``min_reports`` of its numbers to decide, so all
    others are dropped before the levels are compared, however large it is.
    """
    all_shown = LEVELS[0]
    first = Window.partitionBy(*all_shown).orderBy(F.col("dr_no").asc_nulls_last())
    few = details.select(*all_shown, "dr_no").distinct().withColumn("_n", F.row_number().over(first))
    groups = few.where(F.col("_n") <= min_reports).withColumn("level", F.lit(None).cast("int"))
    for level, shown in enumerate(LEVELS, 1):
        reports = F.size(F.collect_set("dr_no").over(Window.partitionBy("level", *shown)))
        out = F.col("level").isNull() & (reports >= min_reports)
        groups = groups.withColumn("level", F.when(out, level).otherwise(F.col("level")))
    return groups.where(F.col("level").isNotNull()).select(*all_shown, "level").distinct()


def anonymous_victims(incidents: DataFrame, path: str) -> DataFrame:
    """Write the incident records that can be published and return them as written.

    Each shows only what its level allows (see ``release_levels``), other details
    are NULL.  Records that stay unique at every level are withheld.
    """
    age = F.when(F.col("vict_age") >= 1, F.floor(F.col("vict_age") / 10).cast("int") * 10)
    details = incidents.select(
        "dr_no",
        "area",
        F.year(parse_date("date_occ")).alias("year"),
        age.alias("age_band"),
        F.col("vict_sex").alias("sex"),
        descent_group("vict_descent").alias("descent"),
        "crm_cd",
    )

    def group() -> Column:
        """All details as one text, in which NULLs agree."""
        return F.to_json(F.struct(*LEVELS[0]))

    levels = release_levels(details).select(group().alias("group"), "level").checkpoint()
    rows = lookup(details.withColumn("group", group()), levels, ["group"])

    def shown(name: str) -> Column:
        last = max(level for level, names in enumerate(LEVELS, 1) if name in names)
        return F.when(F.col("level") <= last, F.col(name)).alias(name)

    write_parquet(rows.select("level", *(shown(c) for c in LEVELS[0]), "crm_cd"), path)
    return incidents.sparkSession.read.parquet(path)


# --- code lists ----------------------------------------------------------------

# Each kind of code with its column and the column that describes it.
DESCRIBED_CODES = {
    "area": ("area", "area_name"),
    "offence": ("crm_cd", "crm_cd_desc"),
    "premise": ("premis_cd", "premis_desc"),
    "weapon": ("weapon_used_cd", "weapon_desc"),
    "status": ("status", "status_desc"),
}


def _code_text(column: str) -> Column:
    """A code as lists hold it; one exported as text loses leading zeros and '.0'."""
    if column not in CODE_COLUMNS:
        return F.col(column).cast("string")
    digits = F.regexp_extract(column, WHOLE_NUMBER, 1)
    return F.nullif(F.regexp_replace(digits, "^0+(?=[0-9])", ""), F.lit(""))


def code_lists(incidents: DataFrame) -> DataFrame:
    """One row per kind of code and code, with the description most of its rows have.

    Descriptions that differ only in case or spacing are one.  Of equally
    frequent ones the first in byte order is taken.  One pass counts the
    descriptions of all kinds.
    """
    entries = [
        F.struct(F.lit(kind).alias("kind"), _code_text(code).alias("code"), normalise_text(text).alias("description"))
        for kind, (code, text) in DESCRIBED_CODES.items()
    ]
    counts = (
        incidents.select(F.inline(F.array(*entries)))
        .where(F.col("code").isNotNull())
        .groupBy("kind", "code", "description")
        .agg(F.count("*").alias("n"))
    )
    described = F.when(F.col("description").isNotNull(), F.struct(-F.col("n"), "description"))
    return counts.groupBy("kind", "code").agg(
        F.min(described)["description"].alias("description"),
        F.count("description").alias("description_count"),
        F.sum("n").alias("row_count"),
    )


def split_code_lists(incidents: DataFrame, lists_path: str, rows_path: str) -> DataFrame:
    """Split incidents into lists of codes and rows without descriptions; return the lists as written.

    Every kind of code has a folder ``kind=...`` of its own under ``lists_path``.
    The rows keep their codes in the form of the lists, so that the two join.
    """
    lists = code_lists(incidents)
    write_parquet(lists.repartition("kind"), lists_path, ("kind",))
    texts = [text for _, text in DESCRIBED_CODES.values()]
    codes = {code: _code_text(code) for code, _ in DESCRIBED_CODES.values()}
    write_parquet(incidents.select(*INCIDENT_COLUMNS).withColumns(codes).drop(*texts), rows_path)
    return incidents.sparkSession.read.schema(lists.schema).parquet(lists_path).select(*lists.columns)


# --- yearly digest -----------------------------------------------------------


def yearly_digest(enriched: DataFrame, stations: DataFrame) -> DataFrame:
    """Per occurrence year: rows, busiest month, busiest part of the day on streets, distance to a station.

    The lowest month and the first part of the day by name win ties.  The mean
    distance is that of located firearm rows to their nearest station.  A year's
    few counters are kept side by side, so one aggregation answers everything.
    """
    firearm = F.coalesce(has_prefix("weapon_used_cd"), F.lit(False)) & is_located()
    dated = enriched.select("date_occ", "time_occ", "premis_desc", "weapon_used_cd", "lat", "lon").where(
        F.col("date_occ").isNotNull()
    )
    measured = with_site_distances(dated, stations, "y", "x", (), where=firearm)
    segment = F.when(F.col("premis_desc") == STREET, day_segment("time_occ"))

    def busiest(value: Column, choices: list) -> Column:
        counts = F.array(*(F.struct(-F.count_if(value == c), F.lit(c).alias("choice")) for c in choices))
        return F.array_min(F.filter(counts, lambda c: c["col1"] < 0))["choice"]

    return measured.groupBy(F.year("date_occ").alias("year")).agg(
        F.count("*").alias("incident_count"),
        busiest(F.month("date_occ"), list(range(1, 13))).alias("busiest_month"),
        busiest(segment, [name for name, _, _ in DAY_SEGMENTS] + [NIGHT]).alias("busiest_street_segment"),
        F.avg(least_distance(F.col("_sites"))).alias("avg_nearest_km"),
    )


def publish_digest(
    incidents: DataFrame, geocodes: DataFrame, stations: DataFrame, enriched_path: str, digest_path: str
) -> DataFrame:
    """Store the enriched table, then the digest computed from it, and return the digest as written."""
    enriched = write_enriched(enrich(incidents, geocodes), enriched_path)
    write_parquet(yearly_digest(enriched, stations), digest_path)
    return incidents.sparkSession.read.parquet(digest_path)


# --- expected results --------------------------------------------------------

ANONYMOUS_VICTIMS_SQL = f"""
WITH r AS (
  SELECT row_number() OVER () AS rid, dr_no, area, CAST(year({sql.strict_date('date_occ')}) AS INTEGER) AS year,
         CASE WHEN vict_age >= 1 THEN CAST(vict_age // 10 * 10 AS INTEGER) END AS age_band,
         vict_sex AS sex, {sql.descent('vict_descent')} AS descent, crm_cd
  FROM {sql.INCIDENTS}),
one AS MATERIALIZED (
  SELECT *, count(DISTINCT dr_no) OVER (PARTITION BY area, year, age_band, sex, descent) AS n FROM r),
two AS MATERIALIZED (
  SELECT * EXCLUDE (n), count(DISTINCT dr_no) OVER (PARTITION BY area, year, age_band, sex) AS n FROM one WHERE n < 5),
three AS (
  SELECT * EXCLUDE (n), count(DISTINCT dr_no) OVER (PARTITION BY area, year) AS n FROM two WHERE n < 5)
SELECT 1 AS level, area, year, age_band, sex, descent, crm_cd FROM one WHERE n >= 5
UNION ALL SELECT 2, area, year, age_band, sex, NULL, crm_cd FROM two WHERE n >= 5
UNION ALL SELECT 3, area, year, NULL, NULL, NULL, crm_cd FROM three WHERE n >= 5
"""


def _described_sql(kind: str, code: str, text: str) -> str:
    number = f"nullif(regexp_extract({code}, '^0*([0-9]+?)(\\.0)?$', 1), '')"
    return (
        f"SELECT '{kind}' AS kind, {number if code in CODE_COLUMNS else f'CAST({code} AS VARCHAR)'} AS code, "
        f"nullif(upper(trim(regexp_replace({text}, '\\s+', ' ', 'g'))), '') AS description FROM {sql.INCIDENTS}"
    )


CODE_LISTS_SQL = f"""
WITH d AS ({" UNION ALL ".join(_described_sql(k, *c) for k, c in DESCRIBED_CODES.items())}),
n AS (SELECT kind, code, description, count(*) AS n FROM d WHERE code IS NOT NULL GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY kind, code ORDER BY description IS NULL, n DESC, description) AS r
         FROM n)
SELECT kind, code, max(description) FILTER (WHERE r = 1) AS description, count(description) AS description_count,
       CAST(sum(n) AS BIGINT) AS row_count
FROM best GROUP BY kind, code
"""

YEARLY_DIGEST_SQL = f"""
WITH e AS (SELECT *, row_number() OVER () AS rid, CAST(year(date_occ) AS INTEGER) AS year,
                  CAST(month(date_occ) AS INTEGER) AS month
           FROM {sql.ENRICHED} WHERE date_occ IS NOT NULL),
m AS (SELECT year, month, row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, month) AS r
      FROM e GROUP BY year, month),
s AS (SELECT year, segment, row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, segment) AS r
      FROM (SELECT year, {sql.segment('time_occ')} AS segment FROM e WHERE premis_desc = 'STREET')
      WHERE segment IS NOT NULL GROUP BY year, segment),
d AS (SELECT year, avg(km) AS km
      FROM (SELECT e.year, min({sql.haversine('e.lat', 'e.lon', 'p.y', 'p.x')}) AS km
            FROM e, {sql.PLACED_STATIONS} p
            WHERE {sql.located('e.lat', 'e.lon')} AND starts_with(CAST(weapon_used_cd AS VARCHAR), '1')
            GROUP BY e.year, e.rid)
      GROUP BY year)
SELECT year, count(*) AS incident_count, any_value(m.month) AS busiest_month,
       any_value(s.segment) AS busiest_street_segment, any_value(d.km) AS avg_nearest_km
FROM e LEFT JOIN (SELECT year, month FROM m WHERE r = 1) m USING (year)
       LEFT JOIN (SELECT year, segment FROM s WHERE r = 1) s USING (year) LEFT JOIN d USING (year)
GROUP BY year
"""
