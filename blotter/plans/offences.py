"""Offence codes, modus-operandi codes and consistency checks of coded fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import code_to_int
from blotter.functions.dates import parse_date
from blotter.functions.text import split_mo_codes
from blotter.operators.ranking import top_n_per_group
from blotter.plans import duckdb_sql as sql
from blotter.sources.tables import append

OFFENCE_SLOTS = ("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")


def top_offences_per_area(incidents: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent offence codes per area, ties kept.

    Counting first leaves one row per (area, code) for the ranking window.
    """
    counts = incidents.groupBy("area", "crm_cd").agg(F.count(F.lit(1)).alias("incident_count"))
    ranked = top_n_per_group(counts, ["area"], "incident_count", n, "offence_rank")
    return ranked.select("area", "crm_cd", "incident_count", F.col("offence_rank").cast("int"))


def secondary_offence_counts(incidents: DataFrame) -> DataFrame:
    """Rows per (slot, code) over the four offence-code slots; non-numbers skipped."""
    slots = F.array(
        *[
            F.struct(F.lit(i + 1).alias("slot"), code_to_int(c).alias("code"))
            for i, c in enumerate(OFFENCE_SLOTS)
        ]
    )
    return (
        incidents.select(F.inline(slots))
        .where(F.col("code").isNotNull())
        .groupBy("slot", "code")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


def mo_code_frequencies(incidents: DataFrame) -> DataFrame:
    """Per MO code: rows recording it, and all its occurrences including repeats.

    Each row emits one entry per distinct code with its in-row repeat count,
    so one explode and one aggregation give both figures.
    """
    codes = incidents.select(split_mo_codes("mocodes").alias("codes"))
    per_row = codes.select(
        F.explode(
            F.transform(
                F.array_distinct("codes"),
                lambda c: F.struct(
                    c.alias("mo_code"),
                    F.size(F.filter("codes", lambda t: t == c)).alias("times"),
                ),
            )
        ).alias("e")
    )
    return per_row.groupBy(F.col("e.mo_code").alias("mo_code")).agg(
        F.count(F.lit(1)).alias("rows_with_code"), F.sum("e.times").alias("occurrences")
    )


def mo_code_pairs(incidents: DataFrame) -> DataFrame:
    """Rows containing each unordered pair of distinct MO codes (code_a < code_b).

    Pairs are formed within a row's own codes (at most a few dozen), then
    counted with a partial aggregation.
    """
    codes = incidents.select(F.array_sort(F.array_distinct(split_mo_codes("mocodes"))).alias("c"))
    pairs = F.flatten(
        F.transform(
            "c",
            lambda a, i: F.transform(
                F.slice("c", i + 2, F.greatest(F.size("c") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("code_a"), b.alias("code_b")),
            ),
        )
    )
    return (
        codes.where(F.size("c") > 1)
        .select(F.inline(pairs))
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("rows_with_pair"))
    )


def _conflicts(incidents: DataFrame, key: str, value: str) -> DataFrame:
    distinct = incidents.where(F.col(value).isNotNull()).select(key, value).distinct()
    return (
        distinct.groupBy(key)
        .agg(F.array_sort(F.collect_list(value)).alias("values"))
        .where(F.size("values") >= 2)
    )


def offence_code_description_conflicts(incidents: DataFrame) -> DataFrame:
    """Offence codes recorded under two or more exact descriptions."""
    return _conflicts(incidents, "crm_cd", "crm_cd_desc").select(
        "crm_cd", F.col("values").alias("descriptions")
    )


def area_name_conflicts(incidents: DataFrame) -> DataFrame:
    """Areas recorded under two or more exact names, with the area's row count."""
    counts = incidents.groupBy("area", "area_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.groupBy("area")
        .agg(
            F.array_sort(F.collect_list("area_name")).alias("names"),
            F.sum("n").alias("incident_count"),
        )
        .where(F.size("names") >= 2)
    )


def _two_digits(c):
    return F.lpad(c.cast("string"), 2, "0")


def report_number_checks(extracts: dict[str, DataFrame]) -> DataFrame:
    """Per extract: rows with a report date, and report numbers whose year or area prefix disagrees.

    A report number's first two digits should be the report year modulo 100
    and the next two the area.  ``extracts`` maps each extract's name to its
    raw rows; each is aggregated on its own, so an empty one reports zeros.
    """
    year = F.year(parse_date("date_rptd"))
    text = F.col("dr_no").cast("string")
    year_bad = F.coalesce(F.substring(text, 1, 2) != _two_digits(year % 100), F.lit(True))
    area_bad = F.coalesce(F.substring(text, 3, 2) != _two_digits(F.col("area")), F.lit(True))
    checks = [
        df.where(year.isNotNull()).agg(
            F.lit(name).alias("source"),
            F.count(F.lit(1)).alias("checked_rows"),
            F.count_if(year_bad).alias("year_mismatches"),
            F.count_if(area_bad).alias("area_mismatches"),
        )
        for name, df in extracts.items()
    ]
    return append(*checks)


TOP_OFFENCES_PER_AREA_SQL = f"""
SELECT area, crm_cd, incident_count, CAST(r AS INTEGER) AS offence_rank FROM (
  SELECT area, crm_cd, count(*) AS incident_count,
         rank() OVER (PARTITION BY area ORDER BY count(*) DESC) AS r
  FROM {sql.INCIDENTS} GROUP BY area, crm_cd
) WHERE r <= 3
"""

SECONDARY_OFFENCE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {i} AS slot, {sql.code_int(c)} AS code, count(*) AS incident_count "
    f"FROM {sql.INCIDENTS} WHERE {sql.code_int(c)} IS NOT NULL GROUP BY 2"
    for i, c in enumerate(("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4"), start=1)
)

_TOKENS = (
    f"(SELECT rid, unnest(list_filter(regexp_split_to_array(trim(coalesce(mocodes, '')), '\\s+'), "
    f"lambda x: x <> '')) AS code FROM (SELECT *, row_number() OVER () AS rid FROM {sql.INCIDENTS}))"
)

MO_CODE_FREQUENCIES_SQL = f"""
SELECT code AS mo_code, count(DISTINCT rid) AS rows_with_code, count(*) AS occurrences
FROM {_TOKENS} GROUP BY 1
"""

MO_CODE_PAIRS_SQL = f"""
WITH t AS (SELECT DISTINCT rid, code FROM {_TOKENS})
SELECT a.code AS code_a, b.code AS code_b, count(*) AS rows_with_pair
FROM t a JOIN t b ON a.rid = b.rid AND a.code < b.code GROUP BY 1, 2
"""

OFFENCE_CODE_DESCRIPTION_CONFLICTS_SQL = f"""
SELECT crm_cd, list_sort(list(DISTINCT crm_cd_desc)) AS descriptions
FROM {sql.INCIDENTS} WHERE crm_cd_desc IS NOT NULL GROUP BY crm_cd
HAVING count(DISTINCT crm_cd_desc) >= 2
"""

AREA_NAME_CONFLICTS_SQL = f"""
SELECT area, list_sort(list(DISTINCT area_name) FILTER (WHERE area_name IS NOT NULL)) AS names,
       count(*) AS incident_count
FROM {sql.INCIDENTS} GROUP BY area HAVING count(DISTINCT area_name) >= 2
"""

REPORT_NUMBER_CHECKS_SQL = f"""
SELECT source, count(*) AS checked_rows,
       count(*) FILTER (WHERE coalesce(substr(CAST(dr_no AS VARCHAR), 1, 2) <> lpad(CAST(year(d) % 100 AS VARCHAR), 2, '0'), true)) AS year_mismatches,
       count(*) FILTER (WHERE coalesce(substr(CAST(dr_no AS VARCHAR), 3, 2) <> lpad(CAST(area AS VARCHAR), 2, '0'), true)) AS area_mismatches
FROM (SELECT *, {sql.strict_date('date_rptd')} AS d, 'incident_history' AS source FROM incident_history
      UNION ALL SELECT *, {sql.strict_date('date_rptd')} AS d, 'incident_current' AS source FROM incident_current)
WHERE d IS NOT NULL GROUP BY source
"""
