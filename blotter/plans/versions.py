"""Report versions across the two extracts: duplicates, latest versions, upserts, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import lookup
from blotter.plans import duckdb_sql as sql
from blotter.plans.incidents import enrich
from blotter.sources.files import write_parquet
from blotter.sources.schemas import CURRENT, HISTORY, INCIDENT_COLUMNS
from blotter.sources.versioned import VersionedTable, key_bounds
from blotter.sources.workspace import shared_root

# Columns kept by the enriched-table maintenance jobs.
SLIM_ENRICHED = (
    "dr_no", "date_rptd", "date_occ", "area", "premis_desc", "weapon_used_cd", "lat", "lon", "zipcode",
)


def _whole_row():
    return F.struct(*[F.col(c) for c in INCIDENT_COLUMNS])


def duplicate_report_numbers(incidents: DataFrame) -> DataFrame:
    """Report numbers on more than one row, with row counts per extract and distinct versions.

    A version is a distinct whole row (all 28 columns; NULLs equal).  Needs
    a ``source`` column.  Rows are told apart by a SHA-256 digest, so a
    shuffle carries a number and 32 bytes for each instead of all columns.
    The first aggregation, per (number, version), is partial on every task,
    so exact copies of a row collapse before any shuffle however many there
    are; the second runs over distinct versions.
    """
    digest = F.unhex(F.sha2(F.to_json(_whole_row()), 256))
    versions = incidents.groupBy("dr_no", digest.alias("_row")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("source") == HISTORY).alias("_history"),
        F.count_if(F.col("source") == CURRENT).alias("_current"),
    )
    return (
        versions.groupBy("dr_no")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_history").alias("history_rows"),
            F.sum("_current").alias("current_rows"),
            F.count(F.lit(1)).alias("distinct_versions"),
        )
        .where(F.col("row_count") > 1)
    )


def compare_extracts(history: DataFrame, current: DataFrame) -> DataFrame:
    """Per column, how many of the reports in both extracts the current one fills, blanks or changes.

    A report's value in an extract is the set of non-NULL values its rows hold
    there, compared as stored, so neither order nor repeated rows matter.  Sets
    are never gathered: each value notes in which extracts it occurs, and a report
    differs where a value occurs in only one.
    """
    columns = [c for c in INCIDENT_COLUMNS if c != "dr_no"]
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))
    both = history.withColumn("_new", F.lit(False)).unionByName(current.withColumn("_new", F.lit(True)))
    shared = both.groupBy("dr_no").agg(F.count_distinct("_new").alias("_extracts")).where("_extracts = 2")
    held = (
        both.join(shared, "dr_no", "left_semi")
        .select("dr_no", "_new", F.inline(values))
        .groupBy("dr_no", "column_name", "value")
        .agg(F.bool_or(~F.col("_new")).alias("old"), F.bool_or("_new").alias("new"))
    )
    filled = F.col("value").isNotNull()
    reports = held.groupBy("dr_no", "column_name").agg(
        F.bool_or(filled & F.col("old")).alias("old"),
        F.bool_or(filled & F.col("new")).alias("new"),
        F.bool_or(filled & (F.col("old") != F.col("new"))).alias("differs"),
    )
    counts = reports.groupBy("column_name").agg(
        F.count("*").alias("compared_reports"),
        F.count_if(~F.col("old") & F.col("new")).alias("filled_reports"),
        F.count_if(F.col("old") & ~F.col("new")).alias("blanked_reports"),
        F.count_if(F.col("old") & F.col("new") & F.col("differs")).alias("changed_reports"),
    )
    names = history.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counts, "column_name", "left").fillna(0)


def latest_versions(incidents: DataFrame) -> DataFrame:
    """One whole row per report number, preferring the current extract.

    Among the preferred extract's rows the largest row (compared column by
    column) is kept, which makes the choice repeatable.  ``versions`` counts
    the number's distinct whole rows over both extracts.  Needs ``source``.
    Most numbers have one row, which is kept where it is; only rows of repeated
    numbers are shuffled to be compared.  Their copies are removed by a distinct
    that is partial on every task, so a heavily repeated row does not
    concentrate in one task.
    """
    shared_root(incidents.sparkSession)
    counts = incidents.where("dr_no is not null").groupBy("dr_no").agg(F.count("*").alias("_rows"))
    repeated = counts.where("_rows > 1").select("dr_no", F.lit(True).alias("_repeated")).checkpoint()
    marked = lookup(incidents, repeated, ["dr_no"], "left")
    several = F.col("_repeated").isNotNull() | F.col("dr_no").isNull()
    once = marked.where(~several).select(*INCIDENT_COLUMNS, "source", F.lit(1).cast("long").alias("versions"))
    return once.union(_choose_version(marked.where(several)))


def _choose_version(incidents: DataFrame) -> DataFrame:
    """The row to keep of every number, with its count of versions."""
    rank = F.when(F.col("source") == CURRENT, F.lit(1)).otherwise(F.lit(0))
    distinct_rows = incidents.select(
        "dr_no", rank.alias("_pref"), "source", _whole_row().alias("_row")
    ).distinct()
    chosen = distinct_rows.groupBy("dr_no").agg(
        F.max(F.struct("_pref", "source", "_row")).alias("_best"),
        F.count_distinct("_row").alias("versions"),
    )
    return chosen.select(
        F.col("_best._row.*"), F.col("_best.source").alias("source"), "versions"
    ).select(*INCIDENT_COLUMNS, "source", "versions")


def write_latest_versions(incidents: DataFrame, path: str) -> DataFrame:
    """Write the one-version-per-number table and return it as written."""
    write_parquet(latest_versions(incidents), path)
    return incidents.sparkSession.read.parquet(path)


def export_by_year(
    incidents: DataFrame, geocodes: DataFrame, path: str, max_records_per_file: int = 5_000_000
) -> DataFrame:
    """Write enriched incidents partitioned by occurrence year and return them as read back.

    Rows are dealt out by year before the write, and large years to several
    tasks, so every year has as many files as its size asks for.  Rows without an
    occurrence date go to the NULL-year partition.
    """
    enriched = enrich(incidents, geocodes).withColumn("occ_year", F.year("date_occ"))
    (
        enriched.hint("rebalance", "occ_year")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("occ_year")
        .parquet(path)
    )
    written = incidents.sparkSession.read.schema(enriched.schema).parquet(path)
    return written.select(*SLIM_ENRICHED, F.col("occ_year").cast("int").alias("occ_year"))


def merge_extract(
    table: VersionedTable, history: DataFrame, current: DataFrame, geocodes: DataFrame, base_tag: str, batch_tag: str
) -> DataFrame:
    """The enriched history in ``table``, upserted with the enriched current extract.

    The tags name the files that each side comes from.  The enriched history is
    stored once and used again while its tag stays the same, and a batch that is
    already in the table is not applied again.
    """
    tag = f"{base_tag} {batch_tag}"
    merged = table.find(tag)
    if not merged:
        base = table.find(base_tag) or table.write(enrich(history, geocodes), key_bounds(history, table.key), base_tag)
        merged = table.upsert(enrich(current, geocodes), base, tag)
    return table.read(merged)


_TAGGED = (
    "(SELECT *, 'incident_history' AS source FROM incident_history "
    "UNION ALL SELECT *, 'incident_current' AS source FROM incident_current)"
)
_ROW = "(" + ", ".join(sql.ALL_COLS) + ")"

DUPLICATE_REPORT_NUMBERS_SQL = f"""
SELECT dr_no, count(*) AS row_count,
       count(*) FILTER (WHERE source = 'incident_history') AS history_rows,
       count(*) FILTER (WHERE source = 'incident_current') AS current_rows,
       count(DISTINCT {_ROW}) AS distinct_versions
FROM {_TAGGED} GROUP BY dr_no HAVING count(*) > 1
"""

_VALUES = "list_sort(list(DISTINCT CAST({c} AS VARCHAR)) FILTER (WHERE {c} IS NOT NULL))"
_COMPARED = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, h.v AS h, n.v AS n "
    f"FROM (SELECT dr_no, {_VALUES.format(c=c)} AS v FROM incident_history GROUP BY dr_no) h "
    f"JOIN (SELECT dr_no, {_VALUES.format(c=c)} AS v FROM incident_current GROUP BY dr_no) n USING (dr_no)"
    for c in INCIDENT_COLUMNS
    if c != "dr_no"
)

COMPARE_EXTRACTS_SQL = f"""
SELECT column_name, count(*) AS compared_reports, count(*) FILTER (WHERE h IS NULL AND n IS NOT NULL) AS filled_reports,
       count(*) FILTER (WHERE h IS NOT NULL AND n IS NULL) AS blanked_reports,
       count(*) FILTER (WHERE h <> n) AS changed_reports
FROM ({_COMPARED}) GROUP BY column_name
"""

MERGE_CURRENT_INTO_ENRICHED_SQL = f"""
SELECT {", ".join(SLIM_ENRICHED)} FROM (
  SELECT * FROM (SELECT {sql.typed_select('i.')}, g.zipcode AS zipcode
                 FROM incident_history i LEFT JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon)
  WHERE dr_no NOT IN (SELECT dr_no FROM incident_current)
  UNION ALL
  SELECT {sql.typed_select('i.')}, g.zipcode AS zipcode
  FROM incident_current i LEFT JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon
)
"""

EXPORT_ENRICHED_BY_YEAR_SQL = f"""
SELECT {", ".join(SLIM_ENRICHED)}, CAST(year(date_occ) AS INTEGER) AS occ_year FROM {sql.ENRICHED}
"""
