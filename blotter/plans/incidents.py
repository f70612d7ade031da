"""Typing, enrichment, validation and quality profiling of the raw extracts."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import WHOLE_NUMBER, code_to_int
from blotter.functions.dates import parse_date, parse_timestamp
from blotter.operators.joins import lookup
from blotter.plans import duckdb_sql as sql
from blotter.sources.files import read_csv, write_csv, write_parquet
from blotter.sources.schemas import CODE_COLUMNS, DATE_COLUMNS, INCIDENT_COLUMNS
from blotter.sources.tables import append

log = logging.getLogger(__name__)

ENRICHED_COLUMNS = (*INCIDENT_COLUMNS, "zipcode")

# What a stored enriched table was made from is noted beside it.
_NOTE, _NOTE_SUFFIX = "made_from string", "_made_from"


def type_incidents(raw: DataFrame, dates: str = "date") -> DataFrame:
    """Convert raw extract columns to their types in one projection.

    Dates become DATE (``dates='date'``) or TIMESTAMP (``dates='timestamp'``),
    parsed strictly; code text becomes INT when it is a whole number.  Bad
    values become NULL; no row is dropped and no text is trimmed.  Columns
    other than the 28 incident columns pass through unchanged.
    """
    parse = parse_date if dates == "date" else parse_timestamp
    cols = []
    for c in raw.columns:
        if c in DATE_COLUMNS:
            cols.append(parse(c).alias(c))
        elif c in CODE_COLUMNS:
            cols.append(code_to_int(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def load_typed_incidents(history: DataFrame, current: DataFrame) -> DataFrame:
    """Both raw extracts appended and typed, dates as timestamps."""
    return type_incidents(append(history, current), dates="timestamp")


def import_extracts(extracts: dict[str, DataFrame], path: str) -> DataFrame:
    """Type raw extracts, write them as one table with their ``source`` and return it as written.

    ``extracts`` maps each source's name to its raw rows, such as a CSV file read
    under its published headers.  Earlier output at ``path`` is replaced.
    """
    rows = append(*(df.select(F.lit(name).alias("source"), *INCIDENT_COLUMNS) for name, df in extracts.items()))
    typed = type_incidents(rows)
    write_parquet(typed, path)
    return typed.sparkSession.read.schema(typed.schema).parquet(path)


# A number as text: digits with an optional sign, decimals and exponent.
NUMBER = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
DIGITS = r"\A[+-]?[0-9]+\z"


def column_types(text: DataFrame) -> DataFrame:
    """The narrowest type that fits every non-empty value of each text column: ``column_name, type``.

    'int' and 'bigint' are whole numbers of 32 and 64 bits, 'double' any number,
    'string' everything else and columns without values.  One pass sums up what
    each column's values rule out, so the order of rows doesn't matter and tasks
    can be added up.
    """
    tests = {}
    for i, name in enumerate(text.columns):
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        whole = value.rlike(DIGITS)
        for kind in ("int", "bigint"):
            tests[f"{kind}_{i}"] = F.when(value.isNotNull(), whole & value.try_cast(kind).isNotNull())
        tests[f"double_{i}"] = value.rlike(NUMBER)
    fits = text.select(*(t.alias(c) for c, t in tests.items())).agg(*(F.bool_and(c).alias(c) for c in tests))

    def narrowest(i: int) -> Column:
        first = F.when(F.col(f"int_{i}"), "int").when(F.col(f"bigint_{i}"), "bigint").when(F.col(f"double_{i}"), "double")
        return first.otherwise("string")

    rows = [F.struct(F.lit(c).alias("column_name"), narrowest(i).alias("type")) for i, c in enumerate(text.columns)]
    return fits.select(F.inline(F.array(*rows)))


def compare_column_types(history: DataFrame, current: DataFrame) -> DataFrame:
    """The inferred type of every incident column in both extracts, read as text, and whether they agree."""
    names = history.sparkSession.createDataFrame([(c,) for c in INCIDENT_COLUMNS], "column_name string")
    for df, label in ((history, "history_type"), (current, "current_type")):
        names = names.join(F.broadcast(column_types(df).withColumnRenamed("type", label)), "column_name")
    return names.withColumn("same_type", F.col("history_type") == F.col("current_type"))


def enrich(
    incidents: DataFrame, geocodes: DataFrame, strategy: str | None = None
) -> DataFrame:
    """Typed incidents with the ZIP code of every geocode row at their exact point.

    A left join on exact (lat, lon) equality: a point with several geocode
    rows gives one row per geocode row, a point with none (or a NULL
    coordinate) one row with NULL ``zipcode``.  The geocode table is a
    fixed-size dimension and is broadcast after a size check, so the
    incidents are never shuffled for the join, however skewed their points.
    """
    typed = type_incidents(incidents)
    zips = geocodes.select("lat", "lon", "zipcode")
    joined = lookup(typed, zips, ["lat", "lon"], "left", strategy)
    return joined.select(*ENRICHED_COLUMNS)


def write_enriched(enriched: DataFrame, path: str) -> DataFrame:
    """Write the enriched table to ``path`` (replacing earlier output) and read it back.

    The read-back table is returned, so later steps start from the written
    files rather than recomputing the join.  Its row count, which Parquet
    answers from file footers, is logged.
    """
    write_parquet(enriched, path)
    written = enriched.sparkSession.read.schema(enriched.schema).parquet(path)
    log.info("enriched incidents written to %s: %d rows", path, written.count())
    return written


def stored_enriched(spark: SparkSession, path: str, made_from: str) -> DataFrame | None:
    """The enriched table at ``path`` if it is complete and was made from these files."""
    try:
        notes = spark.read.schema(_NOTE).parquet(f"{path}{_NOTE_SUFFIX}").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        notes = []
    return spark.read.parquet(path) if notes == [(made_from,)] else None


def store_enriched(enriched: DataFrame, path: str, made_from: str) -> DataFrame:
    """Write the enriched table with a note of what it was made from.

    The note is emptied first and written last, so a table that a stopped job
    left behind is not taken for a complete one.
    """
    def note(text: str) -> None:
        write_parquet(enriched.sparkSession.createDataFrame([(text,)], _NOTE).coalesce(1), f"{path}{_NOTE_SUFFIX}")

    note("")
    written = write_enriched(enriched, path)
    note(made_from)
    return written


def write_enriched_csv(enriched: DataFrame, path: str) -> DataFrame:
    """Write the enriched table as headed CSV at ``path`` and read it back typed.

    For tools that only read text.  The read binds columns by header name
    against the enriched layout and rejects a file whose header differs.
    """
    write_csv(enriched, path)
    written = read_csv(enriched.sparkSession, path, enriched.schema)
    log.info("enriched incidents written as CSV to %s", path)
    return written


# --- validation -------------------------------------------------------------

REASONS = (
    "bad_date_rptd",
    "bad_date_occ",
    "occ_after_report",
    "bad_time",
    "bad_coordinates",
    "bad_code",
)


def failed_rules(raw: DataFrame) -> Column:
    """Array of the rule names a raw incident row fails (empty when it passes)."""
    rptd, occ = parse_timestamp("date_rptd"), parse_timestamp("date_occ")
    t, lat, lon = F.col("time_occ"), F.col("lat"), F.col("lon")
    bad_code = F.lit(False)
    for c in CODE_COLUMNS:
        bad_code = bad_code | (F.col(c).isNotNull() & ~F.col(c).rlike(WHOLE_NUMBER))
    checks = {
        "bad_date_rptd": rptd.isNull(),
        "bad_date_occ": occ.isNull(),
        "occ_after_report": F.coalesce(occ > rptd, F.lit(False)),
        "bad_time": t.isNull() | ~((t >= 0) & (t <= 2359) & (t % 100 < 60)),
        "bad_coordinates": lat.isNull() | lon.isNull() | ((lat == 0) != (lon == 0)),
        "bad_code": bad_code,
    }
    return F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS]))


def validate(incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (failures, passing rows).

    ``failures`` has one row per (input row, failed rule) with the row's
    columns and a ``reason``; passing rows keep their raw columns.
    """
    checked = incidents.withColumn("_reasons", failed_rules(incidents))
    failures = checked.where(F.size("_reasons") > 0).select(
        *incidents.columns, F.explode("_reasons").alias("reason")
    )
    passing = checked.where(F.size("_reasons") == 0).drop("_reasons")
    return failures, passing


def quarantine(incidents: DataFrame, path: str) -> DataFrame:
    """Write checked rows once, split into a quarantine and a clean table.

    Rows go to ``path`` partitioned by ``passed``: ``passed=false`` is the
    quarantine (raw columns plus the ``reasons`` they failed) and
    ``passed=true`` the clean table (an empty ``reasons``).  One scan of the
    input feeds both.  Returns one row per (quarantined row, reason), read
    from the written quarantine.
    """
    checked = incidents.withColumn("reasons", failed_rules(incidents)).withColumn(
        "passed", F.size("reasons") == 0
    )
    write_parquet(checked, path, partition_by=("passed",))
    written = incidents.sparkSession.read.schema(checked.schema).parquet(path)
    return written.where(~F.col("passed")).select(
        *incidents.columns, F.explode("reasons").alias("reason")
    )


def quality_summary(extracts: dict[str, DataFrame]) -> DataFrame:
    """Per extract and column: rows, NULL values and values that fail typing.

    ``extracts`` maps each extract's name to its raw rows.  One aggregation
    pass per extract computes every count for every column (a global
    aggregate, so an empty extract still reports zeros); the results are
    turned into one row per (source, column).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in INCIDENT_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if c in DATE_COLUMNS:
            bad = F.col(c).isNotNull() & parse_timestamp(c).isNull()
        elif c in CODE_COLUMNS:
            bad = F.col(c).isNotNull() & ~F.col(c).rlike(WHOLE_NUMBER)
        else:
            bad = F.lit(False)
        aggs.append(F.count_if(bad).alias(f"u_{c}"))
    per_source = append(
        *[df.agg(*aggs).withColumn("source", F.lit(name)) for name, df in extracts.items()]
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{c}").alias("nulls"),
                F.col(f"u_{c}").alias("unparsable"),
            )
            for c in INCIDENT_COLUMNS
        ]
    )
    return per_source.select(
        "source", F.col("_rows").alias("rows"), F.inline(cells)
    ).select("source", "column_name", "rows", "nulls", "unparsable")


LOAD_TYPED_INCIDENTS_SQL = (
    f"SELECT {sql.typed_select(dates='timestamp')} FROM {sql.INCIDENTS}"
)

ENRICH_INCIDENTS_SQL = f"SELECT * FROM {sql.ENRICHED}"

_RULES_SQL = [
    ("bad_date_rptd", f"{sql.strict_ts('date_rptd')} IS NULL"),
    ("bad_date_occ", f"{sql.strict_ts('date_occ')} IS NULL"),
    (
        "occ_after_report",
        f"coalesce({sql.strict_ts('date_occ')} > {sql.strict_ts('date_rptd')}, false)",
    ),
    (
        "bad_time",
        "time_occ IS NULL OR NOT (time_occ >= 0 AND time_occ <= 2359 AND time_occ % 100 < 60)",
    ),
    ("bad_coordinates", "lat IS NULL OR lon IS NULL OR ((lat = 0) <> (lon = 0))"),
    (
        "bad_code",
        " OR ".join(
            f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '[0-9]+(\\.0)?'))"
            for c in sql.CODE_COLS
        ),
    ),
]

VALIDATE_INCIDENT_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT dr_no, src AS source, '{name}' AS reason FROM "
    f"(SELECT *, 'incident_history' AS src FROM incident_history UNION ALL "
    f"SELECT *, 'incident_current' AS src FROM incident_current) WHERE {cond}"
    for name, cond in _RULES_SQL
)


def _quality_sql() -> str:
    parts = []
    for src in ("incident_history", "incident_current"):
        for c in sql.ALL_COLS:
            if c in ("date_rptd", "date_occ"):
                bad = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {sql.strict_ts(c)} IS NULL)"
            elif c in sql.CODE_COLS:
                bad = (
                    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT "
                    f"regexp_full_match({c}, '[0-9]+(\\.0)?'))"
                )
            else:
                bad = "0"
            parts.append(
                f"SELECT '{src}' AS source, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, CAST({bad} AS BIGINT) AS unparsable "
                f"FROM {src}"
            )
    return " UNION ALL ".join(parts)


INCIDENT_QUALITY_SUMMARY_SQL = _quality_sql()
