"""Declared layouts of the input tables.

Every table is read with its schema declared here rather than inferred, so a
scan costs no inference pass and a file whose columns drift fails loudly
instead of silently shifting values.  Parquet binds declared columns by name.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The 28 columns of a raw incident extract, in file order.  Dates and the
# code columns arrive as text and are typed by blotter.plans.incidents.
RAW_INCIDENT_SCHEMA = _schema(
    ("dr_no", LongType()),
    ("date_rptd", StringType()),
    ("date_occ", StringType()),
    ("time_occ", IntegerType()),
    ("area", IntegerType()),
    ("area_name", StringType()),
    ("rpt_dist_no", IntegerType()),
    ("part_1_2", IntegerType()),
    ("crm_cd", IntegerType()),
    ("crm_cd_desc", StringType()),
    ("mocodes", StringType()),
    ("vict_age", IntegerType()),
    ("vict_sex", StringType()),
    ("vict_descent", StringType()),
    ("premis_cd", StringType()),
    ("premis_desc", StringType()),
    ("weapon_used_cd", StringType()),
    ("weapon_desc", StringType()),
    ("status", StringType()),
    ("status_desc", StringType()),
    ("crm_cd_1", StringType()),
    ("crm_cd_2", StringType()),
    ("crm_cd_3", StringType()),
    ("crm_cd_4", StringType()),
    ("location", StringType()),
    ("cross_street", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
)

INCIDENT_COLUMNS = tuple(RAW_INCIDENT_SCHEMA.fieldNames())

# Date columns stored as 'MM/dd/yyyy hh:mm:ss a' text.
DATE_COLUMNS = ("date_rptd", "date_occ")

# Code columns stored as text ('102' or '102.0') that hold whole numbers.
CODE_COLUMNS = (
    "premis_cd",
    "weapon_used_cd",
    "crm_cd_1",
    "crm_cd_2",
    "crm_cd_3",
    "crm_cd_4",
)

# Reverse geocoding: a map point and the ZIP code text found for it.
GEOCODE_SCHEMA = _schema(
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("zipcode", StringType()),
)

# Estimated median household income per ZIP code and community, as text.
INCOME_SCHEMA = _schema(
    ("zip_code", StringType()),
    ("community", StringType()),
    ("median_income", StringType()),
)

# One row per division station; x is longitude and y latitude.
STATION_SCHEMA = _schema(
    ("x", DoubleType()),
    ("y", DoubleType()),
    ("fid", IntegerType()),
    ("division", StringType()),
    ("location", StringType()),
    ("prec", IntegerType()),
)

HISTORY = "incident_history"
CURRENT = "incident_current"
EXTRACTS = (HISTORY, CURRENT)
GEOCODES = "geocodes"
INCOME = "zip_income"
STATIONS = "police_stations"

TABLE_SCHEMAS = {
    HISTORY: RAW_INCIDENT_SCHEMA,
    CURRENT: RAW_INCIDENT_SCHEMA,
    GEOCODES: GEOCODE_SCHEMA,
    INCOME: INCOME_SCHEMA,
    STATIONS: STATION_SCHEMA,
}
