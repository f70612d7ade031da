"""DuckDB SQL fragments shared by the expected-result queries of the plans.

They restate the typing rules in DuckDB's dialect: strict date parsing,
whole-number code text, firearm codes, located points and the great-circle
distance.
"""

from __future__ import annotations


def strict_ts(x: str) -> str:
    """Strict 'MM/dd/yyyy hh:mm:ss a' parse to a timestamp, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} "
        f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)') "
        f"THEN try_strptime({x}, '%m/%d/%Y %I:%M:%S %p') END)"
    )


def strict_date(x: str) -> str:
    return f"CAST({strict_ts(x)} AS DATE)"


def code_int(x: str) -> str:
    """Whole-number code text ('102' or '102.0') to an integer, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]+(\\.0)?') "
        f"THEN TRY_CAST(regexp_replace({x}, '\\.0$', '') AS INTEGER) END)"
    )


def firearm(x: str) -> str:
    return f"coalesce(starts_with(CAST({code_int(x)} AS VARCHAR), '1'), false)"


def located(lat: str = "lat", lon: str = "lon") -> str:
    return f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} <> 0 AND {lon} <> 0)"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str, radius: float = 6373.0) -> str:
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * "
        f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    hc = f"(CASE WHEN {h} > 1 THEN 1.0 WHEN {h} < 0 THEN 0.0 ELSE {h} END)"
    return f"({radius} * (2 * atan2(sqrt({hc}), sqrt(1 - {hc}))))"


def digits_int(x: str) -> str:
    return f"TRY_CAST(regexp_replace({x}, '[^0-9]', '', 'g') AS INTEGER)"


def descent(x: str) -> str:
    return (
        f"(CASE WHEN {x} = 'W' THEN 'White' WHEN {x} = 'B' THEN 'Black' "
        f"WHEN {x} IN ('H','L','M') THEN 'Hispanic/Latin/Mexican' "
        f"WHEN {x} IN ('A','C','D','F','G','I','J','K','O','P','S','U','V','X','Z') "
        f"THEN 'Unknown' END)"
    )


def segment(t: str) -> str:
    return (
        f"(CASE WHEN {t} >= 500 AND {t} < 1200 THEN 'Morning' "
        f"WHEN {t} >= 1200 AND {t} < 1700 THEN 'Afternoon' "
        f"WHEN {t} >= 1700 AND {t} < 2100 THEN 'Evening' "
        f"WHEN {t} IS NOT NULL THEN 'Night' END)"
    )


CODE_COLS = ("premis_cd", "weapon_used_cd", "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")

ALL_COLS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no",
    "part_1_2", "crm_cd", "crm_cd_desc", "mocodes", "vict_age", "vict_sex", "vict_descent",
    "premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc", "status", "status_desc",
    "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4", "location", "cross_street", "lat", "lon",
)


def typed_select(src: str = "", dates: str = "date") -> str:
    """Select list typing every incident column, prefixed by ``src``."""
    out = []
    for c in ALL_COLS:
        ref = f"{src}{c}"
        if c in ("date_rptd", "date_occ"):
            expr = strict_date(ref) if dates == "date" else strict_ts(ref)
        elif c in CODE_COLS:
            expr = code_int(ref)
        else:
            expr = ref
        out.append(f"{expr} AS {c}")
    return ", ".join(out)


# Both extracts appended.
INCIDENTS = "(SELECT * FROM incident_history UNION ALL SELECT * FROM incident_current)"

# Typed incidents left-joined to every geocode row at the exact point.
ENRICHED = (
    f"(SELECT {typed_select('i.')}, g.zipcode AS zipcode "
    f"FROM {INCIDENTS} i LEFT JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon)"
)

# Geocode rows holding the lowest ZIP text of their point, NULL lowest.
FIRST_ZIP = (
    "(SELECT lat, lon, zipcode FROM (SELECT *, rank() OVER (PARTITION BY lat, lon "
    "ORDER BY zipcode ASC NULLS FIRST) AS r FROM geocodes) WHERE r = 1)"
)

# Located firearm rows of the history extract.
FIREARM_HISTORY = (
    f"(SELECT *, {strict_date('date_rptd')} AS rptd FROM incident_history "
    f"WHERE {located()} AND {firearm('weapon_used_cd')})"
)

# Stations with a position.
PLACED_STATIONS = "(SELECT * FROM police_stations WHERE x IS NOT NULL AND y IS NOT NULL)"

# Located firearm history rows with their nearest station(s).
NEAREST_HISTORY = (
    f"(SELECT * FROM (SELECT f.*, s.prec AS s_prec, s.division AS s_division, "
    f"{haversine('f.lat', 'f.lon', 's.y', 's.x')} AS d, "
    f"min({haversine('f.lat', 'f.lon', 's.y', 's.x')}) OVER (PARTITION BY f.rid) AS dmin "
    f"FROM (SELECT *, row_number() OVER () AS rid FROM {FIREARM_HISTORY} WHERE dr_no IS NOT NULL) f, "
    f"{PLACED_STATIONS} s) WHERE d = dmin)"
)
