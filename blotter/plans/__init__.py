"""End-to-end jobs over the incident tables.

Each job is a function of DataFrames that returns a DataFrame; none of them
collects rows, prints or starts a session.  Where a job's result can be
stated in SQL, its module also holds DuckDB SQL over the raw tables (viewed
under their table names) that computes the same rows; the tests compare the
two.

Modules:

* ``incidents``    - typing, enrichment with ZIP codes, validation, quality profile
* ``calendar``     - busiest months, monthly series and rollups, rolling and
  yearly change, delays, status and firearm mixes
* ``segments``     - street incidents per part of the day
* ``demographics`` - victim descent and age, ZIP income bands, quintiles, correlation
* ``stations``     - own-station and nearest-station distances and their views
* ``hotspots``     - grid cells, regions, addresses, repeat locations, near repeats,
  geocode gaps, k-means centres
* ``offences``     - offence-code and MO-code counts and consistency checks
* ``versions``     - duplicate report numbers, latest versions, upserts, exports
* ``models``       - Spark ML classifiers with held-out quality
* ``planning``     - monthly forecasts and new station sites
* ``duckdb_sql``   - shared fragments of the DuckDB SQL statements
"""
