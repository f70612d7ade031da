"""Spark-native analytics over dated, geolocated incident reports.

The package reads raw incident extracts together with reverse-geocoding,
ZIP income and police-station tables, and answers reporting questions
about them: busiest months, parts of the day, victim demographics by
income, distances from incidents to stations, hotspots and data quality.

Layout:

* ``blotter.sources``   - declared schemas, table readers, writers and the
  shared work folder.
* ``blotter.functions`` - Column expressions (date parsing, code cleaning,
  labels, great-circle distance).
* ``blotter.operators`` - reusable DataFrame operators (size-checked joins,
  ranking and top-k, nearest-site search, connected regions, sketches).
* ``blotter.plans``     - the end-to-end jobs, each a function of
  DataFrames, plus DuckDB SQL that states the expected result where SQL can.
* ``blotter.streaming`` - Structured Streaming versions of the jobs that run
  over an arriving extract.
* ``blotter.jobs``      - one ``(spark, tables_folder)`` entry point per job.
"""

__version__ = "0.1.0"
