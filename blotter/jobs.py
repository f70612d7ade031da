"""One entry point per job: ``job(spark, tables_folder) -> DataFrame``.

Each reads the Parquet tables it needs from ``tables_folder`` (see
``blotter.sources.tables``) and returns the job's result lazily.  Jobs whose
purpose is to write tables write them under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import (
    calendar,
    demographics,
    hotspots,
    incidents,
    linkage,
    models,
    offences,
    planning,
    publication,
    segments,
    stations,
    versions,
)
from blotter.streaming import io as stream_io
from blotter.streaming import jobs as streams
from blotter.sources.files import files_stamp
from blotter.sources.schemas import CURRENT, GEOCODES, HISTORY
from blotter.sources.tables import IncidentTables, table_path
from blotter.sources.versioned import VersionedTable
from blotter.sources.workspace import job_folder


def _tables(spark: SparkSession, folder: str) -> IncidentTables:
    return IncidentTables(spark, folder)


def _enriched(spark: SparkSession, folder: str, strategy: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    return incidents.enrich(t.incidents(), t.geocodes, strategy)


# --- loading and enrichment -------------------------------------------------


def load_typed_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Both extracts read with the declared schema and typed; bad values become NULL."""
    t = _tables(spark, folder)
    return incidents.load_typed_incidents(t.history, t.current)


def _enriched_inputs(spark: SparkSession, folder: str) -> str:
    return files_stamp(spark, *(table_path(folder, name) for name in (HISTORY, CURRENT, GEOCODES)))


def enrich_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and return the enriched incident table, replacing an earlier one."""
    path = job_folder(spark, "enriched", folder)
    return incidents.store_enriched(_enriched(spark, folder), path, _enriched_inputs(spark, folder))


def _stored_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table as stored, built anew only when its input files have changed."""
    path = job_folder(spark, "enriched", folder)
    stored = incidents.stored_enriched(spark, path, _enriched_inputs(spark, folder))
    return stored if stored is not None else enrich_incidents(spark, folder)


def enrich_incidents_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Build the enriched incident table, write it as headed CSV and read it back."""
    return incidents.write_enriched_csv(_enriched(spark, folder), job_folder(spark, "enriched_csv", folder))


def validate_incident_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows failing format rules with their reasons; write the rest as clean."""
    t = _tables(spark, folder)
    written = incidents.quarantine(t.incidents(with_source=True), job_folder(spark, "validated", folder))
    return written.select("dr_no", "source", "reason")


def incident_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and unparsable value counts per extract and column."""
    t = _tables(spark, folder)
    return incidents.quality_summary({HISTORY: t.history, CURRENT: t.current})


# --- calendar ---------------------------------------------------------------


def top_months_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Three busiest occurrence months per year on the enriched table, ties kept."""
    return calendar.top_months_per_year(_stored_enriched(spark, folder))


def top_months_per_year_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest-months question answered through Spark SQL over a temporary view."""
    return calendar.top_months_per_year_sql(spark, _stored_enriched(spark, folder))


def monthly_counts_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Incident counts per area and occurrence month over both extracts."""
    return calendar.monthly_counts_by_area(_tables(spark, folder).incidents())


def monthly_counts_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by area, year and month with area-year, area and overall subtotals."""
    return calendar.monthly_counts_rollup(_tables(spark, folder).incidents())


def daily_counts_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts per area with the trailing seven-day mean."""
    return calendar.daily_counts_rolling_7d(_tables(spark, folder).incidents())


def weekly_spikes_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which an area had far more incidents than in the eight before."""
    return calendar.weekly_spikes_by_area(_tables(spark, folder).incidents())


def year_over_year_change_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly counts per area with the previous year's count and the change."""
    return calendar.year_over_year_change_by_area(_tables(spark, folder).incidents())


def weekday_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by weekday and hour of occurrence."""
    return calendar.weekday_hour_counts(_tables(spark, folder).incidents())


def report_delay_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Days from occurrence to report, summarised per occurrence year."""
    return calendar.report_delay_by_year(_tables(spark, folder).incidents())


def approx_report_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile reporting delay per year."""
    return calendar.approx_report_delay_quantiles(_tables(spark, folder).incidents())


def late_report_adjusted_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly report counts with those to expect once late reports are in."""
    return calendar.late_report_adjusted_counts(_tables(spark, folder).incidents())


def premise_trend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per premise description and occurrence year."""
    return calendar.premise_trend_by_year(_tables(spark, folder).incidents())


def status_mix_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents, arrests and arrest share per area and report year."""
    return calendar.status_mix_by_area_year(_tables(spark, folder).incidents())


def firearm_share_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents, firearm incidents and firearm share per area and year."""
    return calendar.firearm_share_by_area_year(_tables(spark, folder).incidents())


# --- parts of the day -------------------------------------------------------


def street_day_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Street incidents per part of the day on the enriched table."""
    return segments.day_segment_counts(_stored_enriched(spark, folder))


def street_day_segments_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Street incidents per part of the day on the raw extracts (no geocode fan-out)."""
    return segments.day_segment_counts(_tables(spark, folder).incidents())


def street_day_segments_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Street incidents per occurrence year and part of the day, on the raw extracts."""
    return segments.day_segment_counts_by_year(_tables(spark, folder).incidents())


# --- demographics and income ------------------------------------------------


def clean_income(spark: SparkSession, folder: str) -> DataFrame:
    """The income table with its income text as a whole number."""
    return demographics.clean_income(_tables(spark, folder).income)


def income_top_bottom_k(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest- and three lowest-income rows, tagged by band."""
    return demographics.income_top_bottom_k(_tables(spark, folder).income)


def geocode_first_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode rows holding the lowest ZIP of their point, ties kept."""
    return demographics.geocode_first_zip(_tables(spark, folder).geocodes)


def _descent_by_income_extremes(spark, folder, strategy=None) -> DataFrame:
    t = _tables(spark, folder)
    return demographics.descent_by_income_extremes(t.history, t.geocodes, t.income, strategy=strategy)


def descent_by_income_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """2015 victim descent counts in the three richest and three poorest ZIP rows."""
    return _descent_by_income_extremes(spark, folder)


def descent_by_income_extremes_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """The descent-by-income job with the geocode join broadcast."""
    return _descent_by_income_extremes(spark, folder, "broadcast")


def descent_by_income_extremes_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The descent-by-income job with a sort-merge join hint."""
    return _descent_by_income_extremes(spark, folder, "merge")


def descent_by_income_extremes_shuffle_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The descent-by-income job with a shuffled-hash join hint."""
    return _descent_by_income_extremes(spark, folder, "shuffle_hash")


def descent_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Victim descent counts per ZIP over all years."""
    t = _tables(spark, folder)
    return demographics.descent_by_zip(t.incidents(), t.geocodes)


def zip_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per ZIP code, computed from the enriched table after storing it anew."""
    return demographics.zip_profiles(enrich_incidents(spark, folder), _tables(spark, folder).income)


def incidents_by_income_quintile(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per ZIP averaged within ZIP income quintiles."""
    t = _tables(spark, folder)
    return demographics.incidents_by_income_quintile(t.incidents(), t.geocodes, t.income)


def income_incident_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation across ZIPs between income and incident count."""
    t = _tables(spark, folder)
    return demographics.income_incident_correlation(t.incidents(), t.geocodes, t.income)


def descent_pivot_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Victim descent group counts per area, one column per group."""
    return demographics.descent_pivot_by_area(_tables(spark, folder).incidents())


def victim_age_bands_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Victim counts by sex and ten-year age band."""
    return demographics.victim_age_bands_by_sex(_tables(spark, folder).incidents())


# --- stations ---------------------------------------------------------------


def assigned_station_per_incident(spark: SparkSession, folder: str) -> DataFrame:
    """Each located firearm incident with its own area's station and distance."""
    t = _tables(spark, folder)
    return stations.assigned_station_per_incident(t.history, t.stations)


def _assigned(spark, folder, by, strategy=None) -> DataFrame:
    t = _tables(spark, folder)
    return stations.assigned_station_distance(t.history, t.stations, by, strategy)


def assigned_station_distance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Firearm incidents and mean distance to their own station, per report year."""
    return _assigned(spark, folder, "year")


def assigned_station_distance_by_year_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned-station distance per year with the station join broadcast."""
    return _assigned(spark, folder, "year", "broadcast")


def assigned_station_distance_by_year_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned-station distance per year with a sort-merge join hint."""
    return _assigned(spark, folder, "year", "merge")


def assigned_station_distance_by_year_shuffle_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned-station distance per year with a shuffled-hash join hint."""
    return _assigned(spark, folder, "year", "shuffle_hash")


def assigned_station_distance_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Firearm incidents and mean distance to their own station, per division."""
    return _assigned(spark, folder, "division")


def nearest_station_per_incident(spark: SparkSession, folder: str) -> DataFrame:
    """Each located firearm incident with its nearest station(s) and distance."""
    t = _tables(spark, folder)
    return stations.nearest_station_per_incident(t.history, t.stations).select(
        "dr_no", "lat", "lon", "prec", "division", "distance_km"
    )


def nearest_station_distance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Firearm incidents and mean nearest-station distance per report year."""
    t = _tables(spark, folder)
    return stations.nearest_station_distance(t.history, t.stations, "year")


def nearest_station_distance_by_precinct(spark: SparkSession, folder: str) -> DataFrame:
    """Firearm incidents and mean nearest-station distance per precinct."""
    t = _tables(spark, folder)
    return stations.nearest_station_distance(t.history, t.stations, "precinct")


def station_closure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, how much farther its firearm incidents would be from the next one."""
    t = _tables(spark, folder)
    return stations.station_closure_impact(t.history, t.stations)


def incident_station_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every located firearm incident paired with every station."""
    t = _tables(spark, folder)
    return stations.incident_station_pairs(t.history, t.stations)


def nearest_vs_assigned_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, firearm incidents nearer to another station than their own."""
    t = _tables(spark, folder)
    return stations.nearest_vs_assigned_mismatch(t.history, t.stations)


def distance_bands_to_nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """Firearm incidents per kilometre band of nearest-station distance."""
    t = _tables(spark, folder)
    return stations.distance_bands_to_nearest_station(t.history, t.stations)


def assigned_and_nearest_distance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per report year: firearm incidents, mean own-station and mean nearest-station distance."""
    t = _tables(spark, folder)
    return stations.assigned_and_nearest_distance_by_year(t.history, t.stations)


def approx_distance_quantiles_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile own-station distance per division."""
    t = _tables(spark, folder)
    return stations.approx_distance_quantiles_by_division(t.history, t.stations)


def area_monthly_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly per-area incidents, firearm and arrest counts and nearest distance."""
    t = _tables(spark, folder)
    return stations.area_monthly_dashboard(t.incidents(), t.stations)


def firearm_incident_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable one-in-a-thousand sample of located firearm incidents."""
    return stations.firearm_incident_sample(_tables(spark, folder).history)


def firearm_incident_sample_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable sample of located firearm incidents in which every area is represented."""
    return stations.firearm_incident_sample_by_area(_tables(spark, folder).history)


# --- hotspots and addresses ------------------------------------------------


def grid_cell_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Located incidents per 0.01-degree grid cell."""
    return hotspots.grid_cell_hotspots(_tables(spark, folder).incidents())


def hotspot_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Dense grid cells grouped into connected hotspot regions."""
    return hotspots.hotspot_regions(_tables(spark, folder).incidents())


def top_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty busiest normalised addresses, ties kept."""
    return hotspots.top_addresses(_tables(spark, folder).incidents())


def approx_top_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses with at least one in a thousand incidents, from one-pass summaries."""
    return hotspots.approx_top_addresses(_tables(spark, folder).incidents())


def approx_distinct_points_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct incident locations per area."""
    return hotspots.approx_distinct_points_by_area(_tables(spark, folder).incidents())


def repeat_location_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, incidents following another there within a week."""
    return hotspots.repeat_location_incidents(_tables(spark, folder).incidents())


def near_repeat_firearm_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Firearm incident pairs within 0.2 km and 7 days of each other."""
    return hotspots.near_repeat_firearm_pairs(_tables(spark, folder).history)


def unmatched_geocode_points(spark: SparkSession, folder: str) -> DataFrame:
    """Located incident points with no geocode row."""
    t = _tables(spark, folder)
    return hotspots.unmatched_geocode_points(t.incidents(), t.geocodes)


def nearest_geocode_zip(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP of the nearest geocoded point for incidents without an exact match."""
    t = _tables(spark, folder)
    return hotspots.nearest_geocode_zip(t.incidents(), t.geocodes)


def recover_coordinates_by_address(spark: SparkSession, folder: str) -> DataFrame:
    """Unlocated incidents with the commonest coordinates of their address."""
    return hotspots.recover_coordinates_by_address(_tables(spark, folder).incidents())


def kmeans_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """k-means hotspot centres of located incidents."""
    return hotspots.kmeans_hotspots(_tables(spark, folder).incidents())


# --- offence codes and data quality -----------------------------------------


def top_offences_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent offence codes per area, ties kept."""
    return offences.top_offences_per_area(_tables(spark, folder).incidents())


def secondary_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each offence code in each of the four code slots."""
    return offences.secondary_offence_counts(_tables(spark, folder).incidents())


def mo_code_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and occurrences of each modus-operandi code."""
    return offences.mo_code_frequencies(_tables(spark, folder).incidents())


def mo_code_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Rows recording each pair of modus-operandi codes."""
    return offences.mo_code_pairs(_tables(spark, folder).incidents())


def offence_code_description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Offence codes recorded with more than one description."""
    return offences.offence_code_description_conflicts(_tables(spark, folder).incidents())


def area_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Area numbers recorded under more than one name."""
    return offences.area_name_conflicts(_tables(spark, folder).incidents())


def report_number_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Report numbers whose year or area prefix disagrees, per extract."""
    t = _tables(spark, folder)
    return offences.report_number_checks({HISTORY: t.history, CURRENT: t.current})


# --- linked reports ----------------------------------------------------------


def linked_incident_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of the same offence, each report close in space and time to another."""
    return linkage.linked_incident_series(_tables(spark, folder).incidents())


def similar_solved_reports(spark: SparkSession, folder: str) -> DataFrame:
    """For each open report, the solved one of the same offence that resembles it most."""
    return linkage.similar_solved_reports(_tables(spark, folder).incidents())


# --- report versions --------------------------------------------------------


def duplicate_report_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Report numbers filed more than once, with rows and versions."""
    return versions.duplicate_report_numbers(_tables(spark, folder).incidents(with_source=True))


def compare_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Per column, how the current extract revises reports that the history also holds."""
    t = _tables(spark, folder)
    return versions.compare_extracts(t.history, t.current)


def latest_report_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per report number, written out and returned."""
    written = versions.write_latest_versions(
        _tables(spark, folder).incidents(with_source=True), job_folder(spark, "latest_versions", folder)
    )
    return written.select("dr_no", "source", "versions", "date_rptd", "status")


def merge_current_into_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched history table upserted with the enriched current extract, in place."""
    t = _tables(spark, folder)
    table = VersionedTable(spark, job_folder(spark, "merged_enriched", folder), "dr_no")
    base = files_stamp(spark, table_path(folder, HISTORY), table_path(folder, GEOCODES))
    batch = files_stamp(spark, table_path(folder, CURRENT))
    merged = versions.merge_extract(table, t.history, t.current, t.geocodes, base, batch)
    return merged.select(*versions.SLIM_ENRICHED)


def export_enriched_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched incidents written partitioned by occurrence year, as read back."""
    t = _tables(spark, folder)
    return versions.export_by_year(t.incidents(), t.geocodes, job_folder(spark, "enriched_by_year", folder))


# --- publication -------------------------------------------------------------


def anonymous_victim_release(spark: SparkSession, folder: str) -> DataFrame:
    """Incident records whose victim details at least five reports share, written for publication."""
    return publication.anonymous_victims(
        _tables(spark, folder).incidents(), job_folder(spark, "anonymous_victims", folder)
    )


def build_lookup_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents split into lists of codes, each with one description, and rows that hold only codes."""
    base = job_folder(spark, "code_lists", folder)
    return publication.split_code_lists(_tables(spark, folder).incidents(), f"{base}/lists", f"{base}/incidents")


# --- streaming over the current extract --------------------------------------


def _is_one_file(spark: SparkSession, folder: str) -> bool:
    return any(f.endswith(f"/{CURRENT}.parquet") for f in _tables(spark, folder).current.inputFiles())


def _arriving(spark: SparkSession, folder: str) -> DataFrame:
    """The current extract as a stream, from one file or from a folder of part files."""
    if _is_one_file(spark, folder):
        return stream_io.read_arriving(spark, folder, f"{CURRENT}.parquet")
    return stream_io.read_arriving(spark, table_path(folder, CURRENT))


def _stream_folder(spark: SparkSession, folder: str, job: str) -> str:
    """Where a stream keeps its progress and results.

    A stream over part files goes on there in every run.  An extract in a single
    file grows by being replaced, which a stream can't see, so every state of
    the file has a folder of its own.
    """
    base = job_folder(spark, job, folder)
    return f"{base}/{files_stamp(spark, table_path(folder, CURRENT))}" if _is_one_file(spark, folder) else base


def _append(spark: SparkSession, folder: str, stream: DataFrame, job: str) -> DataFrame:
    base = _stream_folder(spark, folder, job)
    return stream_io.append_to_table(stream, f"{base}/sink", f"{base}/checkpoint")


def _running(spark: SparkSession, folder: str, aggregated: DataFrame, job: str, keys: list[str]) -> DataFrame:
    base = _stream_folder(spark, folder, job)
    stream_io.update_result_table(aggregated, f"{base}/results", f"{base}/checkpoint")
    return stream_io.read_result_table(spark, f"{base}/results", keys)


def stream_enrich_current(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving current-extract rows enriched with ZIP codes into a sink."""
    t = _tables(spark, folder)
    return _append(spark, folder, streams.enrich_stream(_arriving(spark, folder), t.geocodes), "stream_enrich")


def stream_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts per occurrence month over the arriving extract."""
    agg = streams.monthly_counts_stream(_arriving(spark, folder))
    return _running(spark, folder, agg, "stream_monthly_counts", ["year", "month"])


def stream_street_day_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Running street-incident counts per part of the day."""
    agg = streams.street_day_segments_stream(_arriving(spark, folder))
    return _running(spark, folder, agg, "stream_street_day_segments", ["segment"])


def stream_late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for arriving reports filed more than 30 days after occurrence."""
    return _append(spark, folder, streams.late_reports_stream(_arriving(spark, folder)), "stream_late_reports")


def stream_dedup_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each arriving report number passed through once."""
    return _append(spark, folder, streams.dedup_reports_stream(_arriving(spark, folder)), "stream_dedup")


def stream_nearest_distance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Running firearm counts and mean nearest-station distance per report year."""
    t = _tables(spark, folder)
    agg = streams.nearest_distance_by_year_stream(_arriving(spark, folder), t.stations)
    return _running(spark, folder, agg, "stream_nearest_distance", ["year"])


def stream_weekly_counts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly counts per area, each week closed after a lateness allowance."""
    stream = streams.weekly_counts_stream(_arriving(spark, folder))
    return _append(spark, folder, stream, "stream_weekly_counts")


# --- models and planning ----------------------------------------------------


def firearm_involvement_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality of a firearm-involvement classifier trained on both extracts."""
    return models.firearm_involvement_model(_tables(spark, folder).incidents())


def arrest_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality of an arrest-outcome classifier trained on both extracts."""
    return models.arrest_outcome_model(_tables(spark, folder).incidents())


def victim_descent_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed descent group for rows with a victim but no recognised descent."""
    return models.victim_descent_imputation(_tables(spark, folder).incidents())


def offence_from_mo_codes_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality of predicting the offence code from the report's MO codes."""
    return models.offence_from_mo_codes_model(_tables(spark, folder).incidents())


def monthly_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Six months of forecast incident counts per area, with a backtest error."""
    return planning.monthly_count_forecast(_tables(spark, folder).incidents())


def station_site_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Three new station sites chosen greedily to cut firearm incidents' nearest distance."""
    t = _tables(spark, folder)
    return planning.station_site_selection(t.history, t.stations)
