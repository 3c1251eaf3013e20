"""Named jobs over a folder of input tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
raw deliveries as ``<name>.parquet``, and returns a DataFrame. Jobs that write
tables place them in a fresh folder below ``spark.checkpoint.dir`` unless a
target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import profile
from martkit.plans import (catalog, estimates, fleet, incremental, mart, models, network, quality, refresh,
                           rentals, reports, students)
from martkit.session import new_work_dir
from martkit.sources import csv, specs
from martkit.sources.tables import counts_frame, read_raw, table_path
from martkit.streaming import trips as trip_streams


# ---------------------------------------------------------------- shared inputs

def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw input table of ``tables_dir`` with its declared schema."""
    return read_raw(spark, tables_dir, name)


def clean_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ride records (see ``rentals.clean_trips``)."""
    return rentals.clean_trips(raw(spark, tables_dir, "trip_raw"))


def report_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips reduced to the columns the demand reports read."""
    return clean_trip_rows(spark, tables_dir).select(
        "start_time", F.col("trip_duration").cast("double").alias("duration"), "user_type")


def weather_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather dimension: one row per delivered day, gaps filled."""
    return rentals.dim_weather(rentals.clean_weather(raw(spark, tables_dir, "weather_raw")))


# ---------------------------------------------------------------- rental mart

def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides with a user type, both times parsed, gender as M/F text; repeats kept."""
    return clean_trip_rows(spark, tables_dir)


def clean_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct weather day, empty columns dropped, measure gaps interpolated."""
    return rentals.clean_weather(raw(spark, tables_dir, "weather_raw"))


def dim_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dock id, named from its earliest start-role trip."""
    return rentals.dim_station(clean_trip_rows(spark, tables_dir))


def dim_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned weather with model column names and a yyyymmdd key."""
    return weather_days(spark, tables_dir)


def dim_bike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bike seen on a cleaned trip with its printed label."""
    return rentals.dim_bike(clean_trip_rows(spark, tables_dir))


def fact_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips with a dense id in time order."""
    return rentals.fact_trip(clean_trip_rows(spark, tables_dir))


# ---------------------------------------------------------------- demand reports

def trips_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per month name, years pooled, on days with weather."""
    return reports.trips_per_month(report_trips(spark, tables_dir), weather_days(spark, tables_dir))


def trips_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per meteorological season on days with weather."""
    return reports.trips_per_season(report_trips(spark, tables_dir), weather_days(spark, tables_dir))


def avg_duration_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip duration per month name on days with weather."""
    return reports.avg_duration_per_month(report_trips(spark, tables_dir),
                                          weather_days(spark, tables_dir))


def trips_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per hour of start over all cleaned trips."""
    return reports.trips_per_hour(report_trips(spark, tables_dir))


def trips_per_temp_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips in six equal-size bands of days ranked by average temperature."""
    return reports.trips_per_temp_range(report_trips(spark, tables_dir),
                                        weather_days(spark, tables_dir))


def trips_per_wind_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips in four equal-size bands of days ranked by average wind speed."""
    return reports.trips_per_wind_speed(report_trips(spark, tables_dir),
                                        weather_days(spark, tables_dir))


def trips_with_prec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand on wet against dry days: trips, active days, trips per day, unused days."""
    return reports.trips_with_prec(report_trips(spark, tables_dir), weather_days(spark, tables_dir))


def trips_per_weather_band(spark: SparkSession, tables_dir: str, measure: str = "snow_depth",
                           n: int = 5) -> DataFrame:
    """Trips in ``n`` equal-size bands of days ranked by any weather measure."""
    return reports.trips_per_weather_band(report_trips(spark, tables_dir),
                                          weather_days(spark, tables_dir), measure, n)


def daily_demand_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weather day with its trip demand, the base of weather-impact analysis."""
    return reports.daily_demand_weather(report_trips(spark, tables_dir),
                                        weather_days(spark, tables_dir))


# ---------------------------------------------------------------- learner refresh

def clean_student_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned learner rows (see ``students.clean_students``)."""
    return students.clean_students(raw(spark, tables_dir, "students_raw"))


def report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide learner report rows."""
    return students.student_report(clean_student_rows(spark, tables_dir), raw(spark, tables_dir, "jobs"),
                                   raw(spark, tables_dir, "courses"))


def clean_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct learner rows with contact and name split and numbers and dates typed."""
    return clean_student_rows(spark, tables_dir)


def student_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean learner row with its job category and career path attributes."""
    return report_rows(spark, tables_dir)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learner job and career-path ids with no parent row, with the rows holding each."""
    return students.foreign_key_findings(clean_student_rows(spark, tables_dir),
                                         raw(spark, tables_dir, "jobs"), raw(spark, tables_dir, "courses"))


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated keys of the learner, lookup and weather tables."""
    return students.primary_key_findings(
        clean_student_rows(spark, tables_dir), raw(spark, tables_dir, "courses"),
        raw(spark, tables_dir, "jobs"), clean_weather(spark, tables_dir))


def career_path_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learners, courses taken and hours spent per career path."""
    return students.career_path_summary(report_rows(spark, tables_dir))


def job_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learners and hours spent per job category, with its average salary."""
    return students.job_category_summary(report_rows(spark, tables_dir))


def path_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each learner's hours spent as a share of the path's planned hours."""
    return students.path_progress(report_rows(spark, tables_dir))


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learners per email domain, to spot bulk or invalid sign-ups."""
    return students.email_domain_counts(clean_student_rows(spark, tables_dir))


def learners_by_birth_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learners and mean hours by birth decade and sex."""
    return students.learners_by_birth_decade(clean_student_rows(spark, tables_dir))


def learner_field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, invalid and valid raw values per learner field."""
    return students.learner_field_quality(raw(spark, tables_dir, "students_raw"))


def export_student_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the wide report as CSV with a header to ``target``; one row with the row count."""
    target = target or new_work_dir(spark, "student_report_csv")
    n = csv.write_csv(report_rows(spark, tables_dir), target)
    return counts_frame(spark, {"report": n}).select("row_count")


def load_students_strict(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Typed load of students, courses and student_jobs, or an error and no writes."""
    target = target or new_work_dir(spark, "students_strict")
    return refresh.load_strict(spark, clean_student_rows(spark, tables_dir),
                               raw(spark, tables_dir, "courses"), raw(spark, tables_dir, "jobs"), target)


def load_students_with_rejects(spark: SparkSession, tables_dir: str,
                               target: str | None = None) -> DataFrame:
    """One learner row per id into ``students``, the extra rows with a reason into rejects."""
    target = target or new_work_dir(spark, "students_with_rejects")
    return refresh.load_with_rejects(spark, clean_student_rows(spark, tables_dir), target)


def audit_and_publish(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stage a learner refresh, audit it and publish it when the gate passes."""
    root = root or new_work_dir(spark, "learner_mart")
    version, _ = refresh.stage(spark, raw(spark, tables_dir, "students_raw"),
                               raw(spark, tables_dir, "courses"), raw(spark, tables_dir, "jobs"), root)
    return refresh.audit_and_publish(spark, root, version)


def refresh_students(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Whole learner refresh: stage, audit and publish; per-table row counts."""
    root = root or new_work_dir(spark, "learner_mart")
    return refresh.refresh(spark, raw(spark, tables_dir, "students_raw"),
                           raw(spark, tables_dir, "courses"), raw(spark, tables_dir, "jobs"), root)


def read_published_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the learner mart, then read the wide report where its readers find it."""
    root = root or new_work_dir(spark, "learner_mart")
    refresh_students(spark, tables_dir, root)
    return refresh.read_published_report(spark, root)


def type_students_strict(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Delivered learner values that typing would lose; the typed learners are loaded only if there are none."""
    return refresh.load_typed_or_findings(raw(spark, tables_dir, "students_raw"),
                                          target or new_work_dir(spark, "typed_learners"))


def release_anonymous_learners(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Learner figures by path, job, sex and age, with no group of fewer than ``k`` learners."""
    return students.anonymous_groups(clean_student_rows(spark, tables_dir), k)


def resolve_learner_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learner ids that belong to one person, by shared email or by name and birth date."""
    return students.learner_identities(students.clean_students(raw(spark, tables_dir, "students_raw")))


# ---------------------------------------------------------------- source quality

def raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All five raw tables by name, with the columns and types in which they are stored."""
    return {name: spark.read.parquet(table_path(tables_dir, name)) for name in specs.RAW_TABLES}


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of every raw table."""
    return profile.null_counts(raw_tables(spark, tables_dir))


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog-style profile: position, type, rows and non-null count per column."""
    return profile.profile_tables(raw_tables(spark, tables_dir))


def duplicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats per raw table."""
    return profile.duplicate_counts(raw_tables(spark, tables_dir))


def describe_trip_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the numeric trip columns."""
    return profile.describe_numeric(raw(spark, tables_dir, "trip_raw"), quality.TRIP_NUMERIC)


def user_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered user types, null included, with their row counts."""
    return quality.user_type_values(raw(spark, tables_dir, "trip_raw"))


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six overlapping rider cohorts used to judge inferring a missing user type."""
    return quality.cohort_sizes(raw(spark, tables_dir, "trip_raw"))


def trips_missing_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rides delivered without a user type."""
    return quality.trips_missing_user_type(raw(spark, tables_dir, "trip_raw"))


def preview_trips(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` cleaned trips in a repeatable order."""
    return quality.preview_trips(clean_trip_rows(spark, tables_dir), n)


def weather_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inside the weather span with no weather row, and their trips."""
    return quality.weather_missing_days(raw(spark, tables_dir, "weather_raw"),
                                        report_trips(spark, tables_dir))


def station_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dock ids delivered with more than one name or position, per variant."""
    return quality.station_name_conflicts(clean_trip_rows(spark, tables_dir))


def late_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file, rides belonging to an earlier month than the file."""
    return quality.late_delivery_summary(raw(spark, tables_dir, "trip_raw"))


def quarantine_bad_trips(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the raw rides that the mart cannot use, with their reason, to a table of their own, and return it."""
    target = target or new_work_dir(spark, "quarantined_trips")
    checked = quality.checked_trips(raw(spark, tables_dir, "trip_raw"))
    checked.where(F.col("reason").isNotNull()).drop("outcome").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- fleet analytics

def station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and round trips per dock."""
    return fleet.station_activity(clean_trip_rows(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest dock pairs with their exact median duration."""
    return fleet.top_routes(clean_trip_rows(spark, tables_dir), k)


def station_daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes taken out and brought in per dock and day."""
    return fleet.station_daily_net_flow(clean_trip_rows(spark, tables_dir))


def nearest_docks(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest other docks of each dock, to send riders on when it is empty or full."""
    return fleet.nearest_docks(dim_station(spark, tables_dir), k)


def plan_dock_rebalancing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which bikes to move between which docks each night, so that every dock starts the next day as it started this one."""
    return fleet.plan_dock_rebalancing(clean_trip_rows(spark, tables_dir), dim_station(spark, tables_dir))


def bikes_docked_overnight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes standing at each dock each midnight, and since when."""
    return fleet.bikes_docked_overnight(clean_trip_rows(spark, tables_dir))


def bike_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, ride time, active days and first and last use per bike."""
    return fleet.bike_usage(clean_trip_rows(spark, tables_dir))


def bike_rebalancing_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes moved between docks by staff between consecutive trips."""
    return fleet.bike_rebalancing_moves(clean_trip_rows(spark, tables_dir))


def long_trips(spark: SparkSession, tables_dir: str, threshold: int = 86400) -> DataFrame:
    """Rides longer than ``threshold`` seconds (a day by default)."""
    return fleet.long_trips(clean_trip_rows(spark, tables_dir), threshold)


def trips_per_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trend with years apart: trips, riders by type, mean duration."""
    return fleet.trips_per_year_month(clean_trip_rows(spark, tables_dir))


def hourly_trips_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day demand by rider type and weekday against weekend."""
    return fleet.hourly_trips_by_user_type(clean_trip_rows(spark, tables_dir))


def trips_per_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, active days and trips per active day per weekday."""
    return fleet.trips_per_weekday(clean_trip_rows(spark, tables_dir))


def rider_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration by rider age band and gender."""
    return fleet.rider_age_bands(clean_trip_rows(spark, tables_dir))


def duration_by_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride length and rider mix on wet against dry days."""
    return fleet.duration_by_precipitation(clean_trip_rows(spark, tables_dir),
                                           weather_days(spark, tables_dir))


# ---------------------------------------------------------------- whole mart build

def build_rental_mart(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Raw trips and weather to the station, weather, bike and trip tables plus report views."""
    target = target or new_work_dir(spark, "rental_mart")
    return mart.build_rental_mart(spark, raw(spark, tables_dir, "trip_raw"),
                                  raw(spark, tables_dir, "weather_raw"), target)


def publish_rental_catalog(spark: SparkSession, tables_dir: str, database: str = catalog.DATABASE,
                           root: str | None = None) -> DataFrame:
    """Publish the mart as named tables with lasting report views; return the views as another session reads them."""
    catalog.publish_rental_catalog(spark, raw(spark, tables_dir, "trip_raw"), raw(spark, tables_dir, "weather_raw"), database, root)
    return catalog.read_reports(spark.newSession(), database)


# ---------------------------------------------------------------- estimates and network

def approx_distinct_bikes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact trips and sketch-estimated distinct bikes per day."""
    return estimates.approx_distinct_bikes_per_day(clean_trip_rows(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration quartiles and 95th percentile per month."""
    return estimates.approx_duration_quantiles(clean_trip_rows(spark, tables_dir))


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes carrying at least one percent of trips, from bounded-memory counters."""
    return estimates.approx_top_routes(clean_trip_rows(spark, tables_dir))


def weather_demand_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of daily trips with each weather measure."""
    return estimates.weather_demand_correlation(report_trips(spark, tables_dir),
                                                weather_days(spark, tables_dir))


def station_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dock importance by weighted PageRank over trip flows."""
    return network.station_pagerank(clean_trip_rows(spark, tables_dir))


def station_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Docks grouped into networks connected by trips."""
    return network.station_components(clean_trip_rows(spark, tables_dir))


# ---------------------------------------------------------------- streaming and incremental loads

def stream_hourly_demand(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Trips and ride time per clock hour, maintained from the ride stream."""
    work = work or new_work_dir(spark, "stream_hourly_demand")
    return trip_streams.stream_hourly_demand(spark, table_path(tables_dir, "trip_raw"), work)


def stream_station_hourly_flow(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Departures and arrivals per dock and hour, maintained from the ride stream."""
    work = work or new_work_dir(spark, "stream_station_hourly_flow")
    return trip_streams.stream_station_hourly_flow(spark, table_path(tables_dir, "trip_raw"), work)


def stream_trip_ingest(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Cleaned rides appended to the trip table from the ride stream."""
    work = work or new_work_dir(spark, "stream_trip_ingest")
    return trip_streams.stream_trip_ingest(spark, table_path(tables_dir, "trip_raw"), work)


def incremental_trip_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Newly delivered monthly files appended to the trip table, each exactly once."""
    target = target or new_work_dir(spark, "incremental_trips")
    return incremental.load_new_deliveries(spark, raw(spark, tables_dir, "trip_raw"), target)


# ---------------------------------------------------------------- learned models

def predict_missing_user_type(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predicted rider type for rides delivered without one."""
    model_dir = model_dir or new_work_dir(spark, "rider_type_model")
    return models.predict_missing_user_type(raw(spark, tables_dir, "trip_raw"), model_dir)


def forecast_daily_trips(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Daily demand forecast from weather and calendar, with its train/test split."""
    model_dir = model_dir or new_work_dir(spark, "daily_demand_model")
    return models.forecast_daily_trips(report_trips(spark, tables_dir), weather_days(spark, tables_dir),
                                       model_dir)


def station_usage_clusters(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Docks clustered into commuter, leisure and balanced usage profiles."""
    model_dir = model_dir or new_work_dir(spark, "dock_usage_model")
    return models.station_usage_clusters(clean_trip_rows(spark, tables_dir), model_dir)


# ---------------------------------------------------------------- further dashboards

def weekly_distinct_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bikes per week merged from daily bike sketches."""
    return estimates.weekly_distinct_bikes(clean_trip_rows(spark, tables_dir))


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dock name and position variant with the period it was in use."""
    return quality.station_history(clean_trip_rows(spark, tables_dir))


def dock_imbalance_alerts(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Dock hours whose running net flow signals emptying or filling."""
    return fleet.dock_imbalance_alerts(clean_trip_rows(spark, tables_dir), threshold)


def restate_monthly_trips(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """How each delivery changes the monthly trip figures that it touches.

    ``target`` keeps the current figures and those of every delivery so far; a file delivered again replaces its own.
    """
    target = target or new_work_dir(spark, "monthly_trips")
    fleet.store_deliveries(fleet.monthly_trips(clean_trip_rows(spark, tables_dir)), f"{target}/deliveries")
    changes = fleet.monthly_restatements(spark.read.parquet(f"{target}/deliveries"))
    fleet.current_months(changes).write.mode("overwrite").parquet(f"{target}/current")
    return changes


def peak_rides_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most bikes out at one moment of each day, and when that was first so."""
    return fleet.peak_rides_under_way(clean_trip_rows(spark, tables_dir))
