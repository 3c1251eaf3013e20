"""Source-quality and fleet jobs against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

import pytest

from martkit import jobs
from martkit.operators import profile
from martkit.plans import fleet, quality
from tests.oracle import assert_same_rows

CASES = {
    "null_counts": quality.NULL_COUNTS_SQL,
    "profile_tables": quality.PROFILE_TABLES_SQL,
    "duplicate_counts": quality.DUPLICATE_COUNTS_SQL,
    "describe_trip_numeric": quality.DESCRIBE_TRIP_NUMERIC_SQL,
    "user_type_values": quality.USER_TYPE_VALUES_SQL,
    "cohort_sizes": quality.COHORT_SIZES_SQL,
    "trips_missing_user_type": quality.TRIPS_MISSING_USER_TYPE_SQL,
    "preview_trips": quality.PREVIEW_TRIPS_SQL,
    "weather_missing_days": quality.WEATHER_MISSING_DAYS_SQL,
    "station_name_conflicts": quality.STATION_NAME_CONFLICTS_SQL,
    "late_delivery_summary": quality.LATE_DELIVERY_SUMMARY_SQL,
    "quarantine_bad_trips": quality.QUARANTINE_BAD_TRIPS_SQL,
    "station_activity": fleet.STATION_ACTIVITY_SQL,
    "top_routes": fleet.TOP_ROUTES_SQL,
    "station_daily_net_flow": fleet.STATION_DAILY_NET_FLOW_SQL,
    "bike_usage": fleet.BIKE_USAGE_SQL,
    "bike_rebalancing_moves": fleet.BIKE_REBALANCING_MOVES_SQL,
    "long_trips": fleet.LONG_TRIPS_SQL,
    "trips_per_year_month": fleet.TRIPS_PER_YEAR_MONTH_SQL,
    "hourly_trips_by_user_type": fleet.HOURLY_TRIPS_BY_USER_TYPE_SQL,
    "trips_per_weekday": fleet.TRIPS_PER_WEEKDAY_SQL,
    "rider_age_bands": fleet.RIDER_AGE_BANDS_SQL,
    "duration_by_precipitation": fleet.DURATION_BY_PRECIPITATION_SQL,
    "station_history": quality.STATION_HISTORY_SQL,
    "dock_imbalance_alerts": fleet.DOCK_IMBALANCE_ALERTS_SQL,
}

ORDERED = {"preview_trips", "top_routes"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables = str(data_root / folder)
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, CASES[name], ordered=name in ORDERED)


def test_duplicates_with_nulls(spark):
    df = spark.createDataFrame([(1, None)] * 3 + [(2, "a")], "a bigint, b string")
    row = profile.duplicate_counts({"t": df}).collect()[0]
    assert (row.row_count, row.distinct_rows, row.duplicate_rows) == (4, 2, 2)


def test_exact_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "x double")
    row = profile.describe_numeric(df).collect()[0]
    assert (row.q1, row.median, row.q3) == (1.75, 2.5, 3.25)


def test_quarantine_splits_input(spark, sf_dir, scratch):
    bad = jobs.quarantine_bad_trips(spark, sf_dir, scratch)
    accepted = quality.checked_trips(jobs.raw(spark, sf_dir, "trip_raw")).where("reason is null").count()
    written = spark.read.parquet(scratch)
    assert written.count() == bad.count() == written.where("reason is not null").count() > 0
    assert accepted + bad.count() == jobs.raw(spark, sf_dir, "trip_raw").count()


def test_approximate_quartiles_are_close(spark, sf_dir):
    raw = jobs.raw(spark, sf_dir, "trip_raw")
    exact = {r.column_name: r for r in profile.describe_numeric(raw, ["trip_duration"]).collect()}
    approx = {r.column_name: r for r in profile.describe_numeric(raw, ["trip_duration"], exact=False).collect()}
    e, a = exact["trip_duration"], approx["trip_duration"]
    assert (e.n, e.min, e.max) == (a.n, a.min, a.max)
    assert abs(a.median - e.median) <= 0.05 * e.median


def test_delivery_changes_and_peak_rides(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = str(data_root / folder)
        assert_same_rows(jobs.restate_monthly_trips(spark, tables), tables, fleet.RESTATE_MONTHLY_TRIPS_SQL)
        assert_same_rows(jobs.peak_rides_under_way(spark, tables), tables, fleet.PEAK_RIDES_UNDER_WAY_SQL)


def test_row_keys_tell_nulls_apart_by_column(spark):
    rows = [("a", None, [None, 1]), (None, "a", [None, 1]), ("a", None, [1, None]), ("a", None, [1, None])]
    df = spark.createDataFrame(rows, "x string, y string, z array<int>")
    found = profile.duplicate_counts({"t": df}).collect()
    assert [tuple(r) for r in found] == [("t", 4, 3, 1)]


def test_repeated_rows_are_grouped_without_their_texts(spark, capsys):
    profile.duplicate_counts({"t": spark.createDataFrame([("a", 1)], "words string, n long")}).explain()
    keys = [line for line in capsys.readouterr().out.splitlines() if "HashAggregate(keys=[" in line]
    assert keys and not any("words" in line.split("functions=")[0] for line in keys)
