"""The rental mart jobs against their reference SQL, and hand-worked edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit import jobs
from martkit.operators import ordered
from martkit.plans import rentals

SORTED = {"trips_per_month", "trips_per_season", "avg_duration_per_month", "trips_per_hour",
          "trips_per_temp_range", "trips_per_wind_speed", "trips_per_weather_band"}


def test_interpolation_by_position(spark):
    days = [dt.date(2020, 1, d) for d in (1, 2, 5, 6, 9, 10)]
    values = [None, 10.0, None, None, 40.0, None]
    df = spark.createDataFrame(list(zip(days, values)), "date date, v double")
    out = ordered.interpolate_linear(df, ["v"], "date").orderBy("date")
    assert [r.v for r in out.collect()] == [None, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_interpolation_leaves_all_null_column(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, d), None) for d in (1, 2, 3)], "date date, v double")
    assert [r.v for r in ordered.interpolate_linear(df, ["v"], "date").collect()] == [None] * 3


def test_equal_count_bands_on_ties(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, d), 5.0) for d in range(1, 9)], "date date, t double")
    out = ordered.equal_count_bands(df, 6, [F.col("t"), F.col("date")], "band")
    sizes = {r.band: r["count"] for r in out.groupBy("band").count().collect()}
    assert [sizes[b] for b in range(1, 7)] == [2, 2, 1, 1, 1, 1]
    first_two = [r.band for r in out.orderBy("date").limit(2).collect()]
    assert first_two == [1, 1]


def _trips(spark, rows):
    schema = ("trip_duration bigint, start_time string, stop_time string, start_station_id bigint, "
              "start_station_name string, start_station_latitude double, start_station_longitude double, "
              "end_station_id bigint, end_station_name string, end_station_latitude double, "
              "end_station_longitude double, bike_id bigint, user_type string, birth_year bigint, "
              "gender bigint, source_file string")
    return spark.createDataFrame(rows, schema)


def test_station_keeps_first_start_name_and_skips_untyped(spark):
    # Made-up rides: dock 1 is named A as an end and B as a later start.
    raw = _trips(spark, [
        (60, "2016-01-02 10:00:00", "2016-01-02 10:01:00", 2, "X", 1.0, 1.0, 1, "A", 0.0, 0.0, 7,
         "Subscriber", None, 1, "rides_201601.csv"),
        (60, "1/3/2016 10:00:00", "1/3/2016 10:01:00", 1, "B", 0.0, 0.0, 2, "X", 1.0, 1.0, 24510,
         "Customer", None, 9, "rides_201601.csv"),
        (60, "2016-01-04 10:00:00", "2016-01-04 10:01:00", 9, "Z", 5.0, 5.0, 9, "Z", 5.0, 5.0, 99,
         None, None, 0, "rides_201601.csv"),
    ])
    clean = rentals.clean_trips(raw)
    stations = {r.id: r.name for r in rentals.dim_station(clean).collect()}
    assert stations == {1: "B", 2: "X"}
    bikes = {r.id: r.number for r in rentals.dim_bike(clean).collect()}
    assert bikes == {7: "BK007", 24510: "BK0024510"}
    genders = sorted(r.gender for r in clean.collect())
    assert genders == ["9", "M"]


def test_fact_ids_dense_under_any_partitioning(spark):
    rows = [
        (60, "2016-01-02 10:00:00", "2016-01-02 10:01:00", 1, "A", 0.0, 0.0, 1, "A", 0.0, 0.0, 7,
         "Subscriber", None, 1, "f"),
        (60, "2016-01-02 10:00:00", "2016-01-02 10:01:00", 1, "A", 0.0, 0.0, 1, "A", 0.0, 0.0, 7,
         "Subscriber", None, 1, "f"),
        (30, "2016-01-01 23:59:59", "2016-01-02 00:00:29", 2, "B", 0.0, 0.0, 1, "A", 0.0, 0.0, 8,
         "Customer", 1980, 2, "f"),
        (90, "2016-01-02 10:00:30", "2016-01-02 10:02:00", 1, "A", 0.0, 0.0, 2, "B", 0.0, 0.0, 9,
         "Subscriber", None, 0, "f"),
        (90, "bad", "2016-01-01 00:00:00", 1, "A", 0.0, 0.0, 2, "B", 0.0, 0.0, 9,
         "Subscriber", None, 0, "f"),
    ]
    for parts in (1, 3, 5):
        clean = rentals.clean_trips(_trips(spark, rows).repartition(parts))
        got = [(r.id, r.bike_id, r.start_time) for r in rentals.fact_trip(clean).orderBy("id").collect()]
        assert [g[0] for g in got] == [1, 2, 3, 4, 5]
        assert got[0][2] is None and got[1][1] == 8 and got[4][1] == 9


def test_calendar_labels(spark):
    from martkit.functions import calendar as cal
    df = spark.createDataFrame([(dt.date(2017, 5, 7),), (dt.date(2016, 12, 1),), (None,)], "d date")
    got = [tuple(r) for r in df.select(
        cal.month_name("d").alias("m"), cal.month_name("d", padded=True).alias("p"),
        cal.season_label("d").alias("s"), cal.date_key("d").alias("k"),
        cal.iso_weekday("d").alias("w"), cal.weekday_name("d").alias("n")).collect()]
    assert got == [("May", "May      ", "Spring", 20170507, 7, "Sunday"),
                   ("December", "December ", "Winter", 20161201, 4, "Thursday"),
                   (None, None, "ERROR", None, None, None)]


def test_timestamp_layouts(spark):
    from martkit.functions import calendar as cal
    rows = [("2017-03-12 02:30:00",), ("3/7/2017 08:12:34",), ("03/07/2017 08:12:34",),
            ("2017-02-30 10:00:00",), ("2017-03-07T08:12:34",), ("",), (None,)]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(
        cal.parse_timestamp("s").alias("t")).collect()]
    assert got == [dt.datetime(2017, 3, 12, 2, 30), dt.datetime(2017, 3, 7, 8, 12, 34),
                   dt.datetime(2017, 3, 7, 8, 12, 34), None, None, None, None]
