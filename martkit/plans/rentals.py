"""Rental mart: clean ride and weather deliveries and model them as a star schema.

Tables: ``station`` and ``bike`` dimensions derived from the cleaned trips,
``weather`` (one row per day) and the ``trip`` fact with a dense id in time
order. Cleaning is row-local (no shuffle); the dimensions aggregate with
map-side partial aggregation, so hot docks and bikes never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import calendar as cal
from martkit.functions import text
from martkit.operators import dedupe, ordered

TRIP_COLUMNS = [
    "trip_duration", "start_time", "stop_time", "start_station_id", "start_station_name",
    "start_station_latitude", "start_station_longitude", "end_station_id", "end_station_name",
    "end_station_latitude", "end_station_longitude", "bike_id", "user_type", "birth_year",
    "gender", "source_file",
]

WEATHER_MEASURES = ["awnd", "prcp", "snow", "snwd", "tavg", "tmax", "tmin",
                    "wdf2", "wdf5", "wsf2", "wsf5"]

# Raw weather measure names and their names in the weather dimension.
WEATHER_RENAMES = {
    "awnd": "avg_wind_speed", "prcp": "precipitation", "snow": "snowfall",
    "snwd": "snow_depth", "tavg": "avg_temp", "tmax": "max_temp", "tmin": "min_temp",
    "wdf2": "fast_wind_2s_dir", "wdf5": "fast_wind_5s_dir",
    "wsf2": "fast_wind_2s_speed", "wsf5": "fast_wind_5s_speed",
}

# Printed bike labels are this fixed prefix followed by the id.
BIKE_LABEL_PREFIX = "BK00"


def clean_trips(raw: DataFrame) -> DataFrame:
    """Rides with a user type, both times parsed from either layout, gender as text.

    Exact repeats stay; there is no duration or plausibility filter. A narrow
    transformation: it pipelines into the scan with no shuffle.
    """
    return raw.where(F.col("user_type").isNotNull()).select(
        "trip_duration",
        cal.parse_timestamp("start_time").alias("start_time"),
        cal.parse_timestamp("stop_time").alias("stop_time"),
        *TRIP_COLUMNS[3:13],
        "birth_year",
        text.gender_label("gender").alias("gender"),
        "source_file",
    )


def clean_weather(raw: DataFrame) -> DataFrame:
    """One row per delivered day: empty columns dropped, date parsed, gaps interpolated.

    Re-delivered days are identical rows and collapse in a distinct. Each
    measure is filled on a line by the rank of its date, as the daily record
    is a single calendar-sized series.
    """
    days = raw.drop("pgtm", "tsun").dropDuplicates().withColumn("date", cal.parse_iso_date("date"))
    filled = ordered.interpolate_linear(days, WEATHER_MEASURES, order_by="date")
    return filled.select("station", "name", "date", *WEATHER_MEASURES)


def dim_weather(weather: DataFrame) -> DataFrame:
    """Weather dimension: model column names and a yyyymmdd day key."""
    return weather.select(
        cal.date_key("date").alias("id"), "date",
        *[F.col(raw).alias(model) for raw, model in WEATHER_RENAMES.items()],
    )


def station_roles(trips: DataFrame) -> DataFrame:
    """Both ends of every trip as rows (role, id, name, latitude, longitude, start_time),
    start role 0 and end role 1, generated from a single scan."""
    def role(r: int, prefix: str):
        return F.struct(
            F.lit(r).alias("role"),
            F.col(f"{prefix}_station_id").alias("id"),
            F.col(f"{prefix}_station_name").alias("name"),
            F.col(f"{prefix}_station_latitude").alias("latitude"),
            F.col(f"{prefix}_station_longitude").alias("longitude"),
            F.col("start_time").alias("start_time"),
        )
    return trips.select(F.inline(F.array(role(0, "start"), role(1, "end"))))


def dim_station(trips: DataFrame) -> DataFrame:
    """One row per dock id over both trip ends.

    Attributes come from the start-role row of the earliest trip, end-role rows
    only when the id never starts a trip; remaining ties by name, latitude and
    longitude. Trips are first reduced to the earliest time of each spelling of a dock.
    """
    roles = station_roles(trips).groupBy("id", "role", "name", "latitude", "longitude").agg(
        F.min("start_time").alias("start_time"))
    order = [F.col("role"), F.col("start_time").isNull(), F.col("start_time"),
             F.col("name"), F.col("latitude"), F.col("longitude")]
    return dedupe.first_per_key(roles, ["id"], order, ["name", "latitude", "longitude"])


def dim_bike(trips: DataFrame) -> DataFrame:
    """Each bike seen on a cleaned trip, with its printed label."""
    bikes = trips.select(F.col("bike_id").alias("id")).distinct()
    return bikes.select("id", text.prefixed_label("id", BIKE_LABEL_PREFIX).alias("number"))


FACT_ORDER = ["start_time", "stop_time", "start_station_id", "end_station_id", "bike_id",
              "duration", "user_type", "gender", "birth_year"]


def fact_trip(trips: DataFrame) -> DataFrame:
    """Trip fact table with a dense id in time order.

    The id is computed by ``dense_ids`` bucketed on the start second (the stop
    second for rides without a start time, the docks for rides without
    either), with day-level offsets, so no single task sorts the table and
    repeated rides are numbered from their copy counts.
    """
    facts = trips.select(
        "start_station_id", "end_station_id", "start_time", "stop_time", "bike_id",
        F.col("trip_duration").cast("double").alias("duration"),
        "user_type", "gender", "birth_year",
    )
    start, stop = F.col("start_time"), F.col("stop_time")
    no_times = start.isNull() & stop.isNull()
    bucket = F.struct(start.alias("start"), F.when(start.isNull(), stop).alias("stop"),
                      F.when(no_times, F.col("start_station_id")).alias("from"),
                      F.when(no_times, F.col("end_station_id")).alias("to"))
    super_bucket = F.struct(F.to_date(start).alias("start_day"),
                            F.when(start.isNull(), F.to_date(stop)).alias("stop_day"),
                            F.when(no_times, F.col("start_station_id")).alias("from"))
    ids = ordered.dense_ids(facts, FACT_ORDER, bucket=bucket, super_bucket=super_bucket)
    return ids.select("id", "start_station_id", "end_station_id", "start_time", "stop_time",
                      "bike_id", "duration", "user_type", "gender", "birth_year")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables, registered as views under their own
# names, that compute the same tables; the tests compare the jobs with them.

SQL_PARSE_TIMESTAMP = (
    "CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_matches({c}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
    "THEN try_strptime({c}, '%m/%d/%Y %H:%M:%S') END"
)

CLEAN_TRIPS_SQL = f"""
SELECT trip_duration,
       {SQL_PARSE_TIMESTAMP.format(c='start_time')} AS start_time,
       {SQL_PARSE_TIMESTAMP.format(c='stop_time')} AS stop_time,
       start_station_id, start_station_name, start_station_latitude, start_station_longitude,
       end_station_id, end_station_name, end_station_latitude, end_station_longitude,
       bike_id, user_type, birth_year,
       CASE WHEN gender = 1 THEN 'M' WHEN gender = 2 THEN 'F' WHEN gender = 0 THEN NULL
            ELSE CAST(gender AS VARCHAR) END AS gender,
       source_file
FROM trip_raw WHERE user_type IS NOT NULL
"""


def _fill_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN {c}_p IS NULL THEN NULL "
        f"WHEN {c}_n IS NULL THEN {c}_vp "
        f"ELSE {c}_vp + ({c}_vn - {c}_vp) * (pos - {c}_p) / ({c}_n - {c}_p) END AS {c}"
    )


def _anchor_sql(c: str) -> str:
    return (
        f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER fwd AS {c}_p, "
        f"last_value({c} IGNORE NULLS) OVER fwd AS {c}_vp, "
        f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER bwd AS {c}_n, "
        f"first_value({c} IGNORE NULLS) OVER bwd AS {c}_vn"
    )


CLEAN_WEATHER_SQL = f"""
SELECT station, name, date, {', '.join(_fill_sql(c) for c in WEATHER_MEASURES)}
FROM (
  SELECT *, {', '.join(_anchor_sql(c) for c in WEATHER_MEASURES)}
  FROM (
    SELECT *, row_number() OVER (ORDER BY date) AS pos
    FROM (SELECT DISTINCT station, name, CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) AS date,
                 {', '.join(WEATHER_MEASURES)} FROM weather_raw)
  )
  WINDOW fwd AS (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bwd AS (ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
"""

DIM_WEATHER_SQL = f"""
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS BIGINT) AS id, date,
       {', '.join(f'{raw} AS {model}' for raw, model in WEATHER_RENAMES.items())}
FROM ({CLEAN_WEATHER_SQL})
"""

DIM_STATION_SQL = f"""
WITH t AS ({CLEAN_TRIPS_SQL}),
roles AS (
  SELECT 0 AS role, start_station_id AS id, start_station_name AS name,
         start_station_latitude AS latitude, start_station_longitude AS longitude, start_time FROM t
  UNION ALL
  SELECT 1, end_station_id, end_station_name, end_station_latitude, end_station_longitude, start_time FROM t
)
SELECT id, name, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY role, start_time ASC NULLS LAST,
                                name, latitude, longitude) AS rn
  FROM roles) WHERE rn = 1
"""

DIM_BIKE_SQL = f"""
SELECT DISTINCT bike_id AS id, 'BK00' || CAST(bike_id AS VARCHAR) AS number FROM ({CLEAN_TRIPS_SQL})
"""

FACT_TRIP_SQL = f"""
SELECT row_number() OVER (ORDER BY start_time NULLS FIRST, stop_time NULLS FIRST,
         start_station_id NULLS FIRST, end_station_id NULLS FIRST, bike_id NULLS FIRST,
         duration NULLS FIRST, user_type NULLS FIRST, gender NULLS FIRST, birth_year NULLS FIRST) AS id,
       start_station_id, end_station_id, start_time, stop_time, bike_id, duration, user_type,
       gender, birth_year
FROM (SELECT *, CAST(trip_duration AS DOUBLE) AS duration FROM ({CLEAN_TRIPS_SQL}))
"""
