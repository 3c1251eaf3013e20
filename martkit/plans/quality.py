"""Source-quality checks over the raw deliveries, before and beside cleaning.

These jobs size the faults the cleaning steps handle (missing user types,
repeated rows, late deliveries, missing weather days, renamed docks) and set
aside rows the mart cannot use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions import calendar as cal
from martkit.plans import rentals, reports
from martkit.sources import specs

TRIP_NUMERIC = ["trip_duration", "start_station_id", "start_station_latitude",
                "start_station_longitude", "end_station_id", "end_station_latitude",
                "end_station_longitude", "bike_id", "birth_year", "gender"]

# Cohorts used to judge whether a missing user type can be inferred.
COHORTS = {
    "gender_known": lambda: F.col("gender").isin(1, 2),
    "gender_unknown": lambda: F.col("gender") == 0,
    "birth_year_missing": lambda: F.col("birth_year").isNull(),
}
USER_TYPES = ["Subscriber", "Customer"]


def user_type_values(trip_raw: DataFrame) -> DataFrame:
    """Delivered user types, null as one value, with their row counts."""
    return trip_raw.groupBy("user_type").agg(F.count(F.lit(1)).alias("n_rows"))


def cohort_sizes(trip_raw: DataFrame) -> DataFrame:
    """Six overlapping cohorts sized in one pass."""
    keys = [(c, u) for c in COHORTS for u in USER_TYPES]
    one = trip_raw.agg(*[F.count_if(COHORTS[c]() & (F.col("user_type") == u)).alias(f"{c}__{u}")
                         for c, u in keys])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("cohort"), F.lit(u).alias("user_type"),
                 F.col(f"{c}__{u}").alias("n_rows")) for c, u in keys])))


def trips_missing_user_type(trip_raw: DataFrame) -> DataFrame:
    """Raw rides delivered without a user type, unchanged."""
    return trip_raw.where(F.col("user_type").isNull())


def preview_trips(clean: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` clean trips in a repeatable order, planned as a distributed top-k."""
    order = ["start_time", "stop_time", "start_station_id", "end_station_id", "bike_id",
             "trip_duration", "user_type", "gender", "birth_year", "source_file"]
    return clean.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n).select(
        "start_time", "stop_time", "start_station_id", "end_station_id", "bike_id",
        "trip_duration", "user_type", "gender", "birth_year")


def weather_missing_days(weather_raw: DataFrame, trips: DataFrame) -> DataFrame:
    """Calendar days inside the weather span with no weather row, and the trips on them.

    The calendar is generated from the span's two ends with ``sequence``; it
    holds one row per day, so it is calendar-sized.
    """
    dates = weather_raw.select(cal.parse_iso_date("date").alias("day")).where(F.col("day").isNotNull())
    span = dates.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    missing = calendar.join(dates.distinct(), "day", "left_anti")
    daily = reports.daily_totals(trips).select("day", "n")
    return missing.join(daily, "day", "left").select(
        F.col("day").alias("date"), F.coalesce(F.col("n"), F.lit(0)).alias("trip_count"))


def station_name_conflicts(clean: DataFrame) -> DataFrame:
    """Every (name, position) variant of dock ids seen with more than one variant."""
    roles = rentals.station_roles(clean)
    variants = roles.groupBy("id", "name", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"))
    multi = variants.groupBy("id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1).select("id")
    return variants.join(multi, "id", "left_semi").select(
        F.col("id").alias("station_id"), "name", "latitude", "longitude", "n_rows",
        "first_seen", "last_seen")


FILE_MONTH = r"rides_(\d{6})\.csv"


def late_delivery_summary(trip_raw: DataFrame) -> DataFrame:
    """Per delivery file: rows, rows starting in an earlier month than the file's, earliest start."""
    start = cal.parse_timestamp("start_time")
    file_month = F.regexp_extract("source_file", FILE_MONTH, 1).try_cast("int")
    start_month = F.year(start) * 100 + F.month(start)
    return trip_raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(start_month < file_month).alias("late_rows"),
        F.min(start).alias("earliest_start"))


def quarantine_reason(trip_raw: DataFrame):
    """The first failing check of a raw ride, or null when it passes them all."""
    start, stop = cal.parse_timestamp("start_time"), cal.parse_timestamp("stop_time")
    return (F.when(start.isNull() | stop.isNull(), "bad_time")
            .when(F.col("user_type").isNull(), "no_user_type")
            .when(stop < start, "stop_before_start")
            .when(F.col("trip_duration").isNull() | (F.col("trip_duration") <= 0), "bad_duration"))


def checked_trips(trip_raw: DataFrame) -> DataFrame:
    """Raw rows with ``reason`` (null when every check passes) and ``outcome``."""
    reason = quarantine_reason(trip_raw)
    return trip_raw.select(*specs.TRIP_RAW.fieldNames(), reason.alias("reason")).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined"))


# ---------------------------------------------------------------- reference SQL

def _null_counts_sql() -> str:
    parts = []
    for t, schema in specs.RAW_TABLES.items():
        for c in schema.fieldNames():
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}")
    return " UNION ALL ".join(parts)


def _profile_sql() -> str:
    parts = []
    for t, schema in specs.RAW_TABLES.items():
        for i, f in enumerate(schema.fields):
            parts.append(f"SELECT '{t}' AS table_name, {i + 1} AS position, '{f.name}' AS column_name, "
                         f"'{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
                         f"count({f.name}) AS non_null_count FROM {t}")
    return " UNION ALL ".join(parts)


def _duplicates_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
        for t in specs.RAW_TABLES)


def _describe_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
        f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, "
        f"quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.5) AS median, "
        f"quantile_cont({c}::DOUBLE, 0.75) AS q3, max({c})::DOUBLE AS max FROM trip_raw"
        for c in TRIP_NUMERIC)


NULL_COUNTS_SQL = _null_counts_sql()
PROFILE_TABLES_SQL = _profile_sql()
DUPLICATE_COUNTS_SQL = _duplicates_sql()
DESCRIBE_TRIP_NUMERIC_SQL = _describe_sql()

USER_TYPE_VALUES_SQL = "SELECT user_type, count(*) AS n_rows FROM trip_raw GROUP BY 1"

COHORT_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS cohort, '{u}' AS user_type, count(*) FILTER (WHERE {cond} AND user_type = '{u}') "
    f"AS n_rows FROM trip_raw"
    for c, cond in (("gender_known", "gender IN (1, 2)"), ("gender_unknown", "gender = 0"),
                    ("birth_year_missing", "birth_year IS NULL"))
    for u in USER_TYPES)

TRIPS_MISSING_USER_TYPE_SQL = "SELECT * FROM trip_raw WHERE user_type IS NULL"

PREVIEW_TRIPS_SQL = f"""
SELECT start_time, stop_time, start_station_id, end_station_id, bike_id, trip_duration, user_type,
       gender, birth_year
FROM ({rentals.CLEAN_TRIPS_SQL})
ORDER BY start_time NULLS FIRST, stop_time NULLS FIRST, start_station_id NULLS FIRST,
         end_station_id NULLS FIRST, bike_id NULLS FIRST, trip_duration NULLS FIRST,
         user_type NULLS FIRST, gender NULLS FIRST, birth_year NULLS FIRST, source_file NULLS FIRST
LIMIT 20
"""

WEATHER_MISSING_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) AS day FROM weather_raw),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
t AS ({rentals.CLEAN_TRIPS_SQL})
SELECT cal.day AS date, (SELECT count(*) FROM t WHERE CAST(t.start_time AS DATE) = cal.day) AS trip_count
FROM cal WHERE cal.day NOT IN (SELECT day FROM d WHERE day IS NOT NULL)
"""

STATION_NAME_CONFLICTS_SQL = f"""
WITH t AS ({rentals.CLEAN_TRIPS_SQL}),
r AS (SELECT start_station_id AS id, start_station_name AS name, start_station_latitude AS latitude,
             start_station_longitude AS longitude, start_time FROM t
      UNION ALL SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude,
             start_time FROM t),
v AS (SELECT id, name, latitude, longitude, count(*) AS n_rows, min(start_time) AS first_seen,
             max(start_time) AS last_seen FROM r GROUP BY 1, 2, 3, 4)
SELECT id AS station_id, name, latitude, longitude, n_rows, first_seen, last_seen FROM v
WHERE id IN (SELECT id FROM v GROUP BY id HAVING count(*) > 1)
"""

LATE_DELIVERY_SUMMARY_SQL = f"""
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (WHERE year(s) * 100 + month(s)
                        < TRY_CAST(regexp_extract(source_file, 'rides_(\\d{{6}})\\.csv', 1) AS INTEGER))
         AS late_rows,
       min(s) AS earliest_start
FROM (SELECT *, {rentals.SQL_PARSE_TIMESTAMP.format(c='start_time')} AS s FROM trip_raw) GROUP BY 1
"""

QUARANTINE_BAD_TRIPS_SQL = f"""
SELECT * EXCLUDE (s, e) FROM (
  SELECT *, CASE WHEN s IS NULL OR e IS NULL THEN 'bad_time'
                 WHEN user_type IS NULL THEN 'no_user_type'
                 WHEN e < s THEN 'stop_before_start'
                 WHEN trip_duration IS NULL OR trip_duration <= 0 THEN 'bad_duration' END AS reason
  FROM (SELECT *, {rentals.SQL_PARSE_TIMESTAMP.format(c='start_time')} AS s,
               {rentals.SQL_PARSE_TIMESTAMP.format(c='stop_time')} AS e FROM trip_raw))
WHERE reason IS NOT NULL
"""


def station_history(clean: DataFrame) -> DataFrame:
    """Every (name, position) variant of each dock with the period it was in use.

    ``valid_from`` is the variant's first trip start, ``valid_to`` the first
    start of the dock's next variant (null for the current one). The window
    runs per dock over its variants, a table bounded by the dock network.
    """
    roles = rentals.station_roles(clean).where(F.col("start_time").isNotNull())
    variants = roles.groupBy("id", "name", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("start_time").alias("valid_from"),
        F.max("start_time").alias("last_seen"))
    order = Window.partitionBy("id").orderBy("valid_from", "name", "latitude", "longitude")
    return variants.select(
        F.col("id").alias("station_id"), "name", "latitude", "longitude", "n_rows", "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), "last_seen",
        F.row_number().over(order).alias("version"))


STATION_HISTORY_SQL = f"""
WITH t AS ({rentals.CLEAN_TRIPS_SQL}),
r AS (SELECT start_station_id AS id, start_station_name AS name, start_station_latitude AS latitude,
             start_station_longitude AS longitude, start_time FROM t
      UNION ALL SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude,
             start_time FROM t),
v AS (SELECT id, name, latitude, longitude, count(*) AS n_rows, min(start_time) AS valid_from,
             max(start_time) AS last_seen FROM r WHERE start_time IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT id AS station_id, name, latitude, longitude, n_rows, valid_from,
       lead(valid_from) OVER w AS valid_to, last_seen, CAST(row_number() OVER w AS INTEGER) AS version
FROM v WINDOW w AS (PARTITION BY id ORDER BY valid_from, name, latitude, longitude)
"""
