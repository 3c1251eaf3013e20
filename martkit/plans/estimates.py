"""Approximate dashboards that refresh cheaply over all trips, and weather correlation.

Distinct bikes use HyperLogLog sketches, duration quantiles the Greenwald-
Khanna summary behind ``percentile_approx``, and heavy routes mergeable
Misra-Gries counters; all three aggregate partially inside each task with
memory that does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators import sketches
from martkit.plans import reports
from martkit.plans.rentals import CLEAN_TRIPS_SQL, DIM_WEATHER_SQL, WEATHER_RENAMES


def bike_sketches_per_day(clean: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per start day: exact trips and a mergeable HLL sketch of the bikes used.

    Sketches of days can be stored and unioned (``hll_union_agg``) for weekly
    or monthly figures without rereading trips. Trips are counted per day and
    bike first, so a sketch gets each bike once.
    """
    bikes = clean.where(F.col("start_time").isNotNull()).groupBy(
        F.to_date("start_time").alias("date"), "bike_id").agg(F.count(F.lit(1)).alias("n"))
    return bikes.groupBy("date").agg(
        F.sum("n").alias("trip_count"),
        F.hll_sketch_agg("bike_id", lg_config_k).alias("bikes_sketch"))


def approx_distinct_bikes_per_day(clean: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct bikes per day from HLL sketches: small days are counted from the
    sketch's exact coupon list, large ones with about 0.4% relative error."""
    days = bike_sketches_per_day(clean, lg_config_k)
    return days.select("date", "trip_count",
                       F.hll_sketch_estimate("bikes_sketch").alias("distinct_bikes"))


def approx_duration_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 95th percentile of duration per month, each an actual duration
    whose rank is within n / accuracy of the target."""
    timed = clean.where(F.col("start_time").isNotNull())
    agg = timed.groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx("trip_duration", [0.25, 0.5, 0.75, 0.95], accuracy).alias("q"))
    return agg.select("year", "month", "trip_count",
                      *[F.col("q")[i].cast("long").alias(n)
                        for i, n in enumerate(["q25", "q50", "q75", "q95"])])


def approx_top_routes(clean: DataFrame, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Every route carrying at least ``share`` of trips, from one bounded-memory pass.

    Estimates undercount by at most N / (k + 1); a route is reported when its
    estimate reaches ``share * N - N / (k + 1)``, so every route at the share
    is found, and a reported route carries at least that many trips (0.95
    percent of trips for the defaults), as estimates never overcount.
    """
    routes = clean.select("start_station_id", "end_station_id")
    found = sketches.heavy_hitters(routes, ["start_station_id", "end_station_id"], k)
    total = clean.agg(F.count(F.lit(1)).alias("n")).withColumn("__one", F.lit(1))
    cut = F.col("n") * share - F.col("n") / (k + 1)
    return found.withColumn("__one", F.lit(1)).join(total, "__one").where(F.col("est") >= cut).select(
        "start_station_id", "end_station_id", F.col("est").alias("est_trips"))


def weather_demand_correlation(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Pearson correlation of daily trips with each weather measure, in one pass."""
    daily = reports.daily_totals(trips).select("day", "n")
    days = weather.join(daily, weather["date"] == daily["day"], "left").withColumn(
        "trips", F.coalesce(F.col("n"), F.lit(0)).cast("double"))
    measures = list(WEATHER_RENAMES.values())
    aggs = []
    for i, m in enumerate(measures):
        y = F.when(F.col(m).isNotNull(), F.col("trips"))
        aggs += [F.count(m).alias(f"n{i}"), F.corr(F.col(m), y).alias(f"r{i}"),
                 F.var_pop(m).alias(f"vx{i}"), F.var_pop(y).alias(f"vy{i}")]
    one = days.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"n{i}").alias("n_days"),
                 F.when((F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0), F.col(f"r{i}"))
                 .alias("correlation"))
        for i, m in enumerate(measures)])))


# Reference SQL (DuckDB): Pearson correlation of each measure with daily trips.
def _correlation_sql() -> str:
    parts = []
    for m in WEATHER_RENAMES.values():
        parts.append(
            f"SELECT '{m}' AS measure, count({m}) AS n_days, "
            f"CASE WHEN var_pop({m}) > 0 AND var_pop(CASE WHEN {m} IS NOT NULL THEN trips END) > 0 "
            f"THEN corr({m}, CASE WHEN {m} IS NOT NULL THEN trips END) END AS correlation FROM d")
    return (f"WITH t AS ({CLEAN_TRIPS_SQL}), w AS ({DIM_WEATHER_SQL}), "
            "daily AS (SELECT CAST(start_time AS DATE) AS day, count(*) AS n FROM t "
            "WHERE start_time IS NOT NULL GROUP BY 1), "
            "d AS (SELECT w.*, CAST(coalesce(n, 0) AS DOUBLE) AS trips FROM w LEFT JOIN daily ON daily.day = w.date) "
            + " UNION ALL ".join(parts))


WEATHER_DEMAND_CORRELATION_SQL = _correlation_sql()


def weekly_distinct_bikes(clean: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct bikes per ISO week, merged from the daily HLL sketches.

    The daily sketches are unioned per week, so the figure is computed from
    day-level summaries and never rereads or reshuffles the trips by bike.
    """
    days = bike_sketches_per_day(clean, lg_config_k)
    week = F.date_trunc("week", F.col("date")).cast("date")
    weeks = days.groupBy(week.alias("week_start")).agg(
        F.sum("trip_count").alias("trip_count"),
        F.count(F.lit(1)).alias("active_days"),
        F.hll_union_agg("bikes_sketch").alias("sketch"))
    return weeks.select("week_start", "trip_count", "active_days",
                        F.hll_sketch_estimate("sketch").alias("distinct_bikes"))
