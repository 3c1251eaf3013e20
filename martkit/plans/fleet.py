"""Fleet analytics over cleaned trips: docks, routes, bikes and demand patterns.

Dock and bike figures come from one scan that emits both trip ends as rows
and aggregates them with map-side partial aggregation, so a dock holding a
large share of trips is reduced inside each task before the shuffle. Ordered
per-bike logic is cut into per-day windows stitched at day boundaries, so no
task holds a whole bike history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions import calendar as cal
from martkit.operators import dedupe, spatial, transport
from martkit.plans import rentals


def station_activity(clean: DataFrame) -> DataFrame:
    """Departures, arrivals, round trips and net flow per dock, from one scan of both trip ends."""
    ends = clean.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("dep"),
                 F.lit(0).alias("arr"),
                 (F.col("start_station_id") == F.col("end_station_id")).cast("int").alias("rt")),
        F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("dep"),
                 F.lit(1).alias("arr"), F.lit(0).alias("rt")),
    )))
    agg = ends.groupBy("station_id").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"),
        F.coalesce(F.sum("rt"), F.lit(0)).cast("long").alias("round_trips"))
    return agg.withColumn("net", F.col("arrivals") - F.col("departures"))


def station_hourly_counts(clean: DataFrame) -> DataFrame:
    """Departures at the start dock in the hour of start_time and arrivals at the
    end dock in the hour of stop_time; a side with no parsable time is skipped."""
    ends = clean.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 cal.hour_start("start_time").alias("hour_start"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 cal.hour_start("stop_time").alias("hour_start"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))).where(F.col("hour_start").isNotNull())
    return ends.groupBy("station_id", "hour_start").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))


def dock_imbalance_alerts(clean: DataFrame, threshold: int = 5) -> DataFrame:
    """Hours in which a dock's running net flow since midnight reaches ``threshold``
    bikes lost (``emptying``) or gained (``filling``).

    The running sum is a window per (dock, day) over at most 24 hourly rows.
    """
    hourly = station_hourly_counts(clean).withColumn(
        "net", F.col("arrivals") - F.col("departures"))
    day = Window.partitionBy("station_id", F.to_date("hour_start")).orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = hourly.withColumn("running_net", F.sum("net").over(day))
    alert = (F.when(F.col("running_net") <= -threshold, "emptying")
             .when(F.col("running_net") >= threshold, "filling"))
    return running.withColumn("alert", alert).where(F.col("alert").isNotNull())


def top_routes(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest ordered dock pairs with their exact median duration.

    Routes are counted first. Only trips on the ``k`` busiest, which are
    broadcast, are then reduced to a count per duration, from which the medians come.
    """
    keys = ["start_station_id", "end_station_id"]
    order = [F.col("trip_count").desc(), *keys]
    top = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("trip_count")).orderBy(*order).limit(k)
    busiest = F.broadcast(top.select(*[F.col(c).alias(f"__{c}") for c in keys], "trip_count"))
    durations = (clean.select(*keys, "trip_duration")
                 .join(busiest, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys])
                 .groupBy(*keys, "trip_count", "trip_duration").agg(F.count(F.lit(1)).alias("n")))
    routes = durations.groupBy(*keys, "trip_count").agg(
        F.percentile(F.col("trip_duration").cast("double"), 0.5, F.col("n")).alias("median_duration"))
    ranked = routes.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "start_station_id", "end_station_id", "trip_count", "median_duration")


def station_daily_net_flow(clean: DataFrame) -> DataFrame:
    """Departures on the start date at the start dock and arrivals on the stop date at the end dock."""
    timed = clean.where(F.col("start_time").isNotNull() & F.col("stop_time").isNotNull())
    ends = timed.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date("start_time").alias("date"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.to_date("stop_time").alias("date"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )))
    agg = ends.groupBy("station_id", "date").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    return agg.withColumn("net", F.col("arrivals") - F.col("departures"))


def bike_usage(clean: DataFrame) -> DataFrame:
    """Trips, ride seconds, active days and first and last start per bike."""
    timed = clean.where(F.col("start_time").isNotNull())
    return timed.groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("trip_duration").alias("total_seconds"),
        F.count_distinct(F.to_date("start_time")).alias("active_days"),
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"))


def bike_rebalancing_moves(clean: DataFrame) -> DataFrame:
    """Consecutive trips of a bike where the next start dock differs from the last end dock.

    Trips are numbered per (bike, start day); the first trip of a day takes its
    predecessor from the last trip of the bike's previous active day, found on
    a per-(bike, day) table, so each window holds one bike-day.
    """
    order = ["start_time", "stop_time", "start_station_id", "end_station_id"]
    timed = clean.where(F.col("start_time").isNotNull() & F.col("stop_time").isNotNull())
    others = dedupe.row_key(timed, [c for c in clean.columns if c not in ("bike_id", *order)])
    trips = timed.select("bike_id", *order, *others).distinct().select("bike_id", *order, F.to_date("start_time").alias("day"))
    within = Window.partitionBy("bike_id", "day").orderBy(*order)
    prev_in_day = F.lag(F.struct(F.col("end_station_id").alias("end"),
                                 F.col("stop_time").alias("stop"))).over(within)
    numbered = trips.withColumn("prev", prev_in_day).withColumn("rn", F.row_number().over(within))
    last = trips.groupBy("bike_id", "day").agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("last"))
    carried = last.select(
        "bike_id", "day",
        F.lag(F.struct(F.col("last.end_station_id").alias("end"), F.col("last.stop_time").alias("stop")))
        .over(Window.partitionBy("bike_id").orderBy("day")).alias("prev_day"))
    joined = numbered.join(carried, ["bike_id", "day"], "left")
    prev = F.when(F.col("rn") == 1, F.col("prev_day")).otherwise(F.col("prev"))
    moves = joined.withColumn("p", prev).where(
        F.col("p").isNotNull() & (F.col("start_station_id") != F.col("p.end")))
    return moves.select("bike_id", F.col("p.end").alias("from_station_id"),
                        F.col("start_station_id").alias("to_station_id"),
                        F.col("p.stop").alias("left_at"), F.col("start_time").alias("picked_at"))


def long_trips(clean: DataFrame, threshold: int = 86400) -> DataFrame:
    """Rides longer than ``threshold`` seconds, with their length in hours."""
    return clean.where(F.col("trip_duration") > threshold).select(
        "bike_id", "start_time", "stop_time", "start_station_id", "end_station_id", "trip_duration",
        "user_type", (F.col("trip_duration") / 3600).alias("hours"))


def trips_per_year_month(clean: DataFrame) -> DataFrame:
    """Trips, riders by type and mean duration per calendar month, years apart."""
    timed = clean.where(F.col("start_time").isNotNull())
    return timed.groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("user_type") == "Subscriber").alias("subscriber_trips"),
        F.count_if(F.col("user_type") == "Customer").alias("customer_trips"),
        F.avg("trip_duration").alias("avg_duration"))


def hourly_trips_by_user_type(clean: DataFrame) -> DataFrame:
    """Trips and mean duration by rider type, weekday or weekend, and hour."""
    timed = clean.where(F.col("start_time").isNotNull())
    day_kind = F.when(F.dayofweek("start_time").isin(1, 7), "weekend").otherwise("weekday")
    return timed.groupBy("user_type", day_kind.alias("day_kind"), F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("trip_duration").alias("avg_duration"))


def trips_per_weekday(clean: DataFrame) -> DataFrame:
    """Trips, active days and trips per active day per ISO weekday."""
    timed = clean.where(F.col("start_time").isNotNull()).withColumn("day", F.to_date("start_time"))
    agg = timed.groupBy(cal.iso_weekday("day").alias("weekday")).agg(
        F.max(cal.weekday_name("day")).alias("weekday_name"),
        F.count(F.lit(1)).alias("trip_count"), F.count_distinct("day").alias("active_days"))
    return agg.select("weekday", "weekday_name", "trip_count", "active_days",
                      (F.col("trip_count") / F.col("active_days")).alias("trips_per_day"))


def age_band(age, birth_year):
    """Age band text: ``unknown`` outside 16 to 90 or without a birth year, else the decade."""
    decade = (F.floor(age / 10) * 10).cast("int")
    return (F.when(birth_year.isNull() | (age < 16) | (age > 90), "unknown")
            .when(age < 20, "16-19")
            .when(age == 90, "90-90")
            .otherwise(F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))))


def rider_age_bands(clean: DataFrame) -> DataFrame:
    """Trips and mean duration by rider age band and gender."""
    timed = clean.where(F.col("start_time").isNotNull())
    age = F.year("start_time") - F.col("birth_year")
    return timed.groupBy(age_band(age, F.col("birth_year")).alias("age_band"), "gender").agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("trip_duration").alias("avg_duration"))


def duration_by_precipitation(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Ride length and rider mix on wet and dry days.

    Trips are counted per day, duration and rider type before they meet the
    table of classified days.
    """
    days = weather.select(
        F.col("date").alias("day"),
        F.when(F.col("precipitation") > 0, "Precipitation")
        .when(F.col("precipitation") == 0, "No precipitation").alias("prec"),
    ).where(F.col("prec").isNotNull())
    trips = clean.where(F.col("start_time").isNotNull()).groupBy(
        F.to_date("start_time").alias("day"), "trip_duration", "user_type").agg(F.count(F.lit(1)).alias("n"))
    duration, n = F.col("trip_duration"), F.col("n")
    customers = F.sum(F.when(F.col("user_type") == "Customer", n).otherwise(0))
    return trips.join(days, "day", "inner").groupBy("prec").agg(
        F.sum(n).alias("trip_count"),
        (F.sum(duration * n) / F.sum(F.when(duration.isNotNull(), n))).alias("avg_duration"),
        F.percentile(duration.cast("double"), 0.5, n).alias("median_duration"),
        (customers / F.sum(n)).alias("customer_share"))


def monthly_trips(trips: DataFrame) -> DataFrame:
    """``source_file, month_start, trips_added, seconds``: what each delivery holds of each month."""
    month = F.trunc(F.to_date("start_time"), "month").alias("month_start")
    return trips.where(F.col("start_time").isNotNull()).groupBy("source_file", month).agg(
        F.count(F.lit(1)).alias("trips_added"), F.sum("trip_duration").alias("seconds"))


def store_deliveries(months: DataFrame, path: str) -> None:
    """Keep what each delivery holds of each month; only the files in ``months`` replace what is stored of them."""
    name = F.concat(F.lit("file-"), F.md5(F.coalesce("source_file", F.lit(""))))
    (months.withColumn("delivery", name).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("delivery").parquet(path))


def nearest_docks(stations: DataFrame, k: int = 3) -> DataFrame:
    """``station_id, rank, neighbour_id, distance_m``: the ``k`` nearest other docks of each dock with a valid position."""
    return spatial.nearest_places(stations, k).withColumnRenamed("id", "station_id")


def plan_dock_rebalancing(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """``date, from_station_id, to_station_id, bikes, distance_m``: the shortest van work that undoes each date's trips.

    A trip counts on the date on which it starts. Trips without a start time, or with a dock that has no valid position, are
    left out. Trips are counted per date and pair of docks before they meet the docks, and a date's plan is made from one row a dock.
    """
    docks = stations.where("latitude between -90 and 90 and longitude between -180 and 180").select("id", "latitude", "longitude")
    routes = trips.where("start_time is not null and start_station_id != end_station_id").groupBy(
        F.to_date("start_time").alias("date"), "start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("n"))
    for end in ("start_station_id", "end_station_id"):
        routes = routes.join(docks.select(F.col("id").alias(end)), end, "left_semi")
    moved = routes.select("date", F.inline(F.array(
        F.struct(F.col("start_station_id").alias("id"), (-F.col("n")).alias("n")),
        F.struct(F.col("end_station_id").alias("id"), F.col("n").alias("n")))))
    surpluses = moved.groupBy("date", "id").agg(F.sum("n").alias("surplus")).where("surplus != 0")
    return transport.plan_moves(surpluses.join(docks, "id"), "date").toDF(
        "date", "from_station_id", "to_station_id", "bikes", "distance_m")


def bikes_docked_overnight(trips: DataFrame) -> DataFrame:
    """``date, station_id, bikes, standing_since``: where the fleet stands at 00:00 of each date on which a trip starts.

    A bike stands at the dock of its last finished trip, however long ago, unless it is under way. Trips that stop
    before they start, or lack a time, are left out. Only a bike's last trip of each day can matter at midnight, so its history is
    first reduced to one row a day.
    """
    def next_midnight(c: str):
        return F.to_date(F.expr(f"{c} + interval 86399 seconds"))

    rides = trips.where("stop_time >= start_time").select("bike_id", "start_time", "stop_time", "end_station_id")
    dates = rides.select(F.to_date("start_time").alias("date")).distinct()
    last = rides.groupBy("bike_id", next_midnight("stop_time").alias("from")).agg(
        F.max(F.struct("stop_time", "start_time", "end_station_id")).alias("trip"))
    until = F.lead("from").over(Window.partitionBy("bike_id").orderBy("from"))
    end = F.lit(dates.agg(F.max("date")).collect()[0][0]).cast("date")
    stays = last.select("bike_id", F.col("trip.end_station_id").alias("station_id"), F.col("trip.stop_time").alias("since"), "from", F.coalesce(F.date_sub(until, 1), end).alias("to")).where("`from` <= `to`")
    nights = stays.select("bike_id", "station_id", "since", F.explode(F.sequence("from", "to")).alias("date")).join(dates, "date")
    away = rides.select("bike_id", next_midnight("start_time").alias("from"), F.to_date(F.expr("stop_time - interval 1 second")).alias("to")).where(
        "`from` <= `to`").select("bike_id", F.explode(F.sequence("from", "to")).alias("date")).distinct()
    return nights.join(away, ["bike_id", "date"], "left_anti").groupBy("date", "station_id").agg(
        F.count(F.lit(1)).alias("bikes"), F.min("since").alias("standing_since"))


def monthly_restatements(deliveries: DataFrame) -> DataFrame:
    """Each month's trips and mean duration before and after each delivery that touches it, in order of file name."""
    earlier = Window.partitionBy("month_start").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    before, seconds = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("trips_added", "seconds"))
    running = deliveries.withColumns({"trips_before": before, "__before": seconds})
    after = F.col("trips_before") + F.col("trips_added")
    return running.select(
        "source_file", "month_start", "trips_before", "trips_added", after.alias("trips_after"),
        F.try_divide(F.col("__before").cast("double"), "trips_before").alias("avg_duration_before"),
        ((F.col("__before") + F.col("seconds")).cast("double") / after).alias("avg_duration_after"))


def current_months(changes: DataFrame) -> DataFrame:
    """Each month's figures after its last delivery."""
    last = F.max(F.struct("source_file", "trips_after", "avg_duration_after")).alias("last")
    return changes.groupBy("month_start").agg(last).select(
        "month_start", F.col("last.trips_after").alias("trips"), F.col("last.avg_duration_after").alias("avg_duration"))


def peak_rides_under_way(trips: DataFrame) -> DataFrame:
    """Per date the largest number of rides under way at once, and the earliest moment at which there were so many.

    A ride counts from its start up to, but not including, its stop, on every date that it touches.
    Starts and stops are summed per second first, so a date's running count has 86,400 rows at most.
    """
    rides = trips.where("stop_time > start_time").dropDuplicates().select("start_time", "stop_time")
    last = F.to_date(F.expr("stop_time - interval 1 second"))
    daily = rides.withColumn("date", F.explode(F.sequence(F.to_date("start_time"), last)))
    midnight = F.col("date").cast("timestamp_ntz")
    second = {name: F.timestamp_diff("SECOND", midnight, F.col(name).cast("timestamp_ntz")) for name in ("start_time", "stop_time")}
    moves = F.array(F.struct(F.greatest(second["start_time"], F.lit(0)).alias("second"), F.lit(1).alias("change")),
                    F.struct(second["stop_time"].alias("second"), F.lit(-1).alias("change")))
    changes = (daily.select("date", F.inline(moves)).where("second < 86400")
               .groupBy("date", "second").agg(F.sum("change").alias("change")))
    running = F.sum("change").over(Window.partitionBy("date").orderBy("second")).alias("rides")
    peak = changes.select("date", (-F.col("second")).alias("earliest"), running).groupBy("date").agg(
        F.max(F.struct("rides", "earliest")).alias("peak"))
    return peak.select("date", F.col("peak.rides").alias("peak_rides"), F.timestamp_add(
        "SECOND", -F.col("peak.earliest"), F.col("date").cast("timestamp_ntz")).alias("peak_at"))


RESTATE_MONTHLY_TRIPS_SQL = f"""
WITH per AS (SELECT source_file, date_trunc('month', start_time)::DATE AS month_start, count(*) AS n, sum(trip_duration) AS s
             FROM ({rentals.CLEAN_TRIPS_SQL}) WHERE start_time IS NOT NULL GROUP BY ALL),
run AS (SELECT *, coalesce(sum(n) OVER w, 0) AS b, coalesce(sum(s) OVER w, 0) AS sb FROM per
        WINDOW w AS (PARTITION BY month_start ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT source_file, month_start, b::BIGINT AS trips_before, n AS trips_added, (b + n)::BIGINT AS trips_after,
       sb::DOUBLE / nullif(b, 0) AS avg_duration_before, (sb + s)::DOUBLE / (b + n) AS avg_duration_after FROM run
"""

PEAK_RIDES_UNDER_WAY_SQL = f"""
WITH rides AS (SELECT DISTINCT * FROM ({rentals.CLEAN_TRIPS_SQL}) WHERE stop_time > start_time),
days AS (SELECT start_time, stop_time, unnest(generate_series(start_time::DATE, (stop_time - INTERVAL 1 SECOND)::DATE,
         INTERVAL 1 DAY))::TIMESTAMP AS day FROM rides),
moves AS (SELECT day, greatest(start_time, day) AS moment, 1 AS change FROM days UNION ALL
          SELECT day, stop_time, -1 FROM days WHERE stop_time < day + INTERVAL 1 DAY),
sums AS (SELECT day, moment, sum(change) AS change FROM moves GROUP BY ALL),
run AS (SELECT day, moment, sum(change) OVER (PARTITION BY day ORDER BY moment) AS rides FROM sums)
SELECT day::DATE AS date, max(rides)::BIGINT AS peak_rides, arg_max(moment, (rides, -epoch(moment))) AS peak_at FROM run GROUP BY day
"""


# ---------------------------------------------------------------- reference SQL

_T = f"WITH t AS ({rentals.CLEAN_TRIPS_SQL}) "

STATION_ACTIVITY_SQL = _T + """
SELECT station_id, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(rt) AS BIGINT) AS round_trips, CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM (SELECT start_station_id AS station_id, 1 AS dep, 0 AS arr,
             CASE WHEN start_station_id = end_station_id THEN 1 ELSE 0 END AS rt FROM t
      UNION ALL SELECT end_station_id, 0, 1, 0 FROM t) GROUP BY 1
"""

TOP_ROUTES_SQL = _T + """
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, start_station_id, end_station_id) AS INTEGER)
         AS rank, start_station_id, end_station_id, trip_count, median_duration
FROM (SELECT start_station_id, end_station_id, count(*) AS trip_count,
             quantile_cont(trip_duration::DOUBLE, 0.5) AS median_duration FROM t GROUP BY 1, 2)
ORDER BY trip_count DESC, start_station_id, end_station_id LIMIT 20
"""

STATION_DAILY_NET_FLOW_SQL = _T + """
SELECT station_id, date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM (SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS date, 1 AS dep, 0 AS arr FROM t
      WHERE start_time IS NOT NULL AND stop_time IS NOT NULL
      UNION ALL SELECT end_station_id, CAST(stop_time AS DATE), 0, 1 FROM t
      WHERE start_time IS NOT NULL AND stop_time IS NOT NULL) GROUP BY 1, 2
"""

BIKE_USAGE_SQL = _T + """
SELECT bike_id, count(*) AS trip_count, CAST(sum(trip_duration) AS BIGINT) AS total_seconds,
       count(DISTINCT CAST(start_time AS DATE)) AS active_days, min(start_time) AS first_start,
       max(start_time) AS last_start
FROM t WHERE start_time IS NOT NULL GROUP BY 1
"""

BIKE_REBALANCING_MOVES_SQL = _T + """
SELECT bike_id, pe AS from_station_id, start_station_id AS to_station_id, ps AS left_at,
       start_time AS picked_at
FROM (SELECT *, lag(end_station_id) OVER w AS pe, lag(stop_time) OVER w AS ps,
             row_number() OVER w AS rn
      FROM (SELECT DISTINCT * FROM t WHERE start_time IS NOT NULL AND stop_time IS NOT NULL)
      WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, stop_time, start_station_id, end_station_id))
WHERE rn > 1 AND start_station_id <> pe
"""

DOCK_IMBALANCE_ALERTS_SQL = _T + """
, e AS (SELECT start_station_id AS station_id, date_trunc('hour', start_time) AS hour_start, 1 AS dep, 0 AS arr
        FROM t WHERE start_time IS NOT NULL
        UNION ALL SELECT end_station_id, date_trunc('hour', stop_time), 0, 1 FROM t WHERE stop_time IS NOT NULL),
h AS (SELECT station_id, hour_start, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
             CAST(sum(arr) - sum(dep) AS BIGINT) AS net FROM e GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(net) OVER (PARTITION BY station_id, CAST(hour_start AS DATE) ORDER BY hour_start
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_net FROM h)
SELECT *, CASE WHEN running_net <= -5 THEN 'emptying' ELSE 'filling' END AS alert FROM r
WHERE running_net <= -5 OR running_net >= 5
"""

LONG_TRIPS_SQL = _T + """
SELECT bike_id, start_time, stop_time, start_station_id, end_station_id, trip_duration, user_type,
       trip_duration / 3600 AS hours FROM t WHERE trip_duration > 86400
"""

TRIPS_PER_YEAR_MONTH_SQL = _T + """
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       count(*) AS trip_count, count(*) FILTER (WHERE user_type = 'Subscriber') AS subscriber_trips,
       count(*) FILTER (WHERE user_type = 'Customer') AS customer_trips,
       avg(trip_duration) AS avg_duration
FROM t WHERE start_time IS NOT NULL GROUP BY 1, 2
"""

HOURLY_TRIPS_BY_USER_TYPE_SQL = _T + """
SELECT user_type, CASE WHEN dayofweek(start_time) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind,
       CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS trip_count, avg(trip_duration) AS avg_duration
FROM t WHERE start_time IS NOT NULL GROUP BY 1, 2, 3
"""

TRIPS_PER_WEEKDAY_SQL = _T + """
SELECT CAST(isodow(start_time) AS INTEGER) AS weekday, max(strftime(start_time, '%A')) AS weekday_name,
       count(*) AS trip_count, count(DISTINCT CAST(start_time AS DATE)) AS active_days,
       count(*) / count(DISTINCT CAST(start_time AS DATE)) AS trips_per_day
FROM t WHERE start_time IS NOT NULL GROUP BY 1
"""

RIDER_AGE_BANDS_SQL = _T + """
SELECT CASE WHEN birth_year IS NULL OR age < 16 OR age > 90 THEN 'unknown'
            WHEN age < 20 THEN '16-19' WHEN age = 90 THEN '90-90'
            ELSE CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-'
                 || CAST(CAST(floor(age / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END AS age_band,
       gender, count(*) AS trip_count, avg(trip_duration) AS avg_duration
FROM (SELECT *, year(start_time) - birth_year AS age FROM t WHERE start_time IS NOT NULL) GROUP BY 1, 2
"""

DURATION_BY_PRECIPITATION_SQL = (
    f"WITH t AS ({rentals.CLEAN_TRIPS_SQL}), w AS ({rentals.DIM_WEATHER_SQL}) " + """
SELECT prec, count(*) AS trip_count, avg(trip_duration) AS avg_duration,
       quantile_cont(trip_duration::DOUBLE, 0.5) AS median_duration,
       count(*) FILTER (WHERE user_type = 'Customer') / count(*) AS customer_share
FROM (SELECT t.*, CASE WHEN w.precipitation > 0 THEN 'Precipitation'
                       WHEN w.precipitation = 0 THEN 'No precipitation' END AS prec
      FROM t JOIN w ON CAST(t.start_time AS DATE) = w.date)
WHERE prec IS NOT NULL GROUP BY 1
""")

NEAREST_DOCKS_SQL = f"""
WITH s AS (SELECT * FROM ({rentals.DIM_STATION_SQL}) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT a.id AS station_id, b.id AS neighbour_id, 2 * 6371000.0 * asin(sqrt(least(1.0,
        pow(sin(radians(a.latitude - b.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_m
      FROM s a JOIN s b ON a.id <> b.id)
SELECT station_id, rank, neighbour_id, distance_m FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id) AS INTEGER) AS rank FROM d)
WHERE rank <= 3
"""

BIKES_DOCKED_OVERNIGHT_SQL = f"""
WITH r AS (SELECT DISTINCT bike_id, start_time, stop_time, end_station_id FROM ({rentals.CLEAN_TRIPS_SQL}) WHERE stop_time >= start_time),
d AS (SELECT DISTINCT CAST(start_time AS DATE) AS date FROM r),
away AS (SELECT DISTINCT date, bike_id FROM d JOIN r ON start_time <= date AND stop_time > date),
standing AS (SELECT date, bike_id, max({{'a': stop_time, 'b': start_time, 'c': end_station_id}}) AS trip
             FROM d JOIN r ON stop_time <= date GROUP BY ALL)
SELECT date, trip.c AS station_id, count(*) AS bikes, min(trip.a) AS standing_since
FROM standing ANTI JOIN away USING (date, bike_id) GROUP BY ALL
"""
